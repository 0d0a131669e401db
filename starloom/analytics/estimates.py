"""Approximate aggregations using mergeable sketches, whose memory use does not grow with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from starloom.operators.frames import stack
from starloom.plans.incidents import has_event_id
from starloom.runtime.scratch import materialize

# 2**14 registers give a standard error of about 0.8%, and exact counts for small groups.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Number of per-partition frequent-items sketches merged in one task before the final merge.
SKETCHES_PER_MERGE = 256


def estimate_distinct_events(reports: DataFrame) -> DataFrame:
    """Estimate distinct event ids in the export per raw neighbourhood and year value, per neighbourhood, and overall.

    The export is scanned once; the totals are computed by merging the finest-grain HyperLogLog sketches.
    """
    sketches = materialize(
        reports.filter(has_event_id())
        .groupBy("hood_id", "occurrence_year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("event_id", REGISTER_BITS).alias("sketch"),
        )
    )
    merge_aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    levels = {
        "hood_year": sketches,
        "hood": sketches.groupBy("hood_id").agg(*merge_aggs),
        "all": sketches.agg(*merge_aggs),
    }
    return stack(
        df.withColumn("level", lit(level)) for level, df in levels.items()
    ).select(
        "level",
        "hood_id",
        "occurrence_year",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_events"),
    )


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per station and calendar month."""
    fractions = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "temperature", list(fractions.values()), QUANTILE_ACCURACY
    )
    return (
        readings.dropna(subset="temperature")
        .groupBy("climate_id", month("date_time").alias("month"))
        .agg(
            count("*").alias("readings"),
            *[quantiles[index].alias(name) for index, name in enumerate(fractions)]
        )
    )


def frequent_hotspots(incidents: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find frequent combinations of neighbourhood, location type and crime type.

    Returns every combination whose share of incidents is at least ``min_support``, and none below half that.
    A frequent-items sketch tracking k items has an error below 3.5 / k of the row count. With k = 16 / min_support
    that is under a quarter of ``min_support``, so a threshold at three quarters of it meets both guarantees.
    """
    items = incidents.select("hood_id", "location_type", "crime_type")
    max_items_tracked = lit(int(16 / min_support))
    sketches = items.groupBy(floor(spark_partition_id() / SKETCHES_PER_MERGE)).agg(
        count("*").alias("rows"),
        call_function(
            "approx_top_k_accumulate", to_json(struct("*")), max_items_tracked
        ).alias("sketch"),
    )
    # Spark cannot combine zero sketches, so group by a constant: an empty partition then yields no group at all.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_support))
    )
    return (
        merged.select("rows", inline(top_items))
        .filter(col("count") >= 0.75 * min_support * col("rows"))
        .select(
            from_json("item", items.schema).alias("kind"),
            col("count").alias("estimated_incidents"),
        )
        .select("kind.*", "estimated_incidents")
    )
