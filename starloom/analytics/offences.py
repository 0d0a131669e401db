"""Co-occurrence of offences under one event id, which is lost at the warehouse's one-row-per-incident grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    sort_array,
)

from starloom.functions.text import lower_present
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize


def co_reported_crimes(reports: DataFrame) -> DataFrame:
    """Return each pair of crime types that co-occur in an event, with its ``events`` count and ``lift``.

    Each id's reports are reduced to a set of crime types before the shuffle, and events with identical
    sets are counted together. Only those few distinct sets are exploded into pairs, after repartitioning
    their elements to distribute large sets across tasks.
    """
    offences = reports.select(
        *[lower_present(col(name)).alias(name) for name in ("event_id", "crime_type")]
    ).dropna()
    events = offences.groupBy("event_id").agg(
        sort_array(collect_set("crime_type")).alias("types")
    )
    type_set_counts = materialize(
        events.groupBy("types").agg(count("*").alias("events"))
    )
    total_events = float(type_set_counts.agg(F.sum("events")).first()[0] or 0)
    exploded_types = type_set_counts.select(
        "types", "events", posexplode("types").alias("place", "crime_b")
    )
    type_totals = materialize(exploded_types.groupBy("crime_b").agg(F.sum("events")))
    pairs = (
        exploded_types.repartition("crime_b", F.hash("types"))
        .withColumn("crime_a", explode(F.slice("types", 1, col("place"))))
        .groupBy("crime_a", "crime_b")
        .agg(F.sum("events").alias("events"))
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            type_totals.toDF(f"crime_{side}", f"with_{side}"),
            [f"crime_{side}"],
            "inner",
        )
    lift = col("events") * total_events / col("with_a") / col("with_b")
    return pairs.select("crime_a", "crime_b", "events", lift.alias("lift"))
