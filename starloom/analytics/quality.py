"""Data quality reports: input profiling, integrity checks and load reconciliation."""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofyear,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from starloom.functions.dates import (
    DATE_COLUMNS,
    calendar_date,
    dates_in_years,
    weekday_name,
)
from starloom.functions.text import lower_present, matching_names, null_if_missing
from starloom.operators.dedup import most_frequent, split_unique_keys
from starloom.operators.frames import stack
from starloom.operators.integrity import (
    has_null,
    find_orphan_rows,
    primary_key_violations,
)
from starloom.plans import model
from starloom.plans.incidents import YEARS, has_event_id, is_accepted, is_in_scope
from starloom.sources.layouts import INCIDENT_FIELDS

# Approximate number of cells aggregated per profiling task, which bounds its memory even if all values are distinct.
CELLS_PER_TASK = 3_000_000


def reconcile_load(
    reports: DataFrame, readings: DataFrame, years: range = YEARS
) -> DataFrame:
    """Return the ``row_count`` per source and load outcome, accounting for every raw row."""
    row_count = col("rows")
    checks_passed = when(is_accepted(years), 2).when(is_in_scope(years), 1).otherwise(0)
    id_counts = reports.groupBy("event_id").agg(
        count("*").alias("rows"), min_by(checks_passed, "line_no").alias("passed")
    )
    incident_outcomes = {
        "missing_id": when(~has_event_id(), row_count),
        "repeated_id": when(has_event_id(), row_count - 1),
        "other_year": when(has_event_id() & (col("passed") == 0), 1),
        "unconvertible": when(has_event_id() & (col("passed") == 1), 1),
        "kept": when(has_event_id() & (col("passed") == 2), 1),
    }
    date_cols = [f"obs_{part}" for part in DATE_COLUMNS]
    hourly_counts = readings.groupBy(*date_cols, null_if_missing(col("obs_time"))).agg(
        count("*").alias("rows")
    )
    reading_outcomes = {
        "missing_date": when(has_null(date_cols), row_count),
        "repeated_hour": when(~has_null(date_cols), row_count - 1),
        "kept": when(~has_null(date_cols), 1),
    }
    return stack(
        [
            _count_by_outcome("incident_reports", id_counts, incident_outcomes),
            _count_by_outcome("hourly_readings", hourly_counts, reading_outcomes),
        ]
    )


def _count_by_outcome(
    source: str, groups: DataFrame, outcomes: Mapping[str, Column]
) -> DataFrame:
    totals = groups.agg(
        *[
            coalesce(F.sum(row_count), lit(0)).alias(outcome)
            for outcome, row_count in outcomes.items()
        ]
    )
    return totals.unpivot(
        lit(source).alias("source"), list(outcomes), "fate", "row_count"
    )


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Return the event ids whose later reports conflict with the first, along with the differing fields.

    Identical reports are aggregated first. A field differs from the first report if and only if it has
    multiple distinct values for the id, so no self-join is needed. An id with a single report cannot
    conflict, so such reports are filtered out before the shuffle.
    """
    fields = [field for field in INCIDENT_FIELDS if field != "event_id"]
    normalized_fields = [
        coalesce(lower_present(col(field)), lit("")).alias(field) for field in fields
    ]
    _, duplicates = split_unique_keys(reports.filter(has_event_id()), ["event_id"])
    variants = duplicates.groupBy("event_id", *normalized_fields)
    return (
        variants.agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .groupBy("event_id")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - min_by("copies", "line_no")).alias("differing_rows"),
            matching_names(
                {field: F.min(field) != F.max(field) for field in fields}
            ).alias("differing_columns"),
        )
        .filter(col("differing_rows") > 0)
    )


def count_values(df: DataFrame, cells_per_task: int = CELLS_PER_TASK) -> DataFrame:
    """Return the ``count`` per ``column_name`` and ``value``, including nulls, for a DataFrame of string columns.

    Values are first counted within each Arrow batch, because Spark's own partial aggregate would hold all distinct
    values of an input partition at once. The partition count of the final aggregation scales with the input size.
    """

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.column_names, batch.columns):
                values, counts = column.value_counts().flatten()
                names = pa.repeat(pa.scalar(name, column.type), len(values))
                yield pa.record_batch(
                    {"column_name": names, "value": values, "count": counts}
                )

    num_partitions = math.ceil(df.count() * len(df.columns) / cells_per_task)
    partial_counts = df.mapInArrow(
        count_batch_values, "column_name string, value string, count long"
    )
    repartitioned = partial_counts.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        "column_name",
        "value",
    )
    return repartitioned.groupBy("column_name", "value").agg(
        F.sum("count").alias("count")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's missing and distinct value counts, maximum length and most frequent value."""
    counts = count_values(
        df.select(*[null_if_missing(col(column)).alias(column) for column in columns])
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    counts = stack([counts, column_names.withColumn("count", lit(0))])
    return (
        counts.withColumn(
            "present", when(col("value").isNull(), 0).otherwise(col("count"))
        )
        .groupBy("column_name")
        .agg(
            F.sum(col("count") - col("present")).alias("missing_values"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            most_frequent("value", "present").alias("top_value"),
            F.max("present").alias("top_count"),
        )
    )


def calendar_mismatches(incidents: DataFrame) -> DataFrame:
    """Return one row per cleaned incident and failed date consistency check."""

    def build_check(
        name: str, failed: Column, reported: Column, expected: Column
    ) -> Column:
        fields = {"problem": lit(name), "reported": reported, "expected": expected}
        return struct(
            failed.alias("found"),
            *[value.cast("string").alias(column) for column, value in fields.items()],
        )

    def build_mismatch_check(name: str, expected: Column) -> Column:
        return build_check(
            name,
            expected.isNotNull() & ~expected.eqNullSafe(col(name)),
            col(name),
            expected,
        )

    date = col("date")
    checks = array(
        build_check("impossible_date", date.isNull(), lit(None), lit(None)),
        build_mismatch_check("day_of_year", dayofyear(date)),
        build_mismatch_check("day_of_week", weekday_name(date)),
    )
    check_results = incidents.withColumn("date", calendar_date()).select(
        "line_no", *DATE_COLUMNS, inline(checks)
    )
    return check_results.filter("found").select(
        "line_no", "problem", *DATE_COLUMNS, "reported", "expected"
    )


def weather_coverage(
    incidents: DataFrame, hourly_readings: DataFrame, years: range = YEARS
) -> DataFrame:
    """Return the incident count and the completeness of the retained ``hourly_readings`` for each date in ``years``."""
    measures = (
        "incidents",
        "kept_readings",
        "temperature_readings",
        "labelled_readings",
    )
    daily_counts = stack(
        [
            incidents.groupBy(*DATE_COLUMNS).agg(count("*").alias("incidents")),
            hourly_readings.groupBy(*DATE_COLUMNS).agg(
                count("*").alias("kept_readings"),
                count("temperature").alias("temperature_readings"),
                count("weather").alias("labelled_readings"),
            ),
        ]
    )
    counts = daily_counts.groupBy(calendar_date().alias("calendar_date")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    calendar = incidents.sparkSession.range(1).select(
        explode(dates_in_years(years)).alias("calendar_date")
    )
    status = (
        when(col("kept_readings") == 0, "no_readings")
        .when(col("temperature_readings") == 0, "no_temperature")
        .when(col("temperature_readings") < 24, "partial")
        .otherwise("full")
    )
    return (
        calendar.join(counts, "calendar_date", "left")
        .fillna(0, measures)
        .withColumn("status", status)
    )


def find_primary_key_violations(staged: DataFrame) -> DataFrame:
    """Return the natural keys that violate a primary key of the warehouse built from these staging rows.

    The check needs no surrogate keys, so it can run before or after a load.
    """
    violations = [
        primary_key_violations(
            dimension.members(staged), dimension.natural_key
        ).withColumn("table_name", lit(dimension.dimension_table))
        for dimension in (model.DATE, model.EVENT, model.NEIGHBOURHOOD)
    ]
    facts = staged.withColumn(
        "climate_member", when(~has_null(model.CLIMATE.requires), True)
    )
    fact_violations = primary_key_violations(
        facts, [*model.NATURAL_KEYS, "climate_member"]
    )
    violations.append(fact_violations.withColumn("table_name", lit(model.FACT)))
    return stack(violations).select(
        "table_name", *model.NATURAL_KEYS, "row_count", "reason"
    )


def find_missing_dimension_members(
    revisions: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return one row per cleaned revision and dimension with no matching member in the warehouse built from ``staged``."""
    return stack(
        find_orphan_rows(
            revisions, dimension.eligible(staged), dimension.natural_key
        ).select(
            "revision_no",
            lit(dimension.name).alias("dimension_name"),
            *model.NATURAL_KEYS,
        )
        for dimension in model.WAREHOUSE.dimensions
    )
