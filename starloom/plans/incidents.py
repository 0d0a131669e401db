"""Cleaning rules for incident reports and their revisions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lower,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from starloom.functions.dates import month_number
from starloom.functions.numbers import cast_count, is_count, is_count_among, parse_count
from starloom.functions.text import (
    typed_literal,
    first_matching_name,
    is_missing,
    lower_present,
    replace_exact,
)
from starloom.operators.conversion import ColumnSpec
from starloom.operators.dedup import (
    deduplicate,
    keep_first,
    find_duplicate_candidates,
    split_unique_keys,
)
from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize
from starloom.sources.layouts import INCIDENT_FIELDS

# Default range of years to load into the warehouse.
YEARS = range(2017, 2021)

# The export's sentinel for "no specified area" and the placeholder neighbourhood it maps to in the warehouse.
NO_AREA_SENTINEL = "NSA"
NO_AREA_ID = 0
NO_AREA_NAME = "random"

# Non-key fields of a cleaned incident.
DETAIL_FIELDS = (
    "location_type",
    "year",
    "month",
    "day",
    "day_of_year",
    "day_of_week",
    "crime_type",
    "hood_id",
    "neighbourhood_name",
)
CLEAN_FIELDS = ("event_id", *DETAIL_FIELDS)

INTEGER_FIELDS = (
    ColumnSpec("year", "occurrence_year", parse_count),
    ColumnSpec("month", "occurrence_month", month_number),
    ColumnSpec("day", "occurrence_day", parse_count),
    ColumnSpec("day_of_year", "day_of_year", parse_count),
    ColumnSpec(
        "hood_id",
        "hood_id",
        lambda text: parse_count(
            replace_exact(text, NO_AREA_SENTINEL, str(NO_AREA_ID))
        ),
    ),
)


def has_event_id() -> Column:
    """Return whether a raw row has an event id. Never evaluates to null."""
    return ~is_missing(col("event_id"))


def is_in_scope(years: range = YEARS) -> Column:
    """Return whether a raw row's year is parseable and within ``years``."""
    return is_count_among(col("occurrence_year"), years)


def _conversion_checks() -> dict[str, Column]:
    """Map each raw field that needs conversion to its validity check, in error-reporting order."""
    hood_id = col("hood_id")
    return {
        "occurrence_month": month_number(col("occurrence_month")).isNotNull(),
        "occurrence_day": is_count(col("occurrence_day")),
        "day_of_year": is_count(col("day_of_year")),
        "hood_id": is_count(hood_id) | (hood_id == NO_AREA_SENTINEL),
    }


def is_accepted(years: range = YEARS) -> Column:
    """Return whether a raw row passes all row-level validation rules."""
    return reduce(
        and_, _conversion_checks().values(), has_event_id() & is_in_scope(years)
    )


def bad_column(years: range = YEARS) -> Column:
    """Return the name of a raw row's first invalid field, or null. Out-of-scope years are dropped, not rejected."""
    first_failed_conversion = first_matching_name(
        {
            name: ~is_valid.eqNullSafe(True)
            for name, is_valid in _conversion_checks().items()
        }
    )
    return when(~has_event_id(), "event_id").when(
        is_in_scope(years), first_failed_conversion
    )


def _clean_fields() -> list[Column]:
    """Return expressions that cast a valid row's numeric fields and lowercase its text, without trimming."""
    neighbourhood_name = replace_exact(
        lower_present(col("neighbourhood_name")), NO_AREA_SENTINEL.lower(), NO_AREA_NAME
    )
    return [
        lower("event_id").alias("event_id"),
        lower_present(col("location_type")).alias("location_type"),
        cast_count(col("occurrence_year")).alias("year"),
        month_number(col("occurrence_month")).alias("month"),
        cast_count(col("occurrence_day")).alias("day"),
        cast_count(col("day_of_year")).alias("day_of_year"),
        lower_present(col("day_of_week")).alias("day_of_week"),
        lower_present(col("crime_type")).alias("crime_type"),
        cast_count(
            replace_exact(col("hood_id"), NO_AREA_SENTINEL, str(NO_AREA_ID))
        ).alias("hood_id"),
        neighbourhood_name.alias("neighbourhood_name"),
    ]


def validate_and_clean(
    raw_df: DataFrame, passthrough_cols: tuple[str, ...], years: range = YEARS
) -> DataFrame:
    """Return the cleaned fields and ``passthrough_cols`` of every valid row. Supports streaming DataFrames."""
    return raw_df.filter(is_accepted(years)).select(*_clean_fields(), *passthrough_cols)


def find_invalid_rows(raw_df: DataFrame, years: range = YEARS) -> DataFrame:
    """Return the raw rows rejected by validation, with ``bad_column`` and ``bad_value`` added."""
    field_values = map_from_arrays(
        typed_literal(list(INCIDENT_FIELDS), "array<string>"), array(*INCIDENT_FIELDS)
    )
    invalid_df = raw_df.withColumn("bad_column", bad_column(years)).dropna(
        subset="bad_column"
    )
    return invalid_df.withColumn(
        "bad_value", try_element_at(field_values, "bad_column")
    )


def clean_incidents(reports: DataFrame, years: range = YEARS) -> DataFrame:
    """Keep the first report for each id, then validate and clean it.

    Deduplication uses the raw, case-sensitive id and runs before validation. A later report therefore never
    replaces a dropped one, and ids that differ only in case are both kept.
    """
    first_reports_df = deduplicate(
        reports.filter(has_event_id()), ["event_id"], ["line_no"]
    )
    return validate_and_clean(first_reports_df, ("line_no",), years)


def judged_reports(
    reports: DataFrame, years: range = YEARS, *, unique_ids: bool = False
) -> DataFrame:
    """Return ``clean_incidents`` plus the rejected reports. Full rows are shuffled only for possible duplicate ids.

    The ``rejected`` column is null for valid incidents. For reports without an id and invalid first reports,
    it holds the raw report, and the cleaned fields should be ignored. With ``unique_ids``, valid incidents
    are also deduplicated as in ``deduplicate_incidents``.
    """

    def validate_reports(first_reports_df: DataFrame) -> DataFrame:
        rejected = when(~is_accepted(years).eqNullSafe(True), struct(*reports.columns))
        filtered_df = first_reports_df.filter(~has_event_id() | is_in_scope(years))
        return filtered_df.select(
            *_clean_fields(), "line_no", rejected.alias("rejected")
        )

    unique_df, duplicate_candidates_df = split_unique_keys(reports, [lower("event_id")])
    keyed_candidates_df = duplicate_candidates_df.withColumn(
        "_alone", when(~has_event_id(), col("line_no"))
    )
    validated_df = validate_reports(
        keep_first(keyed_candidates_df, ["event_id", "_alone"], ["line_no"])
    )
    if unique_ids:
        validated_df = keep_first(
            validated_df, ["event_id", "rejected.line_no"], ["line_no"]
        )
    return validate_reports(unique_df).unionByName(validated_df)


def rejected_incidents(validated_df: DataFrame, years: range = YEARS) -> DataFrame:
    """Extract the rejected raw reports from the output of ``judged_reports``, each with its invalid field."""
    return find_invalid_rows(
        validated_df.filter(col("rejected").isNotNull()).select(
            inline(array("rejected"))
        ),
        years,
    )


def deduplicate_incidents(incidents_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned incidents whose raw ids differed only in case, keeping the first reported."""
    return deduplicate(incidents_df, ["event_id"], ["line_no"])


def flag_duplicate_ids(incidents_df: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag marking the stored incidents that ``deduplicate_incidents`` would drop.

    Only possible duplicate ids are shuffled individually; the few actual duplicates are then joined back as a lookup.
    """
    candidates_df = find_duplicate_candidates(
        incidents_df.select("event_id", "line_no"), "event_id"
    )
    id_stats_df = candidates_df.groupBy("event_id").agg(
        F.min("line_no").alias("_first"), count("*").alias("_rows")
    )
    joined_df = join_lookup(
        incidents_df, materialize(id_stats_df.filter(col("_rows") > 1)), ["event_id"]
    )
    return joined_df.select(
        *incidents_df.columns,
        (col("line_no") > col("_first")).eqNullSafe(True).alias("repeated")
    )


def deduplicate_revisions(revisions_df: DataFrame) -> DataFrame:
    """Deduplicate raw revisions; rows sharing a ``revision_no`` are redeliveries. Supports streaming DataFrames."""
    return revisions_df.dropDuplicates(["revision_no"])


def accepted_revisions(revisions_df: DataFrame, years: range = YEARS) -> DataFrame:
    """Validate and clean revisions, keeping every valid revision of each incident."""
    passthrough_cols = ("revision_no", "revised_at")
    return validate_and_clean(revisions_df, passthrough_cols, years).select(
        *passthrough_cols, *CLEAN_FIELDS
    )
