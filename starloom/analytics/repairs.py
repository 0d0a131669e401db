"""Suggested repairs for rows that a load rejects or cannot assign a key to. Stored tables are never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    month,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
    year,
)

from starloom.analytics.crime import count_by
from starloom.functions.dates import DATE_COLUMNS, MONTH_NAMES, calendar_date
from starloom.functions.numbers import parse_count
from starloom.functions.text import lower_present, map_values
from starloom.operators.frames import stack
from starloom.operators.joins import join_lookup
from starloom.operators.series import with_previous_and_next
from starloom.plans.incidents import NO_AREA_ID, NO_AREA_SENTINEL, has_event_id
from starloom.plans.weather import TEMPERATURE_COLUMNS
from starloom.runtime.scratch import materialize


def propose_repairs(rejected: DataFrame, incidents: DataFrame) -> DataFrame:
    """Infer the intended date and neighbourhood of rejected reports from their redundant fields, where possible.

    A report records its date both as month and day and as day of year, and its neighbourhood by both id and name.
    Values such as 'Sep' or '3rd' are parsed leniently, and missing values fall back to the redundant field. No repair
    is proposed if the date fields conflict, or if the fallback name maps to multiple ids in the cleaned incidents.
    """
    unique_id = when(F.min("hood_id") == F.max("hood_id"), F.min("hood_id")).alias(
        "named_id"
    )
    ids_by_name = materialize(
        incidents.groupBy(_normalize_text("neighbourhood_name").alias("name")).agg(
            unique_id
        )
    )
    no_area = when(
        lit(NO_AREA_SENTINEL.lower()).isin(_normalize_text("hood_id"), col("name")),
        NO_AREA_ID,
    )
    month_lookup = {
        alias: n
        for n, name in enumerate(MONTH_NAMES, 1)
        for alias in (name, name[:3], str(n), f"{n:02d}")
    }
    candidates = rejected.filter(has_event_id()).withColumn(
        "name", _normalize_text("neighbourhood_name")
    )
    parsed = join_lookup(candidates, ids_by_name, ["name"]).withColumns(
        {
            "year": parse_count(col("occurrence_year")),
            "month": map_values(
                _normalize_text("occurrence_month"), month_lookup, "int"
            ),
            "day": parse_count(
                regexp_replace(
                    _normalize_text("occurrence_day"), r"(st|nd|rd|th)\z", ""
                )
            ),
            "day_of_year": parse_count(_normalize_text("day_of_year")),
            "hood_id": coalesce(
                parse_count(_normalize_text("hood_id")), no_area, "named_id"
            ),
        }
    )
    ordinal = col("day_of_year")
    date_from_ordinal = when(
        ordinal.between(1, 366),
        date_add(make_date("year", lit(1), lit(1)), ordinal - 1),
    )
    parts = {"year": year, "month": month, "day": dayofmonth, "day_of_year": dayofyear}
    has_conflict = array_contains(
        array(*[part("date") != col(name) for name, part in parts.items()]), True
    )
    return (
        parsed.withColumn("date", coalesce(calendar_date(), date_from_ordinal))
        .dropna(subset=["date", "hood_id"])
        .filter(~has_conflict.eqNullSafe(True))
        .select(
            "line_no",
            "event_id",
            "bad_column",
            *[part("date").alias(n) for n, part in parts.items()],
            "hood_id",
        )
    )


def _normalize_text(column: str) -> Column:
    return trim(lower_present(col(column)))


def estimate_missing_temperatures(
    incidents: DataFrame, weather: DataFrame
) -> DataFrame:
    """Linearly interpolate temperatures for valid dates whose incidents have no climate key.

    ``gap_days`` is the distance between the surrounding measured days. It and the three temperatures are null
    before the first and after the last measured day.
    """
    measured = weather.dropna(subset=list(TEMPERATURE_COLUMNS)).select(
        *DATE_COLUMNS, *TEMPERATURE_COLUMNS
    )
    days = (
        stack([measured, count_by(incidents, *DATE_COLUMNS)])
        .groupBy(calendar_date().alias("calendar_date"))
        .agg(*[F.max(name).alias(name) for name in ("incidents", *TEMPERATURE_COLUMNS)])
        .dropna(subset="calendar_date")
    )
    is_measured = col("temperature_mean").isNotNull()
    with_adjacent = with_previous_and_next(
        days,
        [],
        ["calendar_date"],
        when(is_measured, struct("calendar_date", *TEMPERATURE_COLUMNS)),
    )
    gap = datediff("next.calendar_date", "previous.calendar_date")
    weight = try_divide(datediff("calendar_date", "previous.calendar_date"), gap)
    interpolated = [
        (col("previous")[name] * (1 - weight) + col("next")[name] * weight).alias(name)
        for name in TEMPERATURE_COLUMNS
    ]
    return with_adjacent.filter(~is_measured).select(
        "calendar_date", "incidents", gap.alias("gap_days"), *interpolated
    )


def neighbourhood_name_periods(incidents: DataFrame) -> DataFrame:
    """Return the date range in which each name was used, for neighbourhoods with multiple names.

    A name that ``succeeds`` the previous one without overlap suggests a rename rather than a misspelling.
    """
    dated = incidents.select(
        "hood_id",
        trim("neighbourhood_name").alias("name"),
        calendar_date().alias("date"),
    )
    periods = (
        dated.dropna()
        .groupBy("hood_id", col("name").alias("neighbourhood_name"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("incidents"),
        )
    )
    with_adjacent = with_previous_and_next(
        periods, ["hood_id"], ["first_date", "neighbourhood_name"], col("last_date")
    )
    succeeds = (col("previous") < col("first_date")).eqNullSafe(True).alias("succeeds")
    return with_adjacent.dropna(how="all", subset=["previous", "next"]).select(
        *periods.columns, succeeds
    )
