"""Reports on cleaned incidents by time, location and crime type.

Each report pre-aggregates incidents to counts, so window partitions are bounded by the number of calendar
periods rather than by the number of incidents in a neighbourhood or day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    getbit,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
)

from starloom.functions.dates import (
    DATE_COLUMNS,
    WEEKDAY_NAMES,
    calendar_date,
    dates_in_years,
)
from starloom.functions.text import typed_literal
from starloom.operators.dedup import most_frequent, top_n_per_key
from starloom.operators.frames import stack
from starloom.operators.grids import densify_axis
from starloom.operators.joins import join_lookup, join_null_safe
from starloom.plans.incidents import NO_AREA_ID, YEARS
from starloom.runtime.scratch import materialize

BASELINE_DAYS = 28
SPIKE_MIN_INCIDENTS = 3
SPIKE_STDDEV_THRESHOLD = 4


def count_by(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count per key in an ``incidents`` column."""
    return incidents.groupBy(*keys).agg(count("*").alias("incidents"))


def calendar_rollup(incidents: DataFrame, years: range = YEARS) -> DataFrame:
    """Roll up incidents, active days, peak daily count and distinct event ids by month, quarter, year and overall.

    Each id is reduced to a bitmask of the months it occurs in, and ids with the same bitmask are counted
    together, so the ids are shuffled once instead of once per level.
    """
    daily_counts = count_by(incidents, *DATE_COLUMNS).select(
        inline(_enclosing_periods(struct("year", "month"))), "incidents"
    )
    month_masks = [
        bit_or(when(col("year") == year, expr("shiftleft(1, month)"))) for year in years
    ]
    mask_counts = (
        incidents.groupBy("event_id")
        .agg(array(*month_masks).alias("bits"))
        .groupBy("bits")
        .count()
    )
    calendar = [
        {"year": year, "month": month} for year in years for month in range(1, 13)
    ]
    active_months = F.filter(
        typed_literal(calendar, "array<struct<year: int, month: int>>"),
        lambda month: getbit(get("bits", month["year"] - years.start), month["month"])
        == 1,
    )
    event_counts = mask_counts.select(
        inline(array_distinct(flatten(transform(active_months, _enclosing_periods)))),
        "count",
    )
    return (
        stack([daily_counts, event_counts])
        .groupBy("level", "year", "quarter", "month")
        .agg(
            F.sum("incidents").alias("incidents"),
            count("incidents").alias("active_days"),
            F.max("incidents").alias("peak_day_incidents"),
            F.sum("count").alias("distinct_events"),
        )
    )


def _enclosing_periods(month: Column) -> Column:
    """Return the four rollup periods that contain a month: all, year, quarter and month."""
    parts = {
        "year": month["year"],
        "quarter": ceil(month["month"] / 3),
        "month": month["month"],
    }

    def build_period(level: str, depth: int) -> Column:
        level_parts = [
            part if index < depth else lit(None)
            for index, part in enumerate(parts.values())
        ]
        return struct(
            lit(level).alias("level"),
            *[part.cast("int").alias(n) for n, part in zip(parts, level_parts)],
        )

    return array(
        *[build_period(level, depth) for depth, level in enumerate(("all", *parts))]
    )


def top_neighbourhoods(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top neighbourhoods by incidents per year and crime type, with their share and most frequent name."""
    located = incidents.filter(col("hood_id") != NO_AREA_ID)
    counts = materialize(
        count_by(located, "year", "crime_type", "hood_id", "neighbourhood_name")
    )
    total = F.sum("incidents").alias("incidents")
    names = (
        counts.dropna(subset="neighbourhood_name")
        .groupBy("hood_id", "neighbourhood_name")
        .agg(total)
        .groupBy("hood_id")
        .agg(
            most_frequent("neighbourhood_name", "incidents").alias("neighbourhood_name")
        )
    )
    group_keys = ["year", "crime_type"]
    hood_counts = counts.groupBy(*group_keys, "hood_id").agg(total)
    top_hoods = top_n_per_key(
        hood_counts, group_keys, [desc("incidents"), "hood_id"], top_n, "position"
    )
    share = (col("incidents") / col("counted")).alias("share")
    return (
        join_null_safe(
            top_hoods,
            counts.groupBy(*group_keys).agg(total.alias("counted")),
            group_keys,
        )
        .join(names, "hood_id", "left")
        .select(
            *group_keys, "position", "hood_id", "neighbourhood_name", "incidents", share
        )
    )


def monthly_counts(incidents: DataFrame, years: range = YEARS) -> DataFrame:
    """Count incidents per neighbourhood for every month in ``years``, including months with no incidents."""
    months = sequence(lit(years.start * 12), lit(years.stop * 12 - 1))
    counts = count_by(
        incidents, "hood_id", (col("year") * 12 + col("month") - 1).alias("period")
    )
    return densify_axis(counts, ["hood_id"], "period", months, "incidents").select(
        "hood_id",
        floor(col("period") / 12).cast("int").alias("year"),
        (col("period") % 12 + 1).alias("month"),
        "incidents",
    )


def year_over_year(incidents: DataFrame, years: range = YEARS) -> DataFrame:
    """Return monthly counts per neighbourhood with a year-to-date total and year-over-year growth."""
    previous = col("previous_incidents")
    same_month_window = Window.partitionBy("hood_id", "month").orderBy("year")
    return (
        monthly_counts(incidents, years)
        .withColumn(
            "year_to_date",
            F.sum("incidents").over(
                Window.partitionBy("hood_id", "year").orderBy("month")
            ),
        )
        .withColumn("previous_incidents", lag("incidents").over(same_month_window))
        .withColumn("growth", try_divide(col("incidents") - previous, previous))
    )


def rolling_counts(incidents: DataFrame, years: range = YEARS) -> DataFrame:
    """Return daily and rolling 7-day counts per neighbourhood, flagging spikes over the trailing four-week baseline."""
    counts = count_by(incidents, "hood_id", calendar_date().alias("calendar_date"))
    daily_counts = densify_axis(
        counts, ["hood_id"], "calendar_date", dates_in_years(years), "incidents"
    )
    date_window = Window.partitionBy("hood_id").orderBy("calendar_date")
    trailing_mean = (
        F.sum("incidents").over(date_window.rowsBetween(-BASELINE_DAYS, -1))
        / BASELINE_DAYS
    )
    current_count = col("incidents")
    baseline = col("baseline")
    is_spike = (current_count >= SPIKE_MIN_INCIDENTS) & (
        current_count > baseline + SPIKE_STDDEV_THRESHOLD * sqrt(baseline)
    )
    return daily_counts.withColumns(
        {
            "last_7_days": F.sum("incidents").over(date_window.rowsBetween(-6, 0)),
            "baseline": when(
                row_number().over(date_window) > BASELINE_DAYS, trailing_mean
            ),
        }
    ).withColumn("is_spike", is_spike.eqNullSafe(True))


def weekday_pivot(incidents: DataFrame) -> DataFrame:
    """Count incidents per location type and crime type, pivoted by reported weekday."""
    weekday = trim("day_of_week")
    return incidents.groupBy("location_type", "crime_type").agg(
        *[count_if(weekday == name).alias(name) for name in WEEKDAY_NAMES],
        count_if(weekday.isNull() | ~weekday.isin(WEEKDAY_NAMES)).alias("other_day"),
    )


def repeat_incidents(incidents: DataFrame) -> DataFrame:
    """Return each dated incident's repeat frequency and recency within its neighbourhood, crime type and location type."""
    group_keys = ["hood_id", "crime_type", "location_type"]
    dated = materialize(
        incidents.select(
            "line_no", *group_keys, calendar_date().alias("incident_date")
        ).dropna()
    )
    epoch_day = unix_date("incident_date")
    date_window = Window.partitionBy(*group_keys).orderBy(epoch_day)
    history = count_by(dated, *group_keys, "incident_date").select(
        *group_keys,
        "incident_date",
        (col("incidents") - 1).alias("same_day"),
        coalesce(
            F.sum("incidents").over(date_window.rangeBetween(-7, -1)), lit(0)
        ).alias("previous_7_days"),
        (epoch_day - lag(epoch_day).over(date_window)).alias("days_since_previous"),
    )
    return join_lookup(
        dated, materialize(history), [*group_keys, "incident_date"], "inner"
    ).drop(*group_keys)
