"""Reports relating crime to weather. Incidents are aggregated per day before being joined to weather data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_sub,
    floor,
    grouping_id,
    lit,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from starloom.analytics.crime import count_by
from starloom.functions.dates import DATE_COLUMNS, calendar_date, in_years
from starloom.operators.grids import densify_axis
from starloom.operators.joins import join_lookup, join_null_safe
from starloom.operators.ordering import with_row_number
from starloom.operators.series import exact_percentiles
from starloom.plans import model
from starloom.plans.incidents import YEARS
from starloom.plans.star import attach_natural_keys
from starloom.plans.weather import TEMPERATURE_COLUMNS
from starloom.runtime.scratch import materialize
from starloom.sources.store import Snapshot

CUBE_DIMENSIONS = ("year", "hood_id", "crime_type", "weather")


def daily_summary(warehouse: Snapshot) -> DataFrame:
    """Return each day's incident count, distinct neighbourhood count and weather from the stored star schema."""
    climate_key = model.CLIMATE.surrogate_key
    daily_counts = (
        warehouse.read(model.FACT)
        .groupBy(model.DATE.surrogate_key, climate_key, *TEMPERATURE_COLUMNS)
        .agg(
            F.count("*").alias("incidents"),
            count_distinct(model.NEIGHBOURHOOD.surrogate_key).alias("neighbourhoods"),
        )
    )
    climate = warehouse.read(model.CLIMATE.lookup_table).join(
        warehouse.read(model.CLIMATE.dimension_table), list(DATE_COLUMNS)
    )
    return (
        attach_natural_keys(daily_counts, warehouse, [model.DATE])
        .join(climate.select(climate_key, "weather"), climate_key, "left")
        .select(
            *DATE_COLUMNS,
            "incidents",
            "neighbourhoods",
            *TEMPERATURE_COLUMNS,
            "weather"
        )
    )


def rate_by_weather(
    incidents: DataFrame, weather: DataFrame, years: range = YEARS
) -> DataFrame:
    """Return the daily incident rate per weather label and crime type, and its ratio to the type's overall rate."""
    days = weather.filter(in_years(col("year"), years)).select(*DATE_COLUMNS, "weather")
    rates = _daily_rates(incidents, "crime_type", days, "weather")
    return rates.withColumn("rate_ratio", col("per_day") / col("overall")).drop(
        "overall"
    )


def rate_by_temperature(
    incidents: DataFrame, weather: DataFrame, years: range = YEARS, band_width: int = 5
) -> DataFrame:
    """Return the daily incident rate per neighbourhood and daily mean temperature band of ``band_width`` degrees."""
    band = (
        floor(col("temperature_mean") / band_width).cast("double") * band_width
    ).try_cast("int")
    days = days_with_temperature(weather, years).select(
        *DATE_COLUMNS, band.alias("band_start")
    )
    return _daily_rates(incidents, "hood_id", days, "band_start").drop("overall")


def days_with_temperature(weather: DataFrame, years: range) -> DataFrame:
    """Return the days in ``years`` with a non-null mean temperature."""
    return weather.filter(
        in_years(col("year"), years) & col("temperature_mean").isNotNull()
    )


def _daily_rates(
    incidents: DataFrame, group_col: str, days: DataFrame, condition_col: str
) -> DataFrame:
    """Compute daily incident rates by ``condition_col`` and ``group_col``, including days and combinations with no incidents."""
    days = materialize(days)
    conditions = with_row_number(
        days.groupBy(condition_col).agg(F.count("*").alias("days")),
        [condition_col],
        "place",
    )
    indexed_days = materialize(
        join_null_safe(days, conditions, [condition_col]).select(*DATE_COLUMNS, "place")
    )
    daily_counts = join_lookup(
        count_by(incidents, *DATE_COLUMNS, group_col),
        indexed_days,
        DATE_COLUMNS,
        "inner",
    )
    counts = daily_counts.groupBy(group_col, "place").agg(
        F.sum("incidents").alias("incidents")
    )
    dense_counts = densify_axis(
        counts,
        [group_col],
        "place",
        sequence(lit(1), lit(conditions.count())),
        "incidents",
    )
    overall_rate = try_divide(
        F.sum("incidents").over(Window.partitionBy(group_col)), lit(days.count())
    )
    return join_lookup(
        dense_counts.withColumn("overall", overall_rate), conditions, ["place"], "inner"
    ).select(
        condition_col,
        group_col,
        "days",
        "incidents",
        (col("incidents") / col("days")).alias("per_day"),
        "overall",
    )


def longest_weather_streaks(
    incidents: DataFrame, weather: DataFrame, years: range = YEARS
) -> DataFrame:
    """Return each maximal run of consecutive dates with the same weather label, with its incident count.

    Uses gaps and islands: date minus rank within the label is constant in a run. The calendar bounds the window size.
    """
    days = (
        weather.filter(in_years(col("year"), years))
        .withColumn("date", calendar_date())
        .dropna(subset="date")
    )
    rank = row_number().over(Window.partitionBy("weather").orderBy("date"))
    return (
        days.join(count_by(incidents, *DATE_COLUMNS), list(DATE_COLUMNS), "left")
        .withColumn("run", date_sub("date", rank))
        .groupBy("weather", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            coalesce(F.sum("incidents"), lit(0)).alias("incidents"),
        )
        .select("start_date", "end_date", "days", "weather", "incidents")
    )


def crime_cube(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a cube of incident counts and temperature extremes over year, neighbourhood, crime type and weather.

    Pre-aggregates to the finest grain, so the sixteen grouping sets expand aggregated rows rather than incidents.
    """
    measures = [
        F.sum("incidents").alias("incidents"),
        F.min("temperature_min").alias("temperature_min"),
        F.max("temperature_max").alias("temperature_max"),
    ]
    daily_counts = model.with_weather(
        count_by(incidents, *DATE_COLUMNS, "hood_id", "crime_type"),
        materialize(weather),
    )
    pre_aggregated = daily_counts.groupBy(*CUBE_DIMENSIONS).agg(*measures)
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *measures
    )
    return cube.select("rolled_up", *pre_aggregated.columns)


def temperature_percentiles(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute exact, incident-weighted percentiles of the daily mean temperature per year and crime type."""
    daily_counts = model.with_weather(
        count_by(incidents, *DATE_COLUMNS, "crime_type"), materialize(weather)
    )
    histogram = (
        daily_counts.dropna(subset="temperature_mean")
        .groupBy("year", "crime_type", "temperature_mean")
        .agg(F.sum("incidents").alias("incidents"))
    )
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    return exact_percentiles(
        histogram, ["year", "crime_type"], "temperature_mean", "incidents", percentiles
    )


def temperature_correlation(
    incidents: DataFrame, weather: DataFrame, years: range = YEARS
) -> DataFrame:
    """Compute the Pearson correlation and slope of daily incidents on temperature, per neighbourhood and crime type.

    Days with no incidents count as observations but need no rows: they add nothing to the sums of counts, and
    contribute only through the number of days and the overall temperature statistics.
    """
    temperature = col("temperature_mean")
    count = col("incidents")
    days = materialize(
        days_with_temperature(weather, years).select(*DATE_COLUMNS, temperature)
    )
    stddev_expr = when(F.min(temperature) < F.max(temperature), stddev_pop(temperature))
    day_count, mean, temperature_stddev = map(
        lit, days.agg(F.count("*"), avg(temperature), stddev_expr).first()
    )
    group_stats = (
        join_lookup(
            count_by(incidents, *DATE_COLUMNS, "hood_id", "crime_type"),
            days,
            DATE_COLUMNS,
            "inner",
        )
        .groupBy("hood_id", "crime_type")
        .agg(
            F.sum(count).alias("incidents"),
            F.sum(count.cast("decimal(18,0)") * count).alias("squares"),
            try_divide(F.sum(count * (temperature - mean)), day_count).alias(
                "covariance"
            ),
        )
    )
    count_stddev = (
        sqrt(col("squares") * day_count - count.cast("decimal(18,0)") * count)
        / day_count
    )
    return group_stats.select(
        "hood_id",
        "crime_type",
        day_count.cast("bigint").alias("days"),
        "incidents",
        try_divide("covariance", temperature_stddev * count_stddev).alias(
            "correlation"
        ),
        try_divide("covariance", temperature_stddev * temperature_stddev).alias(
            "slope"
        ),
    )
