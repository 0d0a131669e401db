"""Aggregate hourly readings into citywide daily weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from starloom.functions.dates import DATE_COLUMNS
from starloom.functions.numbers import exact_mean, finite_or_null
from starloom.functions.text import lower_present, null_if_missing
from starloom.operators.dedup import keep_first
from starloom.operators.series import fill_nearest

# Placeholders for a missing hourly label: the default, and the one used when filling gaps. The latter is upper
# case so that it sorts before every reported (lower-case) label and is the maximum only on days with no labels.
DEFAULT_LABEL = "normal"
UNKNOWN_LABEL = "UNKNOWN"

# Maximum distance, in rows, to search when filling a missing label.
MAX_FILL_DISTANCE = 8

# Raw columns required to build the daily weather.
READING_COLUMNS = (
    "reading_no",
    "file_name",
    "obs_year",
    "obs_month",
    "obs_day",
    "obs_time",
    "temp_c",
    "weather",
)

HOUR_KEY = (*DATE_COLUMNS, "time")
TEMPERATURE_COLUMNS = ("temperature_mean", "temperature_min", "temperature_max")
DAILY_WEATHER_SCHEMA = (
    "year int, month int, day int, "
    "temperature_mean double, temperature_min double, temperature_max double, weather string"
)

# Export readings have a null ``late_file`` and sort first; late-arriving readings follow, ordered by file name.
READING_ORDER = ("late_file", "reading_no")


def clean_readings(readings: DataFrame, *, late: bool = False) -> DataFrame:
    """Drop undated readings, clean ``temperature``, lower-case the label and default a missing ``time`` to ''.

    Set ``late`` for records from late-arriving weather files, which are ordered by ``file_name`` and ``record_no``.
    """
    return readings.select(
        *[col(f"obs_{part}").alias(part) for part in DATE_COLUMNS],
        coalesce(null_if_missing(col("obs_time")), lit("")).alias("time"),
        finite_or_null(col("temp_c")).alias("temperature"),
        lower_present(col("weather")).alias("weather"),
        (col("file_name") if late else lit(None).cast("string")).alias("late_file"),
        col("record_no" if late else "reading_no").alias("reading_no"),
    ).filter("year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL")


def deduplicate_hourly_readings(
    readings: DataFrame, *, late: bool = False
) -> DataFrame:
    """Keep the first cleaned reading per date and time across all stations, even if its values are null."""
    return keep_first(clean_readings(readings, late=late), HOUR_KEY, READING_ORDER)


def temperature_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean, minimum and maximum of ``temperature``."""
    return [
        exact_mean(col("temperature")).alias("temperature_mean"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
    ]


def max_weather_label(default_label: str = DEFAULT_LABEL) -> Column:
    """Return an aggregate for the lexicographically largest label: 'normal' outranks 'fog' but not 'rain' or 'snow'."""
    return F.max(coalesce("weather", lit(default_label))).alias("weather")


def aggregate_hourly_to_daily(
    hourly: DataFrame, *, fill_labels: bool = False
) -> DataFrame:
    """Aggregate deduplicated readings by day; ``fill_labels`` fills unlabelled days from a nearby labelled day."""
    if not fill_labels:
        return hourly.groupBy(*DATE_COLUMNS).agg(
            *temperature_aggregates(), max_weather_label()
        )
    daily = hourly.groupBy(*DATE_COLUMNS).agg(
        *temperature_aggregates(), max_weather_label(UNKNOWN_LABEL)
    )
    unfilled = daily.withColumn("weather", nullif("weather", lit(UNKNOWN_LABEL)))
    return (
        fill_nearest(unfilled, "weather", [], DATE_COLUMNS, MAX_FILL_DISTANCE)
        .drop("distance")
        .fillna({"weather": UNKNOWN_LABEL})
    )


def build_daily_weather(readings: DataFrame, *, fill_labels: bool = False) -> DataFrame:
    """Deduplicate raw readings and aggregate them to daily temperature statistics and a weather label."""
    return aggregate_hourly_to_daily(
        deduplicate_hourly_readings(readings), fill_labels=fill_labels
    )
