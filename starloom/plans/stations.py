"""Station-level weather, for analyses that need a finer grain than the citywide daily series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.functions.numbers import finite_or_null
from starloom.functions.text import is_missing, lower_present
from starloom.operators.dedup import keep_first
from starloom.plans.star import Dimension, Star
from starloom.plans.weather import max_weather_label, temperature_aggregates

STATION_READINGS = "station_readings"
STATION_DAYS = "station_daily_weather"

STATION_TIME_KEY = ("climate_id", "date_time")
STATION_DAY_KEY = ("climate_id", "obs_date")

READINGS_STAR = Star(
    fact_table="reading_fact_table",
    row_key=("reading_no",),
    dimensions=(
        Dimension(
            "station",
            ("climate_id",),
            ("string",),
            "station_key",
            "station_lookup_table",
            first_seen_by="reading_no",
        ),
        Dimension(
            "date", ("obs_date",), ("date",), "date_key", "reading_date_lookup_table"
        ),
        Dimension(
            "condition",
            ("weather",),
            ("string",),
            "condition_key",
            "condition_lookup_table",
        ),
    ),
    measures=("temperature",),
    count_column="reading_count",
    count_by="date",
)


def clean_station_readings(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean raw readings, dropping rows without a station or timestamp and passing ``extra_columns`` through."""
    return readings.filter(
        ~is_missing(col("climate_id")) & col("date_time").isNotNull()
    ).select(
        *STATION_TIME_KEY,
        finite_or_null(col("temp_c")).alias("temperature"),
        lower_present(col("weather")).alias("weather"),
        "reading_no",
        *extra_columns,
    )


def station_readings(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean and deduplicate readings, keeping the first per station and timestamp and ignoring later corrections."""
    return keep_first(
        clean_station_readings(readings, extra_columns),
        STATION_TIME_KEY,
        ["reading_no"],
    )


def with_obs_date(readings: DataFrame) -> DataFrame:
    """Add ``obs_date``, the calendar date of ``date_time``."""
    return readings.withColumn("obs_date", col("date_time").cast("date"))


def aggregate_station_days(readings: DataFrame) -> DataFrame:
    """Aggregate station readings to one row per station and date."""
    by_station_day = with_obs_date(readings).groupBy(*STATION_DAY_KEY)
    return by_station_day.agg(
        count("*").alias("readings"), *temperature_aggregates(), max_weather_label()
    )
