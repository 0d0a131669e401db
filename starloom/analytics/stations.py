"""Gaps, outliers and summaries of weather station time series. Every function takes cleaned station readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    year,
)

from starloom.functions.dates import (
    SECONDS_PER_HOUR,
    add_hours,
    truncate_to_hour,
    seconds_between,
)
from starloom.functions.numbers import exact_weighted_mean, exact_difference, exact_mean
from starloom.operators.dedup import most_frequent
from starloom.operators.joins import join_lookup
from starloom.operators.series import (
    fill_nearest,
    compute_median_bounds,
    with_previous_and_next,
)
from starloom.plans.stations import STATION_TIME_KEY, with_obs_date
from starloom.plans.weather import (
    DEFAULT_LABEL,
    MAX_FILL_DISTANCE,
    UNKNOWN_LABEL,
    temperature_aggregates,
)
from starloom.runtime.scratch import materialize


def fill_labels(
    readings: DataFrame, max_distance: int = MAX_FILL_DISTANCE
) -> DataFrame:
    """Fill missing labels with the station's nearest label within ``max_distance`` rows, defaulting to 'UNKNOWN'."""
    return _nearest_labels(readings, max_distance).fillna({"weather": UNKNOWN_LABEL})


def propagate_labels(readings: DataFrame) -> DataFrame:
    """Return the unlabelled readings, filled as if labels propagated one row per pass until convergence.

    A row's pass number equals its distance to the nearest label, so no iteration is needed.
    """
    filled = _nearest_labels(readings, None)
    return filled.filter(~col("distance").eqNullSafe(0)).withColumnRenamed(
        "distance", "pass_no"
    )


def _nearest_labels(readings: DataFrame, max_distance: int | None) -> DataFrame:
    filled = fill_nearest(
        readings.select(*STATION_TIME_KEY, "weather"),
        "weather",
        ["climate_id"],
        ["date_time"],
        max_distance,
    )
    return filled.withColumn("distance", col("distance").cast("int"))


def _temperature_points(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null temperature, each with its station's ``previous`` and ``next`` such reading."""
    measured = readings.filter(col("temperature").isNotNull()).select(
        *STATION_TIME_KEY, "temperature"
    )
    return with_previous_and_next(
        measured, ["climate_id"], ["date_time"], struct("date_time", "temperature")
    )


def interpolate_temperatures(readings: DataFrame, max_gap_hours: int = 8) -> DataFrame:
    """Return measured temperatures, plus linearly interpolated values on the hour in gaps of at most ``max_gap_hours``."""
    start = col("date_time")
    end = col("next.date_time")
    time = col("time")
    within_max_gap = seconds_between(start, end) <= max_gap_hours * SECONDS_PER_HOUR
    hours_in_gap = (
        ceil(seconds_between(truncate_to_hour(start), end) / SECONDS_PER_HOUR).cast(
            "int"
        )
        - 1
    )
    is_interpolated = col("step") > 0
    interpolated_value = exact_weighted_mean(
        col("temperature"),
        seconds_between(time, end),
        col("next.temperature"),
        seconds_between(start, time),
    )
    return (
        _temperature_points(readings)
        .withColumn(
            "step",
            explode(sequence(lit(0), when(within_max_gap, hours_in_gap).otherwise(0))),
        )
        .withColumn(
            "time",
            when(
                is_interpolated, add_hours(truncate_to_hour(start), col("step"))
            ).otherwise(start),
        )
        .select(
            "climate_id",
            time.alias("date_time"),
            when(is_interpolated, interpolated_value)
            .otherwise(col("temperature"))
            .alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )


def temperature_spikes(
    readings: DataFrame, threshold: float = 10, max_gap_hours: int = 6
) -> DataFrame:
    """Return readings more than ``threshold`` degrees above, or below, both adjacent readings within ``max_gap_hours``."""
    time = col("date_time")
    sides = ("previous", "next")
    gap_seconds = [
        F.abs(seconds_between(time, col(side)["date_time"])) for side in sides
    ]
    within_max_gap = [
        seconds <= max_gap_hours * SECONDS_PER_HOUR for seconds in gap_seconds
    ]
    deltas = [
        exact_difference(col("temperature"), col(side)["temperature"]) for side in sides
    ]
    is_outlier = (least(*deltas) > threshold) | (greatest(*deltas) < -threshold)
    spikes = _temperature_points(readings).filter(
        within_max_gap[0] & within_max_gap[1] & is_outlier
    )
    adjacent_temperatures = [
        col(side)["temperature"].alias(f"{side}_temperature") for side in sides
    ]
    return spikes.select(*STATION_TIME_KEY, "temperature", *adjacent_temperatures)


def find_outages(readings: DataFrame) -> DataFrame:
    """Return the gaps between consecutive readings that exceed the station's most frequent reporting interval."""
    times = with_previous_and_next(
        readings.select(*STATION_TIME_KEY),
        ["climate_id"],
        ["date_time"],
        col("date_time"),
    )
    gaps = materialize(
        times.filter(col("next").isNotNull()).select(
            "climate_id",
            col("date_time").alias("last_seen"),
            col("next").alias("next_seen"),
            (
                seconds_between(col("date_time"), col("next")).cast("double")
                / SECONDS_PER_HOUR
            ).alias("gap_hours"),
        )
    )
    gap_counts = gaps.groupBy("climate_id", "gap_hours").count()
    modal_gaps = materialize(
        gap_counts.groupBy("climate_id").agg(
            most_frequent("gap_hours", "count").alias("usual_hours")
        )
    )
    return join_lookup(gaps, modal_gaps, ["climate_id"], "inner").filter(
        col("gap_hours") > col("usual_hours")
    )


def condition_counts(readings: DataFrame) -> DataFrame:
    """Split comma-separated weather labels and count readings and days per station, month and condition."""
    conditions = array_remove(
        array_distinct(transform(split("weather", ","), lambda part: trim(part))), ""
    )
    day_bit = expr("shiftleft(1L, dayofmonth(date_time))")
    return (
        readings.withColumn("condition_name", explode(conditions))
        .groupBy(
            "climate_id",
            year("date_time").alias("year"),
            month("date_time").alias("month"),
            "condition_name",
        )
        .agg(
            count("*").alias("readings"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("days"),
        )
    )


def citywide_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate all stations to daily weather, using the median temperature per timestamp and the day's most frequent label."""
    readings = with_obs_date(
        materialize(readings.select(*STATION_TIME_KEY, "temperature", "weather"))
    )
    histogram = (
        readings.dropna(subset="temperature")
        .groupBy("date_time", "temperature")
        .count()
    )
    median_bounds = compute_median_bounds(
        histogram, ["date_time"], "temperature", "count"
    )
    medians = median_bounds.groupBy("date_time").agg(
        exact_mean(col("temperature")).alias("temperature")
    )
    label_counts = (
        readings.dropna(subset="weather").groupBy("obs_date", "weather").count()
    )
    labels = label_counts.groupBy("obs_date").agg(
        F.max(struct("count", "weather"))["weather"].alias("weather")
    )
    return (
        readings.groupBy("obs_date")
        .agg(count_distinct("climate_id").alias("stations"))
        .join(
            with_obs_date(medians).groupBy("obs_date").agg(*temperature_aggregates()),
            "obs_date",
            "left",
        )
        .join(labels, "obs_date", "left")
        .fillna({"weather": DEFAULT_LABEL})
    )
