"""Weather station queries."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import estimates
from starloom.analytics import stations as series
from starloom.plans import stations
from starloom.plans.star import build_star
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned readings, deduplicated by station and timestamp."""
    data = DataFolder(spark, data_dir)
    with (store := data.new_store()).edit() as txn:
        txn.replace(stations.STATION_READINGS, data.station_readings())
    return store.read(stations.STATION_READINGS)


STATION_READINGS_SQL = f"""
SELECT climate_id, date_time, CASE WHEN isfinite(temp_c) THEN temp_c END AS temperature,
       lower({sql.null_if_missing("weather")}) AS weather, reading_no
FROM ({sql.first("FROM hourly_readings", "climate_id, date_time", "reading_no")})
WHERE {sql.null_if_missing("climate_id")} IS NOT NULL AND date_time IS NOT NULL"""


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station and day."""
    return stations.aggregate_station_days(
        DataFolder(spark, data_dir).station_readings()
    )


STATION_DAILY_WEATHER_SQL = f"""
SELECT climate_id, date_time::DATE AS obs_date, count(*) AS readings, {sql.TEMPERATURE_AGGREGATES},
       max(coalesce(weather, 'normal')) AS weather
FROM ({STATION_READINGS_SQL}) GROUP BY climate_id, obs_date"""


def network_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide daily weather from the median temperatures and most frequent label across stations."""
    return series.citywide_daily_weather(DataFolder(spark, data_dir).station_readings())


NETWORK_DAILY_WEATHER_SQL = f"""
WITH dated AS (SELECT *, date_time::DATE AS obs_date FROM ({STATION_READINGS_SQL})),
medians AS (SELECT obs_date, median(temperature) AS temperature FROM dated GROUP BY obs_date, date_time),
votes AS (SELECT obs_date, weather, count(*) AS n FROM dated WHERE weather IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (weather, n), coalesce(weather, 'normal') AS weather
FROM (SELECT obs_date, count(DISTINCT climate_id) AS stations FROM dated GROUP BY ALL)
JOIN (SELECT obs_date, {sql.TEMPERATURE_AGGREGATES} FROM medians GROUP BY obs_date) USING (obs_date)
LEFT JOIN ({sql.first("FROM votes", "obs_date", "n DESC, weather DESC")}) USING (obs_date)"""


def declared_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate star schema for station readings from its declarative definition alone."""
    data = DataFolder(spark, data_dir)
    star = stations.READINGS_STAR
    build_star(
        store := data.new_store(), stations.with_obs_date(data.station_readings()), star
    )
    return store.read(star.fact_table).select(
        *star.row_key, *star.surrogate_keys, *star.measures, star.count_column
    )


DECLARED_STAR_SCHEMA_SQL = f"""
SELECT reading_no, dense_rank() OVER (ORDER BY first_reading) AS station_key,
       dense_rank() OVER (ORDER BY date_time::DATE) AS date_key,
       CASE WHEN weather IS NOT NULL THEN dense_rank() OVER (ORDER BY weather NULLS LAST) END AS condition_key,
       temperature, count(*) OVER (PARTITION BY date_time::DATE) AS reading_count
FROM (SELECT *, min(reading_no) OVER (PARTITION BY climate_id) AS first_reading FROM ({STATION_READINGS_SQL}))"""


def hourly_label_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each station's missing labels from its nearest labelled reading within eight rows."""
    return series.fill_labels(DataFolder(spark, data_dir).station_readings())


_NEAREST_LABELS = sql.with_nearest_label(
    STATION_READINGS_SQL, "climate_id", "date_time"
)

HOURLY_LABEL_GAP_FILL_SQL = f"""
SELECT climate_id, date_time, if(distance <= 8, nearest, 'UNKNOWN') AS weather,
       if(distance <= 8, distance, NULL)::INTEGER AS distance
FROM ({_NEAREST_LABELS})"""


def fill_labels_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each station's labels until convergence, recording the pass that fills each missing label."""
    return series.propagate_labels(DataFolder(spark, data_dir).station_readings())


FILL_LABELS_UNTIL_STABLE_SQL = f"""
SELECT climate_id, date_time, nearest AS weather, distance::INTEGER AS pass_no FROM ({_NEAREST_LABELS})
WHERE distance IS DISTINCT FROM 0"""


def interpolate_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate hourly temperatures across short gaps for each station."""
    return series.interpolate_temperatures(
        DataFolder(spark, data_dir).station_readings()
    )


_POINTS = f"""
SELECT climate_id, date_time, temperature, lag(temperature) OVER line AS previous_temperature,
       lead(temperature) OVER line AS next_temperature, epoch(date_time - lag(date_time) OVER line) AS back,
       epoch(lead(date_time) OVER line - date_time) AS ahead
FROM ({STATION_READINGS_SQL}) WHERE temperature IS NOT NULL
WINDOW line AS (PARTITION BY climate_id ORDER BY date_time)"""

INTERPOLATE_TEMPERATURES_SQL = f"""
WITH points AS ({_POINTS})
SELECT climate_id, date_time, temperature, false AS interpolated FROM points
UNION ALL
SELECT climate_id, t, temperature + (next_temperature - temperature) * epoch(t - date_time) / ahead, true
FROM (SELECT *, date_trunc('hour', date_time) + to_hours(unnest(range(1, 9))) AS t FROM points WHERE ahead <= 8 * 3600)
WHERE epoch(t - date_time) < ahead"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated sensor spikes that would distort daily temperature aggregates."""
    return series.temperature_spikes(DataFolder(spark, data_dir).station_readings())


TEMPERATURE_SPIKES_SQL = f"""
SELECT * EXCLUDE (back, ahead) FROM ({_POINTS})
WHERE back <= 6 * 3600 AND ahead <= 6 * 3600
  AND (round(temperature - greatest(previous_temperature, next_temperature), 9) > 10
       OR round(least(previous_temperature, next_temperature) - temperature, 9) > 10)"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps between readings that exceed the station's usual reporting interval."""
    return series.find_outages(DataFolder(spark, data_dir).station_readings())


STATION_OUTAGES_SQL = f"""
WITH gaps AS (
    SELECT climate_id, date_time AS last_seen,
           lead(date_time) OVER (PARTITION BY climate_id ORDER BY date_time) AS next_seen,
           epoch(next_seen - last_seen) / 3600 AS gap_hours
    FROM ({STATION_READINGS_SQL}) QUALIFY next_seen IS NOT NULL),
lengths AS (SELECT climate_id, gap_hours AS usual_hours, count(*) AS n FROM gaps GROUP BY ALL)
SELECT * EXCLUDE (n)
FROM gaps JOIN ({sql.first("FROM lengths", "climate_id", "n DESC, usual_hours")}) USING (climate_id)
WHERE gap_hours > usual_hours"""


def weather_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comma-separated weather labels and count each condition per station and month."""
    return series.condition_counts(DataFolder(spark, data_dir).station_readings())


WEATHER_CONDITION_COUNTS_SQL = f"""
SELECT climate_id, year(date_time)::INTEGER AS year, month(date_time)::INTEGER AS month, condition_name,
       count(DISTINCT reading_no) AS readings, count(DISTINCT date_time::DATE) AS days
FROM (SELECT *, trim(unnest(string_split(weather, ',')), ' ') AS condition_name FROM ({STATION_READINGS_SQL}))
WHERE condition_name <> '' GROUP BY ALL"""


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature quantiles per station and calendar month."""
    return estimates.temperature_quantiles(
        DataFolder(spark, data_dir).station_readings()
    )
