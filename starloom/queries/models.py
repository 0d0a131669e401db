"""Model queries. Classifiers are trained on the earlier years and predict on the held-out final year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from starloom.models import crime_types, neighbourhoods, weather_labels
from starloom.models.daily_counts import fit_daily_counts
from starloom.models.duplicates import find_probable_duplicates
from starloom.models.forecast import forecast_last_year
from starloom.models.offsets import station_offsets
from starloom.plans.incidents import YEARS
from starloom.plans.stations import station_readings
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import CLEAN_INCIDENTS_SQL
from starloom.runtime.scratch import materialize

HELD_OUT_YEAR = YEARS[-1]


def neighbourhood_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbourhood IDs that refer to the same area, based on renames, renumberings and shared names."""
    return neighbourhoods.alias_groups(DataFolder(spark, data_dir).incidents())


NEIGHBOURHOOD_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT hood_id, trim(neighbourhood_name, ' ') AS label, count(*) AS n FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL),
linking AS (FROM named WHERE hood_id <> 0 AND label NOT IN ('', 'random')),
reach(hood_id, reached) AS (
    SELECT hood_id, hood_id FROM named
    UNION
    SELECT reach.hood_id, b.hood_id FROM reach JOIN linking a ON a.hood_id = reached JOIN linking b USING (label))
SELECT hood_id, group_id, (count(*) OVER whole)::INTEGER AS group_size, (sum(n) OVER whole)::BIGINT AS group_incidents
FROM (SELECT hood_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT hood_id, sum(n) AS n FROM named GROUP BY ALL) USING (hood_id)
WINDOW whole AS (PARTITION BY group_id)"""


def neighbourhood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbourhoods into five clusters by crime type distribution."""
    return neighbourhoods.crime_mix_clusters(DataFolder(spark, data_dir).incidents())


def neighbourhood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final year's monthly incident counts per neighbourhood from the earlier years."""
    return forecast_last_year(DataFolder(spark, data_dir).incidents())


def daily_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-neighbourhood model of daily incident counts on temperature, wet weather and weekends."""
    data = DataFolder(spark, data_dir)
    return fit_daily_counts(data.incidents(), data.weather())


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset relative to the other stations."""
    return station_offsets(DataFolder(spark, data_dir).station_readings())


def crime_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a crime type classifier on location, date and weather, then predict on the held-out year."""
    data = DataFolder(spark, data_dir)
    store, staged = data.new_store(), data.staged()
    crime_types.train(store, staged.filter(col("year") < HELD_OUT_YEAR))
    predictions = crime_types.predict(
        store, staged.filter(col("year") == HELD_OUT_YEAR)
    )
    return predictions.select("line_no", "crime_type", "predicted_type")


def weather_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weather label classifier on the measurements, then predict on unlabelled and held-out readings."""
    data = DataFolder(spark, data_dir)
    store = data.new_store()
    readings = materialize(
        station_readings(data.readings(), weather_labels.MEASUREMENTS)
    )
    is_training_row = col("weather").isNotNull() & (year("date_time") < HELD_OUT_YEAR)
    weather_labels.train(store, readings.filter(is_training_row))
    predictions = weather_labels.predict(store, readings.filter(~is_training_row))
    return predictions.select("reading_no", "weather", "predicted_weather")


def probable_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that are probable duplicates of an earlier one with a different or mistyped ID."""
    return find_probable_duplicates(DataFolder(spark, data_dir).incidents())
