"""Queries that create, populate, alter and drop Spark catalog and JDBC tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.dates import DATE_COLUMNS
from starloom.operators.frames import table_shapes
from starloom.plans import loads, model, warehouse, weather
from starloom.plans.incidents import CLEAN_FIELDS
from starloom.plans.publish import publish_sources, publish_star, read_published_star
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.queries.files import FILE_READINGS_SQL
from starloom.queries.loads import (
    BUILD_VALID_WAREHOUSE_SQL,
    CLEAN_INCIDENTS_SQL,
    DAILY_WEATHER_SQL,
    KEYED_INCIDENTS_SQL,
    STAGE_INCIDENTS_SQL,
)
from starloom.runtime.scratch import materialize
from starloom.sources import exports
from starloom.sources.catalog import ScratchDatabase
from starloom.sources.jdbc import embedded_database
from starloom.sources.layouts import WEATHER_FILES


def append_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily weather from the export, then from the weather files; the first append creates the table."""
    data = DataFolder(spark, data_dir)
    scratch_db = ScratchDatabase(spark)
    files = exports.open_weather_files(spark, data.unpack(WEATHER_FILES))
    file_readings = exports.read_weather_records(files, weather.READING_COLUMNS)
    for load_no, readings in enumerate([data.readings(), file_readings], 1):
        scratch_db.append(
            "weather_loads",
            weather.build_daily_weather(readings).select(
                lit(load_no).alias("load_no"), "*"
            ),
        )
    return scratch_db.read("weather_loads")


APPEND_DAILY_WEATHER_SQL = f"""
SELECT 1 AS load_no, * FROM ({DAILY_WEATHER_SQL}) UNION ALL SELECT 2, * FROM ({sql.daily_weather_rows(FILE_READINGS_SQL)})"""


def drop_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full weather export as a table, then drop the 22 columns that the warehouse does not use."""
    scratch_db = ScratchDatabase(spark)
    readings = DataFolder(spark, data_dir).readings()
    scratch_db.create_as("readings", readings)
    scratch_db.drop_columns(
        "readings", set(readings.columns) - set(weather.READING_COLUMNS)
    )
    return scratch_db.read("readings")


DROP_STORED_COLUMNS_SQL = """
SELECT reading_no, file_name, obs_year, obs_month, obs_day, obs_time, temp_c, weather FROM hourly_readings"""


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source and staging tables to an embedded database and read back the staging table."""
    data = DataFolder(spark, data_dir)
    loads.load_staging(store := data.new_store(), data.inputs())
    publish_sources(store.snapshot(), database := embedded_database(spark))
    return database.read(spark, model.STAGING, split_by="line_no")


PUBLISH_TO_DATABASE_SQL = STAGE_INCIDENTS_SQL


def publish_star_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a valid warehouse to an embedded database with key constraints and read back the denormalized facts."""
    data = DataFolder(spark, data_dir)
    warehouse.build_valid_warehouse(store := data.new_store(), data.inputs())
    publish_star(store.snapshot(), database := embedded_database(spark))
    return read_published_star(spark, database).select(
        *model.WAREHOUSE.fact_columns,
        "event.event_id",
        *[f"date.{part}" for part in DATE_COLUMNS],
        "neighbourhood.hood_id",
        "date.day_of_year",
        "date.day_of_week",
        "neighbourhood.neighbourhood_name",
        "event.crime_type",
        "event.location_type",
        "climate.weather",
        col("climate.temperature_mean").alias("climate_mean"),
    )


PUBLISH_STAR_TO_DATABASE_SQL = f"""
SELECT fact.*, crime_type, location_type, weather, round_even(fact.temperature_mean, 0)::INTEGER AS climate_mean
FROM ({BUILD_VALID_WAREHOUSE_SQL}) fact
JOIN ({sql.first(STAGE_INCIDENTS_SQL, "event_id", "line_no")}) USING (event_id)"""


def jdbc_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily weather to an embedded database and load it back with a partitioned JDBC read."""
    database = embedded_database(spark)
    database.replace(model.WEATHER, materialize(DataFolder(spark, data_dir).weather()))
    return database.read(spark, model.WEATHER, split_by="day")


JDBC_IO_SQL = DAILY_WEATHER_SQL


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full scan of a catalog table with Spark SQL."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create_as(model.WEATHER, DataFolder(spark, data_dir).weather())
    return spark.sql(f"SELECT * FROM {scratch_db.qualified(model.WEATHER)}")


TABLE_SCAN_SQL = DAILY_WEATHER_SQL


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table's schema and data with a result derived from the same table."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.replace(
        "weather",
        weather.deduplicate_hourly_readings(DataFolder(spark, data_dir).readings()),
    )
    scratch_db.replace(
        "weather", weather.aggregate_hourly_to_daily(scratch_db.read("weather"))
    )
    return scratch_db.read("weather")


SINK_OVERWRITE_SQL = DAILY_WEATHER_SQL


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clean incidents, then the clean revisions, to a log table created by the first append."""
    data = DataFolder(spark, data_dir)
    scratch_db = ScratchDatabase(spark)
    for df in (data.incidents(), data.accepted_revisions()):
        scratch_db.append("incident_log", df.select(*CLEAN_FIELDS))
    return scratch_db.read("incident_log")


SINK_APPEND_SQL = f"""
SELECT * EXCLUDE (line_no) FROM ({CLEAN_INCIDENTS_SQL})
UNION ALL SELECT * EXCLUDE (revision_no) FROM ({sql.accepted_rows("FROM incident_revisions", "revision_no")})"""


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the date columns of the clean incidents; the table must not already exist."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create_as(
        model.DATE.source_table,
        DataFolder(spark, data_dir).incidents().select(*model.DATE.columns),
    )
    return scratch_db.read(model.DATE.source_table)


CREATE_TABLE_AS_SQL = (
    f"SELECT year, month, day, day_of_year, day_of_week FROM ({CLEAN_INCIDENTS_SQL})"
)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty date lookup table with an explicit schema, then populate it."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create(model.DATE.lookup_table, model.DATE.lookup_columns)
    scratch_db.insert(
        model.DATE.lookup_table,
        model.DATE.new_keys(DataFolder(spark, data_dir).incidents()),
    )
    return scratch_db.read(model.DATE.lookup_table)


CREATE_TABLE_SQL = (
    f"SELECT DISTINCT date_surrogate_key, year, month, day FROM ({KEYED_INCIDENTS_SQL})"
)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the distinct incident dates into a table by column name, leaving the remaining column null."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create("day_notes", "day int, month int, year bigint, note string")
    scratch_db.insert(
        "day_notes",
        DataFolder(spark, data_dir).incidents().select(*DATE_COLUMNS).distinct(),
    )
    return scratch_db.read("day_notes")


INSERT_SELECT_SQL = f"""
SELECT DISTINCT day, month, year::BIGINT AS year, NULL::VARCHAR AS note FROM ({CLEAN_INCIDENTS_SQL})"""


def drop_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the eleven descriptive columns from the staging table, the first step in building the fact table."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create_as(model.STAGING, DataFolder(spark, data_dir).staged())
    scratch_db.drop_columns(model.STAGING, [*CLEAN_FIELDS, "weather"])
    return scratch_db.read(model.STAGING)


DROP_TABLE_COLUMNS_SQL = f"""
SELECT temperature_mean, temperature_min, temperature_max, line_no FROM ({STAGE_INCIDENTS_SQL})"""


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the hourly table after writing the daily weather, and list the remaining tables."""
    scratch_db = ScratchDatabase(spark)
    scratch_db.create_as(
        model.WEATHER_HOURS,
        weather.deduplicate_hourly_readings(DataFolder(spark, data_dir).readings()),
    )
    scratch_db.create_as(
        model.WEATHER,
        weather.aggregate_hourly_to_daily(scratch_db.read(model.WEATHER_HOURS)),
    )
    scratch_db.drop(model.WEATHER_HOURS)
    return table_shapes({name: scratch_db.read(name) for name in scratch_db.names()})


DROP_TABLE_SQL = f"""
SELECT 'weather_source_table' AS table_name, count(*) AS row_count, 7 AS column_count FROM ({DAILY_WEATHER_SQL})"""
