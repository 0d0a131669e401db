"""Batch load queries, from a single source table to the full warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from starloom.functions.dates import DATE_COLUMNS
from starloom.operators.frames import stack
from starloom.operators.ordering import with_row_number, get_top_rows
from starloom.plans import loads, model, warehouse
from starloom.plans.inputs import LoadOptions, TableInputs
from starloom.plans.star import Dimension, attach_surrogate_keys, write_dimensions
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.sources.store import TableStore


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, deduplicated incidents from the export and quarantine rejected reports."""
    data = DataFolder(spark, data_dir)
    loads.load_sources(store := data.new_store(), TableInputs(data.reports()))
    return store.read(model.INCIDENTS)


CLEAN_INCIDENTS_SQL = sql.incidents("FROM incident_reports")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily temperature statistics and weather labels aggregated from the hourly readings."""
    data = DataFolder(spark, data_dir)
    loads.load_sources(store := data.new_store(), TableInputs(readings=data.readings()))
    return store.read(model.WEATHER)


DAILY_WEATHER_SQL = sql.daily_weather_rows("FROM hourly_readings")


def daily_weather_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily weather, filling unlabelled days from a nearby labelled day."""
    data = DataFolder(spark, data_dir)
    store = data.new_store()
    loads.load_sources(
        store, TableInputs(readings=data.readings()), LoadOptions(fill_labels=True)
    )
    return store.read(model.WEATHER)


_DAYS_WITH_GAPS = f"""
SELECT * REPLACE (nullif(weather, 'UNKNOWN') AS weather), 'city' AS series
FROM ({sql.daily_weather_rows("FROM hourly_readings", "UNKNOWN")})"""

DAILY_WEATHER_FILLED_SQL = f"""
SELECT year, month, day, temperature_mean, temperature_min, temperature_max,
       if(distance <= 8, nearest, 'UNKNOWN') AS weather
FROM ({sql.with_nearest_label(_DAYS_WITH_GAPS, "series", "year, month, day")})"""


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both source tables and the staging table, which joins cleaned incidents to daily weather."""
    data = DataFolder(spark, data_dir)
    loads.load_staging(store := data.new_store(), data.inputs())
    return store.read(model.STAGING)


STAGE_INCIDENTS_SQL = sql.staged(CLEAN_INCIDENTS_SQL, DAILY_WEATHER_SQL)
KEYED_INCIDENTS_SQL = sql.keyed(STAGE_INCIDENTS_SQL)


def stage_incidents_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source and staging tables with gap-filled weather labels."""
    data = DataFolder(spark, data_dir)
    loads.load_staging(
        store := data.new_store(), data.inputs(), LoadOptions(fill_labels=True)
    )
    return store.read(model.STAGING)


STAGE_INCIDENTS_FILLED_SQL = sql.staged(CLEAN_INCIDENTS_SQL, DAILY_WEATHER_FILLED_SQL)


def stage_incidents_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources, the date and event tables, and a staging table with both surrogate keys."""
    data = DataFolder(spark, data_dir)
    loads.load_keyed_staging(store := data.new_store(), data.inputs())
    return store.read(model.STAGING)


STAGE_INCIDENTS_KEYED_SQL = f"""
SELECT * EXCLUDE (climate_surrogate_key, neighbourhood_surrogate_key, crime_number, line_no), line_no
FROM ({KEYED_INCIDENTS_SQL})"""


def _load_dimension_with_keys(
    data: DataFolder, dimension: Dimension, readings: DataFrame | None = None
) -> DataFrame:
    loads.load_dimensions(
        store := data.new_store(), TableInputs(data.reports(), readings), [dimension]
    )
    snapshot = store.snapshot()
    members = snapshot.read(dimension.dimension_table)
    return attach_surrogate_keys(members, snapshot, [dimension]).select(
        dimension.surrogate_key, *members.columns
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the three date tables; return the dimension with its surrogate keys."""
    return _load_dimension_with_keys(DataFolder(spark, data_dir), model.DATE)


DATE_DIMENSION_SQL = f"""
SELECT DISTINCT date_surrogate_key, year, month, day, day_of_year, day_of_week FROM ({KEYED_INCIDENTS_SQL})"""


def event_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the three event tables; return the dimension with its surrogate keys."""
    return _load_dimension_with_keys(DataFolder(spark, data_dir), model.EVENT)


EVENT_DIMENSION_SQL = f"""
SELECT DISTINCT event_surrogate_key, event_id, crime_type, year, month, day, day_of_year, day_of_week, location_type
FROM ({KEYED_INCIDENTS_SQL})"""


def climate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the climate dimension (whole degrees, incident dates only); return it with surrogate keys."""
    data = DataFolder(spark, data_dir)
    return _load_dimension_with_keys(data, model.CLIMATE, data.readings())


CLIMATE_DIMENSION_SQL = f"""
SELECT DISTINCT climate_surrogate_key, climate_surrogate_key - 1 AS index, day, month, year,
       round_even(temperature_mean, 0)::INTEGER AS temperature_mean, trunc(temperature_min)::INTEGER AS temperature_min,
       trunc(temperature_max)::INTEGER AS temperature_max, weather
FROM ({KEYED_INCIDENTS_SQL}) WHERE climate_surrogate_key IS NOT NULL"""


def neighbourhood_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the neighbourhood dimension; return it with surrogate keys assigned in first-seen order."""
    return _load_dimension_with_keys(DataFolder(spark, data_dir), model.NEIGHBOURHOOD)


NEIGHBOURHOOD_DIMENSION_SQL = f"""
SELECT DISTINCT neighbourhood_surrogate_key, hood_id, neighbourhood_name FROM ({KEYED_INCIDENTS_SQL})"""


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the fact table and its four lookups; return the fact rows with their natural keys."""
    data = DataFolder(spark, data_dir)
    loads.load_fact(store := data.new_store(), data.inputs())
    return model.read_fact_with_natural_keys(store.snapshot())


FACT_TABLE_SQL = f"SELECT {sql.FACT_COLUMNS} FROM ({KEYED_INCIDENTS_SQL})"


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return the row count of each of the thirteen published tables."""
    return warehouse.count_table_rows(
        DataFolder(spark, data_dir).new_warehouse().snapshot()
    )


BUILD_WAREHOUSE_SQL = f"""
UNPIVOT (
    SELECT count(*) AS crime_source_table, (SELECT count(*) FROM ({DAILY_WEATHER_SQL})) AS weather_source_table,
           count(*) AS date_source_table, count(*) AS crime_event_source_table, count(*) AS fact_table,
           count(DISTINCT (year, month, day, day_of_year, day_of_week)) AS date_dimension_table,
           count(DISTINCT date_surrogate_key) AS date_surrogate_table,
           count(DISTINCT (event_id, crime_type, year, month, day, day_of_year, day_of_week, location_type))
               AS crime_event_dimension_table,
           count(DISTINCT event_id) AS crime_event_surrogate_table,
           count(DISTINCT climate_surrogate_key) AS climate_dimension_table,
           count(DISTINCT climate_surrogate_key) AS climate_surrogate_table,
           count(DISTINCT (hood_id, neighbourhood_name)) AS neighbourhood_dimension_table,
           count(DISTINCT hood_id) AS neighbourhood_surrogate_table
    FROM ({KEYED_INCIDENTS_SQL})
) ON COLUMNS(*) INTO NAME table_name VALUE row_count"""


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after two of its four stages, resume it, and report which tables were reused."""
    data = DataFolder(spark, data_dir)
    store, inputs = data.new_store(), data.inputs()
    warehouse.build_resumably(store, inputs, "initial", stop_after="date_and_event")
    reused_tables = warehouse.build_resumably(
        TableStore(spark, store.location), inputs, "initial"
    )
    return warehouse.count_table_rows(store.snapshot()).withColumn(
        "reused", col("table_name").isin(reused_tables)
    )


RESUME_WAREHOUSE_BUILD_SQL = f"""
SELECT *, regexp_matches(table_name, '^(crime|weather|date)_') AS reused FROM ({BUILD_WAREHOUSE_SQL})"""


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then validate the nine primary and eight foreign keys of the published tables."""
    return warehouse.validate_warehouse(DataFolder(spark, data_dir).new_warehouse())


BROKEN_KEYS_SQL = f"""
SELECT table_name, event_id, year, month, day, hood_id, row_count, if(unkeyed, 'null_key', 'duplicate') AS reason
FROM (
    SELECT 'fact_table' AS table_name, event_id, year, month, day, hood_id, count(*) AS row_count,
           bool_or(climate_surrogate_key IS NULL) AS unkeyed
    FROM ({FACT_TABLE_SQL}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'date_dimension_table' AS table_name, year, month, day, count(*) AS row_count
    FROM ({DATE_DIMENSION_SQL}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'crime_event_dimension_table' AS table_name, event_id, count(*) AS row_count
    FROM ({EVENT_DIMENSION_SQL}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'neighbourhood_dimension_table' AS table_name, hood_id, count(*) AS row_count
    FROM ({NEIGHBOURHOOD_DIMENSION_SQL}) GROUP BY ALL)
WHERE row_count > 1 OR unkeyed"""

VALIDATE_WAREHOUSE_SQL = f"""
WITH chains AS (
    SELECT x || '_dimension_table' AS members, x || '_surrogate_table' AS lookup
    FROM unnest(['date', 'crime_event', 'climate', 'neighbourhood']) t(x)),
declared(kind, table_name, parent_table) AS (
    SELECT 'primary', 'fact_table', ''
    UNION ALL SELECT 'primary', unnest([members, lookup]), '' FROM chains
    UNION ALL SELECT 'foreign', lookup, members FROM chains
    UNION ALL SELECT 'foreign', 'fact_table', lookup FROM chains),
broken AS (SELECT 'primary' AS kind, table_name, sum(row_count) AS violations FROM ({BROKEN_KEYS_SQL}) GROUP BY ALL)
SELECT kind, table_name, parent_table, row_count AS checked_rows, coalesce(violations, 0)::BIGINT AS violations
FROM declared JOIN ({BUILD_WAREHOUSE_SQL}) USING (table_name) LEFT JOIN broken USING (kind, table_name)"""


def build_valid_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse with no key violations; return its fact rows with the resolved dimension attributes."""
    data = DataFolder(spark, data_dir)
    warehouse.build_valid_warehouse(store := data.new_store(), data.inputs())
    snapshot = store.snapshot()
    enriched_fact = model.read_fact_with_natural_keys(snapshot)
    for dimension in (model.DATE, model.NEIGHBOURHOOD):
        enriched_fact = dimension.join(
            enriched_fact,
            snapshot.read(dimension.dimension_table),
            dimension.natural_key,
        )
    return enriched_fact


_ADMITTED = f"FROM ({sql.first(STAGE_INCIDENTS_SQL, 'event_id', 'line_no')}) WHERE temperature_mean IS NOT NULL"

BUILD_VALID_WAREHOUSE_SQL = f"""
SELECT {sql.FACT_COLUMNS}, first_value(day_of_year) OVER same_day AS day_of_year,
       first_value(day_of_week) OVER same_day AS day_of_week,
       first_value(neighbourhood_name) OVER (PARTITION BY hood_id ORDER BY line_no) AS neighbourhood_name
FROM ({sql.keyed(_ADMITTED)}) WINDOW same_day AS (PARTITION BY year, month, day ORDER BY line_no)"""


def staging_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten staging rows by date and by event id, each with the corresponding surrogate key."""
    data = DataFolder(spark, data_dir)
    store, staged = data.new_store(), data.staged()
    sort_orders = {
        model.DATE: (*DATE_COLUMNS, "event_id", "line_no"),
        model.EVENT: ("event_id", "line_no"),
    }
    with store.edit() as draft:
        write_dimensions(
            draft, staged, [dimension.lookup_only() for dimension in sort_orders]
        )
    return stack(
        get_top_rows(staged, order_by, 10, "position")
        .join(store.read(dimension.lookup_table), list(dimension.natural_key))
        .select(
            lit(dimension.name).alias("preview"),
            "position",
            col(dimension.surrogate_key).alias("surrogate_key"),
            *staged.columns,
        )
        for dimension, order_by in sort_orders.items()
    )


STAGING_PREVIEWS_SQL = f"""
WITH keyed AS ({STAGE_INCIDENTS_KEYED_SQL})
SELECT * EXCLUDE (date_surrogate_key, event_surrogate_key) FROM (
    SELECT 'date' AS preview, row_number() OVER (ORDER BY year, month, day, event_id, line_no)::INTEGER AS position,
           date_surrogate_key AS surrogate_key, * FROM keyed
    UNION ALL
    SELECT 'event', row_number() OVER (ORDER BY event_id, line_no)::INTEGER, event_surrogate_key, * FROM keyed)
WHERE position <= 10"""


def sorted_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned incidents with a contiguous row index ordered by neighbourhood, date and crime type."""
    data = DataFolder(spark, data_dir)
    incidents = data.incidents().select(
        "hood_id", *DATE_COLUMNS, "crime_type", "event_id", "line_no"
    )
    order_by = ["hood_id", *DATE_COLUMNS, asc_nulls_last("crime_type"), "line_no"]
    with (store := data.new_store()).edit() as draft:
        draft.replace(
            "sorted_incidents",
            with_row_number(incidents, order_by, "row_index", start=0),
        )
    return store.read("sorted_incidents")


SORTED_INCIDENT_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY hood_id, year, month, day, crime_type NULLS LAST, line_no) - 1 AS row_index,
       hood_id, year, month, day, crime_type, event_id, line_no
FROM ({CLEAN_INCIDENTS_SQL})"""
