"""Maintenance queries that apply revisions, late-arriving weather and deletes after an initial load."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.analytics import restatements
from starloom.functions.dates import DATE_COLUMNS
from starloom.maintenance import deletes, history, reconciliation, revisions
from starloom.maintenance.weather import backfill_weather
from starloom.plans import loads, model
from starloom.plans.incidents import CLEAN_FIELDS, DETAIL_FIELDS
from starloom.plans.inputs import LoadOptions, TableInputs
from starloom.plans.star import attach_surrogate_keys
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.queries.files import FILE_READINGS_SQL
from starloom.queries.loads import (
    CLEAN_INCIDENTS_SQL,
    DAILY_WEATHER_SQL,
    FACT_TABLE_SQL,
)
from starloom.queries.quality import CLEAN_REVISIONS_SQL
from starloom.runtime.scratch import materialize
from starloom.sources.layouts import WEATHER_FILES
from starloom.sources.store import TableStore

RESTATEMENT_DATES = [datetime.date(2021, month, 1) for month in (4, 5, 6, 7)]

_BASE = sql.first(CLEAN_INCIDENTS_SQL, "event_id", "line_no")
INCIDENT_STATES_SQL = f"FROM ({_BASE}) UNION ALL BY NAME FROM ({CLEAN_REVISIONS_SQL})"
_FIELDS = ", ".join(CLEAN_FIELDS)


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents deduplicated by id, then upsert the latest revision for each id."""
    data = DataFolder(spark, data_dir)
    loads.load_sources(
        store := data.new_store(),
        TableInputs(data.reports()),
        LoadOptions(unique_ids=True),
    )
    revisions.upsert_incidents(store, data.revisions())
    return store.read(model.INCIDENTS).drop("line_no")


UPSERT_INCIDENTS_SQL = f"""
SELECT {_FIELDS}, revision_no FROM ({sql.first(INCIDENT_STATES_SQL, "event_id", "revision_no DESC NULLS LAST")})"""


def append_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new incidents to the incident table and event lookup; return them with surrogate keys."""
    data = DataFolder(spark, data_dir)
    store = data.new_store()
    loads.load_dimensions(
        store,
        TableInputs(data.reports()),
        [model.EVENT.lookup_only()],
        LoadOptions(unique_ids=True),
    )
    revisions.append_new_incidents(store, data.revisions())
    snapshot = store.snapshot()
    inserted = snapshot.read(model.INCIDENTS).filter(col("revision_no").isNotNull())
    return attach_surrogate_keys(inserted, snapshot, [model.EVENT]).select(
        model.EVENT.surrogate_key, *CLEAN_FIELDS, "revision_no"
    )


APPEND_NEW_INCIDENTS_SQL = f"""
WITH base AS ({_BASE})
SELECT (SELECT count(*) FROM base) + row_number() OVER (ORDER BY event_id) AS event_surrogate_key,
       {_FIELDS}, revision_no
FROM ({sql.first(CLEAN_REVISIONS_SQL, "event_id", "revision_no")}) ANTI JOIN base USING (event_id)"""


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply revisions to the fact and lookup tables, preserving existing surrogate keys."""
    data = DataFolder(spark, data_dir)
    loads.load_fact(store := data.new_store(), data.inputs())
    revisions.upsert_incidents(store, data.revisions())
    return model.read_fact_with_natural_keys(store.snapshot())


def _extended_lookup_sql(
    key: str, natural_key: str, order: str, condition: str = "true"
) -> str:
    return f"""(
    WITH known AS (SELECT DISTINCT {key}, {natural_key} FROM loaded WHERE {condition})
    FROM known UNION ALL
    SELECT (SELECT count(*) FROM known) + row_number() OVER (ORDER BY {order}), {natural_key}
    FROM revised ANTI JOIN known USING ({natural_key}) WHERE {condition} GROUP BY {natural_key}
    ) USING ({natural_key})"""


_DAY = "year, month, day"

INCREMENTAL_FACT_REFRESH_SQL = f"""
WITH loaded AS ({FACT_TABLE_SQL}),
revised AS (
    SELECT *, count(*) OVER (PARTITION BY {_DAY}) AS crime_number
    FROM ({UPSERT_INCIDENTS_SQL}) LEFT JOIN ({DAILY_WEATHER_SQL}) USING ({_DAY}))
SELECT {sql.FACT_COLUMNS} FROM revised
JOIN {_extended_lookup_sql("date_surrogate_key", _DAY, _DAY)}
JOIN {_extended_lookup_sql("event_surrogate_key", "event_id", "event_id")}
JOIN {_extended_lookup_sql("neighbourhood_surrogate_key", "hood_id", "min(revision_no)")}
LEFT JOIN {_extended_lookup_sql("climate_surrogate_key", _DAY, _DAY, "temperature_mean IS NOT NULL")}"""


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 incident history, with each version's validity range by revision and timestamp."""
    data = DataFolder(spark, data_dir)
    history.initialize_history(store := data.new_store(), data.incidents())
    history.record_revisions(store, data.revisions())
    return store.read(history.HISTORY)


INCIDENT_HISTORY_SQL = f"""
SELECT {_FIELDS}, (row_number() OVER line)::INTEGER AS version_no, revision_no AS from_revision,
       lead(revision_no) OVER line AS to_revision, revised_at AS valid_from, lead(revised_at) OVER line AS valid_to,
       lead(revision_no) OVER line IS NULL AS is_current
FROM (FROM ({INCIDENT_STATES_SQL}) QUALIFY struct_pack({_FIELDS})
      IS DISTINCT FROM lag(struct_pack({_FIELDS})) OVER (PARTITION BY event_id ORDER BY revision_no NULLS FIRST))
WINDOW line AS (PARTITION BY event_id ORDER BY revision_no NULLS FIRST)"""


def incident_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incidents that upserting the revisions would insert or update, with the changed columns."""
    data = DataFolder(spark, data_dir)
    return restatements.load_diff(data.incidents(), data.accepted_revisions())


_CHANGED_FIELDS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, ['{name}'], [])"
    for name in sorted(DETAIL_FIELDS)
)

INCIDENT_LOAD_DIFF_SQL = f"""
SELECT event_id, if(line_no IS NULL, 'inserted', 'updated') AS change_kind,
       if(line_no IS NULL, [], flatten([{_CHANGED_FIELDS}])) AS changed_columns, revision_no
FROM ({UPSERT_INCIDENTS_SQL}) a LEFT JOIN ({_BASE}) b USING (event_id)
WHERE line_no IS NULL OR len(changed_columns) > 0"""


def incident_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time monthly incident counts as of the first of each month in the revision period."""
    data = DataFolder(spark, data_dir)
    return restatements.counts_as_of(
        data.incidents(), data.accepted_revisions(), RESTATEMENT_DATES
    )


_KNOWN_STATES = f"""
FROM (SELECT *, unnest([make_date(2021, m, 1) FOR m IN [4, 5, 6, 7]]) AS as_of FROM ({INCIDENT_STATES_SQL}))
WHERE revision_no IS NULL OR revised_at < as_of"""

INCIDENT_COUNTS_AS_OF_SQL = f"""
SELECT as_of, year, month, crime_type, count(*) AS incidents
FROM ({sql.first(_KNOWN_STATES, "as_of, event_id", "revision_no DESC NULLS LAST")}) GROUP BY ALL"""


def backfill_late_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily weather from late-arriving files; return the affected days and their incident counts."""
    data = DataFolder(spark, data_dir)
    loads.load_sources(store := data.new_store(), data.inputs())
    return backfill_weather(store, data.unpack(WEATHER_FILES))


_ALL_READINGS = f"""
SELECT * REPLACE ([0, reading_no] AS reading_no) FROM hourly_readings
UNION ALL BY NAME SELECT * REPLACE ([1, reading_no] AS reading_no) FROM ({FILE_READINGS_SQL})"""

BACKFILL_LATE_WEATHER_SQL = f"""
SELECT {_DAY}, if(min(reading_no[1]) = 1, 'inserted', 'updated') AS action,
       count(*) FILTER (reading_no[1] = 1) AS added_readings, {sql.TEMPERATURE_AGGREGATES},
       max(coalesce(weather, 'normal')) AS weather, coalesce(max(n), 0) AS incidents_affected
FROM ({sql.deduplicated_readings(_ALL_READINGS)})
LEFT JOIN (SELECT {_DAY}, count(*) AS n FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL) USING ({_DAY})
GROUP BY {_DAY} HAVING added_readings > 0"""


def late_climate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving weather into a published warehouse; return its fact rows with climate attributes."""
    data = DataFolder(spark, data_dir)
    climate = model.CLIMATE
    backfill_weather(store := data.new_warehouse(), data.unpack(WEATHER_FILES))
    snapshot = store.snapshot()
    temperature_columns = [
        col(f"temperature_{stat}").alias(f"climate_{stat}")
        for stat in ("mean", "min", "max")
    ]
    daily_climate = snapshot.read(climate.lookup_table).join(
        snapshot.read(climate.dimension_table), list(DATE_COLUMNS)
    )
    daily_climate = materialize(
        daily_climate.select(climate.surrogate_key, *temperature_columns, "weather")
    )
    return climate.join(
        model.read_fact_with_natural_keys(snapshot),
        daily_climate,
        [climate.surrogate_key],
    )


LATE_CLIMATE_REFRESH_SQL = f"""
WITH loaded AS ({FACT_TABLE_SQL}),
revised AS (
    FROM (SELECT * EXCLUDE (climate_surrogate_key, temperature_mean, temperature_min, temperature_max) FROM loaded)
    LEFT JOIN ({sql.daily_weather_rows(_ALL_READINGS)}) USING ({_DAY}))
SELECT {sql.FACT_COLUMNS}, round_even(temperature_mean, 0)::INTEGER AS climate_mean,
       trunc(temperature_min)::INTEGER AS climate_min, trunc(temperature_max)::INTEGER AS climate_max,
       if(climate_surrogate_key IS NULL, NULL, weather) AS weather
FROM revised LEFT JOIN {_extended_lookup_sql("climate_surrogate_key", _DAY, _DAY, "temperature_mean IS NOT NULL")}"""


def _build_store_after_cascade(data: DataFolder) -> TableStore:
    deletes.delete_cascade(store := data.new_warehouse(), data.requests())
    return store


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested dates and events from the warehouse and return the remaining fact rows."""
    return model.read_fact_with_natural_keys(
        _build_store_after_cascade(DataFolder(spark, data_dir)).snapshot()
    )


DELETE_CASCADE_SQL = sql.exclude_deleted(FACT_TABLE_SQL)


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the cascading delete, delete the requested climate days and neighbourhoods that no fact row references."""
    data = DataFolder(spark, data_dir)
    return deletes.delete_restrict(_build_store_after_cascade(data), data.requests())


def _reference_counts_sql(fact: str) -> str:
    return f"""(
    SELECT dimension_name, natural_key, count(*) AS n
    FROM (SELECT unnest(['climate', 'neighbourhood']) AS dimension_name,
                 unnest([if(climate_surrogate_key IS NULL, NULL, {sql.DAY_TEXT}), hood_id::VARCHAR]) AS natural_key
          FROM ({fact}))
    GROUP BY ALL)"""


DELETE_RESTRICT_SQL = f"""
SELECT request_id, dimension_name, natural_key,
       CASE WHEN loaded.n IS NULL THEN 'absent' WHEN remaining.n > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       coalesce(remaining.n, 0) AS blocking_rows
FROM delete_requests
LEFT JOIN {_reference_counts_sql(FACT_TABLE_SQL)} loaded USING (dimension_name, natural_key)
LEFT JOIN {_reference_counts_sql(DELETE_CASCADE_SQL)} remaining USING (dimension_name, natural_key)
WHERE dimension_name IN ('climate', 'neighbourhood')"""


def refresh_crime_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the cascading delete, recompute the fact table's stale daily counts and return the updated days."""
    return deletes.refresh_crime_number(
        _build_store_after_cascade(DataFolder(spark, data_dir))
    )


REFRESH_CRIME_NUMBER_SQL = f"""
SELECT {_DAY}, crime_number AS stored_number, count(*) AS current_number FROM ({DELETE_CASCADE_SQL})
GROUP BY {_DAY}, crime_number HAVING count(*) <> crime_number"""


def reconcile_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the cascading delete, reconcile the fact table against the revised incidents and list the mismatches."""
    store = _build_store_after_cascade(DataFolder(spark, data_dir))
    return reconciliation.reconcile_fact(store, upsert_incidents(spark, data_dir))


RECONCILE_FACT_SQL = f"""
WITH counted AS (
    SELECT event_id, {_DAY}, hood_id, count(in_fact) AS fact_rows, count(in_source) AS source_rows
    FROM (SELECT *, true AS in_fact FROM ({DELETE_CASCADE_SQL})
          UNION ALL BY NAME SELECT *, true AS in_source FROM ({UPSERT_INCIDENTS_SQL}))
    GROUP BY ALL)
SELECT *, CASE WHEN max(fact_rows) OVER same_event = 0 THEN 'missing'
               WHEN max(source_rows) OVER same_event = 0 THEN 'unknown'
               WHEN fact_rows > 0 AND source_rows > 0 THEN 'repeated' ELSE 'misplaced' END AS finding
FROM counted WINDOW same_event AS (PARTITION BY event_id) QUALIFY fact_rows <> source_rows"""
