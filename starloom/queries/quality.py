"""Data quality queries: pre-load input checks and load reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import quality, repairs
from starloom.operators.frames import table_shapes
from starloom.plans import incidents, model
from starloom.plans.inputs import TableInputs
from starloom.plans.loads import load_sources
from starloom.plans.weather import TEMPERATURE_COLUMNS, deduplicate_hourly_readings
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import (
    BROKEN_KEYS_SQL,
    CLEAN_INCIDENTS_SQL,
    DAILY_WEATHER_SQL,
    STAGE_INCIDENTS_SQL,
)
from starloom.runtime.scratch import materialize
from starloom.sources.layouts import HOURLY_READINGS, INCIDENT_FIELDS, INCIDENT_REPORTS

CLEAN_REVISIONS_SQL = f"""
SELECT revision_no, revised_at, * EXCLUDE (revision_no, revised_at)
FROM ({sql.accepted_rows("SELECT DISTINCT * FROM incident_revisions", "revision_no, revised_at")})"""


def input_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of both raw input tables as stored."""
    data = DataFolder(spark, data_dir)
    return table_shapes(
        {
            table.name: spark.read.parquet(data.path_of(table))
            for table in (INCIDENT_REPORTS, HOURLY_READINGS)
        }
    )


INPUT_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count FROM {table}"""
    for table in ("incident_reports", "hourly_readings")
)


def first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the incident export, exactly as stored."""
    return DataFolder(spark, data_dir).reports().orderBy("line_no").limit(5)


FIRST_REPORTS_SQL = "SELECT * FROM incident_reports ORDER BY line_no LIMIT 5"


def rejected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reports that would fail a strict load, and return each with its first invalid column and value."""
    data = DataFolder(spark, data_dir)
    with (store := data.new_store()).edit() as txn:
        txn.replace(
            model.REJECTED_INCIDENTS,
            incidents.rejected_incidents(incidents.judged_reports(data.reports())),
        )
    return store.read(model.REJECTED_INCIDENTS).select(
        "line_no", "event_id", "bad_column", "bad_value"
    )


_JUDGED_REPORTS = f"""
SELECT line_no, raw.event_id, line_no > min(line_no) OVER (PARTITION BY raw.event_id) AS repeated,
       coalesce(year BETWEEN 2017 AND 2020, false) AS in_scope,
       CASE WHEN clean.event_id IS NULL THEN ['event_id', raw.event_id]
            WHEN month IS NULL THEN ['occurrence_month', occurrence_month]
            WHEN day IS NULL THEN ['occurrence_day', occurrence_day]
            WHEN clean.day_of_year IS NULL THEN ['day_of_year', raw.day_of_year]
            WHEN clean.hood_id IS NULL THEN ['hood_id', raw.hood_id] END AS fault
FROM incident_reports raw JOIN ({sql.converted_rows("FROM incident_reports", "line_no")}) clean USING (line_no)"""

REJECTED_INCIDENTS_SQL = f"""
SELECT line_no, event_id, fault[1] AS bad_column, fault[2] AS bad_value FROM ({_JUDGED_REPORTS})
WHERE fault[1] = 'event_id' OR (fault IS NOT NULL AND in_scope AND NOT repeated)"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by load outcome: kept, or the reason they were dropped."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_load(data.reports(), data.readings())


LOAD_RECONCILIATION_SQL = f"""
WITH fates(source, fate) AS (
    SELECT 'incident_reports', unnest(['missing_id', 'repeated_id', 'other_year', 'unconvertible', 'kept'])
    UNION ALL SELECT 'hourly_readings', unnest(['missing_date', 'repeated_hour', 'kept'])),
judged(source, fate, n) AS (
    SELECT 'incident_reports',
           CASE WHEN fault[1] = 'event_id' THEN 'missing_id' WHEN repeated THEN 'repeated_id'
                WHEN NOT in_scope THEN 'other_year' WHEN fault IS NOT NULL THEN 'unconvertible' ELSE 'kept' END, line_no
    FROM ({_JUDGED_REPORTS})
    UNION ALL
    SELECT 'hourly_readings',
           CASE WHEN obs_year IS NULL OR obs_month IS NULL OR obs_day IS NULL THEN 'missing_date'
                WHEN year IS NULL THEN 'repeated_hour' ELSE 'kept' END, reading_no
    FROM hourly_readings LEFT JOIN ({sql.deduplicated_readings("FROM hourly_readings")}) USING (reading_no))
SELECT source, fate, count(n) AS row_count FROM fates LEFT JOIN judged USING (source, fate) GROUP BY ALL"""


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event IDs whose later reports conflict with the first. A load keeps only the first report."""
    return quality.conflicting_reports(DataFolder(spark, data_dir).reports())


_DIFFERING_FIELDS = ", ".join(
    f"if(lower({sql.null_if_missing(f'r.{name}')}) IS DISTINCT FROM lower({sql.null_if_missing(f'f.{name}')}), ['{name}'], [])"
    for name in INCIDENT_FIELDS[1:]
)

CONFLICTING_REPORTS_SQL = f"""
SELECT event_id, first_line_no, count(*) AS row_count, count(*) FILTER (len(differing) > 0) AS differing_rows,
       list_sort(list_distinct(flatten(list(differing)))) AS differing_columns
FROM (SELECT event_id, f.line_no AS first_line_no, flatten([{_DIFFERING_FIELDS}]) AS differing
      FROM incident_reports r JOIN ({sql.first("FROM incident_reports", "event_id", "line_no")}) f USING (event_id))
WHERE {sql.null_if_missing("event_id")} IS NOT NULL GROUP BY event_id, first_line_no HAVING differing_rows > 0"""


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw incident column: missing and distinct counts, maximum length and most frequent value."""
    return quality.profile_columns(
        DataFolder(spark, data_dir).reports(), INCIDENT_FIELDS
    )


INCIDENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS missing_values,
           count(v) AS distinct_values, max(length(v))::INTEGER AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {sql.null_if_missing(name)} AS v, count(*) AS n FROM incident_reports GROUP BY v)"""
    for name in INCIDENT_FIELDS
)


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned incidents whose date is invalid or inconsistent with the reported day of year or weekday."""
    return quality.calendar_mismatches(DataFolder(spark, data_dir).incidents())


CALENDAR_MISMATCHES_SQL = f"""
WITH dated AS (SELECT *, {sql.REAL_DATE} AS d FROM ({CLEAN_INCIDENTS_SQL}))
SELECT line_no, 'day_of_week' AS problem, year, month, day, day_of_week AS reported, lower(dayname(d)) AS expected
FROM dated WHERE d IS NOT NULL AND day_of_week IS DISTINCT FROM lower(dayname(d))
UNION ALL
SELECT line_no, 'day_of_year', year, month, day, day_of_year::VARCHAR, dayofyear(d)::VARCHAR
FROM dated WHERE day_of_year <> dayofyear(d)
UNION ALL SELECT line_no, 'impossible_date', year, month, day, NULL, NULL FROM dated WHERE d IS NULL"""


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather reading coverage and the incident count for each date."""
    data = DataFolder(spark, data_dir)
    return quality.weather_coverage(
        data.incidents(), deduplicate_hourly_readings(data.readings())
    )


WEATHER_COVERAGE_SQL = f"""
WITH counted AS (SELECT {sql.REAL_DATE} AS calendar_date, count(*) AS n FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY ALL),
kept AS (SELECT *, {sql.REAL_DATE} AS calendar_date FROM ({sql.deduplicated_readings("FROM hourly_readings")}))
SELECT calendar_date, coalesce(n, 0) AS incidents, count(reading_no) AS kept_readings,
       count(temperature) AS temperature_readings, count(weather) AS labelled_readings,
       CASE WHEN kept_readings = 0 THEN 'no_readings' WHEN temperature_readings = 0 THEN 'no_temperature'
            WHEN temperature_readings < 24 THEN 'partial' ELSE 'full' END AS status
FROM ({sql.CALENDAR}) LEFT JOIN counted USING (calendar_date) LEFT JOIN kept USING (calendar_date)
GROUP BY calendar_date, n"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the natural keys that violate a warehouse primary key constraint."""
    return quality.find_primary_key_violations(DataFolder(spark, data_dir).staged())


PRIMARY_KEY_VIOLATIONS_SQL = BROKEN_KEYS_SQL


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List revisions that reference a missing date, event, climate or neighbourhood dimension member."""
    data = DataFolder(spark, data_dir)
    revisions = incidents.deduplicate_revisions(
        data.accepted_revisions().select("revision_no", *model.NATURAL_KEYS)
    )
    return quality.find_missing_dimension_members(materialize(revisions), data.staged())


FOREIGN_KEY_VIOLATIONS_SQL = f"""
WITH staged AS ({STAGE_INCIDENTS_SQL}), children AS ({CLEAN_REVISIONS_SQL})
SELECT revision_no, dimension_name, event_id, year, month, day, hood_id FROM (
    SELECT 'date' AS dimension_name, * FROM children ANTI JOIN staged USING (year, month, day)
    UNION ALL SELECT 'event', * FROM children ANTI JOIN staged USING (event_id)
    UNION ALL SELECT 'neighbourhood', * FROM children ANTI JOIN staged USING (hood_id)
    UNION ALL SELECT 'climate', * FROM children
    ANTI JOIN (FROM staged WHERE temperature_mean IS NOT NULL) USING (year, month, day))"""


def rejected_incident_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest date and neighbourhood corrections for rejected reports so they can be resubmitted."""
    data = DataFolder(spark, data_dir)
    load_sources(store := data.new_store(), TableInputs(data.reports()))
    return repairs.propose_repairs(
        store.read(model.REJECTED_INCIDENTS), store.read(model.INCIDENTS)
    )


def missing_temperature_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures from surrounding days for dates whose incidents have no climate key."""
    data = DataFolder(spark, data_dir)
    return repairs.estimate_missing_temperatures(data.incidents(), data.weather())


_ON_THE_LINE = ", ".join(
    f"a.{name} + (b.{name} - a.{name}) * (gaps.d - a.d) / (b.d - a.d) AS {name}"
    for name in TEMPERATURE_COLUMNS
)

MISSING_TEMPERATURE_ESTIMATES_SQL = f"""
WITH measured AS (SELECT *, {sql.REAL_DATE} AS d FROM ({DAILY_WEATHER_SQL}) WHERE temperature_mean IS NOT NULL),
gaps AS (
    SELECT {sql.REAL_DATE} AS d, count(*) AS incidents FROM ({STAGE_INCIDENTS_SQL})
    WHERE temperature_mean IS NULL AND d IS NOT NULL GROUP BY ALL)
SELECT gaps.d AS calendar_date, incidents, (b.d - a.d)::INTEGER AS gap_days, {_ON_THE_LINE}
FROM gaps ASOF LEFT JOIN measured a ON gaps.d > a.d ASOF LEFT JOIN measured b ON gaps.d < b.d"""


def neighbourhood_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's date range for neighbourhoods with multiple names, to distinguish renames from typos."""
    return repairs.neighbourhood_name_periods(DataFolder(spark, data_dir).incidents())


NEIGHBOURHOOD_NAME_PERIODS_SQL = f"""
SELECT hood_id, label AS neighbourhood_name, min(d) AS first_date, max(d) AS last_date, count(*) AS incidents,
       coalesce(lag(max(d)) OVER (PARTITION BY hood_id ORDER BY min(d), label) < min(d), false) AS succeeds
FROM (SELECT hood_id, trim(neighbourhood_name, ' ') AS label, {sql.REAL_DATE} AS d FROM ({CLEAN_INCIDENTS_SQL}))
WHERE label IS NOT NULL AND d IS NOT NULL GROUP BY hood_id, label QUALIFY count(*) OVER (PARTITION BY hood_id) > 1"""
