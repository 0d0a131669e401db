"""Individual load transformations, exposed as standalone queries so each can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from starloom.functions import numbers
from starloom.functions.dates import DATE_COLUMNS, month_number
from starloom.functions.text import lower_present, replace_exact
from starloom.operators import frames
from starloom.operators.conversion import FAILURE_COLUMN, convert
from starloom.operators.dedup import first_seen, keep_first
from starloom.operators.integrity import find_orphan_rows, primary_key_violations
from starloom.operators.joins import join_lookup, with_group_count
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.ordering import with_row_number
from starloom.operators.series import fill_nearest
from starloom.plans import incidents, model, weather
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import (
    CLEAN_INCIDENTS_SQL,
    DAILY_WEATHER_SQL,
    KEYED_INCIDENTS_SQL,
    STAGE_INCIDENTS_SQL,
)
from starloom.runtime.scratch import materialize

_HOURS = sql.deduplicated_readings("FROM hourly_readings")
_TEXT_FIELDS = (
    "event_id",
    "occurrence_month",
    "location_type",
    "day_of_week",
    "crime_type",
    "neighbourhood_name",
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and reorder the event dimension columns of the clean incidents."""
    return DataFolder(spark, data_dir).incidents().select(*model.EVENT.columns)


SELECT_COLUMNS_SQL = f"""
SELECT event_id, crime_type, year, month, day, day_of_year, day_of_week, location_type FROM ({CLEAN_INCIDENTS_SQL})"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the 22 columns of the weather export that the warehouse does not use."""
    readings = DataFolder(spark, data_dir).readings()
    return frames.drop_columns(
        readings, set(readings.columns) - set(weather.READING_COLUMNS)
    )


DROP_COLUMNS_SQL = """
SELECT reading_no, file_name, obs_year, obs_month, obs_day, obs_time, temp_c, weather FROM hourly_readings"""


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the incident export's three date columns by position."""
    return frames.rename_by_position(
        DataFolder(spark, data_dir).reports(), dict(enumerate(DATE_COLUMNS, 3))
    )


RENAME_BY_POSITION_SQL = """
SELECT * RENAME (occurrence_year AS year, occurrence_month AS month, occurrence_day AS day) FROM incident_reports"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reports to the years covered by the warehouse."""
    return DataFolder(spark, data_dir).reports().filter(incidents.is_in_scope())


FILTER_IN_SQL = f"FROM incident_reports WHERE {sql.count('occurrence_year')} IN (2017, 2018, 2019, 2020)"


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the incident export and the revision feed by column name, filling missing columns with nulls."""
    data = DataFolder(spark, data_dir)
    return frames.stack([data.reports(), data.revisions()])


UNION_BY_NAME_SQL = "FROM incident_reports UNION ALL BY NAME FROM incident_revisions"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the revision and delete request feeds."""
    data = DataFolder(spark, data_dir)
    return frames.table_shapes(
        {"incident_revisions": data.revisions(), "delete_requests": data.requests()}
    )


TABLE_SHAPE_SQL = """
SELECT 'incident_revisions' AS table_name, count(*) AS row_count, 12 AS column_count FROM incident_revisions
UNION ALL SELECT 'delete_requests', count(*), 4 FROM delete_requests"""


def lower_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the text fields of every report without trimming them."""
    reports = DataFolder(spark, data_dir).reports()
    return reports.select(
        "line_no", *[lower_present(col(name)).alias(name) for name in _TEXT_FIELDS]
    )


_LOWERED_FIELDS = ", ".join(
    f"lower({sql.null_if_missing(name)}) AS {name}" for name in _TEXT_FIELDS
)

LOWER_VALUES_SQL = f"SELECT line_no, {_LOWERED_FIELDS} FROM incident_reports"


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's full month name to its number; any other value maps to null."""
    reports = DataFolder(spark, data_dir).reports()
    return reports.select(
        "line_no",
        "occurrence_month",
        month_number(col("occurrence_month")).alias("month"),
    )


MAP_VALUES_SQL = f"SELECT line_no, occurrence_month, {sql.MONTH_NUMBER} AS month FROM incident_reports"


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace exact matches of the no-area sentinel in each report's neighbourhood ID and name."""
    sentinel = incidents.NO_AREA_SENTINEL
    hood_id = replace_exact(col("hood_id"), sentinel, str(incidents.NO_AREA_ID))
    hood_name = replace_exact(
        lower_present(col("neighbourhood_name")),
        sentinel.lower(),
        incidents.NO_AREA_NAME,
    )
    reports = DataFolder(spark, data_dir).reports()
    return reports.select(
        "line_no", hood_id.alias("hood_id"), hood_name.alias("neighbourhood_name")
    )


REPLACE_SENTINEL_SQL = f"""
SELECT line_no, if(hood_id = 'NSA', '0', hood_id) AS hood_id,
       if(lower(neighbourhood_name) = 'nsa', 'random', lower({sql.null_if_missing("neighbourhood_name")})) AS neighbourhood_name
FROM incident_reports"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weather labels with the default label."""
    label = coalesce(lower_present(col("weather")), lit(weather.DEFAULT_LABEL))
    return (
        DataFolder(spark, data_dir)
        .readings()
        .select("reading_no", label.alias("weather"))
    )


FILL_NULLS_SQL = f"""
SELECT reading_no, coalesce(lower({sql.null_if_missing("weather")}), 'normal') AS weather FROM hourly_readings"""


def cast_strict(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cast each report's five integer fields and record the first invalid column, or raise if ``strict`` is set."""
    converted_df = convert(
        DataFolder(spark, data_dir).reports(),
        incidents.INTEGER_FIELDS,
        ["line_no"],
        strict=strict,
    )
    return converted_df.withColumn("bad_column", col(f"{FAILURE_COLUMN}.column")).drop(
        FAILURE_COLUMN
    )


CAST_STRICT_SQL = sql.integer_fields("FROM incident_reports", "line_no")


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each day's mean temperature to whole degrees using half-even rounding."""
    daily_df = DataFolder(spark, data_dir).weather()
    return daily_df.select(
        *DATE_COLUMNS,
        "temperature_mean",
        numbers.round_half_even(col("temperature_mean")).alias("degrees"),
    )


ROUND_HALF_EVEN_SQL = f"""
SELECT year, month, day, temperature_mean, round_even(temperature_mean, 0)::INTEGER AS degrees
FROM ({DAILY_WEATHER_SQL})"""


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each day's minimum and maximum temperatures toward zero."""
    extremes = [
        numbers.truncate_to_int(col(name)).alias(name)
        for name in ("temperature_min", "temperature_max")
    ]
    return DataFolder(spark, data_dir).weather().select(*DATE_COLUMNS, *extremes)


TRUNCATE_TO_INT_SQL = f"""
SELECT year, month, day, trunc(temperature_min)::INTEGER AS temperature_min,
       trunc(temperature_max)::INTEGER AS temperature_max
FROM ({DAILY_WEATHER_SQL})"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by raw ``event_id``, keeping the first occurrence."""
    return keep_first(DataFolder(spark, data_dir).reports(), ["event_id"], ["line_no"])


DEDUP_KEEP_FIRST_SQL = sql.first("FROM incident_reports", "event_id", "line_no")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of date attributes in the clean incidents."""
    return model.DATE.members(DataFolder(spark, data_dir).incidents())


DISTINCT_ROWS_SQL = f"SELECT DISTINCT year, month, day, day_of_year, day_of_week FROM ({CLEAN_INCIDENTS_SQL})"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event IDs of the clean incidents."""
    return DataFolder(spark, data_dir).incidents().select("event_id").distinct()


DISTINCT_KEYS_SQL = f"SELECT DISTINCT event_id FROM ({CLEAN_INCIDENTS_SQL})"


def unique_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood ID with the line number of its first occurrence."""
    return first_seen(DataFolder(spark, data_dir).incidents(), ["hood_id"], "line_no")


UNIQUE_FIRST_SEEN_SQL = f"SELECT hood_id, min(line_no) AS line_no FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY hood_id"


def group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum temperature per day, ignoring nulls."""
    return (
        weather.deduplicate_hourly_readings(DataFolder(spark, data_dir).readings())
        .groupBy(*DATE_COLUMNS)
        .agg(*weather.temperature_aggregates())
    )


GROUP_MULTI_AGG_SQL = f"SELECT * EXCLUDE (weather) FROM ({DAILY_WEATHER_SQL})"


def group_string_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographically greatest weather label per day."""
    return (
        weather.deduplicate_hourly_readings(DataFolder(spark, data_dir).readings())
        .groupBy(*DATE_COLUMNS)
        .agg(weather.max_weather_label())
    )


GROUP_STRING_MAX_SQL = f"SELECT year, month, day, weather FROM ({DAILY_WEATHER_SQL})"


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the clean incidents to the daily weather on date."""
    data = DataFolder(spark, data_dir)
    return model.with_weather(data.incidents(), materialize(data.weather()))


LEFT_JOIN_SQL = STAGE_INCIDENTS_SQL


def group_min_drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the staging rows to daily weather, dropping rows with a null in the grouping key."""
    group_keys = [*DATE_COLUMNS, "temperature_min", "temperature_max", "weather"]
    non_null_df = left_join(spark, data_dir).dropna(subset=group_keys)
    return non_null_df.groupBy(*group_keys).agg(
        F.min("temperature_mean").alias("temperature_mean")
    )


GROUP_MIN_DROP_NULL_KEYS_SQL = f"""
SELECT year, month, day, temperature_min, temperature_max, weather, min(temperature_mean) AS temperature_mean
FROM ({STAGE_INCIDENTS_SQL}) WHERE temperature_min IS NOT NULL GROUP BY ALL"""


def key_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the climate surrogate key for each staging row, keeping unmatched rows."""
    staging_df = DataFolder(spark, data_dir).staged()
    return join_lookup(
        staging_df.select("line_no", *DATE_COLUMNS),
        materialize(model.CLIMATE.new_keys(staging_df)),
        DATE_COLUMNS,
    )


KEY_LOOKUP_JOIN_SQL = f"SELECT line_no, year, month, day, climate_surrogate_key FROM ({KEYED_INCIDENTS_SQL})"


def inner_join_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean incidents to event keys on an explicit condition; both sides are as large as the fact table."""
    incidents_df = materialize(
        DataFolder(spark, data_dir).incidents().select("line_no", "event_id")
    )
    lookup_df = model.EVENT.new_keys(incidents_df)
    return incidents_df.join(
        lookup_df, incidents_df["event_id"] == lookup_df["event_id"]
    ).drop(lookup_df["event_id"])


INNER_JOIN_ON_SQL = (
    f"SELECT line_no, event_id, event_surrogate_key FROM ({KEYED_INCIDENTS_SQL})"
)


def inner_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean incidents to date keys by column name; the join keys appear once, as the leading columns."""
    incidents_df = materialize(
        DataFolder(spark, data_dir)
        .incidents()
        .select(*DATE_COLUMNS, "line_no", "event_id")
    )
    return join_lookup(
        incidents_df,
        materialize(model.DATE.new_keys(incidents_df)),
        DATE_COLUMNS,
        "inner",
    )


INNER_JOIN_USING_SQL = f"SELECT year, month, day, line_no, event_id, date_surrogate_key FROM ({KEYED_INCIDENTS_SQL})"


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily incident count to each clean incident."""
    incidents_df = materialize(
        DataFolder(spark, data_dir).incidents().select("line_no", *DATE_COLUMNS)
    )
    return with_group_count(incidents_df, DATE_COLUMNS, "crime_number")


PARTITION_COUNT_SQL = (
    f"SELECT line_no, year, month, day, crime_number FROM ({KEYED_INCIDENTS_SQL})"
)


def gap_fill_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing labels in the single citywide hourly series from the nearest label within eight rows."""
    hourly_df = weather.deduplicate_hourly_readings(
        DataFolder(spark, data_dir).readings()
    ).select(*weather.HOUR_KEY, "reading_no", "weather")
    return fill_nearest(
        hourly_df, "weather", [], weather.HOUR_KEY, weather.MAX_FILL_DISTANCE
    ).drop(*weather.HOUR_KEY)


GAP_FILL_NEAREST_SQL = f"""
SELECT reading_no, if(distance <= 8, nearest, NULL) AS weather, if(distance <= 8, distance, NULL) AS distance
FROM ({sql.with_nearest_label(f"SELECT *, 'city' AS series FROM ({_HOURS})", "series", "year, month, day, clock NULLS FIRST")})"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the neighbourhoods by ID and name, with null names last."""
    neighbourhoods = model.NEIGHBOURHOOD.members(
        DataFolder(spark, data_dir).incidents()
    )
    return neighbourhoods.orderBy("hood_id", asc_nulls_last("neighbourhood_name"))


SORT_ROWS_SQL = f"""
SELECT DISTINCT hood_id, neighbourhood_name FROM ({CLEAN_INCIDENTS_SQL})
ORDER BY hood_id, neighbourhood_name NULLS LAST"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest clean incidents."""
    return (
        DataFolder(spark, data_dir)
        .incidents()
        .orderBy(*DATE_COLUMNS, "event_id", "line_no")
        .limit(10)
    )


TOP_K_SQL = f"FROM ({CLEAN_INCIDENTS_SQL}) ORDER BY year, month, day, event_id, line_no LIMIT 10"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the weather export."""
    return DataFolder(spark, data_dir).readings().orderBy("reading_no").limit(5)


HEAD_ROWS_SQL = "FROM hourly_readings ORDER BY reading_no LIMIT 5"


def key_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the days with weather readings in date order, starting at 1."""
    return assign_surrogate_keys(
        weather.clean_readings(DataFolder(spark, data_dir).readings()),
        DATE_COLUMNS,
        "day_key",
    )


KEY_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY year, month, day) AS day_key, year, month, day FROM ({DAILY_WEATHER_SQL})"""


def key_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the neighbourhoods in order of first occurrence, starting at 1."""
    return model.NEIGHBOURHOOD.new_keys(DataFolder(spark, data_dir).incidents())


KEY_FIRST_SEEN_SQL = (
    f"SELECT DISTINCT neighbourhood_surrogate_key, hood_id FROM ({KEYED_INCIDENTS_SQL})"
)


def key_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the distinct event IDs without shuffling to a single partition."""
    return model.EVENT.new_keys(DataFolder(spark, data_dir).incidents())


KEY_SERIAL_SQL = (
    f"SELECT DISTINCT event_surrogate_key, event_id FROM ({KEYED_INCIDENTS_SQL})"
)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a zero-based row index to the daily weather, in date order."""
    return with_row_number(
        DataFolder(spark, data_dir).weather(), DATE_COLUMNS, "index", start=0
    )


ROW_INDEX_SQL = f"SELECT row_number() OVER (ORDER BY year, month, day) - 1 AS index, * FROM ({DAILY_WEATHER_SQL})"


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key violations (null or duplicate ``event_id``) in the raw export."""
    return primary_key_violations(DataFolder(spark, data_dir).reports(), ["event_id"])


CHECK_PRIMARY_KEY_SQL = """
SELECT event_id, count(*) AS row_count, if(event_id IS NULL, 'null_key', 'duplicate') AS reason
FROM incident_reports GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean incidents with no matching date in the daily weather."""
    data = DataFolder(spark, data_dir)
    return find_orphan_rows(
        data.incidents(), weather.clean_readings(data.readings()), DATE_COLUMNS
    )


CHECK_FOREIGN_KEY_SQL = f"FROM ({CLEAN_INCIDENTS_SQL}) ANTI JOIN ({DAILY_WEATHER_SQL}) USING (year, month, day)"
