"""DuckDB SQL fragments shared by the ``<NAME>_SQL`` statements. Helpers build SQL from column names or subqueries."""


def null_if_missing(column: str) -> str:
    """Replace missing-value markers in a string column with null."""
    return f"(CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {column} END)"


def count(column: str) -> str:
    """Parse an integer from one to nine digits with an optional '.0' suffix; anything else becomes null."""
    return (
        rf"TRY_CAST(regexp_extract({column}, '^([0-9]{{1,9}})(\.0)?$', 1) AS INTEGER)"
    )


def mean(column: str) -> str:
    """Compute the mean of a double column, summing the values as decimals."""
    return f"(sum({column}::DECIMAL(18, 6)) * 1000000)::HUGEINT::DOUBLE / (count({column}) * 1000000)"


MONTH_NUMBER = """list_position(
    ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
     'november', 'december'], lower(occurrence_month))"""

DAY_TEXT = "printf('%04d-%02d-%02d', year, month, day)"

REAL_DATE = f"TRY_CAST({DAY_TEXT} AS DATE)"

CALENDAR = "SELECT DATE '2017-01-01' + range::INTEGER AS calendar_date FROM range(1461)"

TEMPERATURE_AGGREGATES = f"""{mean("temperature")} AS temperature_mean,
    min(temperature) AS temperature_min, max(temperature) AS temperature_max"""

FACT_COLUMNS = """date_surrogate_key, event_surrogate_key, climate_surrogate_key, neighbourhood_surrogate_key,
    crime_number, temperature_mean, temperature_min, temperature_max, event_id, year, month, day, hood_id"""


def converted_rows(raw_sql: str, passthrough_columns: str) -> str:
    """The clean fields of every raw row, null where one does not convert."""
    return f"""
    SELECT lower({null_if_missing("event_id")}) AS event_id, lower({null_if_missing("location_type")}) AS location_type,
           {count("occurrence_year")} AS year, {MONTH_NUMBER} AS month,
           {count("occurrence_day")} AS day, {count("day_of_year")} AS day_of_year,
           lower({null_if_missing("day_of_week")}) AS day_of_week, lower({null_if_missing("crime_type")}) AS crime_type,
           CASE WHEN hood_id = 'NSA' THEN 0 ELSE {count("hood_id")} END AS hood_id,
           CASE WHEN lower(neighbourhood_name) = 'nsa' THEN 'random'
                ELSE lower({null_if_missing("neighbourhood_name")}) END AS neighbourhood_name,
           {passthrough_columns}
    FROM ({raw_sql})"""


def integer_fields(raw_sql: str, passthrough_columns: str) -> str:
    """Parse the five integer columns of every raw row, naming the first invalid one in ``bad_column``."""
    return f"""
    SELECT {passthrough_columns}, year, month, day, day_of_year, hood_id,
           CASE WHEN year IS NULL THEN 'occurrence_year' WHEN month IS NULL THEN 'occurrence_month'
                WHEN day IS NULL THEN 'occurrence_day' WHEN day_of_year IS NULL THEN 'day_of_year'
                WHEN hood_id IS NULL THEN 'hood_id' END AS bad_column
    FROM ({converted_rows(raw_sql, passthrough_columns)})"""


def accepted_rows(raw_sql: str, passthrough_columns: str) -> str:
    """Clean the raw rows and keep those that pass row-level validation."""
    return f"""
    SELECT * FROM ({converted_rows(raw_sql, passthrough_columns)})
    WHERE event_id IS NOT NULL AND year BETWEEN 2017 AND 2020
      AND month IS NOT NULL AND day IS NOT NULL AND day_of_year IS NOT NULL AND hood_id IS NOT NULL"""


def first(source_sql: str, partition_by: str, order_by: str) -> str:
    """Deduplicate on ``partition_by``, keeping the first row according to ``order_by``."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def incidents(reports_sql: str) -> str:
    """Deduplicate incident reports by event ID, then clean and validate them."""
    return accepted_rows(first(reports_sql, "event_id", "line_no"), "line_no")


def deduplicated_readings(readings_sql: str) -> str:
    """Clean the readings and keep the first one for each date and time."""
    cleaned_sql = f"""
    SELECT obs_year AS year, obs_month AS month, obs_day AS day, {null_if_missing("obs_time")} AS clock, reading_no,
           CASE WHEN isfinite(temp_c) THEN temp_c END AS temperature, lower({null_if_missing("weather")}) AS weather
    FROM ({readings_sql}) WHERE obs_year IS NOT NULL AND obs_month IS NOT NULL AND obs_day IS NOT NULL"""
    return first(cleaned_sql, "year, month, day, clock", "reading_no")


def daily_weather_rows(readings_sql: str, default_label: str = "normal") -> str:
    """Deduplicate hourly readings and aggregate them into daily weather."""
    return f"""
    SELECT year, month, day, {TEMPERATURE_AGGREGATES}, max(coalesce(weather, '{default_label}')) AS weather
    FROM ({deduplicated_readings(readings_sql)}) GROUP BY year, month, day"""


def with_nearest_label(source_sql: str, partition_by: str, order_by: str) -> str:
    """Add the ``nearest`` non-null weather label within each partition and its ``distance`` in rows."""
    return f"""
    WITH numbered AS (SELECT *, row_number() OVER (ORDER BY {partition_by}, {order_by}) AS n FROM ({source_sql})),
    sides AS (
        SELECT *, n - max(n) FILTER (weather IS NOT NULL) OVER earlier AS back,
               min(n) FILTER (weather IS NOT NULL) OVER later - n AS ahead,
               last_value(weather IGNORE NULLS) OVER earlier AS label_back,
               last_value(weather IGNORE NULLS) OVER later AS label_ahead
        FROM numbered
        WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY n), later AS (PARTITION BY {partition_by} ORDER BY n DESC))
    SELECT *, least(back, ahead) AS distance, if(back = least(back, ahead), label_back, label_ahead) AS nearest
    FROM sides"""


def staged(incidents_sql: str, daily_weather_sql: str) -> str:
    """Left join incidents to daily weather on date."""
    return f"""
    SELECT i.* EXCLUDE (line_no), temperature_mean, temperature_min, temperature_max, weather, line_no
    FROM ({incidents_sql}) i LEFT JOIN ({daily_weather_sql}) USING (year, month, day)"""


def keyed(staged_sql: str) -> str:
    """Add the four surrogate keys and the daily incident count to the staging rows."""
    return f"""
    SELECT * EXCLUDE (first_line),
           dense_rank() OVER (ORDER BY year, month, day) AS date_surrogate_key,
           dense_rank() OVER (ORDER BY event_id) AS event_surrogate_key,
           CASE WHEN temperature_mean IS NOT NULL THEN
                dense_rank() OVER (ORDER BY temperature_mean IS NULL, year, month, day)
           END AS climate_surrogate_key,
           dense_rank() OVER (ORDER BY first_line, hood_id) AS neighbourhood_surrogate_key,
           count(*) OVER (PARTITION BY year, month, day) AS crime_number
    FROM (SELECT *, min(line_no) OVER (PARTITION BY hood_id) AS first_line FROM ({staged_sql}))"""


def exclude_deleted(source_sql: str) -> str:
    """Exclude rows whose date or event ID matches a delete request."""
    return f"""
    FROM ({source_sql})
    ANTI JOIN delete_requests d ON d.dimension_name = 'date' AND d.natural_key = {DAY_TEXT}
    ANTI JOIN delete_requests e ON e.dimension_name = 'event' AND lower(e.natural_key) = event_id"""


def csv_records(archive_table: str, skip_blank: bool = True) -> str:
    """Parse the archived CSV files into records, with raw values in ``fields`` and unquoted values in ``texts``."""
    return rf"""
    WITH ended AS (
        SELECT file_name, regexp_replace(ltrim(csv_text, chr(65279)), '([^\n])$', '\1' || chr(10)) AS content
        FROM {archive_table}),
    cut AS (SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^"\n])*\n') AS records FROM ended),
    listed AS (
        SELECT file_name, generate_subscripts(records, 1) AS n, regexp_replace(unnest(records), '\r?\n$', ',') AS line
        FROM cut)
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n) - 1 AS record_no,
           regexp_extract_all(line, '((?:"[^"]*")+|[^,"]*),', 1) AS fields,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts
    FROM listed WHERE line <> ',' OR NOT {skip_blank}"""


def csv_headers(archive_table: str) -> str:
    """Select the ``header`` of each archived CSV file that has one."""
    return f"SELECT file_name, texts AS header FROM ({csv_records(archive_table)}) WHERE record_no = 0"


def csv_rows(archive_table: str) -> str:
    """Select data rows with no more fields than their ``header``, nulling missing-value markers in ``cells``."""
    return f"""
    SELECT file_name, record_no, header, [lower(x) FOR x IN header] AS lower_header,
           [{null_if_missing("x")} FOR x IN texts] AS cells
    FROM ({csv_records(archive_table)}) JOIN ({csv_headers(archive_table)}) USING (file_name)
    WHERE record_no > 0 AND len(texts) <= len(header)"""


def csv_cell(header_name: str) -> str:
    """Look up a value in a ``csv_rows`` record by header name."""
    return f"cells[list_position(header, '{header_name}')]"


def cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    """Cast a string expression to ``data_type`` if it fully matches ``pattern``; otherwise produce null."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"
