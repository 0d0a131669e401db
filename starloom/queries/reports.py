"""Reporting queries on crime and its relationship to weather."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import crime, crime_weather, estimates, offences
from starloom.functions.dates import WEEKDAY_NAMES
from starloom.queries import sql
from starloom.queries.data_folder import DataFolder
from starloom.queries.loads import (
    CLEAN_INCIDENTS_SQL,
    DAILY_WEATHER_SQL,
    STAGE_INCIDENTS_SQL,
)

_INCIDENTS_AND_DAYS = f"""
WITH incidents AS ({CLEAN_INCIDENTS_SQL}), days AS (FROM ({DAILY_WEATHER_SQL}) WHERE year BETWEEN 2017 AND 2020),
measured AS (FROM days WHERE temperature_mean IS NOT NULL)"""


def daily_crime_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query it for daily incident counts and weather."""
    return crime_weather.daily_summary(
        DataFolder(spark, data_dir).new_warehouse().snapshot()
    )


DAILY_CRIME_WEATHER_SQL = f"""
SELECT year, month, day, count(*) AS incidents, count(DISTINCT hood_id) AS neighbourhoods, temperature_mean,
       temperature_min, temperature_max, max(weather) FILTER (temperature_mean IS NOT NULL) AS weather
FROM ({STAGE_INCIDENTS_SQL}) GROUP BY ALL"""


def _observation_counts_sql(days: str, kind: str) -> str:
    """Return SQL for zero-filled incident counts ``n`` per date in ``days``, grouped by the ``kind`` columns."""
    return f"""(
    WITH counted AS (
        SELECT year, month, day, struct_pack({kind}) AS kind, count(*) AS n
        FROM incidents SEMI JOIN {days} USING (year, month, day) GROUP BY ALL)
    SELECT * EXCLUDE (kind, n), unnest(kind), coalesce(n, 0) AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT kind) FROM counted)) AS kind FROM {days})
    LEFT JOIN counted USING (year, month, day, kind))"""


def crime_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily incident rate by weather label and crime type, including days with no incidents."""
    data = DataFolder(spark, data_dir)
    return crime_weather.rate_by_weather(data.incidents(), data.weather())


CRIME_RATE_BY_WEATHER_SQL = f"""{_INCIDENTS_AND_DAYS}
SELECT weather, crime_type, count(*) AS days, sum(n)::BIGINT AS incidents, avg(n) AS per_day,
       avg(n) / (sum(sum(n)) OVER same_type / sum(count(*)) OVER same_type) AS rate_ratio
FROM {_observation_counts_sql("days", "crime_type")} GROUP BY weather, crime_type WINDOW same_type AS (PARTITION BY crime_type)"""


def crime_rate_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily incident rate by five-degree temperature band and neighbourhood."""
    data = DataFolder(spark, data_dir)
    return crime_weather.rate_by_temperature(data.incidents(), data.weather())


CRIME_RATE_BY_TEMPERATURE_SQL = f"""{_INCIDENTS_AND_DAYS}
SELECT (floor(temperature_mean / 5) * 5)::INTEGER AS band_start, hood_id, count(*) AS days,
       sum(n)::BIGINT AS incidents, avg(n) AS per_day
FROM {_observation_counts_sql("measured", "hood_id")} GROUP BY ALL"""


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily incident counts with temperature for each neighbourhood and crime type."""
    data = DataFolder(spark, data_dir)
    return crime_weather.temperature_correlation(data.incidents(), data.weather())


TEMPERATURE_CORRELATION_SQL = f"""{_INCIDENTS_AND_DAYS}
SELECT hood_id, crime_type, count(*) AS days, sum(n)::BIGINT AS incidents,
       nullif(corr(n, temperature_mean), 'NaN') AS correlation, nullif(regr_slope(n, temperature_mean), 'NaN') AS slope
FROM {_observation_counts_sql("measured", "hood_id, crime_type")} GROUP BY ALL"""


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days with the same weather label, and count the incidents in each."""
    data = DataFolder(spark, data_dir)
    return crime_weather.longest_weather_streaks(data.incidents(), data.weather())


WEATHER_SPELLS_SQL = f"""{_INCIDENTS_AND_DAYS},
marked AS (
    SELECT *, coalesce(lag(d) OVER line <> d - 1 OR lag(weather) OVER line <> weather, true) AS opens
    FROM (SELECT *, {sql.REAL_DATE} AS d FROM days) WHERE d IS NOT NULL WINDOW line AS (ORDER BY d))
SELECT min(d) AS start_date, max(d) AS end_date, count(DISTINCT d)::INTEGER AS days, weather,
       count(line_no) AS incidents
FROM (SELECT *, sum(opens::INTEGER) OVER (ORDER BY d) AS spell FROM marked)
LEFT JOIN incidents USING (year, month, day) GROUP BY spell, weather"""


def crime_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of incident counts and min/max temperatures by year, neighbourhood, crime type and weather."""
    data = DataFolder(spark, data_dir)
    with (store := data.new_store()).edit() as txn:
        txn.replace(
            "crime_cube", crime_weather.crime_cube(data.incidents(), data.weather())
        )
    return store.read("crime_cube")


CRIME_CUBE_SQL = f"""
SELECT grouping(year, hood_id, crime_type, weather)::INTEGER AS rolled_up, year, hood_id, crime_type, weather,
       count(*) AS incidents, min(temperature_min) AS temperature_min, max(temperature_max) AS temperature_max
FROM ({STAGE_INCIDENTS_SQL}) GROUP BY CUBE (year, hood_id, crime_type, weather) HAVING count(*) > 0"""


def temperature_percentiles_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of daily mean temperature across incidents, by year and crime type."""
    data = DataFolder(spark, data_dir)
    return crime_weather.temperature_percentiles(data.incidents(), data.weather())


TEMPERATURE_PERCENTILES_BY_CRIME_SQL = f"""
SELECT year, crime_type, n AS incidents, t[(n + 9) // 10] AS p10, t[(n + 1) // 2] AS p50, t[(9 * n + 9) // 10] AS p90
FROM (SELECT year, crime_type, count(*) AS n, list_sort(list(temperature_mean)) AS t
      FROM ({STAGE_INCIDENTS_SQL}) WHERE temperature_mean IS NOT NULL GROUP BY ALL)"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts by month, quarter and year, with a grand total."""
    return crime.calendar_rollup(DataFolder(spark, data_dir).incidents())


CALENDAR_ROLLUP_SQL = f"""
SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month)) + 1] AS level,
       year, quarter, month, count(*) AS incidents, count(DISTINCT full_day) AS active_days,
       max(n) AS peak_day_incidents, count(DISTINCT event_id) AS distinct_events
FROM (SELECT *, (month + 2) // 3 AS quarter, [year, month, day] AS full_day,
             count(*) OVER (PARTITION BY year, month, day) AS n
      FROM ({CLEAN_INCIDENTS_SQL}))
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0"""


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five neighbourhoods by incident count for each year and crime type."""
    return crime.top_neighbourhoods(DataFolder(spark, data_dir).incidents())


TOP_NEIGHBOURHOODS_SQL = f"""
WITH located AS (FROM ({CLEAN_INCIDENTS_SQL}) WHERE hood_id <> 0),
named AS (SELECT hood_id, neighbourhood_name, count(neighbourhood_name) AS n FROM located GROUP BY ALL)
SELECT year, crime_type,
       (row_number() OVER (PARTITION BY year, crime_type ORDER BY incidents DESC, hood_id))::INTEGER AS position,
       hood_id, neighbourhood_name, incidents, incidents / sum(incidents) OVER (PARTITION BY year, crime_type) AS share
FROM (SELECT year, crime_type, hood_id, count(*) AS incidents FROM located GROUP BY ALL)
JOIN ({sql.first("FROM named", "hood_id", "n DESC, neighbourhood_name")}) USING (hood_id)
QUALIFY position <= 5"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's monthly incident count with the same month a year earlier."""
    return crime.year_over_year(DataFolder(spark, data_dir).incidents())


YEAR_OVER_YEAR_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
periods AS (
    SELECT hood_id, (2017 + p // 12)::INTEGER AS year, (p % 12 + 1)::INTEGER AS month
    FROM (SELECT hood_id, unnest(range(48)) AS p FROM (SELECT DISTINCT hood_id FROM clean)))
SELECT *, (sum(incidents) OVER (PARTITION BY hood_id, year ORDER BY month))::BIGINT AS year_to_date,
       lag(incidents, 12) OVER (PARTITION BY hood_id ORDER BY year, month) AS previous_incidents,
       (incidents - previous_incidents) / nullif(previous_incidents, 0) AS growth
FROM (SELECT hood_id, year, month, count(line_no) AS incidents
      FROM periods LEFT JOIN clean USING (hood_id, year, month) GROUP BY ALL)"""


def weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts by reported weekday for each location type and crime type."""
    return crime.weekday_pivot(DataFolder(spark, data_dir).incidents())


_WEEKDAY_COUNTS = ", ".join(
    f"count(*) FILTER (trim(day_of_week, ' ') = '{name}') AS {name}"
    for name in WEEKDAY_NAMES
)

WEEKDAY_PIVOT_SQL = f"""
SELECT location_type, crime_type, {_WEEKDAY_COUNTS}, count(*) - {" - ".join(WEEKDAY_NAMES)} AS other_day
FROM ({CLEAN_INCIDENTS_SQL}) GROUP BY location_type, crime_type"""


def rolling_neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling incident counts per neighbourhood, and flag spikes above the trailing baseline."""
    return crime.rolling_counts(DataFolder(spark, data_dir).incidents())


ROLLING_NEIGHBOURHOOD_COUNTS_SQL = f"""
WITH dated AS (SELECT hood_id, line_no, {sql.REAL_DATE} AS calendar_date FROM ({CLEAN_INCIDENTS_SQL})),
grid AS (
    SELECT hood_id, DATE '2017-01-01' + unnest(range(1461))::INTEGER AS calendar_date
    FROM (SELECT DISTINCT hood_id FROM dated))
SELECT *, (sum(incidents) OVER (line ROWS 6 PRECEDING))::BIGINT AS last_7_days,
       CASE WHEN calendar_date > '2017-01-28'
            THEN avg(incidents) OVER (line ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS baseline,
       coalesce(incidents >= 3 AND incidents > baseline + 4 * sqrt(baseline), false) AS is_spike
FROM (SELECT hood_id, calendar_date, count(line_no) AS incidents
      FROM grid LEFT JOIN dated USING (hood_id, calendar_date) GROUP BY ALL)
WINDOW line AS (PARTITION BY hood_id ORDER BY calendar_date)"""


def repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and frequency metrics per incident, within its neighbourhood, crime type and location type."""
    return crime.repeat_incidents(DataFolder(spark, data_dir).incidents())


REPEAT_INCIDENTS_SQL = f"""
SELECT line_no, incident_date, count(*) OVER (alike RANGE CURRENT ROW) - 1 AS same_day,
       count(*) OVER (alike RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS previous_7_days,
       (n - max(n) OVER (alike RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INTEGER AS days_since_previous
FROM (SELECT *, {sql.REAL_DATE} AS incident_date, incident_date - DATE '2017-01-01' AS n FROM ({CLEAN_INCIDENTS_SQL}))
WHERE n IS NOT NULL AND crime_type IS NOT NULL AND location_type IS NOT NULL
WINDOW alike AS (PARTITION BY hood_id, crime_type, location_type ORDER BY n)"""


def co_reported_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of crime types that co-occur under the same event ID."""
    return offences.co_reported_crimes(DataFolder(spark, data_dir).reports())


CO_REPORTED_CRIMES_SQL = f"""
WITH offences AS (
    SELECT *, count(*) OVER (PARTITION BY crime) AS with_crime, count(DISTINCT id) OVER () AS all_events
    FROM (SELECT DISTINCT lower({sql.null_if_missing("event_id")}) AS id, lower({sql.null_if_missing("crime_type")}) AS crime
          FROM incident_reports)
    WHERE id IS NOT NULL AND crime IS NOT NULL)
SELECT a.crime AS crime_a, b.crime AS crime_b, count(*) AS events,
       sum(a.all_events) / max(a.with_crime * b.with_crime) AS lift
FROM offences a JOIN offences b ON a.id = b.id AND a.crime < b.crime GROUP BY ALL"""


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident counts per neighbourhood and year directly from the raw export, with totals."""
    return estimates.estimate_distinct_events(DataFolder(spark, data_dir).reports())


def approx_frequent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent combinations of neighbourhood, location type and crime type."""
    return estimates.frequent_hotspots(DataFolder(spark, data_dir).incidents())
