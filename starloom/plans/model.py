"""The incident warehouse model: two source tables, four dimensions with their lookups, and one fact table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.dates import DATE_COLUMNS
from starloom.functions.numbers import round_half_even, truncate_to_int
from starloom.operators.joins import join_lookup
from starloom.plans.star import (
    Dimension,
    Star,
    attach_surrogate_keys,
    attach_natural_keys,
)
from starloom.plans.weather import TEMPERATURE_COLUMNS
from starloom.sources.store import Snapshot

INCIDENTS = "crime_source_table"
WEATHER = "weather_source_table"
STAGING = "crime_weather_source_table"
FACT = "fact_table"

# Auxiliary tables: the hourly readings used to derive daily weather, and quarantined rows.
WEATHER_HOURS = "weather_hours"
REJECTED_INCIDENTS = "rejected_incidents"
REJECTED_REVISIONS = "rejected_revisions"
MALFORMED_RECORDS = "malformed_records"
HELD_BACK_INCIDENTS = "held_back_incidents"

# Incremental update state: the minimum line_no per raw id, and tombstones for deleted dates and events.
FIRST_REPORTS = "first_report_lines"
DELETED_MEMBERS = "deleted_members"


def _to_whole_degrees(days: DataFrame) -> DataFrame:
    """Round the mean temperature and truncate the min and max toward zero. The mean may end up outside their range."""
    return days.withColumns(
        {
            "temperature_mean": round_half_even(col("temperature_mean")),
            "temperature_min": truncate_to_int(col("temperature_min")),
            "temperature_max": truncate_to_int(col("temperature_max")),
        }
    )


DATE = Dimension(
    name="date",
    natural_key=DATE_COLUMNS,
    key_types=("int", "int", "int"),
    surrogate_key="date_surrogate_key",
    source_table="date_source_table",
    dimension_table="date_dimension_table",
    lookup_table="date_surrogate_table",
    columns=(*DATE_COLUMNS, "day_of_year", "day_of_week"),
    cascades=True,
)
EVENT = Dimension(
    name="event",
    natural_key=("event_id",),
    key_types=("string",),
    surrogate_key="event_surrogate_key",
    source_table="crime_event_source_table",
    dimension_table="crime_event_dimension_table",
    lookup_table="crime_event_surrogate_table",
    columns=(
        "event_id",
        "crime_type",
        *DATE_COLUMNS,
        "day_of_year",
        "day_of_week",
        "location_type",
    ),
    fact_sized=True,
    cascades=True,
)
CLIMATE = Dimension(
    name="climate",
    natural_key=DATE_COLUMNS,
    key_types=("int", "int", "int"),
    surrogate_key="climate_surrogate_key",
    dimension_table="climate_dimension_table",
    lookup_table="climate_surrogate_table",
    columns=("day", "month", "year", *TEMPERATURE_COLUMNS, "weather"),
    requires=TEMPERATURE_COLUMNS,
    convert=_to_whole_degrees,
    index_column="index",
)
NEIGHBOURHOOD = Dimension(
    name="neighbourhood",
    natural_key=("hood_id",),
    key_types=("int",),
    surrogate_key="neighbourhood_surrogate_key",
    dimension_table="neighbourhood_dimension_table",
    lookup_table="neighbourhood_surrogate_table",
    columns=("hood_id", "neighbourhood_name"),
    first_seen_by="line_no",
)

# crime_number is non-additive: the daily count is repeated on every row. Take it once per day; never sum across rows.
WAREHOUSE = Star(
    fact_table=FACT,
    dimensions=(DATE, EVENT, CLIMATE, NEIGHBOURHOOD),
    measures=TEMPERATURE_COLUMNS,
    count_column="crime_number",
    count_by=DATE.name,
    shared_measures=TEMPERATURE_COLUMNS,
)
FACT_AND_LOOKUPS = WAREHOUSE.with_dimensions(Dimension.lookup_only)
WAREHOUSE_TABLES = (INCIDENTS, WEATHER, *WAREHOUSE.tables)

# Natural key columns corresponding to a fact row's four surrogate keys.
NATURAL_KEYS = ("event_id", *DATE_COLUMNS, "hood_id")


def settled(dimension: Dimension) -> Dimension:
    """Configure a date or neighbourhood dimension to resolve attribute conflicts using each member's first incident."""
    return (
        replace(dimension, settle_by="line_no")
        if dimension in (DATE, NEIGHBOURHOOD)
        else dimension
    )


def with_weather(incidents_df: DataFrame, days: DataFrame) -> DataFrame:
    """Left join incidents to daily weather, leaving nulls for days without readings. ``days`` must be materialized."""
    staged_df = join_lookup(incidents_df, days, DATE_COLUMNS)
    return staged_df.select(
        *sorted(staged_df.columns, key=lambda name: name == "line_no")
    )


def read_staged_incidents(
    snapshot: Snapshot, keyed_by: Sequence[Dimension] = ()
) -> DataFrame:
    """Return the staging rows as a view over the source tables, avoiding an extra copy of every incident.

    Weather columns are omitted if the snapshot has no weather table. Surrogate keys for ``keyed_by`` are joined
    first to keep the weather columns out of that shuffle.
    """
    incidents_df = attach_surrogate_keys(snapshot.read(INCIDENTS), snapshot, keyed_by)
    return (
        with_weather(incidents_df, snapshot.read(WEATHER))
        if WEATHER in snapshot
        else incidents_df
    )


def read_fact_with_natural_keys(snapshot: Snapshot) -> DataFrame:
    """Read the fact table and add the event, date and neighbourhood natural keys."""
    return attach_natural_keys(
        snapshot.read(FACT), snapshot, [EVENT, DATE, NEIGHBOURHOOD]
    )
