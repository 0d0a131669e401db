"""Schema definitions for the raw inputs."""

from dataclasses import dataclass

# The ten fields of the incident export, in file order. All of them arrive as strings.
INCIDENT_FIELDS = (
    "event_id",
    "location_type",
    "occurrence_year",
    "occurrence_month",
    "occurrence_day",
    "day_of_year",
    "day_of_week",
    "crime_type",
    "hood_id",
    "neighbourhood_name",
)

# The 28 standard columns of the weather export, in file order: CSV header, column name and type.
WEATHER_FIELDS = (
    ("Longitude (x)", "longitude", "double"),
    ("Latitude (y)", "latitude", "double"),
    ("Station Name", "station_name", "string"),
    ("Climate ID", "climate_id", "string"),
    ("Date/Time", "date_time", "timestamp_ntz"),
    ("Year", "obs_year", "int"),
    ("Month", "obs_month", "int"),
    ("Day", "obs_day", "int"),
    ("Time", "obs_time", "string"),
    ("Temp (°C)", "temp_c", "double"),
    ("Temp Flag", "temp_flag", "string"),
    ("Dew Point Temp (°C)", "dew_point_c", "double"),
    ("Dew Point Temp Flag", "dew_point_flag", "string"),
    ("Rel Hum (%)", "rel_hum_pct", "int"),
    ("Rel Hum Flag", "rel_hum_flag", "string"),
    ("Wind Dir (10s deg)", "wind_dir_10deg", "int"),
    ("Wind Dir Flag", "wind_dir_flag", "string"),
    ("Wind Spd (km/h)", "wind_spd_kmh", "int"),
    ("Wind Spd Flag", "wind_spd_flag", "string"),
    ("Visibility (km)", "visibility_km", "double"),
    ("Visibility Flag", "visibility_flag", "string"),
    ("Stn Press (kPa)", "stn_press_kpa", "double"),
    ("Stn Press Flag", "stn_press_flag", "string"),
    ("Hmdx", "hmdx", "int"),
    ("Hmdx Flag", "hmdx_flag", "string"),
    ("Wind Chill", "wind_chill", "int"),
    ("Wind Chill Flag", "wind_chill_flag", "string"),
    ("Weather", "weather", "string"),
)
WEATHER_HEADERS = tuple(header for header, _, _ in WEATHER_FIELDS)


@dataclass(frozen=True)
class Layout:
    """The name and schema of a Parquet input in a data folder."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The columns as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


_RAW_INCIDENT_SCHEMA = dict.fromkeys(INCIDENT_FIELDS, "string")
_ARCHIVE_SCHEMA = {"file_name": "string", "csv_text": "string"}

INCIDENT_REPORTS = Layout(
    "incident_reports", {"line_no": "bigint", **_RAW_INCIDENT_SCHEMA}
)
INCIDENT_REVISIONS = Layout(
    "incident_revisions",
    {"revision_no": "bigint", "revised_at": "timestamp_ntz", **_RAW_INCIDENT_SCHEMA},
)
HOURLY_READINGS = Layout(
    "hourly_readings",
    {
        "reading_no": "bigint",
        "file_name": "string",
        **{column: data_type for _, column, data_type in WEATHER_FIELDS},
    },
)
DELETE_REQUESTS = Layout(
    "delete_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "dimension_name": "string",
        "natural_key": "string",
    },
)
INCIDENT_FILES = Layout("incident_files", _ARCHIVE_SCHEMA)
WEATHER_FILES = Layout("weather_files", _ARCHIVE_SCHEMA)
BULK_FILES = Layout("bulk_files", _ARCHIVE_SCHEMA)
