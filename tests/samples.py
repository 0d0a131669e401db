"""Raw input rows for tests. All data is synthetic, including IDs and place names."""

import csv
import datetime
import io
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.plans.inputs import TableInputs
from starloom.sources import layouts
from starloom.sources.layouts import INCIDENT_FIELDS, WEATHER_FIELDS, Layout

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(layout: Layout, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in layout.columns.items()]
        ),
    )


def make_raw_df(spark, layout: Layout, rows: list[dict]):
    """Create a DataFrame with the layout's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(layout, rows), layout.schema)


def table(spark, schema: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    layout = Layout("", dict(column.split() for column in schema.split(",")))
    return make_raw_df(spark, layout, [dict(zip(layout.columns, row)) for row in rows])


def write_parquet(path: Path, layout: Layout, rows: list[dict]) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(layout, rows), path)
    return str(path)


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write text files without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def make_incident(event_id, date: str = "2017-01-01", **fields) -> dict:
    """Build a valid ten-field incident report for the given date, with optional field overrides."""
    day = datetime.date.fromisoformat(date)
    date_parts = (
        str(day.year),
        f"{day:%B}",
        str(day.day),
        str(day.timetuple().tm_yday),
        f"{day:%A}",
    )
    return {
        **dict(
            zip(
                INCIDENT_FIELDS,
                (event_id, "Street", *date_parts, "Assault", "7", "Northside"),
            )
        ),
        **fields,
    }


def make_reading(
    time: str, temperature=None, weather=None, station: str = "A", **fields
) -> dict:
    """Build a valid weather reading for the given local time, with optional field overrides."""
    ts = datetime.datetime.fromisoformat(time)
    time_fields = {
        "obs_year": ts.year,
        "obs_month": ts.month,
        "obs_day": ts.day,
        "obs_time": f"{ts:%H:%M}",
    }
    measurements = {"temp_c": temperature, "weather": weather}
    return {
        "file_name": "export.csv",
        "climate_id": station,
        "date_time": ts,
        **time_fields,
        **measurements,
        **fields,
    }


def make_delete_request(dimension, key) -> dict:
    """Build a delete request for a dimension's natural key."""
    return {"dimension_name": dimension, "natural_key": key}


def add_row_numbers(column: str, rows: list[dict]) -> list[dict]:
    """Add a 1-based row number to each row that does not already have ``column``."""
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def make_weather_csv(readings: list[dict], fields=WEATHER_FIELDS) -> str:
    """Serialize weather readings as CSV text with a header row."""
    buffer = io.StringIO()
    records = [[row.get(column) for _, column, _ in fields] for row in readings]
    csv.writer(buffer).writerows([[header for header, _, _ in fields], *records])
    return buffer.getvalue()


SMALL_EXPORT = """\
Event_ID,Location_Type,Occurrence_Year,Occurrence_Month,Occurrence_Day,Day_Of_Year,Day_Of_Week,Crime_Type,Hood_ID,\
Neighbourhood_Name
GO-1,Street,2017,January,1,1,Sunday,Assault,7,Northside
GO-1,House,2017,January,1,1,Sunday,Robbery,7,Northside
GO-2,House,2017,JANUARY,1,1,Sunday,Auto Theft,NSA,NSA
GO-3,Street,2016,December,31,366,Saturday,Assault,3,Harbour
GO-3,Street,2017,January,2,2,Monday,Assault,3,Harbour
GO-4,"Bar, Restaurant",2017,January,2,2,Monday,Robbery,3,Harbour
GO-5,Street,2020.0,February,29,60,Saturday,Assault,12,Kensal
GO-6,Street,,,,,,Assault,7,Northside
GO-7,Street,2021,January,1,1,Friday,Assault,7,Northside
"""
SMALL_REPORTS = add_row_numbers(
    "line_no",
    [
        dict(zip(INCIDENT_FIELDS, record))
        for record in csv.reader(SMALL_EXPORT.splitlines()[1:])
    ],
)
SMALL_READINGS = add_row_numbers(
    "reading_no",
    [
        make_reading("2017-01-01 00:00", -1.5, "Fog"),
        make_reading("2017-01-01 00:00", 99.0, "Snow"),
        make_reading("2017-01-01 01:00", 6.5, "NA"),
        make_reading("2017-01-02 00:00", -6.75, "Snow"),
        make_reading("2017-01-02 01:00", -0.25, "Rain,Fog"),
        make_reading("2017-01-02 02:00"),
        make_reading("2017-01-03 00:00"),
        make_reading("2020-02-29 00:00", 0.5, "Rain"),
    ],
)


def make_small_inputs(spark, extra_reports: Sequence[dict] = ()) -> TableInputs:
    """Build inputs from the small sample exports, appending any extra reports."""
    reports_df = make_raw_df(
        spark,
        layouts.INCIDENT_REPORTS,
        add_row_numbers("line_no", [*SMALL_REPORTS, *extra_reports]),
    )
    return TableInputs(
        reports_df, make_raw_df(spark, layouts.HOURLY_READINGS, SMALL_READINGS)
    )


# Dates around a year boundary, a leap day and both DST transitions in the test session's time zone.
_EDGE_CASE_DATES = "2016-12-31 2017-01-01 2017-01-02 2018-03-10 2018-03-11 2018-11-04 2019-03-11 2020-02-29 2020-12-31".split()

# Deliberately corrupted values, by field.
_DIRTY_INCIDENT_VALUES = {
    "event_id": [None, "NA", "", " ev-1", "ÉV-1", "év-1", "\U0001f600", "～"],
    "location_type": [None, "null", "Park ", 'A "note",\nover two lines' * 40, "Café"],
    "occurrence_year": [
        None,
        "2018.0",
        "02018",
        "0000002018",
        "2018\n",
        "2018.5",
        "٢٠١٨",
    ],
    "occurrence_month": [None, "Sep", "7", "FEBRUARY", "March "],
    "occurrence_day": [None, "31", "0", "3rd", "007", "999999999", "-1", "1e1"],
    "day_of_year": [None, "N/A", "12.5", "400.0"],
    "day_of_week": [None, "Sunday ", "\tMonday", "someday"],
    "crime_type": [None, "NaN", " Assault", "FRAUD"],
    "hood_id": [None, "NSA", "nsa", "03", "1234567890"],
    "neighbourhood_name": [None, "NSA", "Random", "Harbour ", " "],
}
_DIRTY_READING_VALUES = {
    "climate_id": [None, "NA", "a", "lonely"],
    "date_time": [None],
    "obs_day": [None, 31],
    "obs_month": [None, 13],
    "obs_time": [None, "", "NA", "7:00"],
    "temp_c": [None, float("nan"), float("inf"), -0.0, 55.5],
}


def make_dirty_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small, dirty inputs by table name, skewed so one ID and one station each have a third of the rows or more."""
    rng = random.Random(seed)

    def corrupt_row(row: dict, dirty_values: dict) -> dict:
        return {
            **row,
            **{
                field: rng.choice(values)
                for field, values in dirty_values.items()
                if rng.random() < 0.06
            },
        }

    def generate_incident() -> dict:
        event_number = 1 if rng.random() < 1 / 3 else rng.randrange(400)
        hood_id = rng.randrange(1, 9)
        row = make_incident(
            f"{rng.choice(['EV', 'EV', 'EV', 'ev'])}-{event_number}",
            rng.choice([*_EDGE_CASE_DATES, "2019-07-01"]),
            crime_type=rng.choice(["Assault", "Assault", "Fraud", "Arson"]),
            hood_id=str(hood_id),
            neighbourhood_name=f"Area {hood_id // 2}",
        )
        return corrupt_row(row, _DIRTY_INCIDENT_VALUES)

    def generate_reading() -> dict:
        time = f"{rng.choice(_EDGE_CASE_DATES)} {rng.randrange(24):02d}:{rng.choice(['00'] * 9 + ['20:30.5'])}"
        temperature = (
            None
            if time.startswith("2019")
            else rng.choice([0.1, 0.2, -0.3, 6.1, 16.1, -3.9, 5.0])
        )
        weather = (
            rng.choice(["Rain", "rain, Fog,,RAIN", "Fog", "Unknown", "NA"])
            if rng.random() < 0.08
            else None
        )
        return corrupt_row(
            make_reading(time, temperature, weather, rng.choice("AABC")),
            _DIRTY_READING_VALUES,
        )

    revision_times = [
        None,
        *(
            datetime.datetime(2021, month, 1, hour)
            for month in (4, 5, 6)
            for hour in (0, 5, 6)
        ),
    ]
    revisions = add_row_numbers(
        "revision_no",
        [
            {**generate_incident(), "revised_at": rng.choice(revision_times)}
            for _ in range(150)
        ],
    )
    delete_requests = [
        *(
            make_delete_request("event", key)
            for key in ("EV-1", "ev-1", "Ev-17", "ÉV-1", None, "unknown")
        ),
        *(
            make_delete_request(name, key)
            for name in ("date", "climate")
            for key in ("2017-01-02", "2018-3-10", "2018-11-31")
        ),
        *(make_delete_request("neighbourhood", key) for key in ("3", "3", "03", None)),
        make_delete_request("climate", "2017-01-01"),
        make_delete_request(None, "2017-01-01"),
    ]
    return {
        layouts.INCIDENT_REPORTS.name: add_row_numbers(
            "line_no", [generate_incident() for _ in range(600)]
        ),
        layouts.INCIDENT_REVISIONS.name: revisions + rng.choices(revisions, k=30),
        layouts.HOURLY_READINGS.name: add_row_numbers(
            "reading_no", [generate_reading() for _ in range(500)]
        ),
        layouts.DELETE_REQUESTS.name: add_row_numbers("request_id", delete_requests),
    }


FEEDS = (
    layouts.INCIDENT_REPORTS,
    layouts.INCIDENT_REVISIONS,
    layouts.HOURLY_READINGS,
    layouts.DELETE_REQUESTS,
)


def write_data_folder(data_dir: Path, inputs: dict[str, list[dict]]) -> str:
    """Write the inputs to a data directory as Parquet. Missing inputs are written as empty tables."""
    for layout in (
        *FEEDS,
        layouts.INCIDENT_FILES,
        layouts.WEATHER_FILES,
        layouts.BULK_FILES,
    ):
        write_parquet(
            data_dir / f"{layout.name}.parquet",
            layout,
            inputs.get(layout.name, [])[::-1],
        )
    return str(data_dir)
