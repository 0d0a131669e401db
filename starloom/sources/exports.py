"""Readers for the raw incident and weather exports, which are delivered as folders of CSV files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
)

from starloom.functions.numbers import parse_double, parse_int
from starloom.sources.csv_folder import (
    CsvFiles,
    list_file_names,
    read_headers,
    read_lines,
)
from starloom.sources.layouts import INCIDENT_FIELDS, WEATHER_FIELDS, WEATHER_HEADERS

# Optional column that only some stations report: CSV header, column name and type.
PRECIPITATION_FIELD = ("Precip (mm)", "precip_mm", "double")

_WEATHER_PARSERS = {
    "string": lambda text: text,
    "int": parse_int,
    "double": lambda text: parse_double(text, whole_digits=9),
    "timestamp_ntz": lambda text: text.try_cast("timestamp_ntz"),
}


def open_incident_files(spark: SparkSession, path: str) -> CsvFiles:
    """Parse an incident file or folder. Header names are matched case-insensitively."""
    return CsvFiles.from_lines(read_lines(spark, path), lower_headers=True)


def open_weather_files(spark: SparkSession, path: str) -> CsvFiles:
    """Parse a folder of weather files. Header names must match exactly but may appear in any order."""
    return CsvFiles.from_lines(read_lines(spark, path))


def read_incident_records(files: CsvFiles) -> DataFrame:
    """Return the ten raw incident fields with ``file_name``, ``record_no`` and a global ``line_no``."""
    return files.select({field: field for field in INCIDENT_FIELDS}).withColumnRenamed(
        "position", "line_no"
    )


def read_weather_records(files: CsvFiles, columns: Collection[str]) -> DataFrame:
    """Return ``columns`` cast to their declared types, with ``file_name``, ``record_no`` and a global ``reading_no``.

    Unparseable values, such as the temperature ``4,5``, become null and the row is kept.
    """
    fields = [
        field for field in (*WEATHER_FIELDS, PRECIPITATION_FIELD) if field[1] in columns
    ]
    raw_df = files.select({column: header for header, column, _ in fields})
    typed_columns = {
        column: _WEATHER_PARSERS[data_type](col(column))
        for _, column, data_type in fields
    }
    return raw_df.withColumns(typed_columns).withColumnRenamed("position", "reading_no")


def audit_weather_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift from the standard weather header, with one row per file, including empty files."""
    lines = read_lines(spark, folder)
    file_headers = list_file_names(lines, folder).join(
        read_headers(lines), "file_name", "left"
    )
    actual_header = coalesce("header", array())
    expected_header = lit(list(WEATHER_HEADERS))
    drift_df = file_headers.select(
        "file_name",
        size(actual_header).alias("column_count"),
        sort_array(array_except(expected_header, actual_header)).alias(
            "missing_columns"
        ),
        sort_array(array_except(actual_header, expected_header)).alias("extra_columns"),
        (
            array_intersect(actual_header, expected_header)
            != array_intersect(expected_header, actual_header)
        ).alias("reordered"),
    )
    has_same_columns = size(concat("missing_columns", "extra_columns")) == 0
    return drift_df.withColumn("conforms", has_same_columns & ~col("reordered"))
