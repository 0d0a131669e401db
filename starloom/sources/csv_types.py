"""Infer CSV column types from a full scan of the values, and read the files with the inferred schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    struct,
    when,
    xxhash64,
)

from starloom.errors import SchemaError
from starloom.functions.numbers import matches_fully
from starloom.functions.text import null_if_missing
from starloom.sources.csv_folder import CsvFiles, unquote

_INTEGER_PATTERN = "-?[0-9]{1,18}"


def infer_types(files: CsvFiles) -> DataFrame:
    """Return one row per header name with its ``inferred_type`` and supporting counts.

    A column is 'empty' if it has no values, 'string' if any value is non-numeric, 'double' if any value has a
    decimal point, and 'bigint' otherwise. ``first_seen`` orders the columns by first appearance in the files.
    """
    header_hash = xxhash64("header")
    cells = files.well_formed(layout=header_hash).select(
        "layout", posexplode("fields").alias("place", "field")
    )
    value = null_if_missing(unquote(col("field")))
    position_stats = cells.groupBy("layout", "place").agg(
        count(value).alias("present"),
        count_if(~matches_fully(value, rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?")).alias(
            "texts"
        ),
        bool_or(value.contains(".")).alias("fraction"),
    )
    distinct_headers = files.headers.select("header").distinct()
    column_positions = distinct_headers.select(
        header_hash.alias("layout"), posexplode("header").alias("place", "column_name")
    )
    value_stats = (
        position_stats.join(column_positions, ["layout", "place"])
        .groupBy("column_name")
        .agg(
            F.sum("present").alias("present_values"),
            F.sum("texts").alias("text_values"),
            bool_or("fraction").alias("has_fraction"),
        )
    )
    header_stats = (
        files.headers.select(
            "file_name",
            posexplode(array_distinct("header")).alias("place", "column_name"),
        )
        .groupBy("column_name")
        .agg(
            count("*").alias("file_count"),
            F.min(struct("file_name", "place")).alias("first_seen"),
        )
    )
    inferred_type = (
        when(col("present_values") == 0, "empty")
        .when(col("text_values") > 0, "string")
        .when(col("has_fraction"), "double")
        .otherwise("bigint")
    )
    column_stats = header_stats.join(value_stats, "column_name", "left").fillna(
        0, ["present_values", "text_values"]
    )
    return column_stats.select(
        "column_name",
        inferred_type.alias("inferred_type"),
        "file_count",
        "present_values",
        "text_values",
        "first_seen",
    )


def read_with_inferred_schema(files: CsvFiles, max_columns: int = 10_000) -> DataFrame:
    """Union the files by column name, cast to the inferred types, and append ``file_name`` and ``record_no``.

    Raises ``SchemaError`` for more than ``max_columns`` distinct names, which usually means the files have no headers.
    """
    schema = infer_types(files).orderBy("first_seen").take(max_columns + 1)
    if len(schema) > max_columns:
        raise SchemaError(
            f"the files have more than {max_columns} distinct header names"
        )
    raw_df = files.select(
        {f"_{index}": column["column_name"] for index, column in enumerate(schema)}
    )
    typed_columns = [
        col(f"_{index}")
        .cast(column["inferred_type"].replace("empty", "string"))
        .alias(column["column_name"])
        for index, column in enumerate(schema)
    ]
    return raw_df.select(*typed_columns, "file_name", "record_no")
