"""Batch and streaming readers that apply the declared layouts to the raw Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import lowercase_names, require_columns
from starloom.runtime import filesystem
from starloom.sources.layouts import Layout

# Maximum input bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES = 256 * 1024**3


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select and cast the layout's columns in order. Names are case-insensitive; missing columns raise an error."""
    df = lowercase_names(df)
    require_columns(df.columns, layout.columns, layout.name)
    return df.selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in layout.columns.items()
        ]
    )


def read_input(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet file or folder and validate its schema, since Spark would read a missing column as null."""
    return conform_to_layout(spark.read.parquet(path), layout)


def stream_input(
    spark: SparkSession, path: str, layout: Layout, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = spark.readStream.schema(layout.schema).options(
        **file_stream_options(batch_bytes)
    )
    if filesystem.is_file(spark, path):
        # Spark only streams from a folder or a glob, so use a glob that matches just this file.
        folder, _, file_name = filesystem.qualified(spark, path).rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")
    return reader.parquet(path)


def file_stream_options(batch_bytes: int) -> dict[str, str]:
    """Return the options shared by all file streams.

    ``maxFileAge`` is raised because Spark by default skips late files more than a week older than the newest.
    """
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}
