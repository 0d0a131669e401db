"""Extract source files from an archive table that holds one file per row."""

import uuid
from collections.abc import Iterator

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    try_url_decode,
    url_encode,
    when,
)

from starloom.runtime import filesystem
from starloom.runtime.scratch import new_scratch_folder

# File names that a file system would reject, or that Spark would skip as hidden, are URL-encoded with this prefix.
_ESCAPE_PREFIX = "escaped="


def encode_file_name(name: Column) -> Column:
    """Return the output name for an archived file, escaping unsafe names to prevent path traversal."""
    is_safe = name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_.-]*\.csv\z")
    return when(is_safe, name).otherwise(
        concat(lit(_ESCAPE_PREFIX), url_encode(name), lit(".csv"))
    )


def decode_file_name(name: Column) -> Column:
    """Reverse ``encode_file_name``, leaving unescaped names unchanged."""
    encoded = regexp_extract(name, rf"\A{_ESCAPE_PREFIX}(.*)\.csv\z", 1)
    return coalesce(
        when(name.like(f"{_ESCAPE_PREFIX}%.csv"), try_url_decode(encoded)), name
    )


def unpack_files(archive_df: DataFrame) -> str:
    """Write each row's ``csv_text`` to the UTF-8 file ``file_name`` in a new shared folder; return the folder path.

    Executors write to hidden temporary files and then rename them, so failed or retried tasks expose no partial files.
    """
    spark = archive_df.sparkSession
    folder = filesystem.qualified(spark, new_scratch_folder(spark, "files").create())

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, root = FileSystem.from_uri(
            folder.removeprefix("file:").replace("s3a://", "s3://", 1)
        )
        for batch in batches:
            for name, text in zip(batch["name"], batch["csv_text"]):
                temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = archive_df.select(
        encode_file_name(col("file_name")).alias("name"), "csv_text"
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder
