"""Read a folder of CSV files using each file's own header, preserving every record's position in its file.

``spark.read.csv`` applies one header to all files, exposes no record position, cannot distinguish quoted from
unquoted values, and reads a file with quoted line breaks in a single task. This module instead reads the files
as splittable text and finds record boundaries by quote parity: a line starts a record when an even number of
quotes precede it in its file. Counts are computed per block and offset by the totals of the preceding blocks,
so even a single large export is read in parallel. Only the lines of multiline records are shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_sort,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.errors import DataQualityError
from starloom.functions.numbers import matches_fully
from starloom.functions.text import null_if_missing
from starloom.operators.frames import require_columns, stack
from starloom.operators.joins import join_lookup
from starloom.operators.ordering import with_exclusive_prefix_sum
from starloom.runtime import filesystem
from starloom.runtime.scratch import materialize
from starloom.sources.archive import decode_file_name
from starloom.sources.parquet import BATCH_BYTES, file_stream_options

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'
_BLOCK_KEY = ("file", "block")
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*+(?://[^/]*+)?+"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``text`` lines in file order, with their source ``file`` and ``block``.

    Spark skips files whose names start with an underscore, so such CSV files raise an error to prevent data loss.
    """
    if hidden_file := filesystem.find_first_match(
        spark, f"{path.removesuffix('/*.csv')}/_*.csv*"
    ):
        raise DataQualityError(
            f"Spark would skip {hidden_file} as hidden; rename it or move it away"
        )
    return _with_file_metadata(spark.read.text(path, lineSep="\n"), path)


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of new files in a folder, like ``read_lines``. A file is never split across micro-batches.

    Files whose names start with an underscore or a dot are treated as still being written.
    """
    return _with_file_metadata(
        spark.readStream.options(**file_stream_options(batch_bytes)).text(
            folder, lineSep="\n"
        ),
        folder,
    )


def list_file_names(lines: DataFrame, path: str) -> DataFrame:
    """Return the ``file_name`` of every ``read_lines`` input, using Spark's file listing to include empty files."""
    paths_df = lines.sparkSession.createDataFrame(
        pa.table({"file": pa.array(lines.inputFiles(), pa.string())})
    )
    return paths_df.select(
        _relative_file_name(
            col("file"), lit(_base_path_depth(lines.sparkSession, path))
        ).alias("file_name")
    )


def _base_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of directory segments in a path, stopping at the first wildcard."""
    segments = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", filesystem.qualified(spark, path))
        .strip("/")
        .split("/")
    )
    return len(
        list(takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments))
    ) - filesystem.is_file(spark, path)


def _relative_file_name(url: Column, depth: Column) -> Column:
    """Return the file path relative to the base path, so files with the same base name remain distinct."""
    segments = split(regexp_replace(url, _SCHEME_AND_HOST_PATTERN, ""), "/")
    encoded_path = array_join(F.slice(segments, depth + 2, size(segments)), "/")
    return decode_file_name(url_decode(replace(encoded_path, lit("+"), lit("%2B"))))


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        lit(_base_path_depth(text_df.sparkSession, path)).alias("depth"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
    )


def split_records(
    lines: DataFrame, *, skip_blank: bool = True, session: SparkSession | None = None
) -> DataFrame:
    """Return one row per CSV record: ``file_name``, ``record_no`` (0 for the header), ``text`` and ``fields``.

    Fields keep their quotes; see ``unquote``. ``fields`` is null when the quoting is malformed. If a quote is never
    closed, each line from there to the end of the file becomes a malformed record, so no data is lost.
    """
    return _parse_records(materialize(_count_within_blocks(lines, skip_blank), session))


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for files with a header, materializing only each block's leading lines."""
    is_header_candidate = (col("starts_0") <= 1) | (
        (col("block") > 0) & (col("starts_1") == 0)
    )
    records = _parse_records(
        materialize(
            _count_within_blocks(lines, skip_blank=True).filter(is_header_candidate)
        )
    )
    return records.filter(col("record_no") == 0).select(
        "file_name", transform("fields", unquote).alias("header")
    )


def _parse_records(counted_lines: DataFrame) -> DataFrame:
    is_record_start = col("flipped") == col("quoted")
    block_offsets = materialize(_compute_block_offsets(counted_lines))
    record_no = col("records_before") + _record_start_count() - 1
    numbered_lines = join_lookup(
        counted_lines, block_offsets, _BLOCK_KEY, "inner"
    ).select(
        "file_name",
        record_no.alias("record_no"),
        (col("lines_before") + col("line")).alias("line"),
        (is_record_start & (col("flip") == 0)).alias("alone"),
        record_no.eqNullSafe(col("unclosed")).alias("open"),
        "counted",
        "text",
    )
    record_dfs = [
        numbered_lines.filter("alone AND counted"),
        _merge_multiline_records(numbered_lines.filter("NOT alone AND NOT open")),
    ]
    if not block_offsets.dropna(subset="unclosed").isEmpty():
        record_dfs.append(
            _split_unclosed_records(numbered_lines.filter("open AND counted"))
        )
    records = materialize(
        stack(df.select("file_name", "record_no", "open", "text") for df in record_dfs)
    )
    text = col("text")
    fields = (
        when(col("open"), lit(None))
        .when(~text.contains('"'), split(text, ","))
        .when(
            matches_fully(text, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        )
    )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return (
        records.withColumn("text", text_without_cr)
        .withColumn("fields", fields)
        .drop("open")
    )


def _record_start_count() -> Column:
    return when(col("quoted") == 0, col("starts_0")).otherwise(col("starts_1"))


def _count_within_blocks(lines: DataFrame, skip_blank: bool) -> DataFrame:
    """Add running counts of lines and record starts within each block.

    A UDF is used because a window would shuffle and sort rows that are already in order. Whether a block begins
    inside a quoted field is not yet known, so record starts are counted for both cases.
    """

    @arrow_udf("flipped long, line long, starts_0 long, starts_1 long")
    def compute_running_counts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_block = None
        totals = np.zeros(4, np.int64)
        for batch in batches:
            block_ids, quote_toggles, is_counted = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            counts = np.zeros((4, len(block_ids)), np.int64)
            for indices in np.split(
                np.arange(len(block_ids)),
                np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
            ):
                totals *= block_ids[indices[0]] == current_block
                in_quotes = (
                    totals[0]
                    + np.cumsum(quote_toggles[indices])
                    - quote_toggles[indices]
                ) % 2 == 1
                increments = [
                    quote_toggles[indices],
                    np.ones_like(indices),
                    is_counted[indices] & ~in_quotes,
                    is_counted[indices] & in_quotes,
                ]
                counts[:, indices] = totals[:, None] + np.cumsum(increments, axis=1)
                current_block = block_ids[indices[0]]
                totals = counts[:, indices[-1]].copy()
                counts[0, indices] = in_quotes
            yield pa.StructArray.from_arrays(
                list(counts), ["flipped", "line", "starts_0", "starts_1"]
            )

    text = col("text")
    has_odd_quotes = (
        octet_length(text) - octet_length(replace(text, lit('"')))
    ).bitwiseAND(1) == 1
    has_quote_boundary = text.rlike(
        rf'\A(?:(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z|{_QUOTED_TEXT_PATTERN}"(?:,|\r?\z))'
    )
    is_counted = ~text.isin("", "\r") if skip_blank else lit(True)
    flagged_lines = lines.withColumns(
        {
            "flip": (has_odd_quotes & has_quote_boundary).cast("int"),
            "counted": is_counted,
        }
    )
    counts = compute_running_counts.asNondeterministic()(
        xxhash64(*_BLOCK_KEY), "flip", "counted"
    )
    return flagged_lines.withColumn("counts", counts).select(
        *flagged_lines.columns, "counts.*"
    )


def _compute_block_offsets(counted_lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record and line offsets within the file.

    ``unclosed`` is the number of the file's last record if that record has an unclosed quote, otherwise null.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = [
        F.max(column).alias(column)
        for column in ("depth", "line", "starts_0", "starts_1")
    ]
    blocks = counted_lines.groupBy(*_BLOCK_KEY).agg(
        bit_xor("flip").alias("flip"), *totals
    )
    return blocks.withColumn(
        "quoted", zeroifnull(bit_xor("flip").over(preceding_window))
    ).select(
        *_BLOCK_KEY,
        "quoted",
        zeroifnull(F.sum(_record_start_count()).over(preceding_window)).alias(
            "records_before"
        ),
        zeroifnull(F.sum("line").over(preceding_window)).alias("lines_before"),
        when(
            bit_xor("flip").over(file_window) == 1,
            F.sum(_record_start_count()).over(file_window) - 1,
        ).alias("unclosed"),
        _relative_file_name(col("file"), col("depth")).alias("file_name"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record in file order."""
    sorted_lines = array_sort(collect_list(struct("line", "text")))
    return lines.groupBy("file_name", "record_no", "open").agg(
        array_join(sorted_lines["text"], "\n").alias("text")
    )


def _split_unclosed_records(unclosed_lines: DataFrame) -> DataFrame:
    """Split each file's unclosed last record into one record per line."""
    first_lines = materialize(
        unclosed_lines.groupBy("file_name").agg(F.min("line").alias("opening"))
    )
    return join_lookup(unclosed_lines, first_lines, ["file_name"]).withColumn(
        "record_no", F.expr("record_no + line - opening")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV records, plus the ``header`` and ``records_before`` offset of each file that has a header."""

    records: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        *,
        lower_headers: bool = False,
        session: SparkSession | None = None,
    ):
        """Parse the result of ``read_lines`` or one micro-batch of ``stream_lines``. Files are ordered by name."""
        records = split_records(lines, session=session)
        is_header = col("record_no") == 0
        header_names = transform(
            "fields",
            lambda field: lower(unquote(field)) if lower_headers else unquote(field),
        )
        file_stats = records.groupBy("file_name").agg(
            get(collect_list(when(is_header, header_names)), 0).alias("header"),
            F.max("record_no").alias("records"),
        )
        headers = materialize(
            with_exclusive_prefix_sum(
                file_stats, ["file_name"], "records", "records_before"
            )
        )
        return cls(records, headers)

    def require(self, header_names: tuple[str, ...], source: str) -> None:
        """Raise an error unless each header name appears in at least one file."""
        found_names = self.headers.select(
            explode(array_intersect("header", lit(list(header_names))))
        ).distinct()
        require_columns(
            (name for (name,) in found_names.collect()), header_names, source
        )

    def well_formed(self, **header_exprs: Column) -> DataFrame:
        """Return data records with valid quoting and no more ``fields`` than their file's ``header`` has columns.

        Each of ``header_exprs`` is evaluated against ``headers`` and added as a column.
        """
        return self._judged(header_exprs).filter(
            (col("record_no") > 0) & col("reason").isNull()
        )

    def malformed(self) -> DataFrame:
        """Return malformed records and headers with their raw text and rejection ``reason``."""
        return (
            self._judged({})
            .dropna(subset="reason")
            .select("file_name", "record_no", "reason", "text")
        )

    def select(self, column_to_header: Mapping[str, str]) -> DataFrame:
        """Select a string column for each ``column: header name`` entry.

        Missing-value markers and fields absent from a file or record become null. ``position`` numbers the records
        across all files from 1, ordered by file name and then by ``record_no``.
        """
        field_indices = [
            array_position("header", name).cast("int") - 1
            for name in column_to_header.values()
        ]
        indexed_records = self.well_formed(
            before=col("records_before"),
            **{f"_at_{i}": index for i, index in enumerate(field_indices)},
        )
        return indexed_records.select(
            "file_name",
            "record_no",
            (col("before") + col("record_no")).alias("position"),
            *[
                null_if_missing(unquote(get("fields", f"_at_{i}"))).alias(column)
                for i, column in enumerate(column_to_header)
            ],
        )

    def _judged(self, header_exprs: Mapping[str, Column]) -> DataFrame:
        """Add the header-derived columns and a rejection ``reason``, which is null for valid records.

        The header arrays are excluded from the join, which would otherwise hold a copy for every file.
        """
        derived_columns = [expr.alias(name) for name, expr in header_exprs.items()]
        file_lookup = self.headers.select(
            "file_name", array_size("header").alias("width"), *derived_columns
        )
        has_broken_quoting = col("fields").isNull() | col("width").isNull()
        reason = when(has_broken_quoting, "broken_quoting").when(
            size("fields") > col("width"), "too_many_fields"
        )
        return join_lookup(
            self.records, file_lookup, ["file_name"], "inner"
        ).withColumn("reason", reason)
