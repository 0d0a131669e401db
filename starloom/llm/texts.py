"""Vectorized text processing with NumPy inside Spark tasks, without creating a Python object per word.

Words, lines and n-grams are identified by 64-bit hashes.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    GOLDEN_RATIO_64,
    split_by_budget,
    sizes_to_offsets,
    combine_hashes,
    from_binary,
    mix_hash,
    sizes_to_row_indices,
    concat_ranges,
)
from starloom.operators.key_filter import unique_column_name
from starloom.runtime.shipping import ship_library

# Tasks process this many bytes of text at a time (or a single longer text), so the arrays stay in the CPU cache.
CHUNK_BYTES = 512 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_mask(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a lookup table that maps the given ASCII characters, and optionally all non-ASCII bytes, to 1."""
    return bytes(
        beyond_ascii if code > 127 else chr(code) in characters for code in range(256)
    )


NON_WHITESPACE = bytes(
    not is_whitespace for is_whitespace in make_byte_mask(string.whitespace)
)


class TextBuffer:
    """A batch of texts in one UTF-8 buffer, each followed by a newline. ``bounds`` holds their byte offsets."""

    def __init__(self, texts: pa.Array):
        content, self.bounds = from_binary(
            pc.binary_join_element_wise(texts, "", "\n"), np.uint8
        )
        self._padded = content.tobytes() + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, len(content))

    def translate(self, table: bytes, dtype: type = np.bool_) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), dtype, len(self.data))

    def words(self, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Split the texts into words, defined as maximal runs of ``word_bytes``."""
        boundaries = np.flatnonzero(np.diff(self.translate(word_bytes), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            starts,
            ends,
            self.hash_spans(starts, ends),
            np.searchsorted(starts, self.bounds),
        )

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the given number of bytes (at most eight) from each start offset as one integer."""
        blocks = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span."""
        lengths = ends - starts
        hashes = combine_hashes(lengths, self.leading_bytes(starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, tail_block_counts)
        offsets = concat_ranges(1, tail_block_counts) << 3
        tail_hashes = combine_hashes(
            offsets << 32,
            self.leading_bytes(
                starts[span_indices] + offsets, lengths[span_indices] - offsets
            ),
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def decode(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Decode each span to a string."""
        return [
            self._padded[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: each word's byte span and hash, and the word offsets of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_row_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def ngrams(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                self.remaining[:-shift] > shift
            )
        return mix_hash(ngram_hashes)


def iter_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary column into chunks on row boundaries. The column must not contain nulls."""
    return (
        column[rows]
        for rows in split_by_budget(
            pc.binary_length(column).to_numpy() + 1, chunk_bytes
        )
    )


def valid_texts(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark passes through unchecked, with the Unicode replacement character."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in column.cast(pa.large_binary()).to_pylist()
            ]
        )
    return column.cast(pa.string())


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a text column with ``iter_chunks`` and replace invalid UTF-8 in each chunk."""
    return map(valid_texts, iter_chunks(column, chunk_bytes))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls coalesced to the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each chunk of texts. It must return them in schema order."""
    ship_library(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def compute_chunk(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @arrow_udf(struct_type)
    def text_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters on its output and run it twice.
    struct_col = unique_column_name(docs, "computed")
    computed_df = docs.withColumn(
        struct_col, text_columns.asNondeterministic()(text_or_empty())
    )
    return computed_df.withColumns(
        {field: col(struct_col)[field] for field in struct_type.names}
    ).drop(struct_col)
