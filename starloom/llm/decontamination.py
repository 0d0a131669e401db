"""Detect benchmark contamination in a corpus by approximate matching within a word-level edit budget.

An item that allows k edits is split into k + 1 segments, so any match contains at least one of them exactly. Segments
are looked up in the documents by hash, and the candidate window around each hit is verified with the bit-parallel
edit distance of Myers (1999). The documents are never shuffled.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    split,
    xxhash64,
)

from starloom.llm.arrays import sizes_to_row_indices, concat_ranges
from starloom.llm.selection import document_key, drop_listed
from starloom.llm.texts import (
    TextBuffer,
    Words,
    make_byte_mask,
    valid_texts,
    text_or_empty,
    with_text_columns,
)
from starloom.runtime.scratch import materialize

_WORD_BYTES = make_byte_mask(string.ascii_letters + string.digits, beyond_ascii=True)
_PREFILTER_BITS = 22
_MATCHES_SCHEMA = "matches array<struct<item_id long, distance long, budget long, start long, end long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (integer ``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the minimum edit ``distance`` in words, the item's edit ``budget``
    (``error_percent`` of its word count, rounded down), and the ``start`` and ``end`` of the match in code points.
    Ties are broken by earliest end, then by shortest span. Case and ASCII punctuation are ignored.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, and each block costs one corpus scan. Null
    texts and texts without words never match; all others are searched in full. Null ids are preserved. Benchmark
    items are deduplicated, while duplicate documents each produce their own rows.
    """
    return _find_matches(docs, benchmark, error_percent, block_bytes).select(
        "document.doc_id", inline("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return drop_listed(
        docs,
        document_key(),
        _find_matches(docs, benchmark, error_percent, block_bytes).select("document"),
    )


def add_long_line_items(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Append each line of at least ``min_words`` words as a separate item with the same ``item_id``.

    Use this after line-level deduplication of a corpus, which can leave only part of a passage that leaked twice.
    """
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    return benchmark.select(lines.columns).union(
        lines.filter(regexp_count("text", lit(r"[\pL\pN]+")) >= min_words)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = materialize(
        benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        index = NgramIndex(
            block["item_id"].to_pylist(),
            valid_texts(block["text"].combine_chunks()),
            error_percent,
        )
        matches = with_text_columns(
            keyed_docs, lambda texts: [index.search(texts)], _MATCHES_SCHEMA
        )
        return materialize(matches.filter(size("matches") > 0).drop("text"))

    return reduce(lambda acc, df: acc.union(df), map(search_block, range(num_blocks)))


class NgramIndex:
    """Index of item segments sorted by hash, with a bitmap prefilter that rejects most non-matching n-grams."""

    def __init__(self, item_ids: list, items: pa.Array, error_percent: int):
        words = TextBuffer(pc.utf8_lower(items)).words(_WORD_BYTES)
        self._item_ids = item_ids
        self._words = words.hashes
        self._bounds = words.bounds
        self._budgets = words.counts * error_percent // 100
        num_segments = np.minimum(self._budgets + 1, words.counts)
        item_idx = sizes_to_row_indices(num_segments)
        segment_idx = concat_ranges(0, num_segments)
        offset, end = (
            (segment_idx + step) * words.counts[item_idx] // num_segments[item_idx]
            for step in (0, 1)
        )
        self._widths = np.unique(end - offset).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            width_mask = end - offset == width
            hashes[width_mask] = words.ngrams(width)[
                (words.bounds[item_idx] + offset)[width_mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        before = offset + self._budgets[item_idx]
        after = words.counts[item_idx] - offset + self._budgets[item_idx]
        self._pieces = np.column_stack([item_idx, before, after])[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, column: pa.Array) -> list[list[tuple]]:
        """Return each text's best match per item as (item id, distance, budget, start, end) tuples."""
        texts = TextBuffer(pc.utf8_lower(column))
        words = texts.words(_WORD_BYTES)
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
        matches = [[] for _ in range(len(column))]
        for (row, item_idx), windows in self._stretches(words).items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            match = find_best_match(
                pattern,
                words.hashes,
                _merge_intervals(windows),
                self._budgets[item_idx],
            )
            if match:
                distance, first, last = match
                byte_offsets = np.array(
                    [texts.bounds[row], words.starts[first], words.ends[last]]
                )
                base, start, end = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                matches[row].append(
                    (
                        self._item_ids[item_idx],
                        distance,
                        self._budgets[item_idx],
                        start - base,
                        end - base,
                    )
                )
        return matches

    def _stretches(self, words: Words) -> dict[tuple[int, int], set[tuple[int, int]]]:
        """Return the candidate word ranges around segment hits, keyed by (text index, item index)."""
        windows = defaultdict(set)
        bounds = words.bounds.tolist()
        for width in self._widths:
            ngrams = words.ngrams(width)
            positions = np.flatnonzero(
                self._sieve[(ngrams >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            left, right = (
                np.searchsorted(self._hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            hits = np.column_stack([positions, words.owners[positions], left, right])[
                left < right
            ]
            for pos, row, low, high in hits.tolist():
                for item_idx, before, after in self._pieces[low:high].tolist():
                    windows[row, item_idx].add(
                        (
                            max(pos - before, bounds[row]),
                            min(pos + after, bounds[row + 1]),
                        )
                    )
        return windows


def _merge_intervals(intervals: set[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def find_best_match(
    pattern: list, words: np.ndarray, windows: Sequence, budget: int
) -> tuple[int, int, int] | None:
    """Return the distance and first and last word indices of the best match, or None if it exceeds ``budget``."""
    distance, last, start = min(
        (distance, pos, start)
        for start, end in windows
        for pos, distance in enumerate(
            edit_distances(pattern, words[start:end].tolist()), start
        )
    )
    if distance > budget:
        return None
    reversed_words = words[
        max(start, last - len(pattern) - distance) : last + 1
    ].tolist()[::-1]
    return (
        distance,
        last - list(edit_distances(pattern[::-1], reversed_words)).index(distance),
        last,
    )


def edit_distances(pattern: Sequence, text: Sequence) -> Iterator[int]:
    """Yield, for each position in ``text``, the minimum edit distance from ``pattern`` to a substring ending there.

    Each column of the dynamic programming matrix is encoded as two bit vectors: its +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_plus = full_mask
    vert_minus = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_minus
        diag_zero = ((match_mask & vert_plus) + vert_plus ^ vert_plus) | match_mask
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & last_row_mask) - bool(horiz_minus & last_row_mask)
        vert_minus = horiz_plus << 1 & diag_zero & full_mask
        vert_plus = (horiz_minus << 1 | ~(horiz_plus << 1 | diag_zero)) & full_mask
        yield distance
