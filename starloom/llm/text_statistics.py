"""Counts and ratios that distinguish prose from lists, markup, all-caps text and spam."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    sizes_to_row_indices,
    repeats,
    row_sums,
)
from starloom.llm.texts import TextBuffer, Words, make_byte_mask

REPEAT_WINDOW = 8

_SYMBOLS = make_byte_mask("#*$%&|<>")
_CAPITALS = make_byte_mask(string.ascii_uppercase)
_DIGITS = make_byte_mask(string.digits)
_PUNCTUATION = make_byte_mask(string.punctuation)

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_echoes",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in ``COUNT_NAMES`` for each text. Words are split on ASCII whitespace and compared verbatim.

    ``word_chars`` counts the code points in words. Only non-blank lines are counted, and a line is a duplicate if it
    equals an earlier one. ``n_repeat_words`` counts the words inside a window of ``REPEAT_WINDOW`` words that occurs
    more than once, and ``n_echoes`` counts the words equal to the previous word.
    """
    buffer = TextBuffer(column)
    words = buffer.words()

    def count_matching_bytes(byte_mask: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(buffer.translate(byte_mask)), buffer.bounds)
        )

    whitespace_counts = pc.binary_length(column).to_numpy() - row_sums(
        words.ends - words.starts, words.bounds
    )
    line_counts, duplicate_line_counts = _line_counts(buffer, words)
    _, is_duplicate = repeats(combine_hashes(words.owners, words.hashes))
    equals_next = (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(column).to_numpy() - whitespace_counts,
        "n_symbols": count_matching_bytes(_SYMBOLS),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": row_sums(_in_repeated_window(words), words.bounds),
        "n_lines": line_counts,
        "n_distinct_words": row_sums(~is_duplicate, words.bounds),
        "n_echoes": row_sums(equals_next, words.bounds),
        "n_capitals": count_matching_bytes(_CAPITALS),
        "n_digits": count_matching_bytes(_DIGITS),
        "n_punctuation": count_matching_bytes(_PUNCTUATION),
    }


def counts_to_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. A ratio with a zero denominator is 0."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack([counts["n_words"], *ratios])


def _line_counts(buffer: TextBuffer, words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(buffer.data == ord("\n"))
    starts = np.concatenate(([0], ends[:-1] + 1))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, buffer.bounds)
    _, is_duplicate = repeats(
        combine_hashes(
            sizes_to_row_indices(np.diff(offsets)), buffer.hash_spans(starts, ends)
        )
    )
    return np.diff(offsets), row_sums(is_duplicate, offsets)


def _in_repeated_window(words: Words) -> np.ndarray:
    is_repeated, _ = repeats(combine_hashes(words.owners, words.ngrams(REPEAT_WINDOW)))
    cumulative_starts = np.pad(
        sizes_to_offsets(is_repeated & (words.remaining >= REPEAT_WINDOW)),
        (REPEAT_WINDOW - 1, 0),
    )
    return cumulative_starts[REPEAT_WINDOW:] > cumulative_starts[:-REPEAT_WINDOW]
