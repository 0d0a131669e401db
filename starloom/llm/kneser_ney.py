"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1999), stored in sorted hash arrays."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    combine_hashes,
    from_binary,
    row_sums,
)

# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 2**16

# Digits, markup and whitespace carry no language signal, but would penalize languages whose training data lacks them.
_NEUTRAL_BYTES = (
    string.digits + string.whitespace + string.punctuation.replace("'", "")
).encode()
_NORMALIZATION_TABLE = bytes.maketrans(_NEUTRAL_BYTES, b" " * len(_NEUTRAL_BYTES))


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams, one ending at each character, as indices into the ``distinct`` rows of code points.

    Texts are lowercased and padded with spaces, so no n-gram crosses a text boundary. Each run of digits,
    punctuation and whitespace collapses to a single space.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract the character n-grams of length ``order``."""
        padding = " " * (order - 1)
        padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "", padding)
        normalized = (
            padding.encode() + from_binary(padded, np.uint8)[0].tobytes()
        ).translate(_NORMALIZATION_TABLE)
        code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
        bounds = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        keep_mask = code_points != ord(" ")
        keep_mask |= np.roll(keep_mask, 1)
        keep_mask[bounds[:, None] + np.arange(len(padding))] = True
        code_points = code_points[keep_mask]
        bounds = sizes_to_offsets(row_sums(keep_mask[len(padding) :], bounds))
        num_ngrams = bounds[-1]
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(order):
            hashes += code_points[offset : offset + num_ngrams]
            hashes *= GOLDEN_RATIO_64
            hashes ^= hashes >> 32
        codes, unique_hashes = pd.factorize(hashes, size_hint=2**15)
        positions = np.zeros(len(unique_hashes), np.int64)
        positions[codes] = np.arange(num_ngrams)
        return cls(code_points[positions[:, None] + np.arange(order)], codes, bounds)


@dataclass(frozen=True)
class _SortedLookup:
    """Lookup table sorted by hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


class KneserNey:
    """Discounted n-gram probabilities and per-context backoff weights for every order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Estimate the model from distinct n-grams of the highest order, as rows of code points, and their counts."""
        self.orders: list[tuple[_SortedLookup, _SortedLookup]] = []
        rows = np.arange(len(ngrams))
        for contexts, suffixes in reversed(list(_suffix_hashes(ngrams))):
            hashes, first_idx, inverse = np.unique(
                suffixes[rows], return_index=True, return_inverse=True
            )
            rows = rows[first_idx]
            counts = np.bincount(inverse, counts)
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = (
                singletons / (singletons + 2 * doubletons)
                if singletons and doubletons
                else 0.75
            )
            context_hashes, context_idx = np.unique(contexts[rows], return_inverse=True)
            totals = np.bincount(context_idx, counts)
            discounted_probs = _SortedLookup(
                hashes, ((counts - discount) / totals[context_idx]).astype(np.float32)
            )
            backoff = _SortedLookup(
                context_hashes,
                (discount * np.bincount(context_idx) / totals).astype(np.float32),
            )
            self.orders.insert(0, (discounted_probs, backoff))
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            counts = np.ones(len(rows))


def cross_entropies(models: Sequence[KneserNey], ngrams: Grams) -> np.ndarray:
    """Return the cross-entropy, in bits per character, of each text (rows) under each model (columns)."""
    bits = -np.log2(probabilities(models, ngrams.distinct))
    sums = [row_sums(row[ngrams.numbers], ngrams.bounds, np.float64) for row in bits]
    return np.column_stack(sums) / np.diff(ngrams.bounds)[:, None]


def probabilities(models: Sequence[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return the conditional probability of each n-gram's last character (columns) under each model (rows)."""
    probs = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for order, hash_pair in enumerate(_suffix_hashes(ngrams)):
        (contexts, context_idx), (suffixes, suffix_idx) = (
            np.unique(hashes, return_inverse=True) for hashes in hash_pair
        )
        for row, model in zip(probs, models):
            discounted_probs, backoff = model.orders[order]
            row *= backoff.get(contexts, 1)[context_idx]
            row += discounted_probs.get(suffixes, 0)[suffix_idx]
    return probs


def _suffix_hashes(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (context hashes, suffix hashes) for each order from 1 up. A suffix is a context plus the last character."""
    contexts = np.ones(len(ngrams), np.uint64)
    yield contexts, combine_hashes(contexts, ngrams[:, -1])
    for preceding_chars in ngrams.T[-2::-1]:
        contexts = combine_hashes(contexts, preceding_chars)
        yield contexts, combine_hashes(contexts, ngrams[:, -1])
