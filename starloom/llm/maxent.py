"""A maximum-entropy model of symbol sequences, with hashed features and a class-factored softmax.

The symbols are recursively split into ``width`` classes of about equal mass until each leaf holds a single symbol
(Goodman, 2001). P(symbol) is the product of the branch probabilities on the path to its leaf, so its cost is
logarithmic in the vocabulary size. Each context feature is hashed, together with a class, to one row of weights for
that class's children. Classes are symbol ranges computed on demand; nothing is stored per symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    mix_hash,
    concat_ranges,
)
from starloom.llm.row_tables import scatter_add_rows, aligned_zeros

# Each feature uses the symbols at these distances before the predicted one: two n-grams and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_BATCH = 4096
_SLOTS_PER_BLOCK = 4096
_LISTED_MASSES = 2**17

# A 16-bit count below this cannot overflow, even if every feature of every token in a batch increments it.
_CARRY = 2**15

# A feature's hash is a random constant plus random odd multiples of its symbols, then multiplied by a per-class factor.
_HASH_MULTIPLIERS = (
    mix_hash(np.arange(1, 8 * len(FEATURES) + 1, dtype=np.uint64))
    .astype(np.uint32)
    .reshape(-1, 8)
    | 1
)


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: run-length encoded prior ``masses``, with run offsets in ``starts``, and context ``weights``."""

    masses: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, width: int, slots: int, repeats: np.ndarray | int = 1
    ) -> "MaxEnt":
        """Create a model that predicts symbols in proportion to ``masses``, each shared by ``repeats`` symbols."""
        return cls(
            masses,
            sizes_to_offsets(np.broadcast_to(repeats, len(masses))),
            np.zeros((slots, width), np.float32),
        )

    def predictor(self) -> "Predictor":
        """Snapshot the current weights as a ``Predictor`` for repeated inference."""
        multipliers = aligned_zeros(self.weights.shape, self.weights.dtype.type)
        return Predictor(
            self.masses,
            self.starts,
            np.exp(self.weights, out=multipliers),
            bool(self.weights.any()),
        )

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Call ``Predictor.log_probabilities`` on a single-use predictor."""
        return self.predictor().log_probabilities(symbols, offsets)

    def tally(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the observed and expected counts for these rows to ``counts``, in place. See ``GradientAccumulator``."""
        accumulator = GradientAccumulator(self.predictor())
        accumulator.add(symbols, offsets)
        counts += np.concatenate(list(accumulator.blocks()), axis=1)

    def move(self, block_index: int, deltas: np.ndarray) -> None:
        """Add the flattened ``deltas`` to a block of weights, in place."""
        weights = self.weights[
            block_index * _SLOTS_PER_BLOCK : (block_index + 1) * _SLOTS_PER_BLOCK
        ]
        weights += deltas.reshape(weights.shape)


@dataclass(frozen=True)
class Predictor:
    """A ``MaxEnt`` with ``exp(weights)`` precomputed as ``multipliers``, so inference needs no exponentiation.

    All multipliers are 1 when ``learned`` is false.
    """

    masses: np.ndarray
    starts: np.ndarray
    multipliers: np.ndarray
    learned: bool

    def log_masses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 of each symbol's mass."""
        log_masses = self._first_log_masses.take(symbols, mode="clip")
        cache_misses = np.flatnonzero(symbols >= len(self._first_log_masses))
        log_masses[cache_misses] = self._search_log_masses(symbols[cache_misses])
        return log_masses

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's probability given the preceding symbols in its row."""
        probabilities = np.ones(len(symbols))
        for positions, _, outcomes, scores, totals in self.predictions(
            symbols, offsets
        ):
            probabilities[positions] *= (
                scores.take(np.arange(0, scores.size, scores.shape[1]) + outcomes)
                / totals
            )
        return np.log(probabilities)

    def predictions(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield token positions, weight rows, outcomes, unnormalized scores and their sums, per tree level and batch.

        Small classes use only the start of each slot. The scores are then narrower than the weights, and the
        row indices refer to the table reshaped to the width of the scores.
        """
        context_hashes, (slots, width) = (
            _hash_contexts(symbols, offsets),
            self.multipliers.shape,
        )
        for positions, classes, outcomes, priors, factors in self._levels(symbols):
            table = self.multipliers.reshape(-1, priors.shape[1])
            for start in range(0, len(positions), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                hashes = context_hashes.take(positions[batch], axis=0).T
                rows = (
                    np.multiply(hashes, factors.take(classes[batch]), order="C").astype(
                        np.int64
                    )
                    * slots
                    >> 32
                )
                if table.shape[1] < width:
                    rows *= width // table.shape[1]
                scores = priors.take(classes[batch], axis=0)
                for feature_rows in rows if self.learned else ():
                    scores *= table.take(feature_rows, axis=0)
                yield positions[batch], rows, outcomes[batch], scores, np.einsum(
                    "ij->i", scores
                )

    @cached_property
    def _first_log_masses(self) -> np.ndarray:
        return self._search_log_masses(np.arange(min(self.starts[-1], _LISTED_MASSES)))

    def _search_log_masses(self, symbols: np.ndarray) -> np.ndarray:
        return np.log10(self.masses).take(
            np.searchsorted(self.starts, symbols, "right") - 1
        )

    def _levels(self, symbols: np.ndarray) -> Iterator[tuple]:
        """Traverse the classes containing these symbols level by level, batching classes of similar size.

        Each iteration yields the positions of the tokens that have not reached a leaf, each token's class and child
        index, and each class's child priors and hash factor.
        """
        positions, distinct, offsets = _group_by_symbol(symbols)
        starts, counts, classes = (
            offsets[:-1],
            np.diff(offsets),
            np.zeros(len(distinct), np.int64),
        )
        lows = self.starts[:1]
        highs = self.starts[-1:]
        widths = _narrower_widths(self.multipliers.shape[1])
        while len(distinct):
            class_widths = widths.take(
                np.searchsorted(widths, highs - lows), mode="clip"
            )
            child_lows, child_highs = np.empty((2, len(distinct)), np.int64)
            for width in np.unique(class_widths):
                class_mask = class_widths == width
                members = np.flatnonzero(class_mask.take(classes))
                edges, priors = self._split(lows[class_mask], highs[class_mask], width)
                edge_indices = (
                    np.searchsorted(edges.ravel(), distinct[members], "right") - 1
                )
                child_lows[members], child_highs[members] = edges.take(
                    edge_indices
                ), edges.take(edge_indices + 1)
                token_classes, outcomes = (
                    np.repeat(x, counts[members])
                    for x in np.divmod(edge_indices, width + 1)
                )
                factors = (
                    combine_hashes(lows[class_mask], highs[class_mask]).astype(
                        np.uint32
                    )
                    | 1
                )
                yield positions.take(
                    concat_ranges(starts[members], counts[members])
                ), token_classes, outcomes, priors, factors
            non_leaf = np.flatnonzero(child_highs - child_lows > 1)
            is_class_start = np.diff(child_lows[non_leaf], prepend=-1) > 0
            distinct, starts, counts, classes = (
                distinct[non_leaf],
                starts[non_leaf],
                counts[non_leaf],
                np.cumsum(is_class_start) - 1,
            )
            lows = child_lows[non_leaf[is_class_start]]
            highs = child_highs[non_leaf[is_class_start]]

    def _split(
        self, lows: np.ndarray, highs: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each class's child boundaries and priors. Children are empty only if there are too few symbols."""
        cumulative_mass = np.append(0, np.cumsum(self.masses * np.diff(self.starts)))
        lows, highs, steps = lows[:, None], highs[:, None], np.arange(width + 1)
        low_mass, high_mass = (
            np.interp(bounds, self.starts, cumulative_mass) for bounds in (lows, highs)
        )
        edges = np.minimum(lows + steps, highs)
        wide = np.flatnonzero(highs - lows > width)
        quantiles = np.interp(
            low_mass[wide] + (high_mass - low_mass)[wide] * steps / width,
            cumulative_mass,
            self.starts,
        )
        shifts = np.maximum.accumulate(
            np.rint(quantiles).astype(np.int64) - edges[wide], axis=1
        )
        edges[wide] += np.minimum(shifts, (highs - lows)[wide] - width)
        priors = np.diff(np.interp(edges, self.starts, cumulative_mass)) / (
            high_mass - low_mass
        )
        return edges, priors.astype(self.multipliers.dtype)


@dataclass(frozen=True)
class PredictorPickleProxy:
    """Pickles a ``model`` and is unpickled as its predictor, so neither sender nor receiver keeps both tables."""

    model: MaxEnt

    def __reduce__(self) -> tuple:
        return MaxEnt.predictor, (self.model,)


class GradientAccumulator:
    """Accumulates the observed count of each feature-outcome pair and its expected count under ``predictor``.

    Their difference is the gradient of the log-likelihood. Observed counts are stored in 16 bits; for the few that
    would overflow, each carry is recorded separately.
    """

    def __init__(self, predictor: Predictor):
        self._predictor = predictor
        self._observed = np.zeros(predictor.multipliers.shape, np.uint16)
        self._expected = aligned_zeros(
            predictor.multipliers.shape, predictor.multipliers.dtype.type
        )
        self._carried = []

    def add(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Accumulate counts for every token in these rows."""
        for _, rows, outcomes, scores, totals in self._predictor.predictions(
            symbols, offsets
        ):
            scores *= (1 / totals)[:, None]
            for feature_rows in rows:
                scatter_add_rows(
                    self._expected.reshape(-1, scores.shape[1]), feature_rows, scores
                )
            self._observe((rows * scores.shape[1] + outcomes).ravel())

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield the observed and expected counts for each block of weights."""
        carry_blocks, carry_indices = np.divmod(
            np.array(self._carried, np.int64),
            _SLOTS_PER_BLOCK * self._observed.shape[1],
        )
        for block_index, start in enumerate(
            range(0, len(self._observed), _SLOTS_PER_BLOCK)
        ):
            block = np.stack(
                [
                    counts[start : start + _SLOTS_PER_BLOCK]
                    for counts in (self._observed, self._expected)
                ]
            )
            np.add.at(
                block.reshape(-1), carry_indices[carry_blocks == block_index], _CARRY
            )
            yield block

    def _observe(self, indices: np.ndarray) -> None:
        observed = self._observed.reshape(-1)
        carry_indices = indices[observed.take(indices) >= _CARRY]
        if len(carry_indices):
            carry_indices = np.unique(carry_indices)
            observed[carry_indices] -= _CARRY
            self._carried += carry_indices.tolist()
        np.add.at(observed, indices, np.uint16(1))


def weight_changes(counts: np.ndarray, rate: float, damping: float) -> np.ndarray:
    """Compute the gradient ascent step from accumulated ``counts``, scaled per weight by its curvature.

    ``damping`` shrinks the updates to rarely observed weights.
    """
    observed, expected = counts.reshape(2, -1)
    return rate * (observed - expected) / ((observed + expected) / 2 + damping)


def _narrower_widths(width: int) -> np.ndarray:
    """Return the even widths obtained by halving ``width`` up to three times, and ``width`` itself, in ascending order."""
    return np.array(
        [width // divisor for divisor in (8, 4, 2) if width % (2 * divisor) == 0]
        + [width]
    )


def _group_by_symbol(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token positions sorted by symbol, the distinct symbols, and the offsets of each symbol's group."""
    bits = len(symbols).bit_length()
    keys = np.sort(symbols.astype(np.int64) << bits | np.arange(len(symbols)))
    group_starts = np.flatnonzero(np.diff(keys >> bits, prepend=-1) > 0)
    return (
        keys & ((1 << bits) - 1),
        keys[group_starts] >> bits,
        np.append(group_starts, len(keys)),
    )


def _hash_contexts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash per token and feature. Positions before the start of a text use a reserved padding symbol."""
    lagged = [symbols.astype(np.uint32) + 1]
    row_starts = offsets[offsets < len(symbols)]
    for _ in range(max(map(max, FEATURES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][row_starts] = 0
    hashes = [
        sum(
            (factors[distance] * lagged[distance] for distance in distances), factors[0]
        )
        for factors, distances in zip(_HASH_MULTIPLIERS, FEATURES)
    ]
    return np.stack(hashes, axis=1)
