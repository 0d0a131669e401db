"""Plan sequence packing using only the histogram of piece lengths (based on Krell et al., 2021).

Plan size and planning time depend on the window size, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, bins: int = 256
) -> list[PackingPattern]:
    """Return patterns that pack every piece. ``histogram[n]`` counts pieces of length n; its last index is the window.

    Lengths are rounded up into ``bins`` equal-width bins. All combinations of up to ``depth`` binned lengths that fill
    the window are enumerated, and non-negative least squares gives the repeat count of each. The counts are rounded,
    and the combinations are mapped to exact lengths while matching pieces remain. The rest are packed greedily.
    """
    window = len(histogram) - 1
    bin_width = math.ceil(window / bins)
    state = _PackingState(histogram)
    for combination, repeats in solve_repeats(histogram, bin_width, depth):
        while repeats and (pieces := state.matching(combination, bin_width)):
            repeats -= state.take(pieces, repeats)
    while pieces := state.greedy_fill():
        state.take(pieces, math.inf)
    return state.patterns


def solve_repeats(
    histogram: np.ndarray, bin_width: int, depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return combinations of binned lengths with the rounded repeat counts that best reproduce the histogram."""
    capacity = (len(histogram) - 1) // bin_width
    bin_counts = (
        histogram[1 : capacity * bin_width + 1].reshape(capacity, bin_width).sum(axis=1)
    )
    combinations = [
        parts
        for parts in _integer_partitions(capacity, depth, capacity)
        if all(bin_counts[part - 1] for part in parts)
    ]
    packing_matrix = np.zeros((capacity, len(combinations)))
    for column, parts in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(parts) - 1, 1)
    # Scale residuals by Poisson noise, or abundant short pieces would be paired with long ones that do not exist.
    weights = 1 / np.sqrt(np.maximum(bin_counts, 1))
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], bin_counts * weights
        )
    ).astype(np.int64)
    return [
        (combinations[column], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_parts`` non-increasing integers, none above ``max_value``."""
    if not total:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), math.ceil(total / max_parts) - 1, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    residual = target
    tolerance = 1e-9 * np.abs(target @ matrix).max(initial=0)
    while (negative_gradient := residual @ matrix).max(initial=0) > tolerance:
        passive_set = np.union1d(np.flatnonzero(solution), negative_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            candidate = np.linalg.solve(columns.T @ columns, target @ columns)
            current = solution[passive_set]
            if (candidate >= 0).all():
                break
            step_sizes = np.divide(
                current,
                current - candidate,
                out=np.full(len(passive_set), np.inf),
                where=candidate < 0,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        solution[passive_set] = candidate
        previous_residual = residual
        residual = target - columns @ candidate
        if residual @ residual >= previous_residual @ previous_residual:
            break
    return solution


class _PackingState:
    """Tracks the unassigned pieces and the patterns created so far."""

    def __init__(self, histogram: np.ndarray):
        self.counts = histogram.copy()
        self.window = len(histogram) - 1
        self.patterns: list[PackingPattern] = []

    def take(self, pieces: Counter[int], max_repeats: float) -> int:
        """Add a pattern, repeated as often as the remaining pieces allow up to ``max_repeats``, and return that count."""
        repeats = int(
            min(
                max_repeats,
                *(self.counts[length] // count for length, count in pieces.items()),
            )
        )
        for length, count in pieces.items():
            self.counts[length] -= repeats * count
        self.patterns.append(PackingPattern(pieces, repeats))
        return repeats

    def matching(self, combination: tuple[int, ...], bin_width: int) -> Counter[int]:
        """Return exact piece lengths for a combination, or an empty counter if it cannot be filled.

        The last piece may exceed its bin to use the space left over by rounding.
        """
        counts = self.counts.copy()
        pieces = Counter()
        free_space = self.window
        for position, part in enumerate(combination, 1):
            length = _longest_available(
                counts, free_space if position == len(combination) else part * bin_width
            )
            if length <= (part - 1) * bin_width:
                return Counter()
            pieces[length] += 1
            counts[length] -= 1
            free_space -= length
        return pieces

    def greedy_fill(self) -> Counter[int]:
        """Fill one sequence with the longest pieces that fit, ending with one or two that fit exactly if possible."""
        counts = self.counts.copy()
        pieces = Counter()
        free_space = self.window
        while length := _longest_available(counts, free_space):
            if pieces and length < free_space:
                length = _longer_of_exact_pair(counts, free_space) or length
            count = int(min(counts[length], max(free_space // length - 1, 1)))
            pieces[length] += count
            counts[length] -= count
            free_space -= count * length
        return pieces


def _longest_available(counts: np.ndarray, max_length: int) -> int:
    return int(np.flatnonzero(counts[: max_length + 1] > 0).max(initial=0))


def _longer_of_exact_pair(counts: np.ndarray, total: int) -> int:
    pair_counts = np.minimum(counts[: total + 1], counts[total::-1])
    if total % 2 == 0:
        pair_counts[total // 2] //= 2
    return _longest_available(pair_counts, total)
