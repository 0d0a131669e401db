"""Compare the members of a tile: a partition of an LSH band bucket that is small enough for one task.

Rows arrive sorted by ``tile`` and then by ``side``. Only members of different ``group``s are compared, and only in
the first band in which their sketches match, so that no pair is verified again in another band. Pairs stay local
to the task, which returns either the members that need exact verification or a spanning forest of the verified edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    split_by_budget,
    sizes_to_offsets,
    from_binary,
    mix_hash,
    concat_ranges,
    row_sums,
    to_binary,
)
from starloom.llm.components import UnionFind
from starloom.llm.superminhash import shingle_sets, compute_signatures

# Within a tile, LEFT members are paired with RIGHT members, and BOTH members are paired with all the others.
LEFT, RIGHT, BOTH = range(3)

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Similarity:
    """The Jaccard threshold for near-duplicates, and the sketch and LSH parameters used to find them.

    With the defaults, banding and the sketch estimate together miss about three in a million pairs whose similarity
    is exactly ``percent``, and far fewer above it. A lower ``percent`` needs more or narrower bands.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 5

    @property
    def slots(self) -> int:
        """The sketch size in bytes. A sketch keeps the low byte of each signature slot."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching slots for exact verification: five standard deviations below the expected count."""
        threshold = self.percent / 100
        return self.slots * threshold - 5 * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )

    def sketch(self, texts: pa.Array, with_sets: bool = False) -> list:
        """Return the size, 128-bit fingerprint and sketch of each text's shingle set, and optionally the set itself."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        row_indices = np.arange(len(offsets))
        fingerprints = np.column_stack(
            [
                row_sums(hashes, offsets, np.uint64)
                for hashes in (shingles, mix_hash(shingles))
            ]
        )
        sketches = compute_signatures(shingles, offsets, self.slots).astype(np.uint8)
        columns = [
            np.diff(offsets),
            to_binary(fingerprints.ravel(), 2 * row_indices),
            to_binary(sketches.ravel(), self.slots * row_indices),
        ]
        if with_sets:
            sorted_sets = [
                np.sort(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            columns.append(to_binary(np.concatenate(sorted_sets), offsets))
        return columns

    def shortlist(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the members whose sketch is similar to that of another member of the same tile."""
        for members in _align_batches_to_tiles(batches):
            is_candidate = np.zeros(len(members), bool)
            for left, right in self._candidates(members):
                is_candidate[left] = is_candidate[right] = True
            yield members.drop_columns(["n_shingles", "sketch"]).filter(is_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the groups of members whose exact Jaccard similarity meets the threshold, skipping already connected groups."""
        for members in _align_batches_to_tiles(batches):
            shingles, offsets = from_binary(members["shingles"], np.uint64)
            sets = np.split(shingles, offsets[1:-1])
            groups = members["group"].to_pylist()
            union_find = UnionFind()
            for left_indices, right_indices in self._candidates(members):
                for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                    disconnected = union_find.find(groups[left]) != union_find.find(
                        groups[right]
                    )
                    if disconnected and self._similar(sets[left], sets[right]):
                        union_find.union(groups[left], groups[right])
            yield union_find.links()

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _candidates(
        self, members: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sketches = from_binary(members["sketch"], np.uint8)[0].reshape(-1, self.slots)
        sizes = members["n_shingles"].to_numpy()
        bands = members["band"].to_numpy()
        for left, right in _candidate_pairs(members):
            passes_size_filter = 100 * np.minimum(
                sizes[left], sizes[right]
            ) >= self.percent * np.maximum(sizes[left], sizes[right])
            left = left[passes_size_filter]
            right = right[passes_size_filter]
            slot_matches = sketches[left] == sketches[right]
            passes_sketch_filter = (
                np.bitwise_count(np.packbits(slot_matches, axis=1)).sum(axis=1)
                >= self.least_agreement
            )
            left = left[passes_sketch_filter]
            right = right[passes_sketch_filter]
            first_band = (
                slot_matches[passes_sketch_filter]
                .reshape(-1, self.bands, self.band_slots)
                .all(axis=2)
                .argmax(axis=1)
            )
            is_first_band = first_band == bands[left]
            yield left[is_first_band], right[is_first_band]


def _candidate_pairs(
    members: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of the pairs to compare, in batches."""
    tiles, sides, groups = (
        members[name].to_numpy() for name in ("tile", "side", "group")
    )
    row_indices = np.arange(len(members))
    start = np.searchsorted(tiles, tiles, "left")
    end = np.searchsorted(tiles, tiles, "right")
    left_cumsum = sizes_to_offsets(sides == LEFT)
    right_starts = np.select(
        [sides == LEFT, sides == BOTH],
        [start + left_cumsum[end] - left_cumsum[start], row_indices + 1],
        end,
    )
    pair_counts = end - right_starts
    for chunk in split_by_budget(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        is_cross_group = groups[left] != groups[right]
        yield left[is_cross_group], right[is_cross_group]


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending
