"""SuperMinHash signatures of word-shingle sets (Ertl, "SuperMinHash", 2017).

Each element ranks the signature slots by its own random permutation, and its hash value for a slot is that rank plus
a random fraction. Each slot keeps the minimum. Since no element ranks two slots first, the slots sample more distinct
elements than independent hashes would, and two signatures estimate the Jaccard similarity with lower variance.
"""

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
from starloom.llm.texts import TextBuffer

_EMPTY_SLOT = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct shingles. A text shorter than ``width`` words is one shingle."""
    words = TextBuffer(pc.ascii_lower(texts)).words()
    shingles = words.ngrams(width)
    _, is_duplicate = repeats(combine_hashes(words.owners, shingles))
    keep_mask = ~is_duplicate & (
        words.remaining >= np.minimum(words.counts, width)[words.owners]
    )
    return shingles[keep_mask], sizes_to_offsets(row_sums(keep_mask, words.bounds))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return each set's minimum hash value per slot, encoded as the rank times 2**32 plus a 32-bit fraction.

    Permutations are generated for all elements at once, one Fisher-Yates step at a time. A set stops early once all
    its slots are filled, since later ranks cannot lower a minimum. Large sets stop after the first step.
    """
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT)
    set_indices = sizes_to_row_indices(np.diff(offsets))
    swap_indices, hash_values = _draw_permutation_step(elements, 0, num_slots)
    np.minimum.at(
        signatures.reshape(-1), set_indices * num_slots + swap_indices, hash_values
    )
    has_empty_slots = signatures.max(axis=1) == _EMPTY_SLOT
    elements, set_indices, swap_indices = (
        values[has_empty_slots[set_indices]]
        for values in (elements, set_indices, swap_indices)
    )

    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * num_slots
    permutations[row_offsets + swap_indices] = 0
    active_sets = np.unique(set_indices)
    for rank in range(1, num_slots):
        if not len(active_sets):
            break
        swap_indices, hash_values = _draw_permutation_step(elements, rank, num_slots)
        swap_indices += row_offsets
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + permutations[swap_indices],
            hash_values,
        )
        permutations[swap_indices] = permutations[row_offsets + rank]
        still_active = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not still_active.all():
            has_empty_slots[active_sets] = still_active
            active = has_empty_slots[set_indices]
            elements, set_indices, row_offsets, active_sets = (
                elements[active],
                set_indices[active],
                row_offsets[active],
                active_sets[still_active],
            )
    return signatures


def _draw_permutation_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in ``[rank, num_slots)`` and its hash value for the slot there."""
    random_bits = combine_hashes(elements, rank)
    swap_indices = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
    hash_values = random_bits & 0xFFFFFFFF | rank << 32
    return swap_indices.view(np.int64), hash_values.view(np.int64)
