"""Scatter-add into the rows of a contiguous floating-point table that is far larger than the CPU cache."""

import math

import numpy as np

_CACHE_LINE_BYTES = 64
_MARKER_SLOTS = 2**16


def aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that each row spans as few cache lines as possible."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Compute ``np.add.at(table, row_indices, values)``, mostly with whole-row writes. The row width must be even.

    Each update writes its index to the marker slot of its target row. Updates whose marker is not overwritten target
    distinct rows and are added as whole rows. The colliding updates fall back to ``np.add.at``, two elements at a time.
    """
    update_indices = np.arange(
        len(row_indices), dtype=np.min_scalar_type(len(row_indices))
    )
    slots = row_indices & (_MARKER_SLOTS - 1)
    markers = np.empty(_MARKER_SLOTS, update_indices.dtype)
    markers[slots] = update_indices
    owns_slot = markers.take(slots) == update_indices
    distinct_updates = np.flatnonzero(owns_slot)
    colliding_updates = np.flatnonzero(~owns_slot)

    target_rows = row_indices.take(distinct_updates)
    row_dtype = f"V{table.shape[1] * table.itemsize}"
    sums = table.take(target_rows, axis=0)
    sums += values.take(distinct_updates, axis=0)
    table.view(row_dtype).put(target_rows, sums.view(row_dtype))

    pairs_per_row = table.shape[1] // 2
    pair_indices = (row_indices.take(colliding_updates) * pairs_per_row)[
        :, None
    ] + np.arange(pairs_per_row)
    np.add.at(
        _as_complex_view(table),
        pair_indices.ravel(),
        _as_complex_view(values.take(colliding_updates, axis=0)),
    )


def _as_complex_view(array: np.ndarray) -> np.ndarray:
    """Return a flat view that reinterprets each pair of adjacent floats as one complex number."""
    return array.reshape(-1).view(f"c{2 * array.itemsize}")
