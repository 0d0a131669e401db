"""Tests for row-wise scatter-add, using ``np.add.at`` as the reference."""

import numpy as np
import pytest

from starloom.llm.row_tables import scatter_add_rows, aligned_zeros


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("width", [2, 8, 18, 32])
def test_scatter_add_accumulates_duplicate_indices(width, dtype):
    rng = np.random.default_rng(width)
    actual = aligned_zeros((70_000, width), dtype)
    expected = actual.copy()
    for indices in (
        rng.zipf(1.3, 900) % 500,
        np.full(70, 69_999),
        rng.permutation(70_000),
        np.arange(0),
    ):
        values = rng.integers(-9, 9, (len(indices), width)).astype(dtype)
        scatter_add_rows(actual, indices, values)
        np.add.at(expected, indices, values)
        assert np.array_equal(actual, expected)
    assert actual.ctypes.data % 64 == 0
