"""Tests for the per-task kernel row cache."""

import numpy as np

from shardlearn.operators.svm.kernels import Kernel
from shardlearn.operators.svm.smo import _make_kernel_row_getter
from tests.test_svm_kernel_sums import measure_peak_memory


def test_kernel_row_cache_is_limited_to_64_mib():
    get_kernel_row = _make_kernel_row_getter(
        Kernel("rbf"), np.random.default_rng(0).random((4096, 3))
    )
    diagonal, peak_bytes = measure_peak_memory(
        lambda: [get_kernel_row(i)[i] for i in range(4096)]
    )
    np.testing.assert_allclose(diagonal, 1)
    assert peak_bytes < 66 * 2**20
