"""Tests for the accuracy and peak memory usage of kernel sums over many vectors."""

import tracemalloc

import numpy as np
import pytest

from shardlearn.operators.svm.kernels import Kernel
from tests.brute_force import rbf, sigmoid_kernel


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "kernel, exact", [(Kernel("rbf", 3), rbf(3)), (Kernel("sigmoid"), sigmoid_kernel)]
)
def test_weighted_sum_over_many_vectors_uses_bounded_memory(kernel, exact):
    rng = np.random.default_rng(0)
    features = rng.random((70, 3))
    vectors = rng.random((20_000, 3))
    coefs = rng.integers(-2, 3, 20_000) / 2
    sums, peak_bytes = measure_peak_memory(
        lambda: kernel.weighted_sum(features, vectors, coefs)
    )
    np.testing.assert_allclose(sums, exact(features, vectors) @ coefs, atol=1e-9)
    assert peak_bytes < 2**21


def test_sigmoid_kernel_matrix_is_computed_in_place():
    features = np.random.default_rng(0).random((400, 3))
    kernel_matrix, peak_bytes = measure_peak_memory(
        lambda: Kernel("sigmoid").matrix(features, features)
    )
    np.testing.assert_allclose(kernel_matrix, sigmoid_kernel(features, features))
    assert peak_bytes < 1.5 * kernel_matrix.nbytes
