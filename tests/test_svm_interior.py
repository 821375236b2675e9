"""Tests for the computation performed in an interior-point step."""

import numpy as np
import pytest

from shardlearn.operators.svm import interior
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.plans.iteration import Block


def test_step_computes_one_matrix_vector_product_per_search_direction(monkeypatch):
    points = np.random.default_rng(0).normal(size=(200, 3))
    labels = points[:, 0] * points[:, 1] > points[:, 2] ** 3
    directions = []
    original_along = interior._RowVariables._along
    monkeypatch.setattr(
        interior._RowVariables,
        "_along",
        lambda self, direction: directions.append(direction)
        or original_along(self, direction),
    )
    block = Block(points, labels)
    path = interior.solve_central_path(
        SvmSettings(Kernel("poly", gamma=3, degree=2, coef0=2), cost=100), block
    )
    assert len(directions) == 2 * len(path.steps) > 0
    assert np.array_equal(path.coefs(block), path.coefs(Block(points, labels)))


@pytest.mark.parametrize("degree", [1, 2, 3, 5])
def test_explicit_feature_dot_products_match_kernel_matrix(degree):
    points = np.random.default_rng(1).normal(size=(20, 4))
    kernel = Kernel("poly", gamma=3, degree=degree, coef0=2)
    explicit_features = kernel.explicit_features(points)
    assert np.allclose(
        explicit_features @ explicit_features.T, kernel.matrix(points, points)
    )
