"""Tests for training on large groups with explicit features by pooling rows into weighted samples."""

import numpy as np
from shardlearn.operators.svm.interior import solve_central_path
from shardlearn.plans.iteration import Block
from tests.support import to_pandas
from tests.test_svm import QUADRATIC_SETTINGS, make_noisy_classes


def test_weighted_rows_are_equivalent_to_duplicated_rows():
    (features, labels), counts = make_noisy_classes(60, 0), np.arange(60) % 7 + 1
    weighted = Block(features, labels, counts=counts)
    duplicated = Block(features.repeat(counts, 0), labels.repeat(counts))
    paths = solve_central_path(QUADRATIC_SETTINGS, weighted), solve_central_path(
        QUADRATIC_SETTINGS, duplicated
    )
    np.testing.assert_allclose(paths[0].solution(), paths[1].solution(), atol=1e-5)
    np.testing.assert_allclose(
        paths[0].coefs(weighted).repeat(counts), paths[1].coefs(duplicated), atol=1e-3
    )
