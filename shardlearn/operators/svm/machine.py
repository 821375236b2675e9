"""Train a single SVM on data that fits in one task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shardlearn.operators.svm.interior import MAX_EXPLICIT_FEATURES, solve_central_path
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.operators.svm.smo import optimise_coefs, compute_midpoint_bias, to_signs
from shardlearn.plans.iteration import Block


class SvmModel(NamedTuple):
    """A fitted SVM with one coefficient and one decision value per training row.

    ``weights`` is set only if the kernel has few explicit features.
    """

    kernel: Kernel
    features: np.ndarray
    coefs: np.ndarray
    bias: float
    decisions: np.ndarray
    weights: np.ndarray | None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return True for each row with a positive decision value."""
        return self.kernel.weighted_sum(rows, self.features, self.coefs) + self.bias > 0


def fit_svm(
    settings: SvmSettings, features: np.ndarray, labels: np.ndarray
) -> SvmModel:
    """Fit an SVM with its bias at the midpoint of the optimal range. Single-class data gives a constant model."""
    kernel = settings.kernel
    signs = to_signs(labels)
    zeros = np.zeros(len(labels))
    n_explicit = kernel.explicit_size(features.shape[1])
    has_weights = n_explicit <= MAX_EXPLICIT_FEATURES
    if labels.all() or not labels.any():
        return SvmModel(
            kernel,
            features,
            zeros,
            float(signs[0]),
            signs,
            np.zeros(n_explicit) if has_weights else None,
        )

    if has_weights:
        coefs, weights, sums = _solve_explicit(
            settings.cost, kernel.explicit_features(features), labels
        )
    else:
        coefs, residuals = optimise_coefs(settings, features, signs, zeros, signs)
        weights, sums = None, signs - residuals
    bias = float(compute_midpoint_bias(signs - sums, signs))
    return SvmModel(kernel, features, coefs, bias, sums + bias, weights)


def _solve_explicit(
    cost: float, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit a linear SVM and return its coefficients, weights and weighted sums.

    With fewer rows than features, the problem is solved in the row space.
    """
    basis = (
        np.linalg.qr(features.T).Q
        if len(features) < features.shape[1]
        else np.eye(features.shape[1])
    )
    block = Block(features @ basis, labels)
    path = solve_central_path(SvmSettings(Kernel("linear"), cost), block)
    weights = basis @ path.solution()[:-1]
    return path.coefs(block), weights, features @ weights
