"""Classifier chains (Read et al. 2011) of logistic regressions on sparse counts and a few dense features."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np

# Minimum G statistic for selecting a term as a feature; corresponds to a p-value of about 1e-4.
MIN_G_STATISTIC = 15.0
# Minimum ratio of a selected term's relative document frequency inside a category to that outside it.
MIN_LIFT = 4.0
NEWTON_STEPS, GRADIENT_STEPS = 30, 30


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def where(self, mask: np.ndarray) -> SparseMatrix:
        """Return a matrix of the same shape with only the entries selected by ``mask``."""
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


def g_test(
    positive_counts: Any,
    negative_counts: Any,
    n_positive: float,
    n_negative: float,
    log: Callable = np.log,
) -> tuple:
    """Return each term's G statistic and whether it passes the feature selection thresholds.

    The counts of positive and negative documents containing each term may be NumPy arrays or Spark columns.
    """
    total = n_positive + n_negative + 1e-9
    doc_freq = positive_counts + negative_counts
    contingency_cells = (
        (positive_counts, doc_freq * n_positive),
        (negative_counts, doc_freq * n_negative),
        (n_positive - positive_counts, (total - doc_freq) * n_positive),
        (n_negative - negative_counts, (total - doc_freq) * n_negative),
    )
    statistic = 2 * sum(
        observed * log((observed + 1e-9) / (marginal_product / total + 1e-9))
        for observed, marginal_product in contingency_cells
    )
    return statistic, (statistic >= MIN_G_STATISTIC) & (
        positive_counts * n_negative >= MIN_LIFT * negative_counts * n_positive
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _newton_step(
    features: SparseMatrix,
    curvature: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximate the Newton step using conjugate gradients with a diagonal (Jacobi) preconditioner."""
    features_t = features.transposed()
    diagonal = (
        features_t._replace(values=features_t.values**2).times(curvature) + penalty
    )
    step = np.zeros_like(gradient)
    direction = 0.0
    residual = gradient
    prev_rho = 1.0
    for _ in range(GRADIENT_STEPS):
        if residual @ residual <= 1e-3 * (gradient @ gradient):
            break
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        prev_rho = rho
        hessian_product = (
            features_t.times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = rho / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
    return step


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    train_mask: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return the weights minimising log loss on ``train_mask`` rows plus the L2 term ``penalty @ weights**2 / 2``."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            train_mask @ np.logaddexp(0, (1 - 2 * targets) * features.times(weights))
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features.times(weights))
        gradient = (
            features.transposed().times(train_mask * (probabilities - targets))
            + penalty * weights
        )
        step = _newton_step(
            features,
            train_mask * probabilities * (1 - probabilities),
            penalty,
            gradient,
        )
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-6 * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


class ChainClassifier(NamedTuple):
    """Binary classifier for one category. Dense inputs are shared features, then earlier categories' probabilities."""

    term_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, terms: SparseMatrix, dense: np.ndarray, labels: np.ndarray
    ) -> ChainClassifier:
        """Fit on the rows labelled 0 or 1. If there are no positive rows, the model always predicts probability 0."""
        is_positive = labels == 1
        is_negative = labels == 0
        (n_rows, n_terms), train_mask = terms.shape, is_positive | is_negative
        if not is_positive.any():
            return cls(np.zeros(n_terms), np.zeros(dense.shape[1]), -np.inf)
        counts = [
            np.bincount(terms.columns, class_mask[terms.rows], n_terms)
            for class_mask in (is_positive, is_negative)
        ]
        statistic, is_selected = g_test(*counts, is_positive.sum(), is_negative.sum())
        selected_terms = terms.where(
            train_mask[terms.rows] & is_selected[terms.columns]
        )
        mean = dense[train_mask].mean(axis=0)
        scale = dense[train_mask].std(axis=0) + 0.05
        dense_block = np.column_stack([(dense - mean) / scale, np.ones(n_rows)])
        rows, columns = np.nonzero(dense_block * train_mask[:, None])
        entries = map(
            np.append,
            selected_terms[:3],
            (rows, n_terms + columns, dense_block[rows, columns]),
        )
        # Terms that barely passed the G-test may be false positives, so they get the strongest regularisation.
        penalty = (
            np.concatenate(
                [
                    (MIN_G_STATISTIC / np.maximum(statistic, 1)) ** 2,
                    np.ones(len(mean)),
                    [0.0],
                ]
            )
            + 1e-2
        )
        weights = fit_logistic(
            SparseMatrix(*entries, (n_rows, len(penalty))),
            is_positive.astype(float),
            train_mask,
            penalty,
        )
        dense_weights = weights[n_terms:-1] / scale
        return cls(weights[:n_terms], dense_weights, weights[-1] - mean @ dense_weights)

    def predict(self, terms: SparseMatrix, dense: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each row."""
        return _sigmoid(
            terms.times(self.term_weights) + dense @ self.dense_weights + self.bias
        )


def predict_out_of_fold(
    terms: SparseMatrix, dense: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a classifier trained on the other folds."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        probabilities[held_out] = ChainClassifier.fit(
            terms, dense, np.where(held_out, np.nan, labels)
        ).predict(terms, dense)[held_out]
    return probabilities


def fit_chain(
    terms: SparseMatrix, dense: np.ndarray, labels: list[np.ndarray], folds: np.ndarray
) -> list[ChainClassifier]:
    """Fit one classifier for each array in ``labels``, in order.

    Later classifiers are trained on out-of-fold probabilities of the earlier categories, so their training inputs
    have the same uncertainty as their inputs at inference time.
    """
    classifiers = []
    for category_labels in labels:
        classifiers.append(ChainClassifier.fit(terms, dense, category_labels))
        if len(classifiers) < len(labels):
            dense = np.column_stack(
                [dense, predict_out_of_fold(terms, dense, category_labels, folds)]
            )
    return classifiers


def predict_chain(
    classifiers: list[ChainClassifier], terms: SparseMatrix, dense: np.ndarray
) -> np.ndarray:
    """Return the predicted probabilities, with one column per category."""
    for classifier in classifiers:
        dense = np.column_stack([dense, classifier.predict(terms, dense)])
    return dense[:, -len(classifiers) :]
