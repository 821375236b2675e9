"""Sequential minimal optimisation (SMO) within a single task (Platt 1998; Fan, Chen and Lin 2005).

A row's residual is its sign minus its weighted kernel sum. Moving weight from one row's coefficient to that of
a row with a higher residual improves the fit, so a fit is optimal when no such update stays within the bounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count

import numpy as np

from shardlearn.functions.nearest import squared_norms
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.operators.svm.newton import MAX_FREE_ROWS, FreeSet

TOLERANCE = 1e-5
MIN_CURVATURE = 1e-12
# Relative tolerance for snapping a coefficient to its bound; otherwise rounding would leave it counted as free.
ROUNDING = 1e-12
WHOLE_MATRIX_ROWS = 1024
# A task caches 64 MiB of kernel rows, or 256 MiB if it starts with too many free rows for Newton steps.
CACHED_KERNEL_VALUES = 2**23
CACHED_WITHOUT_NEWTON = 2**25
# SMO steps per free row before Newton steps start, and the minimum number of SMO steps between Newton steps.
PATIENCE, STEPS_BETWEEN = 3, 256


def to_signs(labels: np.ndarray) -> np.ndarray:
    """Map true labels to +1 and false labels to -1."""
    return np.where(labels, 1.0, -1.0)


def bounds(signs: np.ndarray, cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lower and upper coefficient bounds. The magnitude of a sign acts as a sample weight."""
    return np.minimum(signs, 0) * cost, np.maximum(signs, 0) * cost


def _make_kernel_row_getter(
    kernel: Kernel, features: np.ndarray, cache_size: int = CACHED_KERNEL_VALUES
) -> Callable[[int], np.ndarray]:
    if len(features) <= WHOLE_MATRIX_ROWS:
        return kernel.matrix(features, features).__getitem__
    column_major = np.asfortranarray(features)
    norms = squared_norms(features)

    @lru_cache(maxsize=max(cache_size // len(features), 2))
    def kernel_row(index: int) -> np.ndarray:
        return kernel.matrix(features[index : index + 1], column_major, norms)[0]

    return kernel_row


def optimise_coefs(
    settings: SvmSettings,
    features: np.ndarray,
    signs: np.ndarray,
    coefs: np.ndarray,
    residuals: np.ndarray,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimised coefficients and residuals.

    Stops when no pair violates optimality by more than ``tolerance``, or after ``max_steps``. When SMO converges
    slowly on a large problem, it only moves violators off their bounds, and Newton steps update all the free rows.
    """
    kernel = settings.kernel
    coefs = coefs.copy()
    residuals = residuals.copy()
    lowest, highest = bounds(signs, settings.cost)
    n_free = np.count_nonzero((lowest < coefs) & (coefs < highest))
    cache_size = (
        CACHED_KERNEL_VALUES if n_free <= MAX_FREE_ROWS else CACHED_WITHOUT_NEWTON
    )
    problem = (
        _make_kernel_row_getter(kernel, features, cache_size),
        kernel.diagonal(features) / 2,
        lowest,
        highest,
    )
    run_smo = partial(_run_smo_steps, *problem, coefs, residuals, tolerance)
    if (
        max_steps is not None
        or len(signs) <= WHOLE_MATRIX_ROWS
        or not kernel.is_semidefinite
    ):
        run_smo(max_steps)
        return coefs, residuals

    free_set, n_steps = FreeSet(kernel, features), 0
    while not run_smo(interval := max(STEPS_BETWEEN, len(free_set.members) // 4)):
        free_indices = np.flatnonzero((lowest < coefs) & (coefs < highest))
        n_steps = n_steps + interval
        if 1 < len(free_indices) <= MAX_FREE_ROWS and n_steps >= PATIENCE * len(
            free_indices
        ):
            free_set.hold(free_indices)
            new_coefs = free_set.step(coefs, residuals, lowest, highest)
            decision_delta = kernel.weighted_sum(features, features, new_coefs - coefs)
            if (new_coefs - coefs) @ (
                residuals - residuals[free_indices].mean() - decision_delta / 2
            ) > 0:
                coefs[:], residuals[:] = new_coefs, residuals - decision_delta
            else:
                free_set.clear()
                n_steps = 0
    return coefs, residuals


def _run_smo_steps(
    kernel_row: Callable[[int], np.ndarray],
    half_diagonal: np.ndarray,
    lowest: np.ndarray,
    highest: np.ndarray,
    coefs: np.ndarray,
    residuals: np.ndarray,
    tolerance: float,
    max_steps: int | None,
) -> bool:
    """Update ``coefs`` and ``residuals`` in place, and return whether they have converged."""
    # Additive masks that exclude coefficients that cannot increase, or decrease, from working set selection.
    up_mask = np.where(coefs < highest, 0, -np.inf)
    down_mask = np.where(coefs > lowest, 0, np.inf)
    for n_steps in count():
        up_residuals = residuals + up_mask
        up = up_residuals.argmax()
        gains = up_residuals[up] - (residuals + down_mask)
        if (
            is_optimal := not gains[gains.argmax()] > tolerance
        ) or n_steps == max_steps:
            return is_optimal
        up_row = kernel_row(up)
        half_curvatures = np.maximum(
            half_diagonal - up_row + half_diagonal[up], MIN_CURVATURE
        )
        down = (gains * np.abs(gains) / half_curvatures).argmax()
        max_increase = highest[up] - coefs[up]
        max_decrease = coefs[down] - lowest[down]
        step = min(
            gains[down] / (2 * half_curvatures[down]), max_increase, max_decrease
        )
        if coefs[up] + step == coefs[up] and step < min(max_increase, max_decrease):
            raise ArithmeticError(
                "the SVM's steps have become smaller than rounding; scale its features"
            )
        coefs[up] = (
            highest[up]
            if max_increase - step <= ROUNDING * abs(coefs[up])
            else coefs[up] + step
        )
        coefs[down] = (
            lowest[down]
            if max_decrease - step <= ROUNDING * abs(coefs[down])
            else coefs[down] - step
        )
        residuals -= step * (up_row - kernel_row(down))
        down_mask[up] = up_mask[down] = 0
        up_mask[up] = 0 if coefs[up] < highest[up] else -np.inf
        down_mask[down] = 0 if coefs[down] > lowest[down] else np.inf


def solve_many(kernels: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Run vectorised SMO on a batch of small kernel matrices and return the optimal residuals."""
    lowest, highest = bounds(signs, cost)
    coefs = np.zeros(signs.shape)
    residuals = signs.astype(float)
    diagonals = np.einsum("pii->pi", kernels)
    active = np.arange(len(signs))
    while len(active):
        up_residuals = np.where(
            coefs[active] < highest[active], residuals[active], -np.inf
        )
        gains = up_residuals.max(axis=1)[:, None] - np.where(
            coefs[active] > lowest[active], residuals[active], np.inf
        )
        unsolved = gains.max(axis=1) > TOLERANCE
        active = active[unsolved]
        gains = gains[unsolved]
        up = up_residuals[unsolved].argmax(axis=1)

        curvatures = (
            diagonals[active] + diagonals[active, up, None] - 2 * kernels[active, up]
        )
        steps = gains / np.maximum(curvatures, MIN_CURVATURE)
        down = (steps * np.abs(gains)).argmax(axis=1)
        step_limit = np.minimum(
            highest[active, up] - coefs[active, up],
            coefs[active, down] - lowest[active, down],
        )
        step = np.minimum(steps[np.arange(len(active)), down], step_limit)
        coefs[active, up] += step
        coefs[active, down] -= step
        residuals[active] -= step[:, None] * (
            kernels[active, up] - kernels[active, down]
        )
    return residuals


def compute_midpoint_bias(residuals: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the midpoint of the range of biases that minimise the hinge loss, along the last axis.

    Each positive row contributes a slope of -1 until the bias passes its residual, and each negative row a slope
    of +1 after that. With p positive rows, the loss is thus flat between the p-th smallest residual and the next.
    """
    sorted_residuals = np.sort(np.where(signs != 0, residuals, np.inf), axis=-1)
    n_positive = (signs > 0).sum(axis=-1, keepdims=True)
    return np.take_along_axis(
        sorted_residuals, n_positive + np.array([-1, 0]), axis=-1
    ).mean(axis=-1)
