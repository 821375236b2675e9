"""Newton steps on the free coefficients of an SVM (Scheinberg 2006).

When many rows lie close together on the margin, pairwise updates take millions of steps, whereas one linear solve
updates all free coefficients. The free set changes little between steps, so the inverse is updated incrementally.
"""

from __future__ import annotations

import numpy as np

from shardlearn.functions.nearest import iter_chunk_slices
from shardlearn.operators.svm.kernels import Kernel

# The inverse for this many rows takes 128 MiB.
MAX_FREE_ROWS = 4096
# Relative to the mean diagonal. Keeps the system solvable with duplicate rows without changing the optimum.
RIDGE = 1e-7
UPDATE_ROWS = 512


def _subtract_product(matrix: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    for chunk in iter_chunk_slices(len(matrix), len(matrix), UPDATE_ROWS):
        matrix[chunk] -= left[chunk] @ right


class FreeSet:
    """The indices (``members``) of the free rows in ``features``, and the ``inverse`` of their kernel matrix."""

    def __init__(self, kernel: Kernel, features: np.ndarray):
        self.kernel, self.features = kernel, features
        self.ridge = RIDGE * kernel.diagonal(features).mean()
        self.clear()

    def clear(self) -> None:
        """Reset the set, discarding the rounding errors accumulated by incremental updates."""
        self.members, self.inverse = np.zeros(0, int), np.zeros((0, 0))

    def _drop(self, drop_mask: np.ndarray) -> None:
        dropped = self.inverse[drop_mask]
        keep_mask = ~drop_mask
        self.members, self.inverse = (
            self.members[keep_mask],
            self.inverse[np.ix_(keep_mask, keep_mask)],
        )
        _subtract_product(
            self.inverse,
            dropped[:, keep_mask].T,
            np.linalg.solve(dropped[:, drop_mask], dropped[:, keep_mask]),
        )

    def _add(self, indices: np.ndarray) -> None:
        new_rows = self.features[indices]
        cross = self.kernel.matrix(new_rows, self.features[self.members])
        projection = cross @ self.inverse
        schur = (
            self.kernel.matrix(new_rows, new_rows)
            + self.ridge * np.eye(len(indices))
            - projection @ cross.T
        )
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(schur))
        border = np.hstack([-inv_cholesky @ projection, inv_cholesky])
        self.members, self.inverse = np.append(self.members, indices), np.pad(
            self.inverse, (0, len(indices))
        )
        _subtract_product(self.inverse, -border.T, border)

    def hold(self, indices: np.ndarray) -> None:
        """Set the members to ``indices`` and update the inverse."""
        drop_mask = ~np.isin(self.members, indices)
        if 2 * drop_mask.sum() > len(drop_mask):
            self.clear()
        try:
            if len(self.members) and drop_mask.any():
                self._drop(drop_mask)
            new_indices = np.setdiff1d(indices, self.members)
            for start in range(0, len(new_indices), UPDATE_ROWS):
                self._add(new_indices[start : start + UPDATE_ROWS])
        except np.linalg.LinAlgError:
            self.clear()
            matrix = self.kernel.matrix(self.features[indices], self.features[indices])
            matrix[np.diag_indices(len(indices))] += self.ridge
            self.members, self.inverse = indices, np.linalg.inv(matrix)

    def step(
        self,
        coefs: np.ndarray,
        residuals: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> np.ndarray:
        """Return ``coefs`` after a Newton step that equalises the members' residuals.

        The coefficient sum is preserved. A coefficient that reaches a bound during the step is fixed there.
        """
        free_coefs = coefs[self.members]
        lower = lower[self.members]
        upper = upper[self.members]
        gradient = residuals[self.members] - residuals[self.members].mean()
        is_free = np.ones(len(free_coefs), bool)
        # Each constraint (first the sum, then every bound reached) is a rank-one downdate of the inverse.
        downdates = np.empty_like(self.inverse)
        vector = self.inverse.sum(axis=0)
        downdates[0] = vector / np.sqrt(np.abs(vector.sum()))
        direction = self.inverse @ gradient - downdates[0] * (downdates[0] @ gradient)
        for n_constraints in range(1, len(free_coefs)):
            direction = np.where(is_free, direction - direction[is_free].mean(), 0)
            limits = np.where(direction > 0, upper, lower)
            step_sizes = np.divide(
                limits - free_coefs,
                direction,
                out=np.full(len(free_coefs), np.inf),
                where=direction != 0,
            )
            blocking = step_sizes.argmin()
            free_coefs = np.clip(
                free_coefs + min(step_sizes[blocking], 1) * direction, lower, upper
            )
            if not step_sizes[blocking] < 1:
                break
            free_coefs[blocking], is_free[blocking] = limits[blocking], False
            vector = (
                self.inverse[blocking]
                - downdates[:n_constraints, blocking] @ downdates[:n_constraints]
            )
            if not vector[blocking] > 0:
                break
            direction = (1 - step_sizes[blocking]) * (
                direction - vector * (direction[blocking] / vector[blocking])
            )
            downdates[n_constraints] = vector / np.sqrt(vector[blocking])
        new_coefs = coefs.copy()
        new_coefs[self.members] = free_coefs
        return new_coefs
