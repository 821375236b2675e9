"""SVM kernels (linear, RBF, polynomial and sigmoid) and training settings."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

from shardlearn.functions.arrow import ArrowData, first_value
from shardlearn.functions.nearest import iter_chunk_slices, squared_norms

KERNEL_NAMES = ("linear", "rbf", "poly", "sigmoid")
KERNEL_TYPE = "struct<name: string, gamma: double, degree: int, coef0: double>"
# Kernel sums process this many vectors at a time, so that the values stay in the CPU cache.
TILE_VECTORS = 512


@dataclass(frozen=True)
class Kernel:
    """A kernel function that measures the similarity of vectors u and v.

    ``linear``: u.v; ``rbf``: exp(-gamma |u - v|^2); ``poly``: (gamma u.v + coef0)^degree;
    ``sigmoid``: tanh(gamma u.v + coef0).
    """

    name: str
    gamma: float = 2.0
    degree: int = 1
    coef0: float = 0.0

    def __post_init__(self):
        if self.name not in KERNEL_NAMES:
            raise ValueError(
                f"unknown kernel {self.name!r}; choose one of {', '.join(KERNEL_NAMES)}"
            )
        if self.degree < 0:
            raise ValueError(f"degree must not be negative, but is {self.degree}")

    @property
    def is_semidefinite(self) -> bool:
        """Whether the kernel is positive semidefinite, which makes training a convex problem."""
        if self.name == "poly":
            return self.gamma > 0 and self.coef0 >= 0
        return self.name == "linear" or (self.name == "rbf" and self.gamma > 0)

    def _of_products(self, products: np.ndarray) -> np.ndarray:
        """Convert dot products to kernel values in place."""
        if self.name == "linear":
            return products
        products = products.astype(np.float64, copy=False)
        products *= self.gamma
        products += self.coef0
        if self.name == "sigmoid":
            return np.tanh(products, out=products)
        products **= self.degree
        return products

    def matrix(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        vector_norms: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the kernel matrix of ``rows`` and ``vectors``, optionally reusing the vectors' squared norms."""
        products = rows @ vectors.T
        if self.name != "rbf":
            return self._of_products(products)
        products -= squared_norms(rows)[:, None] / 2
        products -= (
            squared_norms(vectors) if vector_norms is None else vector_norms
        ) / 2
        products *= 2 * self.gamma
        return np.exp(products, out=products)

    def diagonal(self, rows: np.ndarray) -> np.ndarray:
        """Return the diagonal of the kernel matrix of ``rows``."""
        return (
            np.ones(len(rows))
            if self.name == "rbf"
            else self._of_products(squared_norms(rows))
        )

    def weighted_sum(
        self, rows: np.ndarray, vectors: np.ndarray, coefs: np.ndarray
    ) -> np.ndarray:
        """Sum each row's kernel values over ``vectors``, weighted by ``coefs``."""
        nonzero_indices = np.flatnonzero(coefs)
        sums = np.zeros(len(rows))
        augmented_rows = self._extended(rows, of_vectors=False)
        for start in range(0, len(nonzero_indices), TILE_VECTORS):
            tile = nonzero_indices[start : start + TILE_VECTORS]
            factors = np.ascontiguousarray(
                self._extended(vectors[tile], of_vectors=True).T
            )
            for chunk in iter_chunk_slices(len(rows), len(tile)):
                products = augmented_rows[chunk] @ factors
                values = (
                    np.exp(products, out=products)
                    if self.name == "rbf"
                    else self._of_products(products)
                )
                sums[chunk] += values @ coefs[tile]
        return sums

    def _extended(self, points: np.ndarray, of_vectors: bool) -> np.ndarray:
        """For the RBF kernel, append two columns so that a row-vector dot product gives the full exponent."""
        if self.name != "rbf":
            return points
        norm_term = -self.gamma * squared_norms(points)
        ones = np.ones(len(points))
        return np.column_stack(
            [2 * self.gamma * points, ones, norm_term]
            if of_vectors
            else [points, norm_term, ones]
        )

    def explicit_size(self, n_features: int) -> float:
        """Return the dimension of the kernel's explicit feature map, or infinity if it has none."""
        if self.name == "linear":
            return n_features
        if (
            self.name == "poly"
            and self.degree > 0
            and self.gamma > 0
            and self.coef0 >= 0
        ):
            return math.comb(n_features + self.degree, self.degree)
        return math.inf

    def explicit_features(self, rows: np.ndarray) -> np.ndarray:
        """Apply the explicit feature map: the identity for ``linear``, or weighted monomials for ``poly``."""
        if self.name == "linear":
            return rows
        factors = np.column_stack(
            [math.sqrt(self.gamma) * rows, np.full(len(rows), math.sqrt(self.coef0))]
        )
        monomials = np.array(
            list(combinations_with_replacement(range(factors.shape[1]), self.degree))
        ).T
        power = factorial_product = np.ones(monomials.shape[1])
        for prev_indices, indices in pairwise(monomials):
            power = np.where(indices == prev_indices, power + 1, 1)
            factorial_product = factorial_product * power
        products = reduce(np.multiply, (factors[:, indices] for indices in monomials))
        return products * np.sqrt(math.factorial(self.degree) / factorial_product)


def kernel_column(kernel: Kernel, gamma: Column | None = None) -> Column:
    """Convert a kernel to a struct column for storage with a model. ``gamma`` overrides ``kernel.gamma``."""
    return struct(
        lit(kernel.name).alias("name"),
        (lit(kernel.gamma) if gamma is None else gamma).cast("double").alias("gamma"),
        lit(kernel.degree).alias("degree"),
        lit(float(kernel.coef0)).alias("coef0"),
    )


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters: the kernel and the ``cost`` (C) per unit of margin violation."""

    kernel: Kernel
    cost: float = 1.0

    def __post_init__(self):
        if not self.cost > 0:
            raise ValueError(f"cost must be positive, not {self.cost}")

    def for_group(self, rows: ArrowData) -> SvmSettings:
        """Return these settings, overridden by the group's ``cost`` and ``gamma`` columns if present."""
        overrides = {
            name: float(first_value(rows, name))
            for name in ("cost", "gamma")
            if name in rows.column_names
        }
        return SvmSettings(
            replace(self.kernel, gamma=overrides.get("gamma", self.kernel.gamma)),
            overrides.get("cost", self.cost),
        )
