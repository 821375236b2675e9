"""Exact nearest-neighbour search between two blocks of vectors that fit in a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_VALUES = 2**17


def iter_chunk_slices(
    n_rows: int, values_per_row: int, min_rows: int = 64
) -> Iterator[slice]:
    """Yield consecutive row slices sized so that intermediate results fit in the CPU cache."""
    chunk_size = max(CHUNK_VALUES // max(values_per_row, 1), min_rows)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest points for each query, nearest first.

    Ties go to the lower index. A single-precision matrix product selects every candidate that could be among
    the nearest, allowing for rounding error. Candidate distances are then summed term by term in double precision,
    so identical vectors have a distance of exactly 0.
    """
    k = min(k, len(points))
    eligible_idx = _limit_duplicate_points(points, k)
    points = points[eligible_idx]
    query_factors, point_factors, error_bounds = _approximate_distance_factors(
        queries, points
    )
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for chunk in iter_chunk_slices(
        len(queries), len(points), min_rows=max(points.shape[1] // 2, 32)
    ):
        scores = query_factors[chunk] @ point_factors.T
        candidate_mask = (
            scores
            <= (_kth_smallest_upper_bound(scores, k) + error_bounds[chunk])[:, None]
        )
        query_idx, point_idx = np.divmod(np.flatnonzero(candidate_mask), len(points))
        exact_distances = pair_distances(queries[chunk], points, query_idx, point_idx)
        query_offsets = np.searchsorted(query_idx, np.arange(len(scores)))
        top_k = np.lexsort((exact_distances, query_idx))[
            query_offsets[:, None] + np.arange(k)
        ]
        indices[chunk], distances[chunk] = (
            eligible_idx[point_idx[top_k]],
            exact_distances[top_k],
        )
    return indices, distances


def _limit_duplicate_points(points: np.ndarray, k: int) -> np.ndarray:
    """Return point indices, keeping only the first ``k`` occurrences of each vector if there are many duplicates."""
    norms = np.sort(squared_norms(points))
    if not points.size or not (norms[4 * k :] == norms[: -4 * k]).any():
        return np.arange(len(points))
    row_bytes = np.ascontiguousarray(points).view(f"V{points[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    return np.delete(
        np.arange(len(points)), order[k:][row_bytes[order[k:]] == row_bytes[order[:-k]]]
    )


def _approximate_distance_factors(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two matrices whose product ranks points by distance to each query, plus a per-query error bound."""
    centered = np.concatenate([queries, points]) - points.mean(axis=0)
    factors = np.ones((len(centered), centered.shape[1] + 1), np.float32)
    factors[:, :-1] = centered / (np.abs(centered).max(initial=0) or 1)
    query_factors, point_factors = np.split(factors, [len(queries)])
    query_norms, point_norms = np.split(squared_norms(factors[:, :-1]), [len(queries)])
    point_factors *= -2
    point_factors[:, -1] = point_norms
    float_info = np.finfo(np.float32)
    error_bounds = (
        4
        * (points.shape[1] + 4)
        * (float_info.eps * (query_norms + point_norms.max()) + float_info.tiny)
    )
    return query_factors, point_factors, error_bounds


def _kth_smallest_upper_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a tight upper bound on each row's k-th smallest score: the k-th smallest of ``16 * k`` bucket minima."""
    n_buckets = min(16 * k, scores.shape[1])
    bucket_size = scores.shape[1] // n_buckets
    minima = (
        scores[:, : bucket_size * n_buckets]
        .reshape(len(scores), bucket_size, n_buckets)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def pair_distances(
    queries: np.ndarray,
    points: np.ndarray,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute the Euclidean distance for each ``(query_idx, point_idx)`` pair, summing term by term."""
    squared_distances = np.zeros(len(query_idx))
    if points.shape[1]:
        for chunk in iter_chunk_slices(len(query_idx), points.shape[1]):
            squared_distances[chunk] = np.square(
                queries[query_idx[chunk]] - points[point_idx[chunk]]
            ).cumsum(axis=1)[:, -1]
    return np.sqrt(squared_distances)


def majority_vote(labels: np.ndarray) -> np.ndarray:
    """Return the most frequent label in each row. Ties go to the label that reaches the top count first."""
    running_counts = np.zeros(labels.shape, np.int64)
    for label in np.unique(labels):
        matches = labels == label
        running_counts += matches * matches.cumsum(axis=1)
    return labels[np.arange(len(labels)), running_counts.argmax(axis=1)]
