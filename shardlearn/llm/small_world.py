"""Hierarchical navigable small-world (HNSW) graph for one shard of vectors (Malkov and Yashunin 2020).

Similarity is the inner product. Nodes are numbered in random order, and each layer contains the first ``1 / degree``
of the layer below, so a layer is a plain matrix of neighbor IDs and node 0 is the entry point. Inserts and searches
are batched, with all vectors in a batch traversing the graph in lockstep.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NO_NEIGHBOR = -1
# The batch size is chosen so that a batch gathers about BATCH_VALUES values per neighbor slot.
BATCH_VALUES, MOST_PER_BATCH = 2**14, 128
EXPANSION_BATCH_SIZE = 4


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, neighbor slots) per layer, bottom first. Bottom nodes have ``2 * degree`` slots plus a ring link."""
    shapes = [(n_nodes, 2 * degree + 1)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


def _top_k_by_score(
    scores: np.ndarray, k: int, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return [
        np.take_along_axis(matrix, order, axis=1)
        for matrix in (scores, *aligned_arrays)
    ]


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of distinct ``vectors``, with ``layers`` ordered bottom first. Empty slots hold ``NO_NEIGHBOR``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build a graph from randomly ordered ``vectors``, linking each to ``degree`` of the ``beam`` nearest found."""
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(
            vectors, [np.full(shape, NO_NEIGHBOR, np.int32) for shape in shapes]
        )
        for start, end in pairwise(
            sorted(
                {*range(0, len(vectors), graph._batch), *(size for size, _ in shapes)}
            )
        ):
            graph._insert(np.arange(start, end), degree, beam)
        # Pruning can leave a node with no incoming edges. A ring through all nodes keeps every node reachable.
        graph.layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbors: np.ndarray, degree: int
    ) -> Graph:
        """Reconstruct a graph from the output of :meth:`flat`."""
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(neighbors, np.cumsum(np.prod(shapes, axis=1))[:-1])
        return cls(vectors, [part.reshape(shape) for part, shape in zip(parts, shapes)])

    def flat(self) -> np.ndarray:
        """Flatten the neighbor slots of all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    @property
    def _batch(self) -> int:
        return int(np.clip(BATCH_VALUES // self.vectors.shape[1], 8, MOST_PER_BATCH))

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NEIGHBOR,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
        excluded: np.ndarray | int = NO_NEIGHBOR,
    ) -> np.ndarray:
        """Beam-search a layer until each query's top ``beam`` nodes are all expanded, and return them best first."""
        active = np.arange(len(queries))
        result = np.empty((len(queries), beam), np.int32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NEIGHBOR] = visited[active, np.minimum(excluded, len(layer))] = (
            True
        )
        nodes = np.full(result.shape, NO_NEIGHBOR, np.int32)
        scores = np.full(result.shape, -np.inf)
        unexpanded = np.zeros(result.shape, bool)
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=NO_NEIGHBOR) != 0
            )
            visited[active[:, None], candidates] = True
            candidates = np.sort(np.where(is_new, candidates, NO_NEIGHBOR), axis=1)[
                :, -max(is_new.sum(axis=1).max(), 1) :
            ]
            scores = np.hstack([scores, self._scores(queries[active], candidates)])
            nodes = np.hstack([nodes, candidates])
            scores, nodes, unexpanded = _top_k_by_score(
                scores, beam, nodes, np.hstack([unexpanded, candidates != NO_NEIGHBOR])
            )

            still_active = unexpanded.any(axis=1)
            result[active[~still_active]] = nodes[~still_active]
            active = active[still_active]
            scores = scores[still_active]
            nodes = nodes[still_active]
            unexpanded = unexpanded[still_active]
            ranks = unexpanded.cumsum(axis=1)
            rows, cols = np.nonzero(unexpanded & (ranks <= EXPANSION_BATCH_SIZE))
            unexpanded[rows, cols] = False
            candidates = np.full(
                (len(active), EXPANSION_BATCH_SIZE, layer.shape[1]),
                NO_NEIGHBOR,
                np.int32,
            )
            candidates[rows, ranks[rows, cols] - 1] = layer[nodes[rows, cols]]
            candidates = candidates.reshape(
                len(active), EXPANSION_BATCH_SIZE * layer.shape[1]
            )
        return result

    def _diverse(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        max_candidates: int,
        n_neighbors: int,
    ) -> np.ndarray:
        """Select ``n_neighbors`` per base node, preferring candidates closer to it than to any already selected."""
        scores, nodes = _top_k_by_score(
            self._scores(self.vectors[base_nodes], candidates),
            max_candidates,
            candidates,
        )
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = nodes == NO_NEIGHBOR
        for rank in range(nodes.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(pruned, axis=1, kind="stable")[:, :n_neighbors], axis=1
        )

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add reverse edges from ``neighbors`` to ``new_nodes``, pruning adjacency lists that exceed capacity."""
        rows, cols = np.nonzero(neighbors != NO_NEIGHBOR)
        order = np.argsort(neighbors[rows, cols], kind="stable")
        targets, group_starts, counts = np.unique(
            neighbors[rows, cols][order], return_index=True, return_counts=True
        )
        capacity = adjacency.shape[1]
        sources = new_nodes[rows[order]]
        size_buckets = np.frexp((counts - 1) // 4)[1]
        for bucket in np.unique(size_buckets):
            target_idx = np.flatnonzero(size_buckets == bucket)
            offsets = np.arange(counts[target_idx].max())
            incoming = sources.take(
                group_starts[target_idx, None] + offsets, mode="clip"
            )
            incoming[offsets >= counts[target_idx, None]] = NO_NEIGHBOR
            candidates = -np.sort(
                -np.hstack([adjacency[targets[target_idx]], incoming]), axis=1
            )
            adjacency[targets[target_idx]] = candidates[:, :capacity]
            overflow_idx = np.flatnonzero(candidates[:, capacity] != NO_NEIGHBOR)
            for start in range(0, len(overflow_idx), self._batch):
                batch_idx = overflow_idx[start : start + self._batch]
                base_nodes = targets[target_idx[batch_idx]]
                adjacency[base_nodes] = self._diverse(
                    base_nodes, candidates[batch_idx], candidates.shape[1], capacity
                )

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert consecutive nodes that share a top layer. Nodes in the batch are also candidates for each other."""
        batch_peers = np.where(
            np.eye(len(new_nodes), dtype=bool), NO_NEIGHBOR, new_nodes
        )
        nearest = np.full((len(new_nodes), 1), 0 if new_nodes[0] else NO_NEIGHBOR)
        for level, layer in reversed(list(enumerate(self.layers))):
            in_layer = new_nodes[0] < len(layer)
            nearest = self._walk(
                layer, self.vectors[new_nodes], nearest, beam if in_layer else 1
            )
            if in_layer:
                neighbors = self._diverse(
                    new_nodes, np.hstack([nearest, batch_peers]), beam, degree
                )
                layer[new_nodes, :degree] = neighbors
                self._link_back(layer if level else layer[:, :-1], new_nodes, neighbors)

    def search(
        self, queries: np.ndarray, beam: int, excluded: np.ndarray | None = None
    ) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbors per query, best first. Each query may exclude one node."""
        excluded = np.full(len(queries), NO_NEIGHBOR) if excluded is None else excluded
        results = []
        for start in range(0, len(queries), self._batch):
            batch = slice(start, start + self._batch)
            nearest = np.zeros((len(queries[batch]), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                beam_width = EXPANSION_BATCH_SIZE if level else min(beam, len(layer))
                nearest = self._walk(
                    layer, queries[batch], nearest, beam_width, excluded[batch]
                )
            results.append(nearest)
        return np.vstack(results)

    def recall(self, k: int, beam: int, n_probes: int) -> float:
        """Estimate recall@k using the last ``n_probes`` nodes as queries, excluding each from its own search."""
        probes = np.arange(len(self.vectors))[1:][-n_probes:]
        if beam >= len(self.vectors):
            return 1.0
        scores = np.pad(
            self.vectors[probes] @ self.vectors.T,
            ((0, 0), (0, 1)),
            constant_values=-np.inf,
        )
        scores[np.arange(len(probes)), probes] = -np.inf
        retrieved_scores = np.take_along_axis(
            scores, self.search(self.vectors[probes], beam, probes), axis=1
        )
        hits = (retrieved_scores >= np.partition(scores, -k, axis=1)[:, -k, None]).sum(
            axis=1
        )
        return float(np.minimum(hits, k).mean() / k)
