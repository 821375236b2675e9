"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from shardlearn.llm.corpus import stored

# Number of edges a task buffers before contracting them.
TASK_LINKS = 2**21


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and return new ``roots`` mapping each index to its set's smallest member."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from each non-root node to its component's minimum, sorted by node. Edge arrays have two rows."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in edge_buffer) >= TASK_LINKS:
            star_edges = _to_star_edges(np.hstack(edge_buffer))
            yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
            # Edges are sorted by node, so only the last node can have more edges in later batches.
            edge_buffer = [star_edges[:, -1:]]
    yield pa.record_batch(
        list(_to_star_edges(np.hstack(edge_buffer))), ["node", "parent"]
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to another, with its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null long columns. Each iteration contracts every partition's edges into stars, then
    repoints each edge to its parent's smallest neighbour, so the iteration count is logarithmic in component diameter.
    Edges are partitioned by their larger endpoint, which distributes a star of any size across all tasks.
    """
    directed_edges_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("parent"),
    )
    while True:
        sorted_df = directed_edges_df.repartition("node").sortWithinPartitions("node")
        star_edges_df = stored(
            sorted_df.mapInArrow(_contract_partition, "node long, parent long"), "links"
        )
        endpoints_df = star_edges_df.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        is_converged = (F.min("parent") == F.max("parent")).alias("settled")
        roots_df = stored(
            endpoints_df.groupBy("node").agg(
                F.min("parent").alias("root"), is_converged
            ),
            "roots",
        )
        unconverged_df = roots_df.filter("NOT settled").select(
            col("node").alias("parent"), "root"
        )
        if unconverged_df.isEmpty():
            return roots_df.select("node", "root")
        # Both join inputs are plain shuffles, so adaptive query execution can split partitions skewed by a hot parent.
        directed_edges_df = star_edges_df.join(unconverged_df, "parent", "left").select(
            "node", coalesce("root", "parent").alias("parent")
        )
