"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Rows are hash-partitioned into shards by id, so duplicates and dense regions cause no skew. The index is a table with
one row per shard, which stores its graph as flat arrays. Queries run in batches against every shard, and Spark merges
the results into the top k for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    greatest,
    lit,
    row_number,
    size,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, first_value, to_matrix, to_vector
from shardlearn.functions.nearest import iter_chunk_slices
from shardlearn.functions.vectors import all_finite
from shardlearn.llm.corpus import stored
from shardlearn.llm.small_world import NO_NEIGHBOR, Graph
from shardlearn.llm.text import lengths_to_offsets, concat_ranges
from shardlearn.plans.skew import Lookup, Sharding
from shardlearn.plans.tasks import Tiling, map_groups

# Node i of a shard represents the identical vectors with ids ids[id_offsets[i]:id_offsets[i + 1]], in ascending order.
SHARD_SCHEMA = (
    "width int, shard long, degree int, beam int, recall double, "
    "ids array<long>, id_offsets array<int>, vectors array<double>, neighbors array<int>"
)
# High-dimensional vectors get fewer rows per shard, which caps a shard's vectors at about 32 MiB.
SHARD_VALUES = 2**22
RECALL_PROBES = 256
QUERY_BATCH_SIZE = 256


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``row_id``, ``width`` and ``embedding`` for the valid rows, deduplicated by id."""
    is_valid = (
        col("vec_id").isNotNull()
        & all_finite("embedding")
        & exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("row_id")
    )
    return stored(
        by_id.agg(F.max("embedding").alias("embedding")).withColumn(
            "width", size("embedding")
        ),
        "vectors",
    )


def _build_shard(
    rows: pa.Table, degree: int, build_beam: int, k: int, target_recall: float
) -> Iterator[Columns]:
    unique_vectors, nodes = np.unique(
        to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = Graph.build(unique_vectors[order], degree, build_beam)
    nodes = np.argsort(order)[nodes]
    beam_width = 2 * (k + 1)
    while (recall := graph.recall(k, beam_width, RECALL_PROBES)) < target_recall:
        beam_width += beam_width // 2
    yield {
        "degree": degree,
        "beam": beam_width,
        "recall": recall,
        "ids": to_vector(rows["row_id"])[None, np.argsort(nodes, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(nodes))[None],
        "vectors": graph.vectors.reshape(1, -1),
        "neighbors": graph.flat()[None],
    }


def _inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    node_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products by sequential summation, so identical vectors score the same in every shard."""
    scores = np.empty(len(query_idx))
    for chunk in iter_chunk_slices(len(query_idx), vectors.shape[1]):
        scores[chunk] = (queries[query_idx[chunk]] * vectors[node_idx[chunk]]).cumsum(
            axis=1
        )[:, -1]
    return scores


def _search_shard(
    asking: pa.RecordBatch,
    shard: pa.Table,
    k: int,
    find: Callable[[Graph, np.ndarray, int], np.ndarray],
) -> Iterator[Columns]:
    """Yield each query's top ``k`` rows among the candidates ``find`` returns for one shard, excluding self-matches."""
    ids, offsets, values, neighbors = (
        to_vector(shard[name][0].values)
        for name in ("ids", "id_offsets", "vectors", "neighbors")
    )
    graph = Graph.from_flat(
        values.reshape(len(offsets) - 1, -1), neighbors, first_value(shard, "degree")
    )
    for start in range(0, asking.num_rows, QUERY_BATCH_SIZE):
        batch = asking.slice(start, QUERY_BATCH_SIZE)
        queries = to_matrix(batch["embedding"])
        query_ids = to_vector(batch["row_id"])
        candidates = find(graph, queries, max(first_value(shard, "beam"), 2 * (k + 1)))
        query_idx = np.nonzero(candidates != NO_NEIGHBOR)[0]
        node_idx = candidates[candidates != NO_NEIGHBOR]
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can be in any query's top k.
        n_copies = np.minimum(np.diff(offsets)[node_idx], k + 1)
        scores = np.repeat(
            _inner_products(queries, graph.vectors, query_idx, node_idx), n_copies
        )
        query_idx = np.repeat(query_idx, n_copies)
        candidate_ids = ids[concat_ranges(offsets[node_idx], n_copies)]
        order = np.lexsort((candidate_ids, -scores, query_idx))
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }


def _brute_force_search(graph: Graph, queries: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` nearest nodes for each query, including ties at the cutoff."""
    scores = queries @ graph.vectors.T
    count = min(count, len(graph.vectors))
    return np.where(
        scores >= np.partition(scores, -count, axis=1)[:, -count, None],
        np.arange(scores.shape[1]),
        NO_NEIGHBOR,
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. Write the ``shards`` table to persist it, and pass it to the constructor to reload it.

    A row is ignored, both as a candidate and as a query, if its id is null or its vector is null, empty or zero or has
    a null or non-finite component. The remaining rows are deduplicated by id, keeping the greatest vector. Vectors of
    different dimensions are never compared. Only ``vec_id`` and ``embedding`` are read, and an empty table on either
    side returns no rows.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 20,
        *,
        target_recall: float = 0.97,
        shard_size: int = 2**14,
        degree: int = 16,
        build_beam: int = 64,
    ) -> VectorIndex:
        """Build an index with about ``shard_size`` rows per shard, for searches of up to ``k`` neighbours.

        Each shard measures its ``recall`` against brute force, with ``RECALL_PROBES`` of its vectors as queries, and
        increases its search ``beam`` width until recall reaches ``target_recall``.
        """
        if (
            k < 1
            or shard_size < 1
            or not 2 <= degree <= build_beam
            or not 0 <= target_recall <= 1
        ):
            raise ValueError(
                "k and shard_size must be positive, degree from 2 to build_beam, and the recall at most 1"
            )
        rows = _select_valid_embeddings(embeddings)
        row_weight = greatest(col("width"), lit(SHARD_VALUES / shard_size))
        sharded = Sharding(rows, ["width"], SHARD_VALUES, row_weight).assign(rows)
        build_shard = partial(
            _build_shard,
            degree=degree,
            build_beam=build_beam,
            k=k,
            target_recall=target_recall,
        )
        shards = map_groups(
            sharded,
            ["width"],
            build_shard,
            StructType.fromDDL(SHARD_SCHEMA),
            piece="shard",
            order="row_id",
        )
        # Shard rows are large, so write one per file to have each read separately.
        return cls(stored(shards, "shards", rows_per_file=1))

    def search(
        self, queries: DataFrame, k: int = 20, *, exact: bool = False
    ) -> DataFrame:
        """Find up to ``k`` nearest neighbours for each query, excluding the query's own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties
        are broken by smallest id. An ``exact`` search bypasses the graphs and compares every vector in batches.
        """
        keys = ["width", "shard"]
        schema = StructType.fromDDL("query_id long, vec_id long, score double")
        shard_queries = Lookup(self.shards.select(*keys), ["width"]).join(
            _select_valid_embeddings(queries)
        )
        search_shard = partial(
            _search_shard, k=k, find=_brute_force_search if exact else Graph.search
        )
        candidates = Tiling(shard_queries, self.shards, keys, split_held=False).map(
            search_shard, schema
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def measure_recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return the recall@k of :meth:`search` against an exact search, or 1 if ``queries`` have no neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        exact_with_hits = self.search(queries, k, exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return exact_with_hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[
            0
        ]
