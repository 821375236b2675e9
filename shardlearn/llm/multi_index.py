"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies a cell in a product
grid. A vector is indexed in its nearest cell and probes enough cells, in order of distance, to reach the target recall,
which is validated against an exact search. Candidates are verified by exact cosine similarity to produce links.

Cells are grouped into strips for the shuffle, so a vector is sent once to each strip it probes, and skewed strips are
split into tiles. Each tile emits link counts and a spanning forest rather than the matching pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, columns_to_dict, to_matrix, to_vector
from shardlearn.llm.components import connected_components, union_sets
from shardlearn.llm.corpus import stored
from shardlearn.llm.text import lengths_to_segment_ids, concat_ranges
from shardlearn.plans.skew import salted_join
from shardlearn.plans.tasks import Tiling, map_batches, build_output_schema

CELLS_PER_STRIP = 16
KMEANS_STEPS = 10
# Minimum number of sampled vectors per codebook entry.
SAMPLES_PER_CODE = 8
CALIBRATION_PAIRS = 4096
VECTOR_BATCH_SIZE = 256
# Vectors whose id is divisible by this are selected first for the exact-search recall check.
RECALL_CHECK_INTERVAL = 20
RECALL_FIELDS = "n_true long, n_reached long"


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _to_unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Truncate or zero-pad each vector to ``width`` dimensions and normalise it to unit length."""
    lengths = to_vector(pc.list_value_length(column))
    positions = concat_ranges(0, lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[
        lengths_to_segment_ids(lengths)[positions < width], positions[positions < width]
    ] = to_vector(pc.list_flatten(column))[positions < width]
    return _l2_normalize(matrix)


def _codebook_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return np.sum(codebook**2, axis=1) - 2 * points @ codebook.T


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + VECTOR_BATCH_SIZE]
        for start in range(0, len(rows), VECTOR_BATCH_SIZE)
    ]


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    codebook = points[:size].copy()
    for _ in range(KMEANS_STEPS):
        codes = np.concatenate(
            [
                _codebook_distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(codes, minlength=size)[:, None]
        np.add.at(sums, codes, points)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with one codebook per vector half and the number of cells to probe per query."""

    first: np.ndarray
    second: np.ndarray
    n_probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codes: int, threshold: float, target_recall: float
    ) -> MultiIndex:
        """Fit the codebooks on unit vectors and calibrate the probe count on worst-case pairs.

        Worst-case pairs have a cosine similarity of exactly ``threshold``. A sample of a large table contains almost no
        true pairs, so they are synthesised by rotating sampled vectors towards noise, a random vector and a nearby
        vector. The last two stay within the subspace spanned by the data, where cell boundaries are much denser.
        """
        # Calibrate on held-out vectors, since training vectors are closer to the centroids than the rest of the table.
        train, held_out = np.split(
            sample, [len(sample) - min(len(sample) // 4, CALIBRATION_PAIRS)]
        )
        index = cls(
            *(_fit_codebook(half, n_codes) for half in np.array_split(train, 2, axis=1))
        )
        rng = np.random.default_rng(0)
        anchors, candidates = (
            rng.choice(held_out if len(held_out) else sample, CALIBRATION_PAIRS)
            for _ in range(2)
        )
        cosines = (batch @ candidates.T for batch in _split_into_batches(anchors))
        nearest = np.concatenate(
            [np.where(batch < threshold, batch, -1).argmax(axis=1) for batch in cosines]
        )
        probe_counts = []
        for directions in (
            rng.standard_normal(anchors.shape),
            candidates,
            candidates[nearest],
        ):
            orthogonal = _l2_normalize(
                directions
                - np.sum(directions * anchors, axis=1, keepdims=True) * anchors
            )
            rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
            probe_counts.append(index._probes_needed(anchors, rotated, target_recall))
        return replace(index, n_probes=max(probe_counts))

    def _probes_needed(
        self, left: np.ndarray, right: np.ndarray, target_recall: float
    ) -> int:
        assigned_cells = [next(self.nearest_cells(side)) for side in (left, right)]
        recalled = False
        for n_probes, (left_cells, right_cells) in enumerate(
            zip(self.nearest_cells(left), self.nearest_cells(right)), 1
        ):
            recalled = (
                recalled
                | (left_cells == assigned_cells[1])
                | (right_cells == assigned_cells[0])
            )
            if recalled.mean() >= target_recall:
                break
        return n_probes

    def nearest_cells(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using a vectorised multi-sequence traversal.

        The codes of both halves are sorted by distance. The frontier holds the first unvisited cell in each row of the
        sorted grid, and each step takes the nearest of those cells.
        """
        halves = np.array_split(unit_vectors, 2, axis=1)
        row_dists = _codebook_distances(halves[0], self.first)
        column_dists = _codebook_distances(halves[1], self.second)
        row_codes = np.argsort(row_dists, axis=1)
        column_codes = np.argsort(column_dists, axis=1)
        row_dists = np.sort(row_dists, axis=1)
        column_dists = np.pad(
            np.sort(column_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_idx = np.arange(len(unit_vectors))
        n_visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield row_codes[vector_idx, row] * len(self.second) + column_codes[
                vector_idx, n_visited[vector_idx, row]
            ]
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row]
                + column_dists[vector_idx, n_visited[vector_idx, row]]
            )

    def probes(self, column: pa.Array) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its assigned cell."""
        batches = _split_into_batches(
            _to_unit_vectors(column, self.first.shape[1] + self.second.shape[1])
        )
        return np.vstack(
            [
                np.column_stack(list(islice(self.nearest_cells(batch), self.n_probes)))
                for batch in batches
            ]
        )


class _TileVectors:
    """The query or candidate vectors of a tile."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.nodes = to_vector(rows["node"])
        self.copies = to_vector(rows["copies"])
        self.vectors = _rescale_rows(to_matrix(rows["embedding"]))
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def linked(
        self,
        idx: np.ndarray,
        other: _TileVectors,
        other_idx: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        cosines = (
            self.vectors[idx]
            @ other.vectors[other_idx].T
            / np.outer(self.norms[idx], other.norms[other_idx])
        )
        return (cosines >= threshold) & (
            self.nodes[idx, None] != other.nodes[other_idx]
        )


def _verify_candidates(
    visits: pa.RecordBatch, members: pa.Table, threshold: float
) -> Iterator[Columns]:
    """Yield each linked vector's link count within a tile and its ``root``, the smallest id in its local component.

    A query counts every link it finds. To avoid double counting, a candidate counts only the links it will not find
    as a query.
    """
    queries = _TileVectors(visits)
    candidates = _TileVectors(members)
    query_probes = to_matrix(visits["probes"])
    candidate_probes = to_matrix(members["probes"])
    nodes, positions = np.unique(
        np.concatenate([queries.nodes, candidates.nodes]), return_inverse=True
    )
    query_positions, candidate_positions = np.split(positions, [len(query_probes)])
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for cell in np.unique(candidate_probes[:, 0]):
        candidate_idx = np.flatnonzero(candidate_probes[:, 0] == cell)
        for query_idx in _split_into_batches(
            np.flatnonzero((query_probes == cell).any(axis=1))
        ):
            linked = queries.linked(query_idx, candidates, candidate_idx, threshold)
            query_idx = query_idx[linked.any(axis=1)]
            linked = linked[linked.any(axis=1)]
            n_links[query_positions[query_idx]] += (
                linked @ candidates.copies[candidate_idx]
            )
            for query_cell in np.unique(query_probes[query_idx, 0]):
                in_cell = query_probes[query_idx, 0] == query_cell
                one_way = (candidate_probes[candidate_idx] != query_cell).all(axis=1)
                n_links[candidate_positions[candidate_idx]] += one_way * (
                    queries.copies[query_idx[in_cell]] @ linked[in_cell]
                )
            left, right = np.nonzero(linked)
            roots = union_sets(
                roots,
                query_positions[query_idx[left]],
                candidate_positions[candidate_idx[right]],
            )
    has_links = (n_links > 0) | (nodes != nodes[roots])
    yield {
        "node": nodes[has_links],
        "root": nodes[roots[has_links]],
        "n_links": n_links[has_links],
    }


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per ``vec_id`` with its vector's ``digest`` (null if invalid), and the distinct valid vectors."""
    is_valid = "exists(embedding, x -> x != 0) AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    digest = when(
        expr(is_valid), struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    )
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = stored(
        by_id.agg(F.max("embedding").alias("embedding")).withColumn("digest", digest),
        "vectors",
    )
    by_embedding = vectors.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    return vectors, by_embedding.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )


def _fit_index(
    distinct_vectors: DataFrame,
    threshold: float,
    target_recall: float,
    cell_size: int,
    sample_size: int,
) -> MultiIndex:
    n_vectors = distinct_vectors.count()
    if not n_vectors:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))
    sample_key = pmod(xxhash64("node"), lit(n_vectors))
    sample_df = (
        distinct_vectors.filter(sample_key < sample_size)
        .orderBy(sample_key, "node")
        .limit(sample_size)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"]
    width = int(np.bincount(to_vector(pc.list_value_length(sample))).argmax())
    n_codes = max(
        min(
            math.ceil(math.sqrt(n_vectors / cell_size)), len(sample) // SAMPLES_PER_CODE
        ),
        1,
    )
    return MultiIndex.fit(
        _to_unit_vectors(sample, width), n_codes, threshold, target_recall
    )


def _count_recalled_links(
    asking: pa.RecordBatch, held: pa.Table, threshold: float
) -> Iterator[Columns]:
    """Count each query's true and recalled links in a tile. A link is recalled if either end probes the other's cell."""
    queries = _TileVectors(asking)
    candidates = _TileVectors(held)
    probes = [to_matrix(side["probes"]).astype(np.int64) for side in (asking, held)]
    for batch in _split_into_batches(np.arange(asking.num_rows)):
        query_idx, candidate_idx = np.nonzero(
            queries.linked(batch, candidates, np.arange(held.num_rows), threshold)
        )
        endpoints = (batch[query_idx], candidate_idx)
        recalled = False
        for src, dst in ((0, 1), (1, 0)) if len(query_idx) else ():
            probe_keys = np.arange(len(probes[src]))[:, None] << 40 | probes[src]
            recalled = recalled | np.isin(
                endpoints[src] << 40 | probes[dst][endpoints[dst], 0], probe_keys
            )
        if len(query_idx):
            matched_idx, positions, n_true = np.unique(
                endpoints[0], return_inverse=True, return_counts=True
            )
            yield {
                "node": queries.nodes[matched_idx],
                "n_true": n_true,
                "n_reached": np.bincount(positions, recalled),
            }


def _with_probes(batch: pa.RecordBatch, index: MultiIndex) -> Iterator[Columns]:
    yield columns_to_dict(batch) | {"probes": index.probes(batch["embedding"])}


def _assign_probes(
    vectors: DataFrame,
    index: MultiIndex,
    threshold: float,
    target_recall: float,
    n_checks: int,
) -> DataFrame:
    """Add a ``probes`` column, increasing the probe count until recall on a query sample reaches ``target_recall``."""
    schema = build_output_schema(vectors, vectors.columns, "probes array<long>")
    while True:
        with_probes = stored(
            map_batches(vectors, partial(_with_probes, index=index), schema), "routed"
        )
        queries = with_probes.orderBy(
            col("node") % RECALL_CHECK_INTERVAL != 0, xxhash64("node")
        ).limit(n_checks)
        tiles = Tiling(stored(queries, "checked"), with_probes, ["width"])
        counts = tiles.map(
            partial(_count_recalled_links, threshold=threshold),
            build_output_schema(with_probes, ["node"], RECALL_FIELDS),
        )
        by_query = counts.groupBy("node").agg(
            F.sum("n_true").alias("n_true"), F.sum("n_reached").alias("n_reached")
        )
        # Use the lower of micro- and macro-averaged recall so that one large cluster cannot mask misses elsewhere.
        (recall,) = by_query.selectExpr(
            "least(sum(n_reached) / sum(n_true), avg(n_reached / n_true), 1)"
        ).first()
        logging.getLogger(__name__).info(
            "%d probes find %.3f of the checked links", index.n_probes, recall
        )
        if recall >= target_recall:
            return with_probes
        index = replace(index, n_probes=index.n_probes + index.n_probes // 2 + 1)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    target_recall: float = 0.97,
    cell_size: int = 128,
    sample_size: int = 2**16,
    n_checks: int = 2048,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per ``vec_id`` with its link count (``n_links``), the smallest id in its connected component
    (``component_id``) and whether it has that id (``kept``). There are no false positives, and exact duplicates are
    always found. The codebooks are fitted on at most ``sample_size`` vectors and sized for ``cell_size`` vectors per
    cell. All vectors are indexed. The probe count is tuned to reach ``target_recall`` both on synthetic pairs at the
    threshold and on the true links of ``n_checks`` vectors, found by an exact search of the whole table. The measured
    recall is logged.

    Vectors that are null, empty or zero, or that have a null or non-finite component, have no links. Vectors of
    different lengths are never linked. Rows with a null id are dropped, and duplicate ids keep the greatest vector.
    The threshold is inclusive, other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must be above 0 and at most 1"
        )
    vectors, distinct_vectors = _deduplicate_vectors(embeddings)
    distinct_vectors = stored(distinct_vectors, "distinct")
    index = _fit_index(
        distinct_vectors, threshold, target_recall, cell_size, sample_size
    )
    with_width = distinct_vectors.select(
        "node", "copies", "embedding", F.size("embedding").alias("width")
    )
    with_probes = _assign_probes(with_width, index, threshold, target_recall, n_checks)
    strips_expr = f"transform(probes, cell -> cell DIV {CELLS_PER_STRIP})"
    queries = with_probes.withColumn(
        "strip", expr(f"explode(array_distinct({strips_expr}))")
    )
    tiles = Tiling(
        queries,
        with_probes.withColumn("strip", expr(f"{strips_expr}[0]")),
        ["width", "strip"],
    )
    schema = StructType.fromDDL("node long, root long, n_links long")
    tile_results = stored(
        tiles.map(partial(_verify_candidates, threshold=threshold), schema), "found"
    )

    degrees = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(tile_results.select("node", "root"))
    node_stats = distinct_vectors.join(degrees, "node", "left").join(
        roots, "node", "left"
    )
    node_stats = node_stats.selectExpr(
        "digest",
        "zeroifnull(n_links) + copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    valid_df = salted_join(
        vectors.select("vec_id", "digest").filter("digest IS NOT NULL"),
        node_stats,
        ["digest"],
    )
    invalid_df = vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS root"
    )
    result = valid_df.drop("digest").unionByName(invalid_df)
    return result.selectExpr(
        "vec_id", "n_links", "root AS component_id", "vec_id = root AS kept"
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    threshold: float = 0.9,
    sample_interval: int = RECALL_CHECK_INTERVAL,
) -> float:
    """Return the link recall of a ``result`` from :func:`find_near_duplicates`, or 1 if there are no true links.

    Each vector whose id is divisible by ``sample_interval`` is compared with all others by a tiled brute-force search.
    """
    vectors, _ = _deduplicate_vectors(embeddings)
    valid_df = vectors.filter("digest IS NOT NULL")
    valid_df = valid_df.selectExpr(
        "vec_id AS node", "1L AS copies", "embedding", "size(embedding) AS width"
    )

    def count_true_links(asking: pa.RecordBatch, held: pa.Table) -> Iterator[Columns]:
        queries = _TileVectors(asking)
        candidates = _TileVectors(held)
        for batch in _split_into_batches(np.arange(asking.num_rows)):
            yield {
                "n": int(
                    queries.linked(
                        batch, candidates, np.arange(held.num_rows), threshold
                    ).sum()
                )
            }

    exact_counts = Tiling(
        valid_df.filter(col("node") % sample_interval == 0), valid_df, ["width"]
    ).map(count_true_links, StructType.fromDDL("n long"))
    n_true = exact_counts.agg(F.sum("n")).first()[0]
    return (
        result.filter(col("vec_id") % sample_interval == 0)
        .agg(F.sum("n_links"))
        .first()[0]
        / n_true
        if n_true
        else 1.0
    )
