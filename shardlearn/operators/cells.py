"""Partition large groups of vectors into compact Voronoi cells, so that a search can prune most of them.

Each cell holds the vectors nearest to one k-means centroid. Oversized cells are split recursively, which gives a
shallow tree. The hyperplane bisecting two centroids gives a lower bound on the distance from a query to any vector
in the farther centroid's cell (Lu et al. 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_distinct, least, lit

from shardlearn.functions.arrow import (
    Columns,
    columns_to_dict,
    first_value,
    to_matrix,
    to_vector,
)
from shardlearn.functions.nearest import iter_chunk_slices, squared_norms
from shardlearn.functions.vectors import seeded_uniform
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint
from shardlearn.plans.tasks import Tiling, local_table, map_groups, build_output_schema

MAX_CHILDREN = 1024
# Cell ids encode the path from the root, and six levels fit in a bigint.
MAX_DEPTH = 6
SAMPLE_PER_CHILD = 32
KMEANS_PASSES = 6
# Tolerance that widens every bound by far more than the rounding error of the underlying matrix products.
BOUND_SLACK = 1e-9


def _fit_child_centroids(sample: pa.Table) -> Iterator[Columns]:
    points = to_matrix(sample["features"])
    origin, points = points[0], points - points[0]
    centroids = points[: first_value(sample, "n_children")].copy()
    for _ in range(KMEANS_PASSES):
        norms = squared_norms(centroids)
        chunk_assignments = [
            (norms - 2 * points[chunk] @ centroids.T).argmin(axis=1)
            for chunk in iter_chunk_slices(len(points), len(centroids))
        ]
        assignments = np.concatenate(chunk_assignments)
        for child_idx in np.unique(assignments):
            centroids[child_idx] = points[assignments == child_idx].mean(axis=0)
    yield {
        "child": first_value(sample, "cell") * MAX_CHILDREN + np.arange(len(centroids)),
        "centre": origin + centroids,
    }


def _assign_batch_to_children(
    batch: pa.RecordBatch, children: pa.Table
) -> Iterator[Columns]:
    """Assign each row to its nearest child cell and, if it has a ``reach``, to every child within that radius."""
    children = children.sort_by("child")
    centroids = to_matrix(children["centre"])
    child_ids = to_vector(children["child"])
    origin = centroids[0]
    centroids = centroids - centroids[0]
    norms = squared_norms(centroids)
    for chunk in iter_chunk_slices(batch.num_rows, len(centroids)):
        rows = batch[chunk]
        points = to_matrix(rows["features"]) - origin
        scores = norms - 2 * points @ centroids.T
        row_idx = np.arange(len(points))
        child_idx = scores.argmin(axis=1)
        if "reach" in rows.column_names:
            radius = to_vector(rows["reach"])[:, None]
            slack = BOUND_SLACK * (
                squared_norms(points)[:, None] + norms.max() + radius**2
            )
            centroid_dists = np.sqrt(
                np.maximum(
                    norms[child_idx, None]
                    + norms
                    - 2 * centroids[child_idx] @ centroids.T,
                    0,
                )
                + slack
            )
            row_idx, child_idx = np.nonzero(
                ~(
                    scores - scores[row_idx, child_idx, None]
                    > 2 * radius * centroid_dists + slack
                )
            )
        yield {**columns_to_dict(rows.take(row_idx)), "cell": child_ids[child_idx]}


def _assign_to_child_cells(
    rows: DataFrame, children: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Reassign the rows of split cells to their child cells. The other rows are not shuffled."""
    split_cells = Lookup(children.select(*cell_keys).distinct(), cell_keys)
    tiling = Tiling(
        split_cells.join(rows, "left_semi"), children, cell_keys, split_held=False
    )
    return checkpoint(
        split_cells.join(rows, "left_anti").unionByName(
            tiling.map(
                _assign_batch_to_children, build_output_schema(rows, rows.columns)
            )
        )
    )


def _assign_to_root_cell(rows: DataFrame) -> DataFrame:
    return checkpoint(rows.withColumn("cell", lit(1).cast("long")))


@dataclass(frozen=True)
class CellIndex:
    """The k-means tree as a persistable table: the ``centre`` of each ``child`` of each ``cell``, with its ``depth``."""

    keys: Sequence[str]
    centres: DataFrame

    @property
    def cell_keys(self) -> list[str]:
        """The columns that identify a cell."""
        return [*self.keys, "cell"]

    def route(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``cell``. A row with a ``reach`` is replicated to every cell within that radius."""
        routed = _assign_to_root_cell(rows)
        for depth in range(self.centres.agg(count_distinct("depth")).first()[0]):
            routed = _assign_to_child_cells(
                routed, self.centres.filter(col("depth") == depth), self.cell_keys
            )
        return routed


def build_cells(
    points: DataFrame, keys: Sequence[str], target_rows: int, max_rows: int
) -> tuple[CellIndex, DataFrame]:
    """Recursively split every cell larger than ``max_rows`` into cells of about ``target_rows``.

    Returns the index and the points with their ``cell``. Identical vectors cannot be separated, so drop excess
    duplicates first; a cell that cannot be split raises an error. Centroids are fitted on a bounded sample; they affect
    how balanced and compact the cells are, but not which points an exact search can find.
    """
    cell_keys = [*keys, "cell"]
    points = _assign_to_root_cell(points)
    schema = build_output_schema(
        points, cell_keys, "depth int, child bigint, centre array<double>"
    )
    centroids = local_table(points.sparkSession, [], schema)
    n_children = least(ceil(col("count") / target_rows), lit(MAX_CHILDREN))
    for depth in count():
        sizes = points.groupBy(*cell_keys).count().filter(col("count") > max_rows)
        oversized_cells = Lookup(
            sizes.withColumns({"n_children": n_children, "depth": lit(depth)}),
            cell_keys,
        )
        if oversized_cells.is_empty:
            break
        if depth == MAX_DEPTH:
            raise ValueError(
                f"{MAX_DEPTH} levels of cells leave more than {max_rows} vectors together; allow more"
            )
        candidates = oversized_cells.join(points).withColumn(
            "draw", seeded_uniform(depth, "row_id")
        )
        sample = candidates.filter(
            col("draw") * col("count") < SAMPLE_PER_CHILD * col("n_children")
        )
        children = checkpoint(
            map_groups(
                sample,
                [*cell_keys, "depth"],
                _fit_child_centroids,
                schema,
                order="draw",
            )
        )
        centroids = centroids.unionByName(children)
        points = _assign_to_child_cells(points, children, cell_keys)
    return CellIndex(keys, centroids), points
