"""An approximate one-vs-one kernel SVM that scales linearly with the row count.

With an RBF kernel, distant rows contribute almost nothing to a decision. The rows are therefore partitioned into
compact cells, the kernel between cells is treated as 0, and exact SVMs are fitted per cell (Hsieh, Si and
Dhillon 2014). The cell size is a model parameter and does not depend on any session setting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first

from shardlearn.functions.arrow import (
    Columns,
    columns_to_dict,
    first_value,
    to_matrix,
    to_vector,
)
from shardlearn.functions.nearest import iter_chunk_slices
from shardlearn.functions.vectors import fingerprint
from shardlearn.operators.cells import CellIndex, build_cells
from shardlearn.operators.svm.kernels import Kernel, SvmSettings, kernel_column
from shardlearn.operators.svm.smo import optimise_coefs, compute_midpoint_bias, to_signs
from shardlearn.plans.storage import Output
from shardlearn.plans.tasks import Tiling, map_groups, build_output_schema, without


def _fit_cell(settings: SvmSettings, cell: pa.Table) -> Iterator[Columns]:
    features = to_matrix(cell["features"])
    labels = to_vector(cell["label"])
    counts = to_vector(cell["copies"])
    classes = np.unique(labels).tolist()
    pairs = list(combinations(classes, 2)) or [2 * classes]
    coefs = np.zeros((len(labels), len(pairs)))
    biases = np.zeros((1, len(pairs)))
    for pair_index, (neg_label, pos_label) in enumerate(combinations(classes, 2)):
        indices = np.flatnonzero((labels == neg_label) | (labels == pos_label))
        signs = to_signs(labels[indices] == pos_label)
        pair_coefs, residuals = optimise_coefs(
            settings,
            features[indices],
            signs * counts[indices],
            np.zeros(len(indices)),
            signs,
        )
        coefs[indices, pair_index], biases[0, pair_index] = (
            pair_coefs,
            compute_midpoint_bias(residuals, signs),
        )
    is_support = coefs.any(axis=1)
    yield {"pairs": [pairs], "features": None, "coefs": biases}
    yield {
        "pairs": None,
        "features": cell["features"].filter(is_support),
        "coefs": coefs[is_support],
    }


def _predict_in_cell(batch: pa.RecordBatch, terms: pa.Table) -> Iterator[Columns]:
    header = terms.filter(terms["pairs"].is_valid())
    support_rows = terms.filter(terms["pairs"].is_null())
    kernel = Kernel(**first_value(header, "kernel"))
    biases = to_matrix(header["coefs"])
    classes, pairs = np.unique(first_value(header, "pairs"), return_inverse=True)
    vectors = to_matrix(support_rows["features"])
    coefs = to_matrix(support_rows["coefs"])
    for chunk in iter_chunk_slices(batch.num_rows, len(vectors), min_rows=512):
        rows = to_matrix(batch[chunk]["features"])
        decisions = biases + (
            kernel.matrix(rows, vectors) @ coefs
            if len(vectors)
            else np.zeros((len(rows), 1))
        )
        votes = np.zeros((len(rows), len(classes)), int)
        np.add.at(
            votes,
            (
                np.arange(len(rows))[:, None],
                np.where(decisions > 0, pairs[:, 1], pairs[:, 0]),
            ),
            1,
        )
        yield {
            **columns_to_dict(batch[chunk]),
            "prediction": classes[votes.argmax(axis=1)],
        }


@dataclass(frozen=True)
class RegionalSvm:
    """A cell index and the SVMs fitted for each cell.

    For each cell, ``machines`` has one header row with the label ``pairs`` and their biases, and one row per
    support vector with its coefficient in each pair's SVM.
    """

    index: CellIndex
    machines: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], settings: SvmSettings, region_size: int
    ) -> RegionalSvm:
        """Fit each group in cells of at most ``region_size`` distinct rows; larger cells come closer to an exact fit.

        Duplicate rows are merged into one row whose cost is weighted by their count.
        """
        deduplicated_df = df.groupBy(*keys, *fingerprint("features"), "label").agg(
            F.min("row_id").alias("row_id"),
            first("features").alias("features"),
            count("*").alias("copies"),
        )
        index, points_df = build_cells(
            deduplicated_df, keys, max(region_size // 2, 1), region_size
        )
        label_type = df.schema["label"].dataType.simpleString()
        fields = f"coefs array<double>, pairs array<array<{label_type}>>"
        schema = build_output_schema(points_df, [*index.cell_keys, "features"], fields)
        models_df = map_groups(
            points_df,
            keys,
            partial(_fit_cell, settings),
            schema,
            piece="cell",
            order="row_id",
        )
        return cls(
            index, models_df.withColumn("kernel", kernel_column(settings.kernel))
        )

    def save(self, output: Output) -> RegionalSvm:
        """Write the model and return an instance backed by the saved tables."""
        index = CellIndex(
            self.index.keys, output.write("region_centres", self.index.centres)
        )
        return RegionalSvm(index, output.write("region_machines", self.machines))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, keys: Sequence[str]) -> RegionalSvm:
        """Read a model that was saved to ``folder``."""
        index = CellIndex(keys, spark.read.parquet(f"{folder}/region_centres"))
        return cls(index, spark.read.parquet(f"{folder}/region_machines"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``features`` with the ``prediction`` that gets the most votes from its cell's SVMs.

        Ties go to the lowest label.
        """
        label_type = self.machines.schema[
            "pairs"
        ].dataType.elementType.elementType.simpleString()
        schema = build_output_schema(
            df, without(df, "features"), f"prediction {label_type}"
        )
        tiling = Tiling(
            self.index.route(df), self.machines, self.index.cell_keys, split_held=False
        )
        return tiling.map(_predict_in_cell, schema)
