"""Prequential (test-then-train) evaluation: each batch is scored before it is used for training (Gama et al. 2013).

Streams are rows with ``position``, ``features`` and ``label``; positions may have gaps. Learners train only on
a sliding window, so batches are independent and a stream of any length can be scored in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from shardlearn.functions.arrow import Columns, first_value, to_matrix, to_vector
from shardlearn.functions.nearest import majority_vote, find_k_nearest
from shardlearn.operators.metrics import with_accuracy
from shardlearn.operators.svm.kernels import SvmSettings
from shardlearn.operators.svm.machine import fit_svm
from shardlearn.operators.windows import CountWindow
from shardlearn.plans.limits import TASK_ROWS, sort_partition_count
from shardlearn.plans.tasks import map_groups, build_output_schema

SCORE_COLUMNS = ["batch_id", "n_memory", "n_rows", "n_correct"]
SCORE_FIELDS = ", ".join(f"{name} bigint" for name in SCORE_COLUMNS)


@dataclass(frozen=True)
class NeighborLearner:
    """Predicts the majority label of the ``k`` nearest training rows; distance ties go to the earlier row."""

    k: int

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be positive, not {self.k}")

    @property
    def min_memory(self) -> int:
        """The minimum number of training rows required to predict."""
        return self.k

    def predict(
        self,
        train_features: np.ndarray,
        train_labels: np.ndarray,
        test_features: np.ndarray,
    ) -> np.ndarray:
        """Predict a label for each row of ``test_features``."""
        return majority_vote(
            train_labels[find_k_nearest(test_features, train_features, self.k)[0]]
        )


@dataclass(frozen=True)
class SvmLearner:
    """Predicts boolean labels with an SVM refitted from scratch on the full training window."""

    settings: SvmSettings
    min_memory = 1

    def predict(
        self,
        train_features: np.ndarray,
        train_labels: np.ndarray,
        test_features: np.ndarray,
    ) -> np.ndarray:
        """Predict a label for each row of ``test_features``."""
        return fit_svm(self.settings, train_features, train_labels).predict(
            test_features
        )


Learner = NeighborLearner | SvmLearner


class StreamSlice(NamedTuple):
    """Consecutive rows of one stream, sorted by position."""

    positions: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> StreamSlice:
        """Build a slice from a table that is already sorted by position."""
        return cls(
            to_vector(rows["position"]),
            to_matrix(rows["features"]),
            to_vector(rows["label"]),
        )

    def batches_from(self, start: int, window: CountWindow) -> np.ndarray:
        """Return the IDs of non-empty batches whose training window begins at or after position ``start``."""
        return np.unique(
            (self.positions[self.positions >= start + window.size] - window.size)
            // window.batch
        )

    def score(
        self, batch_ids: Iterable[int], window: CountWindow, learner: Learner
    ) -> dict[str, np.ndarray]:
        """Compute ``SCORE_COLUMNS`` for each batch, skipping those with too few training rows."""
        scores = []
        for batch_id in batch_ids:
            boundaries = batch_id * window.batch + np.array(
                [0, window.size, window.size + window.batch]
            )
            start, split, end = np.searchsorted(self.positions, boundaries)
            if split - start >= learner.min_memory:
                train = slice(start, split)
                test = slice(split, end)
                predictions = learner.predict(
                    self.features[train], self.labels[train], self.features[test]
                )
                scores.append(
                    (
                        batch_id,
                        split - start,
                        end - split,
                        (predictions == self.labels[test]).sum(),
                    )
                )
        return dict(
            zip(
                SCORE_COLUMNS,
                np.array(scores, np.int64).reshape(-1, len(SCORE_COLUMNS)).T,
            )
        )


def explode_segments(
    stream: DataFrame, keys: Sequence[str], segments: CountWindow
) -> DataFrame:
    """Replicate each row for every ``segment`` that tests or trains on it. Negative positions are dropped."""
    position = col("position")
    segment = explode(segments.batches_using(position)).alias("segment")
    return stream.filter(position >= 0).select(
        *keys, segment, "position", "features", "label"
    )


def sliding_accuracy(
    stream: DataFrame, keys: Sequence[str], window: CountWindow, learner: Learner
) -> DataFrame:
    """Return ``batch_id``, ``n_memory``, ``n_rows``, ``n_correct`` and ``accuracy`` per stream and non-empty batch."""
    segments = window.segments(TASK_ROWS.of(stream))

    def score_segment(rows: pa.Table) -> Iterator[Columns]:
        stream_slice = StreamSlice.of(rows)
        start = first_value(rows, "segment") * segments.batch
        yield stream_slice.score(
            stream_slice.batches_from(start, window), window, learner
        )

    schema = build_output_schema(stream, keys, SCORE_FIELDS)
    rows = explode_segments(stream, keys, segments)
    n_tasks = sort_partition_count(stream)
    scores = map_groups(
        rows,
        keys,
        score_segment,
        schema,
        piece="segment",
        order="position",
        min_partitions=n_tasks,
    )
    return with_accuracy(scores)
