"""Prequential (test-then-train) evaluation of an incremental SVM that keeps only unexpired support vectors.

Each fit depends on the support vectors carried over from the previous fit. Because they expire, the initial
state soon stops affecting the result. A stream is therefore split into segments that run speculatively in
parallel, each using a few warm-up batches to estimate its initial state. Each estimate is then compared with the
previous segment's final state, and mismatched segments are rerun from that state. The result is identical to
sequential execution, and no task holds more than one segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from shardlearn.functions.arrow import Columns, first_value, to_vector
from shardlearn.functions.vectors import floor_divide
from shardlearn.operators.metrics import with_accuracy
from shardlearn.operators.prequential import StreamSlice
from shardlearn.operators.svm.kernels import SvmSettings
from shardlearn.operators.svm.machine import fit_svm
from shardlearn.plans.limits import TASK_ROWS, sort_partition_count
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint
from shardlearn.plans.tasks import map_groups, build_output_schema, stream_cogroups

# Warm-up length in windows, and segment size as a multiple of the usual number of rows per task.
LEAD_IN_WINDOWS = 3
SEGMENT_TASKS = 4
STEP_FIELDS = "step bigint, n_rows bigint, n_correct bigint, n_support bigint, carried array<bigint>, given array<bigint>"


@dataclass(frozen=True)
class _SegmentChain:
    """Runs a segment's fits in order: segment s fits ``length`` steps from ``s * length``, testing each on the next."""

    settings: SvmSettings
    window_size: int
    length: int

    def run(
        self, rows: pa.Table, given: Sequence[int] | None = None
    ) -> Iterator[Columns]:
        """Run a segment from the ``given`` support vector positions, or warm up from an empty state if omitted."""
        stream_slice = StreamSlice.of(rows)
        steps = to_vector(rows["step"])
        first_step = first_value(rows, "segment") * self.length
        if steps[-1] <= first_step:
            return
        carried = np.flatnonzero(np.isin(stream_slice.positions, given or []))
        for step in range(steps[0] if given is None else first_step, steps[-1]):
            if step == first_step:
                given = stream_slice.positions[carried]
            start, split, end = np.searchsorted(steps, [step, step + 1, step + 2])
            train_indices = np.concatenate([carried, np.arange(start, split)])
            model = fit_svm(
                self.settings,
                stream_slice.features[train_indices],
                stream_slice.labels[train_indices],
            )
            support = train_indices[model.coefs != 0]
            carried = support[
                stream_slice.positions[end - 1] - stream_slice.positions[support]
                < self.window_size
            ]
            if step >= first_step:
                yield {
                    "step": step + 1,
                    "n_rows": end - split,
                    "n_correct": (
                        model.predict(stream_slice.features[split:end])
                        == stream_slice.labels[split:end]
                    ).sum(),
                    "n_support": len(support),
                    "carried": [stream_slice.positions[carried]],
                    "given": [given if step == first_step else None],
                }


def expiring_accuracy(
    stream: DataFrame,
    keys: Sequence[str],
    window_size: int,
    batch_size: int,
    settings: SvmSettings,
) -> DataFrame:
    """Score streams of ``position``, ``features``, boolean ``label`` and ``step``, the row's batch index.

    Steps count from 0 without gaps, and step 0 is used only for training. Each later step is predicted; then the
    support vectors ``window_size`` or more positions before its last row are dropped, and the SVM is refitted on
    the remaining ones (the ``carried`` positions) plus the step's rows. Returns ``step``, ``n_rows``,
    ``n_correct``, ``n_support`` (of the predicting model), ``carried`` and ``accuracy``.
    """
    n_warmup = LEAD_IN_WINDOWS * -(-window_size // batch_size)
    chain = _SegmentChain(
        settings,
        window_size,
        max(SEGMENT_TASKS * TASK_ROWS.of(stream) // batch_size, n_warmup),
    )
    segment_keys = [*keys, "segment"]
    step = col("step")
    first = floor_divide(greatest(step - 1, lit(0)), chain.length)
    last = floor_divide(step + n_warmup, chain.length)
    segments = explode(sequence(first, last)).alias("segment")
    rows = stream.select(*keys, segments, step, "position", "features", "label")
    schema = build_output_schema(rows, segment_keys, STEP_FIELDS)
    n_tasks = sort_partition_count(stream)

    def rerun_segment(
        previous_state: pa.RecordBatch, segment: pa.Table
    ) -> Iterator[Columns]:
        return chain.run(
            segment.sort_by("position"), first_value(previous_state, "carried")
        )

    def get_boundaries(run: DataFrame, attempt: int) -> DataFrame:
        """Return each segment's first and last step, which hold its initial and final state."""
        boundary_rows = run.filter(
            col("given").isNotNull() | (step % chain.length == 0)
        )
        return boundary_rows.select(
            *segment_keys, "step", "given", "carried", lit(attempt).alias("attempt")
        )

    initial_run = map_groups(
        rows,
        keys,
        chain.run,
        schema,
        piece="segment",
        order="position",
        min_partitions=n_tasks,
    )
    runs = [checkpoint(initial_run)]
    boundaries = get_boundaries(runs[0], 0)
    while True:
        initial_states = boundaries.filter("given IS NOT NULL").select(
            *segment_keys, (step - 1).alias("step"), "given"
        )
        state_pairs = initial_states.join(
            boundaries.select(*keys, "step", "carried"), [*keys, "step"]
        )
        mismatches = Lookup(
            state_pairs.filter("given != carried").select(*segment_keys, "carried"),
            segment_keys,
        )
        if mismatches.is_empty:
            break
        rerun_rows = mismatches.join(rows, "left_semi")
        min_partitions = min(n_tasks, mismatches.n_rows)
        runs.append(
            checkpoint(
                stream_cogroups(
                    mismatches.table,
                    rerun_rows,
                    keys,
                    "segment",
                    rerun_segment,
                    schema,
                    min_partitions,
                )
            )
        )
        boundaries = checkpoint(
            mismatches.join(boundaries, "left_anti").unionByName(
                get_boundaries(runs[-1], len(runs) - 1)
            )
        )

    scores = reduce(
        DataFrame.union,
        [run.withColumn("attempt", lit(attempt)) for attempt, run in enumerate(runs)],
    )
    latest_scores = (
        scores.join(boundaries, [*segment_keys, "attempt"], "left_semi")
        if len(runs) > 1
        else scores
    )
    return with_accuracy(latest_scores.drop("segment", "given", "attempt"))
