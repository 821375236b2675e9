"""Sliding windows and prequential (test-then-train) accuracy, backed by Spark's keyed state.

Input streams have the columns ``position``, ``features`` and a boolean ``label``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shardlearn.operators.metrics import with_accuracy
from shardlearn.operators.prequential import (
    SCORE_FIELDS,
    Learner,
    StreamSlice,
    explode_segments,
)
from shardlearn.operators.windows import CountWindow
from shardlearn.plans.storage import Output
from shardlearn.plans.tasks import build_output_schema
from shardlearn.streaming.sinks import LiveTable, upsert_sink

STATE_SCHEMA = "positions binary, features binary, labels binary"
# The state key depends on this value, so it cannot come from a session setting that might change between restarts.
SEGMENT_ROWS = 4096
BATCHES_PER_TRIM = 100


def _load_state(state: GroupState) -> StreamSlice | None:
    if not state.exists:
        return None
    positions, features, labels = map(
        np.frombuffer, state.get, (np.int64, np.float64, bool)
    )
    return StreamSlice(positions, features.reshape(len(positions), -1), labels)


def _merge_into_state(
    state: GroupState, batches: Iterable[pd.DataFrame], keep: slice = slice(None)
) -> tuple[StreamSlice, np.ndarray]:
    """Merge rows into the state, deduplicate by position, and retain only the ``keep`` slice.

    Returns the retained rows and the newly added positions among them.
    """
    previous = current = _load_state(state)
    for pdf in batches:
        incoming = StreamSlice(
            pdf["position"].to_numpy(np.int64),
            np.stack(pdf["features"]),
            pdf["label"].to_numpy(bool),
        )
        merged = (
            incoming
            if current is None
            else StreamSlice(*map(np.concatenate, zip(current, incoming)))
        )
        indices = np.unique(merged.positions, return_index=True)[1][keep]
        current = StreamSlice(
            merged.positions[indices],
            merged.features[indices].astype(np.float64),
            merged.labels[indices],
        )
    new_positions = (
        current.positions
        if previous is None
        else np.setdiff1d(current.positions, previous.positions)
    )
    if len(new_positions):
        state.update(tuple(column.tobytes() for column in current))
    return current, new_positions


def sliding_memory(
    stream_df: DataFrame, keys: Sequence[str], size: int, output: Output
) -> LiveTable:
    """Maintain the ``memories`` table: the last ``size`` rows of each stream by position, indexed by ``memory_pos``."""
    if size < 1:
        raise ValueError(f"size must be positive, not {size}")
    keys = list(keys)
    input_df = stream_df.select(*keys, "position", "features", "label")

    def trim_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Before the shuffle, drop rows that later rows in the same partition would evict from the window."""
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_TRIM)):
            positions = (
                chunk.select([*keys, "position"])
                .to_pandas()
                .drop_duplicates()
                .sort_values("position")
            )
            yield from chunk.take(
                positions.groupby(keys).tail(size).index.to_numpy()
            ).to_batches()

    def update_window(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        window_rows, new_positions = _merge_into_state(
            state, batches, slice(-size, None)
        )
        if len(new_positions):
            columns = {
                "position": window_rows.positions,
                "features": list(window_rows.features),
                "label": window_rows.labels,
            }
            yield pd.DataFrame(
                {
                    **dict(zip(keys, key)),
                    **columns,
                    "memory_pos": np.arange(len(window_rows.positions)),
                }
            )

    schema = build_output_schema(input_df, input_df.columns, "memory_pos int")
    by_stream = input_df.mapInArrow(trim_partition, input_df.schema).groupBy(*keys)
    changes_df = by_stream.applyInPandasWithState(
        update_window, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return upsert_sink(changes_df, keys, output, "memories")


def sliding_accuracy(
    stream_df: DataFrame,
    keys: Sequence[str],
    window: CountWindow,
    learner: Learner,
    output: Output,
    segment_rows: int = SEGMENT_ROWS,
) -> LiveTable:
    """Maintain the ``accuracy`` table, which always matches the batch implementation on the rows received so far.

    State is kept per segment, so its size per key is bounded and a long stream is spread over many tasks.
    However late a row arrives, only the batches that contain it or have it in their training window are rescored.
    """
    segments = window.segments(segment_rows)

    def rescore_segment(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        segment, new_positions = _merge_into_state(state, batches)
        batch_ids = segment.batches_from(key[-1] * segments.batch, window)
        starts = batch_ids * window.batch
        is_affected = np.searchsorted(new_positions, starts) < np.searchsorted(
            new_positions, starts + window.size + window.batch
        )
        yield pd.DataFrame(
            {
                **dict(zip(keys, key)),
                **segment.score(batch_ids[is_affected], window, learner),
            }
        )

    by_segment = explode_segments(stream_df, keys, segments).groupBy(*keys, "segment")
    schema = build_output_schema(stream_df, keys, SCORE_FIELDS)
    counts_df = by_segment.applyInPandasWithState(
        rescore_segment, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return upsert_sink(
        with_accuracy(counts_df), [*keys, "batch_id"], output, "accuracy"
    )
