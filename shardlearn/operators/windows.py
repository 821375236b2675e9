"""Count-based sliding windows over a stream, which advance one batch at a time.

Window membership depends only on row position, so all the windows of a stream can be built in parallel
instead of sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_add,
    try_subtract,
    when,
)

from shardlearn.functions.vectors import floor_divide
from shardlearn.plans.skew import Lookup, salted_join

INITIAL_MEMORY = -1


@dataclass(frozen=True)
class CountWindow:
    """A sliding window of ``size`` positions that advances in batches of ``batch`` positions.

    Batch j starts at position ``size + j * batch``, and its window (or memory) is the preceding ``size`` positions.
    """

    size: int
    batch: int

    def __post_init__(self):
        if self.size < 1 or self.batch < 1:
            raise ValueError(
                f"window size and batch size must be positive, not {self.size} and {self.batch}"
            )

    def batch_of(self, position: Column) -> Column:
        """Return the index of the batch containing ``position``, or ``INITIAL_MEMORY`` for the initial window."""
        return when(position < self.size, INITIAL_MEMORY).otherwise(
            floor_divide(position - self.size, self.batch)
        )

    def batches_using(self, position: Column) -> Column:
        """Return an array of the batches whose rows or window include ``position``, which must be non-negative."""
        return sequence(
            greatest(self.batch_of(position), lit(0)),
            floor_divide(position, self.batch),
        )

    def segments(self, target_rows: int) -> CountWindow:
        """Return a window that groups consecutive batches into segments of about ``target_rows`` positions.

        Sending a task one window per segment, instead of one per batch, duplicates few rows.
        """
        return CountWindow(
            self.size, max(max(target_rows, self.size) // self.batch, 1) * self.batch
        )


def with_memory_span(
    df: DataFrame, position_col: str, length_col: str, window: CountWindow
) -> DataFrame:
    """Add ``first_state`` and ``last_state``, the batch counts at which a row is first and last in the window.

    ``length_col`` holds the stream's row count. A partial final batch evicts only as many rows as it adds.
    A row that is never in the window has ``first_state > last_state``.
    """
    position = col(position_col)
    final_state = window.batch_of(col(length_col) - 1) + 1
    last_state = when(position >= col(length_col) - window.size, final_state).otherwise(
        least(floor_divide(position, window.batch), final_state - 1)
    )
    return df.withColumns(
        {"first_state": window.batch_of(position) + 1, "last_state": last_state}
    )


def memory_states(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per window state, identified by ``n_added``, the number of batches added."""
    states = explode(sequence("first_state", "last_state"))
    return (
        spans_df.filter("first_state <= last_state")
        .withColumn("n_added", states)
        .drop("first_state", "last_state")
    )


def drop_expired_rows(
    retained_df: DataFrame,
    stream_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_age: int,
) -> DataFrame:
    """Return the retained rows that are in ``stream_df`` and no older than ``max_age``, with an ``age`` column.

    The stream's latest row has age 1. Both sides are filtered by age before the join.
    """
    max_positions = Lookup(
        stream_df.groupBy(*keys).agg(F.max(position_col).alias("_newest")), keys
    )
    age = try_add(try_subtract(col("_newest"), col(position_col)), lit(1))

    def filter_by_age(df: DataFrame) -> DataFrame:
        return (
            max_positions.join(df)
            .withColumn("age", age)
            .filter(col("age") <= max_age)
            .drop("_newest")
        )

    join_keys = [*keys, position_col]
    return salted_join(
        filter_by_age(retained_df),
        filter_by_age(stream_df).select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
