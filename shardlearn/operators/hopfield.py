"""Hopfield associative memories: store patterns in a weight matrix, and update states until they converge.

Patterns and states are either binary images (strings, read as +1 and -1) or arrays of real numbers. A zero
weighted sum sets a binary pixel to +1 and a real value to 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StringType, StructType

from shardlearn.functions.arrow import (
    ArrowColumn,
    Columns,
    ArrowData,
    columns_to_dict,
    from_bit_matrix,
    to_bit_matrix,
    to_matrix,
)
from shardlearn.functions.nearest import iter_chunk_slices
from shardlearn.plans.limits import max_splits
from shardlearn.plans.skew import Sharding
from shardlearn.plans.tasks import (
    Tiling,
    map_batches,
    build_output_schema,
    stream_groups,
)

MERGE_FAN_IN = 64
# A weighted sum this small relative to the magnitude of its terms is rounding error and is treated as zero.
ZERO_TOLERANCE = 2.0**-48


class RecallResult(NamedTuple):
    """Final states, their update counts, and whether the last update changed each state."""

    states: np.ndarray
    n_updates: np.ndarray
    unsettled: np.ndarray


@dataclass(frozen=True)
class HopfieldMemory:
    """The sum of the stored patterns' outer products, left unnormalised so that binary sums stay exact.

    A memory with few patterns is ``factored``: its matrix holds the patterns themselves, which needs less space
    and computation than the full square matrix.
    """

    matrix: np.ndarray
    n_patterns: int
    factored: bool

    @classmethod
    def of(cls, patterns: np.ndarray) -> HopfieldMemory:
        """Build a memory from a boolean or real matrix with one pattern per row."""
        values = _to_numeric(patterns)
        factored = 2 * len(values) <= values.shape[1]
        return cls(values if factored else values.T @ values, len(values), factored)

    @classmethod
    def from_rows(cls, rows: ArrowData) -> Iterator[HopfieldMemory]:
        """Deserialise memories from rows of the table returned by :func:`store`."""
        for size, count, factored, values in zip(
            rows["size"], rows["n_patterns"], rows["factored"], rows["matrix"]
        ):
            shape = (count.as_py() if factored.as_py() else size.as_py(), size.as_py())
            yield cls(
                values.values.to_numpy().reshape(shape), count.as_py(), factored.as_py()
            )

    def to_row(self) -> Columns:
        """Serialise this memory as a row of the table returned by :func:`store`."""
        size = self.matrix.shape[1]
        values = self.matrix.reshape(1, self.matrix.size)
        return {
            "size": size,
            "n_patterns": self.n_patterns,
            "factored": self.factored,
            "matrix": values,
        }

    def __add__(self, other: HopfieldMemory) -> HopfieldMemory:
        if self.factored and other.factored:
            return HopfieldMemory.of(np.vstack([self.matrix, other.matrix]))
        return HopfieldMemory(
            self.products() + other.products(),
            self.n_patterns + other.n_patterns,
            False,
        )

    def products(self) -> np.ndarray:
        """Return the square matrix of summed outer products, including the diagonal."""
        return self.matrix.T @ self.matrix if self.factored else self.matrix

    @cached_property
    def _diagonal(self) -> np.ndarray:
        return (
            np.square(self.matrix).sum(axis=0)
            if self.factored
            else self.matrix.diagonal().copy()
        )

    def weights(self) -> np.ndarray:
        """Return the weight matrix: the mean outer product with a zero diagonal."""
        weights = self.products() / self.n_patterns
        np.fill_diagonal(weights, 0)
        return weights

    @cached_property
    def _for_bits(self) -> HopfieldMemory:
        """This memory, downcast to float32 (twice as fast) if its sums over binary states remain exact."""
        is_integral = np.array_equal(self.matrix, np.rint(self.matrix))
        is_exact = (
            is_integral and self._diagonal.max(initial=0) * self.matrix.shape[1] < 2**24
        )
        return (
            replace(self, matrix=self.matrix.astype(np.float32)) if is_exact else self
        )

    def _weighted_sums(self, values: np.ndarray) -> np.ndarray:
        sums = (
            (values @ self.matrix.T) @ self.matrix
            if self.factored
            else values @ self.matrix
        )
        sums -= values * self._diagonal
        return sums

    def update(self, states: np.ndarray) -> np.ndarray:
        """Apply one synchronous update to each row of boolean or real ``states``."""
        if states.dtype == bool:
            return (
                self._for_bits._weighted_sums(
                    _to_numeric(states, self._for_bits.matrix.dtype)
                )
                >= 0
            )
        sums = self._weighted_sums(states)
        scale = np.sqrt(self._diagonal)
        tolerance = ZERO_TOLERANCE * np.outer(np.abs(states) @ scale, scale)
        return np.where(np.abs(sums) <= tolerance, 0.0, np.sign(sums))

    def recall(
        self, states: np.ndarray, max_updates: int | None = None
    ) -> RecallResult:
        """Update each state until it reaches a fixed point, a two-state cycle or ``max_updates`` updates.

        With symmetric weights, synchronous updates always end in a fixed point or a two-state cycle.
        """
        result = RecallResult(
            np.empty_like(states),
            np.zeros(len(states), np.int32),
            np.zeros(len(states), bool),
        )
        for chunk in iter_chunk_slices(
            len(states), states.shape[1], min_rows=max(len(self.matrix), 1)
        ):
            active = np.arange(len(states))[chunk]
            previous = current = states[chunk]
            n_updates = 0
            while len(active):
                updated = self.update(current)
                n_updates = n_updates + 1
                changed = (updated != current).any(axis=1)
                result.states[active] = updated
                result.n_updates[active], result.unsettled[active] = n_updates, changed
                still_active = (
                    changed
                    & (updated != previous).any(axis=1)
                    & (n_updates != max_updates)
                )
                active = active[still_active]
                previous = current[still_active]
                current = updated[still_active]
        return result


def _to_numeric(patterns: np.ndarray, dtype: np.dtype = np.float64) -> np.ndarray:
    return (
        (2 * patterns.view(np.int8) - 1).astype(dtype)
        if patterns.dtype == bool
        else patterns
    )


def _to_patterns(column: ArrowColumn) -> np.ndarray:
    return (
        to_matrix(column) if pa.types.is_nested(column.type) else to_bit_matrix(column)
    )


def store(patterns: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one memory per group from the patterns in ``column``, as a table that can be saved and reloaded.

    Large groups are summed in shards, and the partial memories are merged by tree aggregation.
    """

    def sum_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield reduce(
            HopfieldMemory.__add__,
            (HopfieldMemory.of(_to_patterns(batch[column])) for batch in batches),
        ).to_row()

    def sum_memories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield reduce(
            HopfieldMemory.__add__,
            (memory for batch in batches for memory in HopfieldMemory.from_rows(batch)),
        ).to_row()

    sharding = Sharding(patterns, keys)
    shard_keys = [*keys, "shard"]
    n_shards = max_splits(patterns) if sharding.any_split else 1
    sharded = sharding.assign(patterns).select(
        *keys, (col("shard") % n_shards).alias("shard"), column
    )
    schema = build_output_schema(
        sharded,
        shard_keys,
        "size int, n_patterns bigint, factored boolean, matrix array<double>",
    )
    memories = stream_groups(sharded, keys, sum_patterns, schema, piece="shard")
    while n_shards > 1:
        n_shards = -(-n_shards // MERGE_FAN_IN)
        regrouped = memories.withColumn("shard", col("shard") % n_shards)
        memories = stream_groups(regrouped, keys, sum_memories, schema, piece="shard")
    return memories.drop("shard")


def weights(memories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``weight`` of every ordered pair of positions ``i`` and ``j`` in each memory."""

    def iter_weight_rows(batch: pa.RecordBatch) -> Iterator[Columns]:
        for key, memory in zip(
            batch.select(list(keys)).to_pylist(), HopfieldMemory.from_rows(batch)
        ):
            matrix = memory.weights().astype(np.float32)
            yield {**key, "i": np.arange(len(matrix)), "row": matrix}

    weight_rows = map_batches(
        memories,
        iter_weight_rows,
        build_output_schema(memories, keys, "i int, row array<float>"),
    )
    return weight_rows.select(*keys, "i", posexplode("row").alias("j", "weight"))


def _recall_batch(
    batch: pa.RecordBatch, column: str, memory: HopfieldMemory, max_updates: int | None
) -> Iterator[Columns]:
    initial_states = _to_patterns(batch[column])
    states, n_updates, unsettled = memory.recall(initial_states, max_updates)
    yield {
        **columns_to_dict(batch),
        "recalled": (
            from_bit_matrix(states) if states.dtype == bool else states.astype(np.int32)
        ),
        "n_updates": n_updates,
        "unsettled": unsettled,
        "n_changed": (states != initial_states).sum(axis=1),
    }


def _recall_schema(states: DataFrame, column: str) -> StructType:
    state_type = (
        "string"
        if isinstance(states.schema[column].dataType, StringType)
        else "array<int>"
    )
    return build_output_schema(
        states,
        states.columns,
        f"recalled {state_type}, n_updates int, unsettled boolean, n_changed int",
    )


def recall(
    states: DataFrame,
    column: str,
    memory: HopfieldMemory,
    max_updates: int | None = None,
) -> DataFrame:
    """Run recall on the states in ``column`` using a single memory, without a shuffle.

    Adds ``recalled``, ``n_updates``, ``unsettled`` (see :class:`RecallResult`) and ``n_changed``, the number of
    positions at which the recalled state differs from the initial state.
    """
    return map_batches(
        states,
        lambda batch: _recall_batch(batch, column, memory, max_updates),
        _recall_schema(states, column),
    )


def recall_groups(
    states: DataFrame,
    column: str,
    memories: DataFrame,
    keys: Sequence[str],
    max_updates: int | None = None,
) -> DataFrame:
    """Run :func:`recall` with each group's memory from :func:`store`. States with no matching memory are dropped."""
    return Tiling(states, memories, keys, split_held=False).map(
        lambda batch, memory_rows: _recall_batch(
            batch, column, next(HopfieldMemory.from_rows(memory_rows)), max_updates
        ),
        _recall_schema(states, column),
    )


def recall_with_weights(
    states: DataFrame, column: str, memories: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`recall_groups` on binary states, using the float32 :func:`weights` instead of the exact sums.

    Also adds ``first_state``, the state after one update.
    """

    def recall_tile(batch: pa.RecordBatch, memory_rows: pa.Table) -> Iterator[Columns]:
        rounded_weights = (
            next(HopfieldMemory.from_rows(memory_rows)).weights().astype(np.float32)
        )
        memory = HopfieldMemory(
            rounded_weights.astype(np.float64), n_patterns=1, factored=False
        )
        first_state = from_bit_matrix(memory.update(_to_patterns(batch[column])))
        return (
            {**recalled, "first_state": first_state}
            for recalled in _recall_batch(batch, column, memory, None)
        )

    schema = _recall_schema(states, column).add("first_state", "string")
    return Tiling(states, memories, keys, split_held=False).map(recall_tile, schema)
