"""Full-batch optimisation of one or more models per group.

An :class:`Optimiser` exposes a probe, a function from a block of rows to :class:`Totals`, and is updated with the
totals aggregated over its group's blocks. Small groups run this loop inside a single task. For large groups, the
optimisers are stored as DataFrame rows and advance in lockstep, one Spark job per iteration: probes are joined to block
names, tasks read those blocks from the shared directory, and the totals are shuffled back to their optimisers. Models
are never collected to the driver.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import (
    Columns,
    columns_to_dict,
    from_matrix,
    to_matrix,
    to_vector,
)
from shardlearn.plans.filesystem import BlockStore
from shardlearn.plans.limits import TASK_ROWS, TASK_VALUES, max_splits, partition_count
from shardlearn.plans.skew import Lookup, Sharding
from shardlearn.plans.storage import checkpoint
from shardlearn.plans.tasks import (
    Tiling,
    map_batches,
    map_groups,
    build_output_schema,
    stream_groups,
)

# Above this many partitions, totals are pre-aggregated into this many branches before the final merge.
MERGE_FAN_IN = 64
MODELS_PER_TASK = 16
# For groups with up to this many values, call overhead dominates the cost of a probe.
SMALL_GROUP_VALUES = 2**13
# Maximum number of optimisers a task holds at once when fitting tiny groups in bulk.
BULK_MODELS = 512
TOTALS_SCHEMA = "_model bigint, _sums binary, _peak double"


@dataclass
class Block:
    """One optimiser's view of a block of rows from a single group.

    A probe may cache derived data in ``memo`` for the lifetime of the task. Data passed to :meth:`save` persists across
    jobs if the block has a block store (``shelf``). Both caches are best-effort, so probes must handle misses.
    ``counts`` gives an SVM the number of original rows that each row represents.
    """

    features: np.ndarray
    labels: np.ndarray
    shelf: BlockStore | None = None
    name: str = ""
    memo: dict[str, Any] = field(default_factory=dict)
    counts: np.ndarray | float = 1.0

    def save(self, key: str, matrix: np.ndarray) -> None:
        """Persist a matrix for later probes, if there is a block store."""
        if self.shelf is not None:
            self.shelf.put(
                pa.table({"rows": from_matrix(matrix)}), f"{self.name}-{key}"
            )

    def recall(self, key: str) -> np.ndarray | None:
        """Return the matrix saved under ``key``, or None if there is none."""
        try:
            return (
                None
                if self.shelf is None
                else to_matrix(self.shelf.get(f"{self.name}-{key}")["rows"])
            )
        except FileNotFoundError:
            return None


class Totals(NamedTuple):
    """The result of a probe. Across blocks, ``sums`` is aggregated by addition and ``peak`` by maximum."""

    sums: np.ndarray
    peak: float = 0.0


Probe = Callable[[Block], Totals]


class Optimiser(ABC):
    """The complete optimisation state of one model. ``probe`` is the next function to evaluate, or None when done."""

    probe: Probe | None

    @abstractmethod
    def advance(self, totals: Totals) -> None:
        """Update the state with the result of ``probe`` and set the next probe."""

    @abstractmethod
    def result(self) -> dict:
        """Return the output row for the fitted model."""


def to_block(table: pa.Table | pa.RecordBatch) -> Block:
    """Build a block from the ``features`` column and the integer or boolean ``label`` column."""
    return Block(
        to_matrix(table["features"]), to_vector(table["label"]).astype(np.int64)
    )


def optimise_block(optimiser: Optimiser, block: Block) -> dict:
    """Run ``optimiser`` to completion on a group that fits in a single block."""
    while optimiser.probe is not None:
        optimiser.advance(optimiser.probe(block))
    return optimiser.result()


def _to_result_row(spec: dict, result: dict) -> Columns:
    return {name: [value] for name, value in (spec | result).items()}


def optimise_groups(
    df: DataFrame,
    specs_df: DataFrame,
    keys: Sequence[str],
    make_optimiser: Callable[[dict], Optimiser],
    schema: StructType,
    row_values: Column | None = None,
    run_many: Callable[[Sequence[Optimiser], Sequence[Block]], None] | None = None,
) -> DataFrame:
    """For each model spec in ``specs_df``, run ``make_optimiser(spec)`` on its group in ``df`` and merge in the result.

    ``row_values`` is the number of values a probe holds per row. Specs whose group has no rows produce no output.
    ``run_many`` runs several optimisers to completion, each on its own block; it is used for a task's tiny groups.
    """
    df = df.select(*keys, "row_id", "features", "label")
    capacity = TASK_VALUES.of(df)
    sharding = Sharding(
        df, keys, capacity, size("features") + 1 if row_values is None else row_values
    )

    def optimise_in_task(
        group_specs: pa.RecordBatch, group: pa.Table
    ) -> Iterator[Columns]:
        block = to_block(group.sort_by("row_id"))
        for spec in group_specs.to_pylist():
            yield _to_result_row(
                spec,
                optimise_block(
                    make_optimiser(spec), Block(block.features, block.labels)
                ),
            )

    tiling = Tiling(
        specs_df,
        sharding.small_groups(df),
        keys,
        split_held=False,
        lane_rows=MODELS_PER_TASK,
    )
    results_df = (
        _optimise_in_bulk(tiling, make_optimiser, run_many, schema)
        if run_many
        else tiling.map(optimise_in_task, schema)
    )
    if not sharding.any_split:
        return results_df
    block_store = BlockStore(df.sparkSession)
    blocks_df = checkpoint(_write_blocks(sharding.large_groups(df), keys, block_store))
    return results_df.unionByName(
        _optimise_distributed(
            blocks_df, block_store, specs_df, keys, make_optimiser, schema
        )
    )


def _optimise_in_bulk(
    tiling: Tiling,
    make_optimiser: Callable[[dict], Optimiser],
    run_many: Callable[[Sequence[Optimiser], Sequence[Block]], None],
    schema: StructType,
) -> DataFrame:
    """Fit tiny groups in batches. Spark passes one group per call, so each is first serialised to a single row."""

    def fit_or_defer(group_specs: pa.RecordBatch, group: pa.Table) -> Iterator[Columns]:
        block = to_block(group.sort_by("row_id"))
        for spec in group_specs.to_pylist():
            if block.features.size + len(block.labels) <= SMALL_GROUP_VALUES:
                yield {"_work": pickle.dumps((spec, (block.features, block.labels)))}
            else:
                result = optimise_block(
                    make_optimiser(spec), Block(block.features, block.labels)
                )
                yield {"_work": pickle.dumps((spec | result, None))}

    def fit_deferred(batch: pa.RecordBatch) -> Iterator[Columns]:
        for offset in range(0, batch.num_rows, BULK_MODELS):
            work_items = [
                pickle.loads(item.as_buffer())
                for item in batch["_work"].slice(offset, BULK_MODELS)
            ]
            pending = [
                (row, make_optimiser(row), Block(*arrays))
                for row, arrays in work_items
                if arrays
            ]
            run_many(
                [optimiser for _, optimiser, _ in pending],
                [block for _, _, block in pending],
            )
            for row, optimiser, _ in pending:
                row.update(optimiser.result())
            yield {name: [row[name] for row, _ in work_items] for name in schema.names}

    return map_batches(
        tiling.map(fit_or_defer, StructType.fromDDL("_work binary")),
        fit_deferred,
        schema,
    )


def _write_blocks(df: DataFrame, keys: Sequence[str], shelf: BlockStore) -> DataFrame:
    """Write ``df`` to the block store and return one row per ``block``.

    Each iteration then moves only block names through Spark, regardless of row width. A group's blocks are assigned
    round-robin to a bounded number of lanes, and a probe is sent once to each ``_lane``.
    """

    def write_shard(shard: pa.Table) -> Iterator[Columns]:
        yield {"block": shelf.put(shard.select(["features", "label"]))}

    sharded_df = Sharding(df, keys, max(TASK_ROWS.of(df) // 4, 1)).assign(df)
    schema = build_output_schema(sharded_df, [*keys, "shard"], "block string")
    blocks_df = map_groups(
        sharded_df, keys, write_shard, schema, piece="shard", order="row_id"
    )
    return blocks_df.withColumn("_lane", col("shard") % (4 * max_splits(df)))


def _serialise_optimiser(optimiser: Optimiser) -> Columns:
    """Serialise ``_optimiser`` and ``_probe`` as separate columns, since only the probe is joined to the blocks."""
    probe = None if optimiser.probe is None else cloudpickle.dumps(optimiser.probe)
    return {"_optimiser": cloudpickle.dumps(optimiser), "_probe": probe}


def _add(first: Totals, second: Totals) -> Totals:
    return Totals(first.sums + second.sums, max(first.peak, second.peak))


def _serialise_totals(totals: Totals) -> Columns:
    return {"_sums": totals.sums.tobytes(), "_peak": totals.peak}


def _deserialise_totals(batch: pa.RecordBatch) -> Iterator[Totals]:
    totals_batch = batch.select(["_sums", "_peak"]).drop_null()
    return (
        Totals(np.frombuffer(sums.as_buffer()), peak.as_py())
        for sums, peak in zip(*totals_batch.columns)
    )


def _evaluate_probes(asked: pa.RecordBatch, shelf: BlockStore) -> Iterator[Columns]:
    """Evaluate a batch of probe and block pairs, and yield the partial totals for each model."""
    model_ids = to_vector(asked["_model"])
    for model_id in np.unique(model_ids):
        row_indices = np.flatnonzero(model_ids == model_id)
        blocks = (
            replace(to_block(shelf.get(name)), shelf=shelf, name=f"{model_id}-{name}")
            for name in asked["block"].take(row_indices).to_pylist()
        )
        yield {
            "_model": model_id,
            **_serialise_totals(
                reduce(
                    _add,
                    map(pickle.loads(asked["_probe"][row_indices[0]].as_py()), blocks),
                )
            ),
        }


def _merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    yield _serialise_totals(
        reduce(
            _add, (totals for batch in batches for totals in _deserialise_totals(batch))
        )
    )


def _advance_optimiser(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge one model's partial totals and yield its next state. The current state row may be in any batch."""
    partial_totals, state_batches = [], []
    for batch in batches:
        partial_totals.extend(_deserialise_totals(batch))
        partial_totals = partial_totals and [reduce(_add, partial_totals)]
        state_batches.append(batch.filter(batch["_optimiser"].is_valid()))
    state = pa.Table.from_batches(state_batches)
    optimiser = pickle.loads(state["_optimiser"][0].as_py())
    optimiser.advance(*partial_totals)
    yield columns_to_dict(state) | _serialise_optimiser(optimiser)


def _optimise_distributed(
    blocks_df: DataFrame,
    shelf: BlockStore,
    specs_df: DataFrame,
    keys: Sequence[str],
    make_optimiser: Callable[[dict], Optimiser],
    schema: StructType,
) -> DataFrame:
    """Run the optimisers of all groups in ``blocks_df`` to completion. The driver only tracks how many are running."""

    def initialise_states(batch: pa.RecordBatch) -> Iterator[Columns]:
        for index, spec in enumerate(batch["_start"].to_pylist()):
            yield columns_to_dict(batch.slice(index, 1)) | _serialise_optimiser(
                make_optimiser(spec)
            )

    def extract_results(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            _to_result_row(row["_start"], pickle.loads(row["_optimiser"]).result())
            for row in batch.to_pylist()
        )

    lane_lookup = Lookup(
        blocks_df.groupBy(*keys).agg(collect_set("_lane").alias("_lanes")), keys
    )
    lane_keys = [*keys, "_lane"]
    models_df = lane_lookup.join(specs_df.select(*keys, struct("*").alias("_start")))
    models_df = models_df.withColumn("_model", monotonically_increasing_id())
    state_schema = build_output_schema(
        models_df, models_df.columns, "_optimiser binary, _probe binary"
    )
    totals_schema = StructType.fromDDL(TOTALS_SCHEMA)
    evaluate_probes = partial(_evaluate_probes, shelf=shelf)

    next_states_df = map_batches(models_df, initialise_states, state_schema)
    finished_dfs = []
    cached_blocks_df = blocks_df.repartition(
        partition_count(blocks_df), *lane_keys
    ).persist()
    try:
        while True:
            counts = Observation()
            states_df = checkpoint(
                next_states_df.observe(
                    counts, expr("count(*) AS all"), count("_probe").alias("going")
                )
            )
            if counts.get["going"] < counts.get["all"]:
                finished_dfs.append(states_df.filter("_probe IS NULL"))
            if not counts.get["going"]:
                return map_batches(
                    reduce(DataFrame.union, finished_dfs, states_df.limit(0)),
                    extract_results,
                    schema,
                )
            running_df = states_df.filter("_probe IS NOT NULL")
            probes_df = running_df.select(
                *keys, "_model", "_probe", explode("_lanes").alias("_lane")
            )
            probes_df = probes_df.repartition(
                partition_count(blocks_df), *lane_keys
            ).hint("shuffle_hash")
            partials_df = map_batches(
                cached_blocks_df.join(probes_df, lane_keys),
                evaluate_probes,
                totals_schema,
            )
            if partition_count(blocks_df) > MERGE_FAN_IN:
                branches_df = partials_df.withColumn(
                    "branch", spark_partition_id() % MERGE_FAN_IN
                )
                partials_df = stream_groups(
                    branches_df,
                    ["_model"],
                    _merge_totals,
                    totals_schema,
                    piece="branch",
                )
            states_and_totals_df = running_df.unionByName(
                partials_df, allowMissingColumns=True
            )
            next_states_df = stream_groups(
                states_and_totals_df, ["_model"], _advance_optimiser, state_schema
            )
    finally:
        cached_blocks_df.unpersist()
