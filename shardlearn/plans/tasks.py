"""Helpers that operators use to apply NumPy code to DataFrames: per batch, per bounded group or per tile."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, to_batch
from shardlearn.plans.limits import TASK_ROWS, max_splits, partition_count
from shardlearn.plans.skew import Lookup, explode_range, row_hash


def build_output_schema(
    df: DataFrame,
    keep_cols: Iterable[str],
    extra_fields: StructType | str | None = None,
) -> StructType:
    """Build a nullable schema from the ``keep_cols`` of ``df`` plus ``extra_fields``, which may be a DDL string."""
    extra_schema = (
        StructType.fromDDL(extra_fields)
        if isinstance(extra_fields, str)
        else extra_fields or StructType()
    )
    return StructType(
        [df.schema[name] for name in keep_cols] + extra_schema.fields
    ).toNullable()


def without(df: DataFrame, *exclude_cols: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``exclude_cols``."""
    return [name for name in df.columns if name not in exclude_cols]


def local_table(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids Python workers in downstream plans."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch without a shuffle. Also supports streaming DataFrames."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield to_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _repartition_by_group(
    rows: DataFrame, keys: Sequence[str], piece: str | None, n_partitions: int
) -> tuple[DataFrame, list[str]]:
    """Repartition ``rows`` by group into ``n_partitions``, and return the result with its grouping columns.

    The shards of a split group, numbered by ``piece``, are assigned round-robin. They are few and expensive, so
    hash partitioning would leave some partitions with twice the work of others.
    """
    if piece is None:
        return rows.repartition(n_partitions, *keys), list(keys)
    partition_id = pmod(
        F.hash(*keys).cast("long") + col(piece), lit(n_partitions)
    ).cast("int")
    return rows.withColumn("_slot", partition_id).repartitionById(
        n_partitions, "_slot"
    ), [*keys, piece, "_slot"]


def stream_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
    *,
    piece: str | None = None,
    order: Sequence[str] = (),
    min_partitions: int = 1,
) -> DataFrame:
    """Apply ``function`` to each group, or each shard numbered by ``piece``, as a batch iterator sorted by ``order``.

    Key columns in ``schema`` are filled in, so the function need not return them. A task sorts all its groups
    together; use ``min_partitions`` to bound the memory that sort needs.
    """
    arrow_schema = to_arrow_schema(schema)
    partitioned_df, group_cols = _repartition_by_group(
        rows, keys, piece, max(partition_count(rows), min_partitions)
    )

    # These type hints make Spark pass each group as an iterator of batches instead of a single table.
    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_values = {name: value.as_py() for name, value in zip(group_cols, key)}
        for columns in function(batches):
            yield to_batch({**key_values, **columns}, arrow_schema)

    return (
        partitioned_df.sortWithinPartitions(*group_cols, *order)
        .groupBy(*group_cols)
        .applyInArrow(process_group, schema)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: StructType,
    *,
    piece: str | None = None,
    order: str | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Like :func:`stream_groups`, but load each group or shard as one table. The caller must bound their size."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        group = pa.Table.from_batches(list(batches))
        return function(group.sort_by(order) if order else group)

    return stream_groups(
        rows, keys, process_group, schema, piece=piece, min_partitions=min_partitions
    )


def stream_cogroups(
    rows: DataFrame,
    buffered_df: DataFrame,
    keys: Sequence[str],
    piece: str,
    function: Callable[[pa.RecordBatch, pa.Table], Iterable[Columns]],
    schema: StructType,
    min_partitions: int = 1,
) -> DataFrame:
    """Call ``function(streamed_batch, buffered_table)`` in each shard that has rows on both sides.

    ``rows`` is streamed, so only ``buffered_df`` must be bounded. This uses a union instead of a cogroup for two
    reasons: a cogroup loads both sides into memory, and Spark estimates its size as the product of the input sizes,
    which overwhelms the planner when a loop squares the estimate on every iteration.
    """

    def pack_side(side_df: DataFrame, struct_col: str, sort_order: int) -> DataFrame:
        return side_df.select(
            *keys, piece, lit(sort_order).alias("_turn"), struct("*").alias(struct_col)
        )

    def process_cogroup(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_batches = []
        for batch in batches:
            n_buffered = batch["_row"].null_count
            if n_buffered:
                buffered_batches.append(
                    pa.RecordBatch.from_struct_array(
                        batch["_held"].slice(0, n_buffered)
                    )
                )
            if buffered_batches and n_buffered < batch.num_rows:
                streamed_batch = pa.RecordBatch.from_struct_array(
                    batch["_row"].slice(n_buffered)
                )
                yield from function(
                    streamed_batch, pa.Table.from_batches(buffered_batches)
                )

    union_df = pack_side(buffered_df, "_held", 0).unionByName(
        pack_side(rows, "_row", 1), allowMissingColumns=True
    )
    return stream_groups(
        union_df,
        keys,
        process_cogroup,
        schema,
        piece=piece,
        order=["_turn"],
        min_partitions=min_partitions,
    )


def count_rows_per_side(
    rows: DataFrame, buffered_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``n_rows`` and ``n_held`` in one pass, along with ``extra_aggs`` over ``buffered_df``."""
    union_df = buffered_df.withColumn("_held", lit(True)).unionByName(
        rows.select(*keys), allowMissingColumns=True
    )
    counts = expr("count_if(_held IS NULL) AS n_rows"), count("_held").alias("n_held")
    return union_df.groupBy(*keys).agg(*counts, *extra_aggs)


class Tiling:
    """Co-partitions each group's streamed ``rows`` with its buffered (held) rows, such as models or search candidates.

    Neither side is broadcast. A group that is small on both sides forms one tile. Otherwise the buffered side is
    split into parts that fit in a task and the streamed side is split into lanes, with one tile for each
    (lane, part) pair.

    Pass ``split_held=False`` if the buffered side is known to be small in every group; it is then cheap to replicate,
    so smaller lanes are used. ``lane_rows`` shrinks them further when rows are expensive to process. Buffered rows
    with equal values in the ``together`` columns stay in one part. To save a pass over both sides, pass precomputed
    :func:`count_rows_per_side` output as ``sizes``; it must cover at least the groups that exceed one tile.
    """

    def __init__(
        self,
        rows: DataFrame,
        buffered_df: DataFrame,
        keys: Sequence[str],
        *,
        split_held: bool = True,
        lane_rows: int | None = None,
        together: Sequence[str] = (),
        sizes: DataFrame | None = None,
    ):
        self.rows = rows
        self.held = buffered_df
        self.keys = list(keys)
        self.held_hash = xxhash64(*together) if together else row_hash(buffered_df)
        task_rows = TASK_ROWS.of(rows)
        lane_rows = lane_rows or (task_rows if split_held else max(task_rows // 4, 1))
        if sizes is None:
            sizes = count_rows_per_side(
                rows,
                (buffered_df if split_held else buffered_df.limit(0)).select(*keys),
                keys,
            )
        shapes_df = sizes.select(
            *keys,
            expr(
                f"greatest(least(ceil(n_rows / {lane_rows}), {max_splits(rows)}), 1) AS _lanes"
            ),
            expr(f"greatest(ceil(n_held / {task_rows}), 1) AS _parts"),
        )
        self.shapes = Lookup(shapes_df.filter("_lanes > 1 OR _parts > 1"), keys)

    def has_parts(self) -> bool:
        """Return whether any group's buffered side is split, in which case a row's partial results must be merged."""
        return not (
            self.shapes.is_empty or self.shapes.table.filter("_parts > 1").isEmpty()
        )

    def _tiled(
        self,
        side_df: DataFrame,
        side_hash: Column,
        hash_axis: str,
        replication_axis: str,
    ) -> DataFrame:
        """Add ``_tile`` to one side by hashing along ``hash_axis`` and replicating along ``replication_axis``."""
        if self.shapes.is_empty:
            return side_df.withColumn("_tile", lit(0))
        joined_df = self.shapes.join(side_df, "left").fillna(1, ["_lanes", "_parts"])
        axes = pmod(side_hash, f"{hash_axis}s").alias(hash_axis), explode_range(
            col(f"{replication_axis}s")
        ).alias(replication_axis)
        return joined_df.select("*", *axes).select(
            *side_df.columns, expr("_lane * _parts + _part AS _tile")
        )

    def map(
        self,
        function: Callable[[pa.RecordBatch, pa.Table], Iterable[Columns]],
        schema: StructType,
    ) -> DataFrame:
        """Call ``function(streamed_batch, buffered_table)`` in every tile that has rows on both sides."""
        streamed_df = self._tiled(self.rows, row_hash(self.rows), "_lane", "_part")
        buffered_df = self._tiled(self.held, self.held_hash, "_part", "_lane")
        return stream_cogroups(
            streamed_df, buffered_df, self.keys, "_tile", function, schema
        )
