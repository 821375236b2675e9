"""Select, gather, concatenate, split and shuffle ordered batches of rows. Positions are 0-based."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from shardlearn.functions.vectors import floor_divide
from shardlearn.plans.ordering import BLOCK_BITS, id_block, number_rows
from shardlearn.plans.skew import Sharding, salted_join

# Sentinel label for "any other class".
REST_LABEL = -1
# Fixed, unlike the session's limits, because changing it would change the permutation for a given seed.
SHUFFLE_BLOCK_ROWS = 8192
# An inclusive (first, last) range of positions, or a predicate as a Column or SQL expression.
Selection = tuple[int, int] | Column | str


def as_condition(selection: Selection, position_col: str) -> Column:
    """Convert a selection to a filter condition. Ranges apply to ``position_col``."""
    if isinstance(selection, (Column, str)):
        return expr(selection) if isinstance(selection, str) else selection
    return col(position_col).between(*selection)


def select_labels(rows: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Filter rows to ``labels``. If ``REST_LABEL`` is listed, keep the other rows and assign them that label."""
    is_selected = col("label").isin(list(labels))
    if REST_LABEL in labels:
        return rows.withColumn(
            "label", when(is_selected, col("label")).otherwise(REST_LABEL)
        )
    return rows.filter(is_selected)


def select_rows(
    rows: DataFrame, keys: Sequence[str], order_col: str, **selections: Column
) -> DataFrame:
    """Return the rows matching each named condition, with its name as ``selection`` and their ``new_pos`` in it."""
    matched_names = array_compact(
        array(*[when(condition, name) for name, condition in selections.items()])
    )
    return number_rows(
        rows.withColumn("selection", explode(matched_names)),
        ["selection", *keys],
        order_col,
        "new_pos",
    )


def gather(indices: DataFrame, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left join ``indices`` to ``rows`` on ``join_keys``, adding a ``found`` flag for matches.

    A row may be referenced any number of times.
    """
    joined = salted_join(
        indices, rows.withColumn("found", lit(True)), join_keys, "left"
    )
    return joined.withColumn("found", col("found").isNotNull())


def concat(
    first: DataFrame, second: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Concatenate ``first`` (``side`` 0) and ``second`` (``side`` 1) within each group, numbered by ``new_pos``."""
    combined = first.withColumn("side", lit(0)).unionByName(
        second.withColumn("side", lit(1))
    )
    block = shiftleft(col("side").cast("long"), 64 - BLOCK_BITS) + id_block(order_col)
    return number_rows(combined, keys, order_col, "new_pos", block=block, sparse=True)


def batch_of(position: Column | str, batch_size: Column | int) -> Column:
    """Return the batch index for a row position."""
    if isinstance(batch_size, int) and batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    return floor_divide(
        col(position) if isinstance(position, str) else position, batch_size
    )


def assign_batches(
    rows: DataFrame, keys: Sequence[str], order_col: str, batch_size: int
) -> DataFrame:
    """Add ``row_pos`` and a sequential ``batch_id``. Only a group's last batch can be partial."""
    return number_rows(rows, keys, order_col, "row_pos").withColumn(
        "batch_id", batch_of("row_pos", batch_size)
    )


def profile_batches(rows: DataFrame, keys: Sequence[str], n_features: int) -> DataFrame:
    """Compute each batch's ``n_rows``, ``mean_features`` and ``share_true``, the fraction of labels that are true."""
    means = [avg(col("features")[i]) for i in range(n_features)]
    return rows.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        array(*means).alias("mean_features"),
        avg(col("label").cast("int")).alias("share_true"),
    )


def shuffle(
    rows: DataFrame, keys: Sequence[str], id_col: str, batch_size: int, seed: int
) -> DataFrame:
    """Add ``new_pos``, a uniformly random position within the group, and the corresponding ``batch_id``.

    One hash of ``id_col`` assigns the row to a block, and another orders the rows within the block.
    """
    with_shard_counts = Sharding(rows, keys, SHUFFLE_BLOCK_ROWS).oversized.join(
        rows, "left"
    )
    row_hash = xxhash64(lit(seed), *keys, id_col)
    block = pmod(xxhash64(row_hash), coalesce("n_shards", lit(1)))
    with_sort_key = with_shard_counts.withColumn("_draw", struct(row_hash, id_col))
    numbered = number_rows(with_sort_key, keys, "_draw", "new_pos", block=block)
    return numbered.select(
        *rows.columns, "new_pos", batch_of("new_pos", batch_size).alias("batch_id")
    )
