"""Row numbering within groups of any size.

A window over a whole group would sort it in one task. Instead, each group is split into ordered blocks. Rows are
sorted within their block, and offsets come from a cumulative sum of the per-block row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    row_number,
    shiftright,
    spark_partition_id,
)

from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint

BLOCK_BITS = 13
# Three tiers of 17 bits cover the remaining 51 bits of an id, with at most 131072 counts in any cumulative sum.
TIERS, TIER_BITS = 3, 17


def id_block(column: str) -> Column:
    """Bucket ids, line numbers or sequence numbers into ordered blocks of 8192 consecutive integers."""
    return shiftright(col(column).cast("long"), BLOCK_BITS)


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str = "block"
) -> DataFrame:
    """Add ordered block ids for an ``order_col`` of any type and distribution, such as text or hashed ids.

    Spark samples the range partition boundaries, so the result is checkpointed to give every consumer the same
    blocks.
    """
    return checkpoint(
        df.repartitionByRange(*keys, order_col).withColumn(
            output_col, spark_partition_id()
        )
    )


def _compute_block_offsets(
    sizes_df: DataFrame, keys: Sequence[str], tiers: int
) -> DataFrame:
    """Compute each ``_block``'s starting ``_offset`` and its group's ``_total`` row count from the block sizes."""

    def count_preceding_rows(*partition_cols: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy("_block")
        ) - col("_size")

    if tiers == 1:
        total = F.sum("_size").over(Window.partitionBy(*keys))
        return sizes_df.select(
            *keys,
            "_block",
            count_preceding_rows(*keys).alias("_offset"),
            total.alias("_total"),
        )
    parent_block = shiftright("_block", TIER_BITS)
    parent_sizes_df = sizes_df.groupBy(*keys, parent_block.alias("_block")).agg(
        F.sum("_size").alias("_size")
    )
    parent_offsets_df = _compute_block_offsets(
        parent_sizes_df, keys, tiers - 1
    ).withColumnRenamed("_block", "_parent")
    local_offsets_df = sizes_df.withColumn("_parent", parent_block).withColumn(
        "_before", count_preceding_rows(*keys, "_parent")
    )
    joined_df = local_offsets_df.join(
        parent_offsets_df.hint("shuffle_hash"), [*keys, "_parent"]
    )
    return joined_df.select(
        *keys, "_block", expr("_offset + _before AS _offset"), "_total"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    *,
    block: Column | None = None,
    sparse: bool = False,
    total: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each group, ordered by ``order_col``.

    ``order_col`` must be non-null and unique within a group. ``block`` must be non-decreasing in that order, and
    defaults to :func:`id_block`. ``total`` names an optional extra column for the group size. Blocks are sorted
    in ``n_partitions`` partitions; by default Spark chooses the count.

    Line and sequence numbers give dense blocks. Set ``sparse`` for ids that may have only one row per block. The
    blocks are then counted first and, if there are many, aggregated in tiers to bound the work per task.
    """
    # The join below implies this filter. Applying it to both branches lets Spark reuse the upstream shuffles.
    blocked_df = df.withColumn(
        "_block", id_block(order_col) if block is None else block
    ).filter("_block IS NOT NULL")
    block_keys = [*keys, "_block"]
    sizes_df = blocked_df.groupBy(*block_keys).agg(count("*").alias("_size"))
    tiers = 1
    if sparse:
        size_lookup = Lookup(sizes_df, block_keys)
        sizes_df = size_lookup.table
        tiers = 1 if size_lookup.is_small else TIERS
    partitioned_df = (
        blocked_df
        if n_partitions is None
        else blocked_df.repartition(n_partitions, *block_keys)
    )
    ranked_df = partitioned_df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*block_keys).orderBy(order_col))
    )
    extra_cols = [expr("_offset + _rank - 1").alias(output_col)] + (
        [col("_total").alias(total)] if total else []
    )
    return ranked_df.join(
        _compute_block_offsets(sizes_df, keys, tiers).hint("shuffle_hash"), block_keys
    ).select(*df.columns, *extra_cols)


def number_sorted_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Apply :func:`number_rows` with range partitioning, for an ``order_col`` that is not an integer sequence."""
    blocked_df = with_range_blocks(df, keys, order_col, "_range")
    return number_rows(
        blocked_df, keys, order_col, output_col, block=col("_range")
    ).drop("_range")
