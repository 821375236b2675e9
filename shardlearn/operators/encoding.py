"""Classify columns as discrete or continuous, and apply cyclical (sine/cosine) encoding to either kind."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    lag,
    least,
    rint,
    row_number,
    sin,
    struct,
    try_divide,
    when,
)

from shardlearn.functions.vectors import is_finite
from shardlearn.plans.ordering import with_range_blocks
from shardlearn.plans.skew import Lookup, salted_join
from shardlearn.plans.storage import Output, checkpoint

# A column is discrete if every gap between its values is this close to an integer multiple of the smallest gap.
GRID_TOLERANCE = 1e-3
# Sines and cosines below this magnitude are treated as floating-point error.
ZERO_TOLERANCE = 1e-12


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Rank the distinct finite values per group and ``column_name``.

    Each row has a ``value``, its ``rank``, the ``gap`` to the previous value and its column's ``min_gap``.
    A continuous column can have as many distinct values as rows, so large inputs are sorted in range-partitioned
    blocks. One summary row per block is used to compute ranks and gaps across block boundaries.
    """
    return _rank_values(_distinct_values(df, keys, columns), keys)


def _distinct_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> Lookup:
    wide_df = df.select(*keys, *[col(name).cast("double") for name in columns])
    values = wide_df.unpivot(list(keys), list(columns), "column_name", "value").filter(
        is_finite("value")
    )
    return Lookup(values.distinct(), [*keys, "column_name", "value"])


def _rank_values(values: Lookup, keys: Sequence[str]) -> DataFrame:
    def with_rank_and_gap(df: DataFrame, *partition_keys: str) -> DataFrame:
        value_window = Window.partitionBy(*partition_keys).orderBy("value")
        gap = col("value") - lag("value").over(value_window)
        return df.withColumns(
            {"rank": row_number().over(value_window).cast("long") - 1, "gap": gap}
        )

    column_keys = [*keys, "column_name"]
    if values.is_small:
        ranked_df = with_rank_and_gap(values.table.coalesce(1), *column_keys)
        return ranked_df.withColumn(
            "min_gap", F.min("gap").over(Window.partitionBy(*column_keys))
        )

    block_ranks = with_rank_and_gap(
        with_range_blocks(values.table, column_keys, "value"), *column_keys, "block"
    )
    block_stats = block_ranks.groupBy(*column_keys, "block").agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("gap").alias("gap"),
    )
    block_window = Window.partitionBy(*column_keys).orderBy("block")
    block_offsets = block_stats.withColumn(
        "edge_gap", col("low") - lag("high").over(block_window)
    ).select(
        *column_keys,
        "block",
        "edge_gap",
        (F.sum("size").over(block_window) - col("size")).alias("offset"),
        F.min(least("gap", "edge_gap"))
        .over(Window.partitionBy(*column_keys))
        .alias("min_gap"),
    )
    return block_ranks.join(
        block_offsets.hint("shuffle_hash"), [*column_keys, "block"]
    ).select(
        *column_keys,
        "value",
        (col("offset") + col("rank")).alias("rank"),
        coalesce("gap", "edge_gap").alias("gap"),
        "min_gap",
    )


def compute_grid_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_distinct``, ``low``, ``high`` and ``grid_step`` per column from :func:`rank_distinct_values`.

    The step is the smallest gap of a discrete column, and 0 for a continuous or constant one.
    """
    gap_ratio = col("gap") / col("min_gap")
    is_discrete = bool_and(F.abs(gap_ratio - rint(gap_ratio)) < GRID_TOLERANCE)
    return values.groupBy(*keys, "column_name").agg(
        count("*").alias("n_distinct"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        when(is_discrete, F.min("gap")).otherwise(0.0).alias("grid_step"),
    )


@dataclass(frozen=True)
class CyclicalEncoding:
    """A sine/cosine encoding fitted per group and column.

    The distinct values of a discrete column are spaced evenly around the unit circle by rank. A continuous
    column is scaled to one full period, so its minimum and maximum have the same encoding.
    """

    keys: Sequence[str]
    grids: DataFrame
    ranks: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> CyclicalEncoding:
        """Fit the encodings of ``columns`` on the finite values of each group."""
        distinct = _distinct_values(df, keys, columns)
        values = (
            _rank_values(distinct, keys)
            if distinct.is_small
            else checkpoint(_rank_values(distinct, keys))
        )
        grids = Lookup(compute_grid_stats(values, keys), [*keys, "column_name"])
        ranks = (
            grids.join(values)
            .filter("grid_step > 0")
            .select(*keys, "column_name", "value", "rank")
        )
        return cls(keys, grids.table, ranks)

    def save(self, output: Output) -> CyclicalEncoding:
        """Write the encodings and return an instance backed by the saved tables."""
        grids = output.write("encoding_grids", self.grids)
        ranks = output.write("encoding_ranks", self.ranks)
        return CyclicalEncoding(self.keys, grids, ranks)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, keys: Sequence[str]
    ) -> CyclicalEncoding:
        """Read encodings that were saved to ``folder``."""
        return cls(
            keys,
            spark.read.parquet(f"{folder}/encoding_grids"),
            spark.read.parquet(f"{folder}/encoding_ranks"),
        )

    def transform(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``<column>_sin`` and ``<column>_cos`` for each of ``columns``.

        Both are null for non-finite values, and for groups or discrete values not seen during fitting. A column with
        a single fitted value is treated as discrete. Continuous values outside the fitted range wrap around.
        """
        name = col("column_name")
        stats = struct("n_distinct", "low", "high", "grid_step")
        grid_aggs = [
            F.max(when(name == column, stats)).alias(f"grid_{i}")
            for i, column in enumerate(columns)
        ]
        grids = Lookup(self.grids.groupBy(*self.keys).agg(*grid_aggs), self.keys)
        joined_df = grids.join(
            df.select(*self.keys, struct(*df.columns).alias("row")), "left"
        )
        encoded_cols = []
        for i, column in enumerate(columns):
            value = col("row")[column].cast("double")
            ranks = self.ranks.filter(name == column).select(
                *self.keys, "value", col("rank").alias(f"rank_{i}")
            )
            joined_df = Lookup(ranks, [*self.keys, "value"]).join(
                joined_df.withColumn("value", value), "left"
            )
            encoded_cols += _sin_cos_columns(
                column,
                when(
                    is_finite(value),
                    _cyclical_angle(value, col(f"rank_{i}"), col(f"grid_{i}")),
                ),
            )
        return joined_df.select("row.*", *encoded_cols)


def encode_seen_values(
    df: DataFrame, train_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Encode ``df`` like :meth:`CyclicalEncoding.transform` in one join. All its values must occur in ``train_df``."""
    distinct = _distinct_values(train_df, keys, [column])
    join_keys = [*keys, "column_name"]
    values = _rank_values(distinct, keys)
    grids = compute_grid_stats(values, keys)
    joined = (
        values.join(broadcast(grids), join_keys)
        if distinct.is_small
        else Lookup(grids, join_keys).join(values)
    )
    angle = _cyclical_angle(
        col("value"), col("rank"), struct("n_distinct", "low", "high", "grid_step")
    )
    encodings = joined.select(
        *keys, col("value").alias(column), *_sin_cos_columns(column, angle)
    )
    if distinct.is_small:
        return df.join(broadcast(encodings), [*keys, column], "left")
    return salted_join(df, encodings, [*keys, column], "left")


def _cyclical_angle(value: Column, rank: Column, grid: Column) -> Column:
    return (
        when(grid["grid_step"] > 0, 2 * math.pi * rank / grid["n_distinct"])
        .when(value == grid["low"], 0.0)
        .otherwise(
            try_divide(2 * math.pi * (value - grid["low"]), grid["high"] - grid["low"])
        )
    )


def _sin_cos_columns(column: str, angle: Column) -> list[Column]:
    return [
        _snap_to_zero(sin(angle)).alias(f"{column}_sin"),
        _snap_to_zero(cos(angle)).alias(f"{column}_cos"),
    ]


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
