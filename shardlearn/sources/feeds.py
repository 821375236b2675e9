"""Read and parse feeds. A feed is a headerless measurement file and a label file, aligned line by line.

Both are loaded as tables of ``feed_id``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, get, lit, size, when

from shardlearn.functions.text import is_blank, parse_space_separated_numbers
from shardlearn.functions.vectors import all_finite, keep_positions
from shardlearn.operators.encoding import encode_seen_values
from shardlearn.plans.limits import sort_partition_count
from shardlearn.plans.ordering import id_block, number_rows
from shardlearn.sources.files import parent_folder, read_lines


@dataclass(frozen=True)
class FeedLayout:
    """A feed's file name patterns and the zero-based indices of the measurements used as features.

    The default describes a power market: the weekday is cyclical; elapsed time and price are excluded.
    """

    n_measures: int = 8
    cyclical: int = 1
    kept: tuple[int, ...] = (2, 4, 5, 6, 7)
    data_file: str = "*data.dat"
    label_file: str = "*label.dat"


POWER_MARKET = FeedLayout()


def read_feed_files(
    spark: SparkSession, folder: str, layout: FeedLayout = POWER_MARKET
) -> tuple[DataFrame, DataFrame]:
    """Read data lines and label lines from files. Each folder holds one feed, and its path is the ``feed_id``."""

    def read_feed_lines(name_pattern: str) -> DataFrame:
        lines = read_lines(spark, folder, name_pattern, recursive=True)
        return lines.select(
            parent_folder(col("file_path")).alias("feed_id"), "line_no", "line"
        )

    return read_feed_lines(layout.data_file), read_feed_lines(layout.label_file)


def pair_lines(data: DataFrame, labels: DataFrame) -> DataFrame:
    """Align the non-blank lines of the two files by ``row_pos``, padding the shorter file with nulls."""
    lines = data.withColumn("side", lit("data")).unionByName(
        labels.withColumn("side", lit("label"))
    )
    n_partitions = sort_partition_count(lines)
    return pivot_sides(
        number_lines(lines.filter(~is_blank(col("line"))), n_partitions), n_partitions
    )


def number_lines(lines: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate lines and assign a ``row_pos`` within each ``feed_id`` and ``side``."""
    # Duplicates fall in the same block, so one shuffle covers both deduplication and row numbering.
    partitioned = lines.withColumn("block", id_block("line_no")).repartition(
        n_partitions, "feed_id", "side", "block"
    )
    return number_rows(
        partitioned.distinct(),
        ["feed_id", "side"],
        "line_no",
        "row_pos",
        block=col("block"),
    )


def pivot_sides(numbered: DataFrame, n_partitions: int) -> DataFrame:
    """Pivot numbered lines on ``side`` (``data`` or ``label``) into one row per ``feed_id`` and ``row_pos``."""
    agg_exprs = [
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for side in ("data", "label")
        for name in ("line_no", "line")
    ]
    return (
        numbered.repartition(n_partitions, "feed_id", "row_pos")
        .groupBy("feed_id", "row_pos")
        .agg(*agg_exprs)
    )


def find_length_mismatches(pairs: DataFrame) -> DataFrame:
    """Return feeds whose data and label files differ in length, with both line counts."""
    line_counts = pairs.groupBy("feed_id").agg(
        count("data_line_no").alias("n_data_lines"),
        count("label_line_no").alias("n_label_lines"),
    )
    return line_counts.filter("n_data_lines != n_label_lines")


def validate_pairs(pairs: DataFrame, layout: FeedLayout = POWER_MARKET) -> DataFrame:
    """Parse ``data_line`` into ``measures`` and ``label_line`` into ``label``; add a ``reason`` to invalid pairs.

    The raw text is retained only for rejected pairs.
    """
    parsed = pairs.withColumns(
        {
            "measures": parse_space_separated_numbers(col("data_line")),
            "label_fields": parse_space_separated_numbers(col("label_line")),
        }
    )
    label = when(size("label_fields") == 1, get("label_fields", 0))
    reason = (
        when(col("label_line").isNull(), "surplus_data_line")
        .when(col("data_line").isNull(), "surplus_label_line")
        .when(~all_finite(col("measures").cast("array<float>")), "bad_number")
        .when(size("measures") != layout.n_measures, "wrong_field_count")
        .when(label.isNull() | ((label != 0) & (label != 1)), "bad_label")
    )
    validated = parsed.withColumns({"label": label == 1, "reason": reason}).drop(
        "label_fields"
    )
    is_rejected = col("reason").isNotNull()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in ("data_line", "label_line")}
    )


def to_stream(
    valid_pairs: DataFrame,
    layout: FeedLayout = POWER_MARKET,
    feature_type: str = "float",
) -> DataFrame:
    """Number each feed's valid pairs and build their features: sine, cosine, then the selected measurements.

    The cyclical encoding is fitted per feed, on the whole feed.
    """
    rows = valid_pairs.select(
        "feed_id",
        col("row_pos").alias("pair_pos"),
        col("measures")[layout.cyclical].alias("cycle"),
        keep_positions(col("measures"), layout.kept).alias("kept"),
        "label",
    )
    numbered = number_rows(
        rows,
        ["feed_id"],
        "pair_pos",
        "row_pos",
        n_partitions=sort_partition_count(rows),
    )
    encoded = encode_seen_values(numbered, rows, ["feed_id"], "cycle")
    features = concat(array("cycle_sin", "cycle_cos"), "kept").cast(
        f"array<{feature_type}>"
    )
    return encoded.select("feed_id", "row_pos", features.alias("features"), "label")
