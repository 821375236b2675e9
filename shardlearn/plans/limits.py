"""Size thresholds that control when a group is split and when a table is broadcast.

They affect how work is partitioned, not the results (fits agree within solver tolerance), and can be set in
the session configuration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the session that ``df`` belongs to."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Rows per shard of a split group. No task holds more than a small fixed multiple of this at a time.
TASK_ROWS = Limit("spark.shardlearn.taskRows", 4096)
# Maximum number of values (rows times features) for a group to be trained in a single task: 64 MiB.
TASK_VALUES = Limit("spark.shardlearn.taskValues", 2**23)
# Number of narrow rows, such as lines of text, that one task sorts or groups.
SORTED_ROWS = Limit("spark.shardlearn.sortedRows", 2**18)
# A lookup table is broadcast only if it is within both thresholds.
BROADCAST_ROWS = Limit("spark.shardlearn.broadcastRows", 2**16)
BROADCAST_BYTES = Limit("spark.shardlearn.broadcastBytes", 2**24)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def partition_count(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy shuffle.

    Uses one partition per core or, on a cluster, ``spark.sql.shuffle.partitions`` if larger. The count is explicit
    because adaptive query execution coalesces partitions by byte size, a poor proxy for the cost of fitting a model.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def max_splits(df: DataFrame) -> int:
    """Return a split count that saturates the cluster. Rows streamed through a task need no finer splitting."""
    return 4 * partition_count(df)


def sort_partition_count(df: DataFrame) -> int:
    """Return the partition count needed to sort narrow rows in bounded memory. Triggers a count of ``df``.

    Adaptive query execution uses compressed size, and would give a task millions of rows that compress well.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-df.count() // SORTED_ROWS.of(df)))
