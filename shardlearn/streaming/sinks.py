"""Streaming sinks: Spark's file sink for append-only data, and a change log with snapshots for upserts.

Both store plain Parquet files that are never overwritten, moved or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.plans.tasks import local_table
from shardlearn.session import settings

# State store defaults. Values set on the session take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A stream ``writer`` that accepts any trigger, and a ``result`` callable that reads the table once caught up."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing the keyword arguments to ``DataStreamWriter.trigger``."""
        with settings(
            self.spark,
            {
                key: self.spark.conf.get(key, default)
                for key, default in ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class Log:
    """The append-only table ``<name>_log``, partitioned by ``revision`` (micro-batch ID) and ``write`` (write number).

    A micro-batch that is replayed after a failure writes its rows again with a higher write number.
    """

    output: Output
    name: str
    schema: StructType

    def append(self, df: DataFrame, revision: int) -> None:
        """Write ``df`` to a new partition."""
        revision_dir = f"{self.name}_log/revision={revision}"
        partition_dir = f"{revision_dir}/write={len(self.output.entries(revision_dir))}"
        df.select(*self.schema.names).write.parquet(self.output.path(partition_dir))

    def since(self, revision: int) -> DataFrame:
        """Return the rows from ``revision`` onwards. Spark prunes the earlier partitions."""
        schema = (
            StructType(list(self.schema)).add("revision", "long").add("write", "long")
        )
        log_df = self.output.find(f"{self.name}_log", schema)
        return (
            local_table(self.output.spark, [], schema)
            if log_df is None
            else log_df.filter(log_df.revision >= revision)
        )


def get_latest_records(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the most recent change log write that contains that key."""
    versioned_df = log_df.withColumn("_written", struct("revision", "write")).drop(
        "revision", "write"
    )
    latest_versions = Lookup(
        versioned_df.groupBy(*keys).agg(F.max("_written").alias("_written")),
        [*keys, "_written"],
    )
    return latest_versions.join(versioned_df, "left_semi").drop("_written")


def latest_snapshot(output: Output, table_name: str) -> str | None:
    """Return the path of the table's latest complete snapshot, if any. Read it directly to get the current rows."""
    snapshot_dirs = (
        f"{table_name}_snapshots/{entry}"
        for entry in reversed(output.entries(f"{table_name}_snapshots"))
    )
    return next(
        (
            output.path(directory)
            for directory in snapshot_dirs
            if output.exists(f"{directory}/_SUCCESS")
        ),
        None,
    )


def take_snapshot(log: Log, keys: Sequence[str]) -> DataFrame:
    """Merge the previous snapshot and later changes into a new snapshot of each key's latest rows, and return it.

    The directory name starts with the first revision that the snapshot does not include. The query that writes
    the log must have stopped.
    """
    output = log.output
    snapshots_dir = f"{log.name}_snapshots"
    previous_path = latest_snapshot(log.output, log.name)
    start_revision = (
        int(previous_path.rpartition("/")[2].partition("-")[0]) if previous_path else 0
    )
    next_revision = max(
        [
            start_revision,
            *(
                int(entry.partition("=")[2]) + 1
                for entry in output.entries(f"{log.name}_log")
            ),
        ]
    )
    changes_df = log.since(start_revision)
    if previous_path:
        previous_df = output.spark.read.schema(log.schema).parquet(previous_path)
        if next_revision == start_revision:
            return previous_df
        changes_df = changes_df.unionByName(
            previous_df.withColumns({"revision": lit(-1), "write": lit(0)})
        )
    latest_df = get_latest_records(changes_df, keys).select(*log.schema.names)
    return output.write(
        f"{snapshots_dir}/{next_revision:010d}-{len(output.entries(snapshots_dir)):06d}",
        latest_df,
    )


def create_stream_writer(
    stream_df: DataFrame, output: Output, table_name: str
) -> DataStreamWriter:
    """Create a stream writer whose checkpoint location is next to the table."""
    return stream_df.writeStream.option(
        "checkpointLocation", output.path(f"{table_name}_progress")
    )


def append_sink(
    stream_df: DataFrame,
    output: Output,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append a stream to a table with exactly-once semantics, using Spark's file sink."""
    writer = (
        create_stream_writer(stream_df, output, table_name)
        .format("parquet")
        .option("path", output.path(table_name))
    )
    return LiveTable(
        output.spark,
        writer.partitionBy(*partition_by),
        lambda: output.find(table_name, stream_df.schema),
    )


def upsert_sink(
    changes_df: DataFrame,
    keys: Sequence[str],
    output: Output,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert a stream by ``keys`` through a change log, and take a snapshot at the end of each run."""
    log = Log(output, table_name, transform(changes_df).schema)
    writer = create_stream_writer(changes_df, output, table_name).outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, revision: log.append(transform(batch_df), revision)
    )
    return LiveTable(output.spark, writer, lambda: take_snapshot(log, keys))


def with_frontiers(
    stream_df: DataFrame,
    frontiers_df: DataFrame,
    output: Output,
    table_name: str,
    on_batch: Callable[[DataFrame, DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``on_batch`` with each micro-batch's rows, frontier updates and revision."""

    def process_batch(batch_df: DataFrame, revision: int) -> None:
        batch_df = checkpoint(batch_df)
        on_batch(
            *(
                batch_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in batch_df.columns
            ),
            revision,
        )

    records_df = stream_df.select(struct("*").alias("arrived"))
    updates_df = frontiers_df.select(struct("*").alias("frontier"))
    return create_stream_writer(
        records_df.unionByName(updates_df, allowMissingColumns=True), output, table_name
    ).foreachBatch(process_batch)
