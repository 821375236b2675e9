"""Durable storage for checkpoints and output tables. Everything stored here survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shardlearn.plans.limits import is_local_mode

SIZE_ESTIMATE_LIMIT_BYTES = 2**256


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one. It gets a temporary folder that lasts as long as the program.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shardlearn-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared directory and truncate its lineage."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed_df = df.checkpoint()
    if (
        int(checkpointed_df._jdf.queryExecution().logical().stats().sizeInBytes())
        <= SIZE_ESTIMATE_LIMIT_BYTES
    ):
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the estimate would soon
    # have millions of digits and stall the planner, so rebuild the DataFrame from its RDD to reset the statistics.
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
        ),
        spark,
    )


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Output:
    """The output directory for one run's tables. Defaults to a new subdirectory of the shared directory.

    Tables are never overwritten; writing to an existing table fails.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder or f"{shared_folder(spark)}/shardlearn-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return the stored table."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        filesystem, path = hadoop_path(self.spark, self.path(name))
        return filesystem.exists(path)

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in directory ``name``, or an empty list if it does not exist."""
        filesystem, path = hadoop_path(self.spark, self.path(name))
        return (
            sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))
            if filesystem.exists(path)
            else []
        )

    def find(self, name: str, schema: StructType | str) -> DataFrame | None:
        """Read table ``name``, or return None if it does not exist."""
        return (
            self.spark.read.schema(schema).parquet(self.path(name))
            if self.exists(name)
            else None
        )

    def quarantine(self, validated_df: DataFrame, *id_cols: str) -> DataFrame:
        """Record rows with a rejection ``reason`` in the ``quarantine`` table and return the valid rows."""
        is_rejected = col("reason").isNotNull()
        self.write(
            "quarantine", validated_df.filter(is_rejected).select(*id_cols, "reason")
        )
        return filter_accepted(validated_df)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated_df.filter(col("reason").isNull()).drop("reason")
