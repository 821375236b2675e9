"""Labelled instances, validated against the dataset catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardlearn.functions.vectors import is_vector
from shardlearn.plans.skew import Lookup
from shardlearn.sources.tables import read_table

DATASET_KEYS = ["dataset_id"]
BINARY_CONDITION = "n_classes = 2"
MULTICLASS_CONDITION = "n_classes > 2"


def filter_valid_features(instances: DataFrame) -> DataFrame:
    """Return instances with exactly ``n_features`` finite features, renaming ``instance_id`` to ``row_id``."""
    return instances.filter(is_vector("features", col("n_features"))).withColumnRenamed(
        "instance_id", "row_id"
    )


def filter_valid_labels(instances: DataFrame, *splits: str) -> DataFrame:
    """Return instances in the given splits whose label is in ``[0, n_classes)``."""
    return instances.filter(
        col("split").isin(*splits) & col("label").between(0, col("n_classes") - 1)
    )


def with_binary_label(instances: DataFrame) -> DataFrame:
    """Convert a binary ``label`` to boolean, with 1 as true."""
    return instances.withColumn("label", col("label") == 1)


def select_instance_results(results: DataFrame, *expressions: str) -> DataFrame:
    """Select ``instance_id``, ``dataset_id`` and the given SQL expressions from per-instance results."""
    return results.selectExpr("row_id AS instance_id", *DATASET_KEYS, *expressions)


class Catalogue:
    """The datasets under ``data_dir`` that match a SQL ``condition``, and their instances."""

    def __init__(self, spark: SparkSession, data_dir: str, condition: str = "true"):
        self.datasets = Lookup(
            read_table(spark, data_dir, "datasets").filter(condition), DATASET_KEYS
        )
        self._instances = filter_valid_features(
            self.datasets.join(read_table(spark, data_dir, "instances"))
        )

    def scorable(self) -> DataFrame:
        """Return ``dataset_id``, ``row_id`` and ``features`` where the features are valid, for any label or split."""
        return self._instances.select(*DATASET_KEYS, "row_id", "features")

    def unlabelled(self) -> DataFrame:
        """Return the scorable instances whose label is null or out of range for their dataset."""
        has_valid_label = col("label").between(0, col("n_classes") - 1)
        return self._instances.filter(~has_valid_label.eqNullSafe(True)).select(
            *DATASET_KEYS, "row_id", "features"
        )

    def own_rows(self, source: DataFrame | str, labelled: bool = False) -> DataFrame:
        """Return valid rows from a DataFrame or Parquet path with ``instance_id``, ``dataset_id`` and ``features``."""
        input_df = (
            self._instances.sparkSession.read.parquet(source)
            if isinstance(source, str)
            else source
        )
        columns = ["instance_id", *DATASET_KEYS, "features"] + (
            ["label"] if labelled else []
        )
        scorable_df = filter_valid_features(
            self.datasets.join(input_df.select(*columns))
        )
        valid_df = (
            scorable_df.filter(col("label").between(0, col("n_classes") - 1))
            if labelled
            else scorable_df
        )
        return valid_df.drop("n_features", "n_classes")

    def usable(self) -> DataFrame:
        """Return train and test instances with valid features and labels, including ``label`` and ``split``."""
        return filter_valid_labels(self._instances, "train", "test").select(
            *DATASET_KEYS, "row_id", "features", "label", "split"
        )

    def train(self) -> DataFrame:
        """Return the valid training instances."""
        return self.usable().filter("split = 'train'").drop("split")

    def test(self) -> DataFrame:
        """Return the valid test instances."""
        return self.usable().filter("split = 'test'").drop("split")
