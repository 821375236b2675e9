"""Schemas and readers for the input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Power market readings. seq is the producer's sequence number; a reading may be delivered more than once.
    "stream_readings": (
        "stream_id bigint, seq bigint, c1 double, c2 double, c3 double, c4 double, c5 double, c6 double, "
        "c7 double, c8 double, label int"
    ),
    # Lists of row indices into those streams, ordered by pick_id.
    "row_picks": "pick_id bigint, list_id bigint, stream_id bigint, seq bigint",
    # The lines of each feed's data file and label file. A line may be delivered more than once.
    "feed_lines": "feed_id bigint, line_no bigint, line string",
    "feed_labels": "feed_id bigint, line_no bigint, line string",
    # The lines of tab-separated labelled files. Line 0 is the header.
    "dataset_lines": "file_path string, line_no bigint, line string",
    # The catalogue of labelled datasets, and their rows.
    "datasets": "dataset_id bigint, n_features int, n_classes int",
    "instances": "instance_id bigint, dataset_id bigint, split string, features array<double>, label int",
    # Cascade networks and binary kernel SVMs, each for one dataset.
    "cascade_networks": (
        "network_id bigint, dataset_id bigint, "
        "hidden_units array<struct<transfer: string, weights: array<double>, bias: double>>, "
        "output_units array<struct<weights: array<double>, bias: double>>"
    ),
    "svm_models": (
        "model_id bigint, dataset_id bigint, kernel string, gamma double, degree int, coef0 double, bias double, "
        "vectors array<struct<coef: double, features: array<double>>>"
    ),
    # Loss histories of training runs. Epoch 0 is before training.
    "loss_log": "run_id bigint, epoch int, loss float",
    # Grayscale images (row-major pixels in [0, 1]) and raw image files.
    "digit_images": "image_id bigint, split string, height int, width int, pixels array<float>, label int",
    "image_files": "file_id bigint, folder string, file_name string, content binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source requires a literal path to be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
