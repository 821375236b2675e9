"""Shared helpers for reading and validating job inputs.

When ``from_files`` is set, ``data_dir`` contains raw files instead of tables of their lines or contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shardlearn.functions.text import has_extension
from shardlearn.plans.skew import ensure_parallelism
from shardlearn.plans.storage import Output, filter_accepted, checkpoint
from shardlearn.session import settings
from shardlearn.sources import (
    compressed_tiff,
    digits,
    feeds,
    files,
    labelled_files,
    readings,
    tiff,
)
from shardlearn.sources.feeds import POWER_MARKET, FeedLayout
from shardlearn.sources.tables import read_table


def resolve_table(spark: SparkSession, table: DataFrame | str) -> DataFrame:
    """Return ``table`` as a DataFrame, reading it from Parquet if it is a path."""
    return spark.read.parquet(table) if isinstance(table, str) else table


def read_labelled_lines(
    spark: SparkSession, data_dir: str, folder: str, from_files: bool
) -> DataFrame:
    """Read the lines of the labelled files in ``folder``, excluding subfolders."""
    if from_files:
        return files.read_lines(
            spark,
            f"{data_dir}/{folder}",
            files.case_insensitive_glob(labelled_files.EXTENSION),
        )
    return labelled_files.filter_by_folder(
        read_table(spark, data_dir, "dataset_lines"), folder
    )


def parse_labelled_rows(
    lines: DataFrame, output: Output, feature_type: str = "float"
) -> DataFrame:
    """Parse ``lines`` into records, using the line number as ``row_id``. Invalid lines are quarantined."""
    parsed = labelled_files.validate_lines(lines, feature_type)
    validated = checkpoint(
        parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))
    )
    records = output.quarantine(validated, "file_path", "line_no", "line").filter(
        "is_record"
    )
    return records.select(
        "file_path", col("line_no").alias("row_id"), "features", "label"
    )


def read_feed_pairs(
    spark: SparkSession,
    data_dir: str,
    from_files: bool,
    layout: FeedLayout = POWER_MARKET,
) -> DataFrame:
    """Read each feed's data lines and label lines and pair them by position."""
    if from_files:
        return feeds.pair_lines(*feeds.read_feed_files(spark, data_dir, layout))
    return feeds.pair_lines(
        read_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "feed_labels"),
    )


def parse_feed_streams(
    pairs: DataFrame,
    output: Output,
    layout: FeedLayout = POWER_MARKET,
    feature_type: str = "float",
) -> DataFrame:
    """Parse line pairs into ordered streams of encoded features. Invalid pairs and unmatched lines are quarantined."""
    valid_pairs = output.quarantine(
        checkpoint(feeds.validate_pairs(pairs, layout)), *pairs.columns
    )
    return feeds.to_stream(valid_pairs, layout, feature_type)


def load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate all readings without validating their values."""
    return readings.deduplicate_readings(read_table(spark, data_dir, "stream_readings"))


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the readings that pass validation."""
    return readings.deduplicate_readings(
        filter_accepted(
            readings.validate_readings(read_table(spark, data_dir, "stream_readings"))
        )
    )


def list_image_files(
    spark: SparkSession,
    data_dir: str,
    from_files: bool,
    folders: list[str] | None = None,
) -> DataFrame:
    """List the files in ``folders`` (default: all). Use ``files.with_content`` to load their contents as needed."""
    if from_files:
        return files.list_folders(
            spark,
            [f"{data_dir}/{folder}" for folder in folders or [""]],
            recursive=not folders,
        )
    image_files = read_table(spark, data_dir, "image_files")
    return image_files.filter(col("folder").isin(folders)) if folders else image_files


def decode_images(
    image_files: DataFrame,
    output: Output,
    resolution: int,
    pixel_type: str = "float",
    compressed: bool = False,
) -> DataFrame:
    """Decode the TIFF files in ``image_files`` into square greyscale images.

    Compressed TIFFs are decoded only if ``compressed`` is set. TIFF files that cannot be decoded are quarantined.
    """
    tiff_files = image_files.filter(has_extension(col("file_name"), tiff.EXTENSION))
    decode = compressed_tiff.decode_images if compressed else tiff.decode_images
    with settings(image_files.sparkSession, tiff.SMALL_BATCHES):
        decoded = checkpoint(
            decode(files.with_content(tiff_files), resolution, pixel_type)
        )
    return output.quarantine(decoded, "file_id", "folder", "file_name")


def load_grey_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all complete images from the digit table, regardless of shape, label or split."""
    return digits.filter_complete_images(
        ensure_parallelism(read_table(spark, data_dir, "digit_images"), "image_id")
    )


def usable_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the digit images that are valid for classification."""
    return digits.usable_digits(
        ensure_parallelism(read_table(spark, data_dir, "digit_images"), "image_id")
    )


def load_digit_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid train and test digits as ``row_id``, ``features`` and ``label``, keyed by image shape."""
    images = digits.usable_digits(read_table(spark, data_dir, "digit_images"))
    columns = [*digits.SHAPE, "image_id AS row_id", "pixels AS features", "label"]
    return images.filter(digits.TRAIN).selectExpr(*columns), images.filter(
        digits.TEST
    ).selectExpr(*columns)
