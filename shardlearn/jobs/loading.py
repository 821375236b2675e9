"""Load and validate labelled files, feeds, image folders and digit sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shardlearn.functions.text import has_extension, stem
from shardlearn.jobs import inputs
from shardlearn.operators.batches import REST_LABEL, select_labels
from shardlearn.plans.ordering import number_rows, number_sorted_rows
from shardlearn.plans.storage import Output, filter_accepted, checkpoint
from shardlearn.sources import digits, feeds, files, labelled_files, tiff
from shardlearn.sources.tables import read_table


def dataset_folder_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "datasets",
    dataset: str | None = None,
    feature_type: str = "float",
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load a folder of labelled TSV files into one table of features and boolean labels.

    ``dataset`` selects a single file by name, without the extension. Writes ``records``. Invalid lines are written to
    ``quarantine`` with their rejection reason.
    """
    out = Output(spark, output)
    lines = inputs.read_labelled_lines(spark, data_dir, folder, from_files)
    dataset_name = labelled_files.dataset_name(col("file_path"))
    rows = inputs.parse_labelled_rows(
        lines if dataset is None else lines.filter(dataset_name == dataset),
        out,
        feature_type,
    )
    numbered = number_rows(
        rows.withColumnRenamed("row_id", "line_no"), ["file_path"], "line_no", "row_pos"
    )
    records = numbered.select(
        "file_path",
        "line_no",
        dataset_name.alias("dataset"),
        "row_pos",
        "features",
        "label",
    )
    return out.write("records", records)


def dataset_folder_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "datasets",
    from_files: bool = False,
) -> DataFrame:
    """Report the shape, class balance and number of valid lines of each labelled TSV file."""
    lines = inputs.read_labelled_lines(spark, data_dir, folder, from_files)
    return labelled_files.summarise_files(labelled_files.validate_lines(lines))


def zip_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Pair each feed's non-blank data lines and label lines by position, without parsing them.

    Feeds whose data and label files differ in length are written to ``unequal_feeds``.
    """
    pairs = checkpoint(inputs.read_feed_pairs(spark, data_dir, from_files))
    Output(spark, output).write("unequal_feeds", feeds.find_length_mismatches(pairs))
    return pairs


def stream_dataset_load(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: feeds.FeedLayout = feeds.POWER_MARKET,
    feature_type: str = "float",
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load each feed's data and label files as an ordered, labelled stream with a cyclical weekday encoding.

    Writes ``streams``. Invalid pairs and unmatched lines are written to ``quarantine``.
    """
    out = Output(spark, output)
    pairs = inputs.read_feed_pairs(spark, data_dir, from_files, layout)
    return out.write(
        "streams", inputs.parse_feed_streams(pairs, out, layout, feature_type)
    )


def list_files(
    spark: SparkSession,
    data_dir: str,
    *,
    extension: str = "tif",
    from_files: bool = False,
) -> DataFrame:
    """List the files matching ``extension`` with their stems, numbered by file name within each folder."""
    file_name = col("file_name")
    matching_files = inputs.list_image_files(spark, data_dir, from_files).filter(
        has_extension(file_name, extension)
    )
    stems = matching_files.select(
        "folder", file_name, stem(file_name, extension).alias("stem")
    )
    return number_sorted_rows(stems, ["folder"], "file_name", "file_pos")


def to_grayscale(
    spark: SparkSession, data_dir: str, *, from_files: bool = False
) -> DataFrame:
    """Decode every readable TIFF to greyscale at its original size, regardless of file extension."""
    source_files = files.with_content(
        inputs.list_image_files(spark, data_dir, from_files)
    )
    return filter_accepted(
        tiff.decode_images(source_files.select("file_id", "content"))
    )


def image_folder_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: list[str] | None = None,
    resolution: int = 32,
    pixel_type: str = "float",
    compressed: bool = False,
    image_files: DataFrame | None = None,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load each folder's TIFF files as square greyscale images, numbered by file name.

    If ``compressed`` is set, losslessly compressed files are also loaded, and a ``compression`` column holds the TIFF
    compression code. ``image_files`` overrides the default input table. Writes ``images``. Unreadable files are
    written to ``quarantine``.
    """
    out = Output(spark, output)
    source_files = (
        inputs.list_image_files(spark, data_dir, from_files, folders)
        if image_files is None
        else image_files
    )
    images = inputs.decode_images(source_files, out, resolution, pixel_type, compressed)
    positions = number_sorted_rows(
        images.select("folder", "file_name", "file_id"),
        ["folder"],
        "file_name",
        "image_pos",
    )
    numbered = images.drop("file_name").join(positions, ["folder", "file_id"])
    image_name = stem(col("file_name"), tiff.EXTENSION).alias("image_name")
    extra_cols = ["compression"] if compressed else []
    return out.write(
        "images",
        numbered.select(
            "file_id", "folder", image_name, "image_pos", *extra_cols, "pixels"
        ),
    )


def image_load_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: list[str] | None = None,
    name: str = "cover",
    resolution: int = 128,
    pixel_type: str = "float",
    from_files: bool = False,
) -> DataFrame:
    """Load the named image from each folder, with a ``status`` of ``ok``, ``missing`` or ``unreadable``."""
    source_files = inputs.list_image_files(spark, data_dir, from_files, folders)
    matching_files = files.with_content(
        source_files.filter(col("file_name") == f"{name}.{tiff.EXTENSION}")
    )
    folder_files = (
        source_files.select("folder")
        .distinct()
        .join(matching_files.select("folder", "file_id", "content"), "folder", "left")
    )
    status = (
        when(col("file_id").isNull(), "missing")
        .when(col("reason").isNull(), "ok")
        .otherwise("unreadable")
    )
    decoded = tiff.decode_images(folder_files, resolution, pixel_type)
    return decoded.select("folder", status.alias("status"), "file_id", "pixels")


def digit_set_load(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (3, 6, 9),
    pixel_type: str = "double",
    output: str | None = None,
) -> DataFrame:
    """Load the digit images with the given labels as ordered train and test sets.

    If ``labels`` includes -1, all other digits are kept and relabelled as -1. Writes ``digits``, partitioned by split.
    Invalid images are written to ``quarantine``.
    """
    out = Output(spark, output)
    raw_digits = read_table(spark, data_dir, "digit_images")
    out.write("quarantine", digits.find_rejected_digits(raw_digits))
    selected_digits = select_labels(digits.usable_digits(raw_digits), labels).select(
        "image_id", "split", "label", "pixels"
    )
    numbered = number_rows(
        selected_digits, ["split"], "image_id", "image_pos", sparse=True
    ).select(
        "image_id",
        "split",
        "image_pos",
        "label",
        col("pixels").cast(f"array<{pixel_type}>"),
    )
    return out.write("digits", numbered, partition_by=["split"])


def digit_set_load_with_rest(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (2, 7),
    output: str | None = None,
) -> DataFrame:
    """Load all valid digit images, keeping the given labels and merging the others into class -1."""
    return digit_set_load(
        spark, data_dir, labels=[*labels, REST_LABEL], pixel_type="float", output=output
    )
