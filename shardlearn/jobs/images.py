"""Image jobs: reshaping, binarisation, noise, masking, class means and template matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_remove, col, row_number, size

from shardlearn.functions import images
from shardlearn.jobs import inputs
from shardlearn.operators import noise, templates
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.storage import checkpoint
from shardlearn.sources.digits import SHAPE, TEST, TRAIN
from shardlearn.sources.tables import read_table


def resize_images(
    spark: SparkSession, data_dir: str, *, resolution: int = 8
) -> DataFrame:
    """Resize greyscale images of any shape to ``resolution`` x ``resolution``."""
    resized = images.resize(col("pixels"), col("height"), col("width"), resolution)
    return inputs.load_grey_images(spark, data_dir).select(
        "image_id", resized.cast("array<float>").alias("pixels")
    )


def pack_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert images to (channel, row, column) tensors, numbered by ``image_id`` within each shape."""
    flat_images = inputs.load_grey_images(spark, data_dir).select(
        "image_id", *SHAPE, "pixels"
    )
    tensor = images.to_tensor(col("pixels"), col("height"), col("width"))
    return (
        number_rows(flat_images, SHAPE, "image_id", "image_pos", sparse=True)
        .withColumn("tensor", tensor)
        .drop("pixels")
    )


def binarize_images(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Threshold greyscale images into boolean and bipolar (+1/-1) arrays."""
    binary_images = inputs.load_grey_images(spark, data_dir).select(
        "image_id", images.binarize("pixels", threshold).alias("bits")
    )
    return binary_images.withColumns(
        {
            "bipolar": images.to_bipolar("bits"),
            "n_on": size(array_remove("bits", False)),
        }
    )


def add_noise(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: float = 0.5,
    threshold: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Flip an exact fraction of pixels, sampled at random across all binarised digits."""
    bits = images.to_bit_string("pixels", threshold).alias("bits")
    binary_images = checkpoint(
        inputs.usable_digits(spark, data_dir).select(
            *SHAPE, col("image_id").alias("row_id"), bits
        )
    )
    noisy = noise.add_noise(binary_images, SHAPE, ratio, seed)
    return noisy.select(
        col("row_id").alias("image_id"),
        col("bits").alias("original"),
        "noisy",
        "n_flipped",
    )


def mask_right(
    spark: SparkSession, data_dir: str, *, ratio: float = 0.25, threshold: float = 0.5
) -> DataFrame:
    """Mask the rightmost ``ratio`` of the pixel columns in each binarised image."""
    bits, width = col("bits"), col("width")
    binary_images = inputs.load_grey_images(spark, data_dir).withColumn(
        "bits", images.to_bit_string("pixels", threshold)
    )
    return binary_images.withColumn(
        "masked", images.mask_right(bits, width, ratio)
    ).select(
        "image_id",
        images.count_unmasked_columns(width, ratio).alias("kept_columns"),
        "masked",
        (images.count_set_bits(bits) - images.count_set_bits("masked")).alias(
            "n_cleared"
        ),
    )


def random_images(
    spark: SparkSession,
    data_dir: str,
    *,
    n_images: int | None = None,
    resolution: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Generate reproducible random binary images. ``n_images`` defaults to the digit table's row count."""
    count = (
        read_table(spark, data_dir, "digit_images").count()
        if n_images is None
        else n_images
    )
    positions = spark.range(count).toDF("image_pos")
    generated = positions.withColumn(
        "bits", images.random_bits(resolution * resolution, seed, "image_pos")
    )
    return generated.withColumn("n_on", images.count_set_bits("bits"))


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the training images of each digit into a greyscale template, numbered by first appearance."""
    sums = templates.pixel_sums(
        inputs.usable_digits(spark, data_dir).filter(TRAIN), SHAPE
    )
    position = (
        row_number().over(Window.partitionBy(*SHAPE).orderBy("first_image_id")) - 1
    )
    return templates.class_means(sums).select(
        "label", position.alias("template_pos"), "n_images", "pixels"
    )


def match_templates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Assign each binarised test digit the label of the last training image that matches it exactly."""
    digits = inputs.usable_digits(spark, data_dir)
    binary_images = digits.select(
        "image_id",
        "split",
        "label",
        images.to_bit_string("pixels", threshold).alias("bits"),
    )
    train = binary_images.filter(TRAIN).withColumnRenamed("image_id", "template_id")
    matched = templates.match(binary_images.filter(TEST), train)
    return matched.select("image_id", "label", "matched", "template_id", "prediction")
