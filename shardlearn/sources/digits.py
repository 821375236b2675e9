"""Grayscale images of handwritten digits, each with a label and a train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from shardlearn.functions.vectors import is_vector

SIDE = 28
DIGITS = tuple(range(10))
SPLITS = ("train", "test")
TRAIN, TEST = "split = 'train'", "split = 'test'"
# Images must have the same shape to be compared, stacked or used together for training.
SHAPE = ["height", "width"]


def _validation_rules() -> dict[str, Column]:
    return {
        "wrong_shape": (col("height") == SIDE) & (col("width") == SIDE),
        "bad_label": col("label").between(DIGITS[0], DIGITS[-1]),
        "bad_split": col("split").isin(*SPLITS),
        "bad_pixels": is_vector("pixels", SIDE * SIDE),
    }


def filter_complete_images(images: DataFrame) -> DataFrame:
    """Return images of any shape that have exactly ``height * width`` finite pixels."""
    n_pixels = col("height").cast("long") * col("width")
    return images.filter(
        (col("height") > 0) & (col("width") > 0) & is_vector("pixels", n_pixels)
    )


def usable_digits(images: DataFrame) -> DataFrame:
    """Return images that pass every validation rule, using separate filters to allow predicate pushdown."""
    for rule in _validation_rules().values():
        images = images.filter(rule)
    return images


def find_rejected_digits(images: DataFrame) -> DataFrame:
    """Return the ``image_id`` and rejection ``reason`` of each image that fails validation."""
    failures = [
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in _validation_rules().items()
    ]
    return images.select("image_id", coalesce(*failures).alias("reason")).filter(
        "reason IS NOT NULL"
    )
