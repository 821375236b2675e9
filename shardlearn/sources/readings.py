"""Half-hourly power market readings, keyed by ``stream_id`` and ``seq``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, sin, when

from shardlearn.functions.vectors import is_finite

STREAM_KEYS = ["stream_id"]
READING_KEYS = [*STREAM_KEYS, "seq"]
MEASURES = ["c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8"]
WEEKDAY = "c2"
# Time of day, demand, the neighbouring market's price and demand, and transfer.
LEVELS = ["c3", "c5", "c6", "c7", "c8"]
DAYS_PER_WEEK = 7


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by ``stream_id`` and ``seq``."""
    return readings.dropDuplicates(READING_KEYS)


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to readings with invalid features or labels."""
    has_finite_features = reduce(and_, map(is_finite, [WEEKDAY, *LEVELS]))
    reason = (
        when(~has_finite_features, "bad_measure")
        .when(col("label").isin(0, 1), None)
        .otherwise("bad_label")
    )
    return readings.withColumn("reason", reason)


def float_vector(columns: Sequence[Column | str]) -> Column:
    """Combine the columns into a single-precision float array."""
    return array(*columns).cast("array<float>")


def raw_features() -> Column:
    """Build a feature vector of the weekday number followed by the ``LEVELS`` columns."""
    return float_vector([WEEKDAY, *LEVELS])


def weekly_features() -> Column:
    """Build a vector of weekday sine, cosine and ``LEVELS``. The encoding needs no fitting, so it suits streaming."""
    angle = 2 * math.pi * (col(WEEKDAY) - 1) / DAYS_PER_WEEK
    return float_vector([sin(angle), cos(angle), *LEVELS])


def to_labelled_rows(valid_readings: DataFrame, features: Column) -> DataFrame:
    """Select ``stream_id``, ``seq``, ``features`` and a boolean ``label`` from valid readings."""
    return valid_readings.select(
        *READING_KEYS, features.alias("features"), (col("label") == 1).alias("label")
    )
