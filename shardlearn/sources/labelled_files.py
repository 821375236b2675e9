"""Tab-separated files of numeric features with a 0/1 column named ``target``.

Each file has its own header, so the files are handled as one table of ``file_path``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    col,
    count_if,
    expr,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from shardlearn.functions.text import (
    has_extension,
    is_blank,
    stem,
    parse_tab_separated_numbers,
)
from shardlearn.functions.vectors import all_finite, drop_position
from shardlearn.plans.skew import Lookup
from shardlearn.sources.files import base_name, parent_folder

EXTENSION = "tsv"
LABEL_HEADER = "target"


def dataset_name(file_path: Column) -> Column:
    """Return the file name without its folder or extension."""
    return stem(base_name(file_path), EXTENSION)


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the lines of TSV files in ``folder``, excluding subfolders."""
    path = col("file_path")
    folder = folder.rstrip("/")
    return lines.filter(
        path.startswith(folder)
        & (parent_folder(path) == folder)
        & has_extension(path, EXTENSION)
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``target_pos`` and ``n_features`` for each file whose header (line 0) contains the label column."""
    cells = transform(split("line", "\t"), lambda cell: btrim(cell, lit(" \r")))
    headers = lines.filter("line_no = 0").select(
        "file_path",
        (array_position(cells, LABEL_HEADER) - 1).cast("int").alias("target_pos"),
        (size(cells) - 1).alias("n_features"),
    )
    return headers.filter("target_pos >= 0")


def validate_lines(lines: DataFrame, feature_type: str = "float") -> DataFrame:
    """Parse each line and validate it against its file's header.

    Adds the header metadata, ``is_record`` (false for the header and for blank lines), ``features``, ``label`` and
    ``reason``. The reason is set for invalid records and for all lines of a file that lacks the label column.
    """
    parsed = (
        Lookup(read_headers(lines), ["file_path"])
        .join(lines, "left")
        .withColumns(
            {
                "cells": parse_tab_separated_numbers(col("line")),
                "is_record": (col("line_no") > 0) & ~is_blank(col("line")),
            }
        )
    )
    cells = col("cells")
    target_pos = col("target_pos")
    target = get(cells, target_pos)
    reason = (
        when(target_pos.isNull(), "no_target_column")
        .when(~col("is_record"), None)
        .when(~all_finite(cells.cast("array<float>")), "bad_number")
        .when(size(cells) != col("n_features") + 1, "wrong_cell_count")
        .when((target != 0) & (target != 1), "bad_label")
    )
    features = drop_position(cells, target_pos).cast(f"array<{feature_type}>")
    return parsed.withColumns(
        {"features": features, "label": target == 1, "reason": reason}
    ).drop("cells")


def validate_queries(lines: DataFrame) -> DataFrame:
    """Parse the records in ``lines`` for scoring, which requires valid ``features`` but not a valid label.

    ``label`` is null unless the target is 0 or 1, and a record that cannot be scored gets a ``reason``.
    """
    records = lines.filter((col("line_no") > 0) & ~is_blank(col("line")))
    tokenised = (
        Lookup(read_headers(lines), ["file_path"])
        .join(records, "left")
        .withColumn("cells", split("line", "\t"))
    )
    cells = col("cells")
    target_pos = col("target_pos")
    feature_values = parse_tab_separated_numbers(
        array_join(drop_position(cells, target_pos), "\t")
    )
    features = (
        when(col("n_features") > 0, feature_values)
        .otherwise(array())
        .cast("array<float>")
    )
    parsed = tokenised.withColumns(
        {
            "features": features,
            "target": parse_tab_separated_numbers(get(cells, target_pos))[0],
        }
    )
    reason = (
        when(target_pos.isNull(), "no_target_column")
        .when(size(cells) != col("n_features") + 1, "wrong_cell_count")
        .when(~all_finite("features"), "bad_number")
    )
    label = expr("CASE target WHEN 1 THEN true WHEN 0 THEN false END")
    return parsed.select(
        "file_path",
        "line_no",
        "line",
        "features",
        label.alias("label"),
        reason.alias("reason"),
    )


def summarise_files(validated: DataFrame) -> DataFrame:
    """Summarise each file's shape, class balance and validity. It is ``clean`` if it has records and all are valid."""
    is_valid = col("is_record") & col("reason").isNull()
    counts = validated.groupBy("file_path", "target_pos", "n_features").agg(
        count_if("is_record").alias("n_lines"),
        count_if(is_valid).alias("n_valid"),
        count_if(is_valid & col("label")).alias("n_true"),
    )
    return counts.withColumn("clean", expr("n_valid > 0 AND n_valid = n_lines"))
