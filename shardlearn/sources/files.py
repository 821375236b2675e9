"""Read plain files as DataFrames of text lines or binary content.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, which are valid input here.
Folders are therefore listed in tasks, and files with unsupported names are copied so that Spark can read them.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator, Sequence
from fnmatch import translate
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns
from shardlearn.plans.filesystem import (
    BlockStore,
    resolve_filesystem,
    published,
    qualify_path,
)
from shardlearn.plans.limits import partition_count
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint
from shardlearn.plans.tasks import local_table, map_batches, build_output_schema

ROWS_PER_BATCH = 4096
# Spark skips hidden files and in-progress copies, and Hadoop cannot open a file name containing a colon.
UNSUPPORTED_PATH_PATTERN = r"/[_.]|\._COPYING_|:"
COPIED_FILE_ID = "bigint(substring_index(_metadata.file_name, '.', 1))"


def parent_folder(path: Column) -> Column:
    """Return the path without its last segment."""
    return regexp_replace(path, r"/?[^/]*\z", "")


def base_name(path: Column) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, "/", -1)


def case_insensitive_glob(extension: str) -> str:
    """Build a case-insensitive glob pattern for files with ``extension``."""
    return "*." + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)


def _list_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
    for folder in batch["folder"].to_pylist():
        filesystem, path = resolve_filesystem(folder)
        for entries in batched(
            filesystem.get_file_info(fs.FileSelector(path)), ROWS_PER_BATCH
        ):
            yield {
                "folder": folder,
                "file_name": [entry.base_name for entry in entries],
                "size": [entry.size for entry in entries],
                "is_folder": [entry.type == fs.FileType.Directory for entry in entries],
            }


def list_folders(
    spark: SparkSession, folders: Sequence[str], recursive: bool
) -> DataFrame:
    """List each file's ``file_id``, ``folder``, ``file_name`` and ``size``, scanning each folder level in parallel."""
    schema = StructType.fromDDL(
        "folder string, file_name string, size long, is_folder boolean"
    )
    pending = local_table(
        spark,
        [{"folder": qualify_path(spark, folder)} for folder in folders],
        "folder string",
    )
    path = concat_ws("/", "folder", "file_name")
    levels = []
    while not levels or recursive and not pending.isEmpty():
        partitioned = pending.repartition(partition_count(pending), "folder")
        levels.append(checkpoint(map_batches(partitioned, _list_entries, schema)))
        pending = levels[-1].filter("is_folder").select(path.alias("folder"))
    files = reduce(DataFrame.union, levels).filter("size IS NOT NULL AND NOT is_folder")
    return files.select(xxhash64(path).alias("file_id"), "folder", "file_name", "size")


def read_copies(files: DataFrame, reader: DataFrameReader) -> DataFrame:
    """Copy the listed files, or their ``content``, to a new shared staging folder and load it with ``reader``.

    Each copy is named after its ``file_id``, which ``COPIED_FILE_ID`` extracts from the file name.
    """
    staging_dir = BlockStore(files.sparkSession).folder

    def copy_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for (file,) in (batch.slice(i, 1).to_pylist() for i in range(batch.num_rows)):
            with _open_file(file) as source, published(
                f"{staging_dir}/{file['file_id']}.copy"
            ) as target:
                shutil.copyfileobj(source, target)
        yield {"file_id": batch["file_id"]}

    map_batches(
        files, copy_batch, build_output_schema(files, ["file_id"])
    ).write.format("noop").mode("append").save()
    return reader.option("pathGlobFilter", "*.copy").load(_escape_glob(staging_dir))


def _open_file(file: dict) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    filesystem, path = resolve_filesystem(f"{file['folder']}/{file['file_name']}")
    return filesystem.open_input_file(path)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_lines(
    spark: SparkSession, folder: str, name_pattern: str, recursive: bool = False
) -> DataFrame:
    """Read the matching text files in a folder as ``file_path``, ``line_no`` (zero-based) and ``line``.

    Spark reads a large file in splits, so line order is restored by split offset. An empty file yields one blank line.
    """

    def select_lines(text_df: DataFrame, file_key: Column) -> DataFrame:
        order_cols = col("_metadata.file_block_start").alias(
            "split"
        ), monotonically_increasing_id().alias("order")
        return text_df.select(
            file_key, *order_cols, make_valid_utf8("value").alias("line")
        )

    def text_reader() -> DataFrameReader:
        return spark.read.format("text").option("lineSep", "\n")

    def is_unsupported(path: Column) -> Column:
        return substr(path, lit(len(root) + 1)).rlike(UNSUPPORTED_PATH_PATTERN)

    root = qualify_path(spark, folder)
    decoded_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    path = regexp_replace(decoded_path, "^([^:/]+):///", "$1:/").alias("file_path")
    text_df = (
        text_reader()
        .options(pathGlobFilter=name_pattern, recursiveFileLookup=True)
        .load(_escape_glob(root))
    )
    lines = select_lines(
        text_df.filter(
            ~is_unsupported(path) & (lit(recursive) | (parent_folder(path) == root))
        ),
        path,
    )

    files = list_folders(spark, [folder], recursive).filter(
        col("file_name").rlike(f"^{translate(name_pattern)}")
    )
    files = files.withColumn("file_path", concat_ws("/", "folder", "file_name"))
    lines = lines.union(
        files.filter("size = 0").selectExpr("file_path", "0L", "0L", "''")
    )
    unsupported = Lookup(
        files.filter(is_unsupported(col("file_path")) & (col("size") > 0)), ["file_id"]
    )
    if not unsupported.is_empty:
        copies = read_copies(
            unsupported.table.repartition(partition_count(files), "file_id"),
            text_reader(),
        )
        lines = lines.union(
            unsupported.join(
                select_lines(copies, expr(COPIED_FILE_ID).alias("file_id"))
            ).select(*lines.columns)
        )
    numbered = number_rows(lines, ["file_path"], "order", "line_no", block=col("split"))
    return numbered.select("file_path", "line_no", "line")


def _read_contents(files: pa.RecordBatch) -> Iterator[Columns]:
    for file in files.to_pylist():
        with _open_file(file) as source:
            yield {**file, "content": source.read()}


def with_content(files: DataFrame) -> DataFrame:
    """Add a ``content`` column to a file listing if it is missing. Each file is read in full, so filter first."""
    if "content" in files.columns:
        return files
    schema = build_output_schema(
        files, ["file_id", "folder", "file_name"], "content binary"
    )
    return map_batches(
        files.repartition(partition_count(files), "file_id"), _read_contents, schema
    )
