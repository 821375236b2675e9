"""Count tokens per document in flat, unindexed token files where a separator token ID ends each document.

Files are split into blocks that are scanned for the separator in parallel. A document can span any number of blocks
or files, so prefix scans compute, for each block, the number of preceding tokens and documents and the end offset of
the last preceding document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    when,
)

from shardlearn.functions.arrow import Columns
from shardlearn.llm.prefix_scan import (
    with_exclusive_prefix_maxima,
    with_exclusive_prefix_sums,
)
from shardlearn.llm.token_files import read_numbers
from shardlearn.plans.limits import partition_count
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint
from shardlearn.plans.tasks import map_batches, build_output_schema


def _list_blocks(
    spark: SparkSession,
    input_dir: str,
    pattern: str,
    bytes_per_token: int,
    block_tokens: int,
) -> DataFrame:
    """Return each block's ``path``, ``first`` token offset and ``size``. ``is_last`` marks the final block overall."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    files = listing.select("path", "length").filter("length > 0")
    last_path = files.agg(F.max("path")).first()[0]
    truncation_error = raise_error(
        concat("path", lit(f" is not a whole number of {bytes_per_token}-byte ids"))
    )
    file_sizes = files.withColumn(
        "total",
        when(
            col("length") % bytes_per_token == 0, expr(f"length DIV {bytes_per_token}")
        ),
    )
    file_sizes = file_sizes.withColumn("total", coalesce("total", truncation_error))
    blocks = file_sizes.withColumn(
        "first", expr(f"explode(sequence(0L, total - 1, {block_tokens}L))")
    )
    is_last = (col("path") == lit(last_path)) & (
        col("first") + block_tokens >= col("total")
    )
    size = expr(f"least({block_tokens}, total - first) AS size")
    return blocks.select("path", "first", size, is_last.alias("is_last"))


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: DTypeLike = "<u2",
    *,
    pattern: str = "*.bin",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Count tokens per document in the ``input_dir`` files matching ``pattern``, read as one stream in name order.

    Returns one row per document with its ``position`` and ``start`` in the stream, ``n_tokens`` including the
    separator, the ``file`` it ends in, and its ``position_in_file`` among the documents ending in that file.
    Consecutive separators produce an empty document with one token. Tokens after the last separator form a document
    with ``terminated`` set to false. The result is empty if no files match or all are empty. A file truncated in the
    middle of a token ID raises an error.
    """
    dtype, sort_cols = np.dtype(dtype), ["path", "first"]
    blocks = _list_blocks(spark, input_dir, pattern, dtype.itemsize, block_tokens)

    def find_document_ends(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in batch.to_pylist():
            is_doc_end = (
                read_numbers(block["path"], dtype, block["first"], block["size"])
                == separator
            )
            is_unterminated = block["is_last"] and not is_doc_end[-1]
            is_doc_end[-1] |= is_unterminated
            yield block | {
                "ends": np.flatnonzero(is_doc_end)[None, :] + 1,
                "left_open": is_unterminated,
            }

    schema = build_output_schema(
        blocks, ["path", "first", "size"], "ends array<int>, left_open boolean"
    )
    scanned_blocks = checkpoint(
        map_batches(
            blocks.repartition(partition_count(blocks), *sort_cols),
            find_document_ends,
            schema,
        )
    )
    with_offsets = with_exclusive_prefix_sums(
        scanned_blocks, sort_cols, base="size", docs_before=F.size("ends")
    )
    with_doc_starts = with_exclusive_prefix_maxima(
        with_offsets, sort_cols, open_since=expr("base + try_element_at(ends, -1)")
    )
    file_starts = with_offsets.groupBy("path").agg(
        F.min("docs_before").alias("docs_before_file")
    )
    with_file_starts = Lookup(file_starts, ["path"]).join(with_doc_starts)
    bounds_expr = "transform(ends, (end, i) -> struct(if(i = 0, open_since, base + get(ends, i - 1)) AS start, end))"
    return with_file_starts.select(
        "*", posexplode(expr(bounds_expr)).alias("i", "doc")
    ).selectExpr(
        "docs_before + i AS position",
        "doc.start",
        "base + doc.end - doc.start AS n_tokens",
        "NOT (left_open AND doc.end = size) AS terminated",
        "substring_index(path, '/', -1) AS file",
        "docs_before - docs_before_file + i AS position_in_file",
    )
