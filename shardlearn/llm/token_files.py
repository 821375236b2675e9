"""Read and write token ids as flat binary files that can be memory-mapped for training.

An output directory contains shards and a Parquet table, ``manifest``, that lists them in order. Each shard consists
of three headerless, little-endian files:

- ``<shard>.bin``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``<shard>.idx``: unsigned 64-bit offsets into the token ids, one per document plus a final end offset;
- ``<shard>.ids``: each document's signed 64-bit ``doc_id`` and a one-byte flag that is 1 if it is null.

The manifest records each shard's ``token_base`` and ``doc_base``, the prefix sums over the preceding shards. Writes are
idempotent: tasks write to a temporary file and rename it, so a retry replaces its shard with identical bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, to_vector
from shardlearn.llm.corpus import broadcast, iter_chunks, select_texts
from shardlearn.llm.prefix_scan import with_exclusive_prefix_sums
from shardlearn.llm.tokenizing import ENCODING_BYTES, Encoder, ids_to_binary
from shardlearn.plans.filesystem import (
    resolve_filesystem,
    open_memory_mapped,
    published,
    qualify_path,
)
from shardlearn.plans.limits import partition_count
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.plans.tasks import map_batches

OFFSET_DTYPE = np.dtype("<u8")
DOC_ID_DTYPE = np.dtype([("value", "<i8"), ("is_null", "?")])
TOKENS_PER_BATCH = 2**20


def _create_output_folder(spark: SparkSession, output_dir: str) -> str:
    uri = qualify_path(spark, output_dir)
    filesystem, path = resolve_filesystem(uri)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.create_dir(path)
    return uri


def read_numbers(
    uri: str, dtype: np.dtype, start: int = 0, count: int | None = None
) -> np.ndarray:
    """Read an array from a flat file, using a memory map on mounted filesystems and a single range read otherwise."""
    with open_memory_mapped(uri) as source:
        source.seek(start * dtype.itemsize)
        return np.frombuffer(
            source.read_buffer(None if count is None else count * dtype.itemsize), dtype
        )


class Shard(NamedTuple):
    """Random-access reader for the shard at ``stem``, its path without the extension."""

    stem: str
    dtype: np.dtype

    def offsets(self) -> np.ndarray:
        """Return each document's start offset, followed by the final end offset."""
        return read_numbers(f"{self.stem}.idx", OFFSET_DTYPE).view("<i8")

    def documents(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``[start_doc, end_doc)``."""
        start, end = read_numbers(
            f"{self.stem}.idx", OFFSET_DTYPE, start_doc, end_doc - start_doc + 1
        )[[0, -1]].tolist()
        return read_numbers(f"{self.stem}.bin", self.dtype, start, end - start)


def _task_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield the current task's shard name and text chunks, or nothing if its partition is empty."""
    chunks = (
        chunk for batch in batches for chunk in iter_chunks(batch, size=ENCODING_BYTES)
    )
    if (first := next(chunks, None)) is not None:
        yield f"shard-{TaskContext.get().partitionId():08d}", chain([first], chunks)


def write_token_files(
    docs: DataFrame, output_dir: str, encoder: Encoder, n_shards: int | None = None
) -> DataFrame:
    """Tokenize all documents, write them to shards in ascending ``doc_id`` order and return the manifest.

    ``output_dir`` must be a new or empty directory on shared storage. Every row is written; a null or empty text is
    encoded as just the end id. Null ids sort first, and rows with the same id are ordered by a hash of their text.
    At most ``n_shards`` shards are written, by default one per shuffle partition. Long texts are not truncated,
    other columns are not read, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    uri = _create_output_folder(spark, output_dir)
    broadcast_encoder = broadcast(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in _task_shard(batches):
            n_docs = n_tokens = 0
            with (
                published(f"{uri}/{name}.bin") as token_file,
                published(f"{uri}/{name}.idx") as index_file,
                published(f"{uri}/{name}.ids") as doc_id_file,
            ):
                index_file.write(np.zeros(1, OFFSET_DTYPE))
                for chunk in chunks:
                    ids, offsets = broadcast_encoder.value.encode(chunk["text"])
                    fields = [
                        to_vector(chunk["doc_id"].fill_null(0)),
                        to_vector(chunk["doc_id"].is_null()),
                    ]
                    token_file.write(ids)
                    index_file.write((n_tokens + offsets[1:]).astype(OFFSET_DTYPE))
                    doc_id_file.write(np.rec.fromarrays(fields, DOC_ID_DTYPE).tobytes())
                    n_docs, n_tokens = n_docs + chunk.num_rows, n_tokens + len(ids)
            yield pa.record_batch(
                {"shard": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    # Duplicate rows are interchangeable, so the source partition id can safely spread them across shards.
    texts = texts.withColumn("origin", spark_partition_id())
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    ordered = texts.repartitionByRange(
        n_shards or partition_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = checkpoint(
        ordered.mapInArrow(write_partition, "shard string, n_docs long, n_tokens long")
    )
    manifest = with_exclusive_prefix_sums(
        shards, ["shard"], doc_base="n_docs", token_base="n_tokens"
    )
    return Output(spark, output_dir).write(
        "manifest", manifest.withColumn("dtype", lit(encoder.dtype.str))
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents written by :func:`write_token_files`.

    Returns ``doc_id``, ``position`` (the global document index), ``start`` (the global token offset),
    ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    uri = qualify_path(spark, input_dir)
    manifest = spark.read.parquet(f"{input_dir}/manifest")

    def read_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        for entry in batch.to_pylist():
            shard = Shard(f"{uri}/{entry['shard']}", np.dtype(entry["dtype"]))
            offsets = shard.offsets()
            doc_ids = read_numbers(f"{shard.stem}.ids", DOC_ID_DTYPE)
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // TOKENS_PER_BATCH, prepend=-1)
            )
            for start_doc, end_doc in pairwise([*batch_starts.tolist(), len(doc_ids)]):
                batch_offsets = offsets[start_doc : end_doc + 1]
                batch_doc_ids = doc_ids[start_doc:end_doc]
                yield {
                    "doc_id": pa.array(
                        batch_doc_ids["value"].copy(),
                        mask=batch_doc_ids["is_null"].copy(),
                    ),
                    "position": entry["doc_base"] + np.arange(start_doc, end_doc),
                    "start": entry["token_base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": ids_to_binary(
                        shard.documents(start_doc, end_doc).astype("<u4"),
                        batch_offsets - batch_offsets[0],
                    ),
                }

    schema = StructType.fromDDL(
        "doc_id long, position long, start long, n_tokens long, ids binary"
    )
    return map_batches(
        manifest.repartitionByRange(partition_count(manifest), "shard"),
        read_shards,
        schema,
    )


def write_token_stream(docs: DataFrame, output_dir: str, encoder: Encoder) -> DataFrame:
    """Write only ``.bin`` files, one per partition and without a shuffle, with documents delimited by the end id.

    Also writes and returns the ``contents`` table, with the ``file`` and ``position_in_file`` of each ``doc_id``.
    Lengths and offsets are not stored. Every row is written; a null or empty text is encoded as just the end id.
    """
    spark = docs.sparkSession
    uri = _create_output_folder(spark, output_dir)
    broadcast_encoder = broadcast(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in _task_shard(batches):
            n_docs = 0
            with published(f"{uri}/{name}.bin") as token_file:
                for chunk in chunks:
                    token_file.write(broadcast_encoder.value.encode(chunk["text"])[0])
                    filenames, positions = pa.repeat(
                        f"{name}.bin", chunk.num_rows
                    ), n_docs + np.arange(chunk.num_rows)
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "file": filenames,
                            "position_in_file": positions,
                        }
                    )
                    n_docs += chunk.num_rows

    ordered = select_texts(docs).sortWithinPartitions("doc_id", "text")
    contents = ordered.mapInArrow(
        write_partition, "doc_id long, file string, position_in_file long"
    )
    return Output(spark, output_dir).write("contents", contents)
