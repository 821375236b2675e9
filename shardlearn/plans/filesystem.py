"""Direct file access from tasks through Arrow file systems: mounted directories, HDFS, S3, GCS and Azure."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shardlearn.plans.storage import Output, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that tasks and Spark resolve it to the same location."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a local path or a URI from :func:`qualify_path`."""
    scheme, separator, remainder = location.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and move it to ``location`` once the write completes."""
    filesystem, path = resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_memory_mapped(location: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapped if it is on a local or mounted file system."""
    filesystem, path = resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


class BlockStore:
    """Write-once storage for row blocks in a new shared subdirectory, which many tasks can read without a shuffle.

    Spark rows reference blocks by name. A retried task writes under new names, so partial writes are never read.
    """

    def __init__(self, spark: SparkSession):
        self.folder = qualify_path(spark, Output(spark).folder)
        filesystem, path = resolve_filesystem(self.folder)
        filesystem.create_dir(path)

    def put(self, table: pa.Table, name: str | None = None) -> str:
        """Write a block and return its name."""
        name = name or uuid.uuid4().hex
        with published(f"{self.folder}/{name}") as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table.combine_chunks())
        return name

    def get(self, name: str) -> pa.Table:
        """Read a block, or raise ``FileNotFoundError``."""
        with open_memory_mapped(f"{self.folder}/{name}") as source:
            return pa.ipc.open_file(source).read_all()
