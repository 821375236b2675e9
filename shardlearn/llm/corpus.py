"""Utilities for reading corpus tables and processing their text in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, ArrowData, to_vector
from shardlearn.llm.text import Spans, Texts
from shardlearn.plans.skew import ensure_parallelism
from shardlearn.plans.storage import Output
from shardlearn.plans.tasks import map_batches
from shardlearn.session import settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Test items that must be excluded from the training data.
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Label categories, in the order a classifier chain predicts them.
CATEGORIES = ("junk", "toxic")
CHUNK_BYTES = 2**21
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the ``CATEGORIES`` columns for labelled documents, deriving ``junk`` as ``1 - quality``."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared directory and clean up its shuffle files immediately."""
    with settings(
        df.sparkSession,
        {
            SHUFFLE_CLEANUP_CONF: True,
            "spark.sql.files.maxRecordsPerFile": rows_per_file,
        },
    ):
        return Output(df.sparkSession).write(name, df)


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as ``value`` and includes class definitions, which a plain broadcast only references."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded value. Each worker deserialises it once and does not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def select_texts(docs: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``passthrough_cols``, with enough partitions to use every core."""
    extra_cols = [name for name in passthrough_cols if name not in ("doc_id", "text")]
    selected = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )
    return ensure_parallelism(selected, "doc_id", "text")


def alias_passthrough_columns(
    docs: DataFrame, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Alias ``passthrough_cols`` to avoid collisions with operator columns, and also return the alias-to-name map."""
    alias_to_name = {
        name if name == "text" else f"_kept_{i}": name
        for i, name in enumerate(dict.fromkeys(passthrough_cols))
    }
    aliased_cols = [
        docs[name].alias(alias)
        for alias, name in alias_to_name.items()
        if name != "text"
    ]
    return docs.select("doc_id", "text", *aliased_cols), alias_to_name


def restore_passthrough_columns(
    df: DataFrame, alias_to_name: Mapping[str, str]
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns`. A result column replaces a passthrough column of the same name."""
    shadowed_aliases = [
        alias
        for alias, name in alias_to_name.items()
        if alias != name and name.lower() in df.columns
    ]
    return df.drop(*shadowed_aliases).withColumnsRenamed(dict(alias_to_name))


def iter_chunks(
    batch: ArrowData, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[ArrowData]:
    """Yield slices of ``batch`` with about ``size`` bytes in ``column``. An oversized value starts a new slice."""
    end_offsets = np.cumsum(
        to_vector(pc.binary_length(batch[column]).fill_null(0)) + 64, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
    for start, end in pairwise([*chunk_starts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``size`` bytes of ``text``, without a shuffle."""

    def process_batch(batch: pa.RecordBatch) -> Iterable[Columns]:
        yield from map(func, iter_chunks(batch, size=size))
        # Workers are reused across tasks and would otherwise retain the peak memory allocated by any stage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batches(
        df,
        process_batch,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def split_lowercase_words(
    column: pa.Array, categories: str = "LMN"
) -> tuple[Texts, Spans]:
    """Return lowercased texts and word spans: runs of Unicode ``categories`` (by default letters, marks and digits)."""
    texts = Texts.of(pc.utf8_lower(column))
    return texts, texts.runs(texts.in_categories(categories))
