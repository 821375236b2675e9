"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory, which contains the ``labels``
and ``benchmark`` tables. All stages except the last return only the columns of ``documents``. Every stage drops rows
with a null ``doc_id``, treats null text as empty, preserves other nulls, processes long texts without truncation, and
returns an empty table for empty input. Duplicate rows are treated identically, and the near-duplicate stage keeps one
of them.

A benchmark item of 35 words or more that has leaked into two documents counts as a repeated passage. Substring
deduplication removes it before the decontamination stage, which then keeps the remainder of those documents.

The stages set the Arrow batch size on the session unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, struct, when

from shardlearn.llm import decontamination, packing, recompression, simhash, toxicity
from shardlearn.llm.corpus import CATEGORIES, read_labels, read_table
from shardlearn.llm.tokenizing import Encoder, tokenizer_path
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOXICITY_THRESHOLD = 0.5
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
# Executors hold several off-heap copies of each text batch, so use less than Spark's default of 64 MiB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def _select_documents(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_SIZE))
    return docs.select(*COLUMNS).filter(col("doc_id").isNotNull())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier chain on the labelled documents and drop documents classified as toxic."""
    docs = _select_documents(docs)
    scored = toxicity.fit(docs, read_labels(spark, sf_dir), CATEGORIES).score(
        docs, keep=COLUMNS[1:]
    )
    return scored.filter(col("probability.toxic") < TOXICITY_THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each SimHash cluster. Ties go to the row that sorts last."""
    docs = _select_documents(docs)
    by_id = simhash.near_duplicates(docs, shingle_words=3, radius=2).groupBy("doc_id")
    doc_stats = by_id.agg(
        expr("max(doc_id = component_id) AS is_first"), count("*").alias("n_rows")
    )
    duplicate_ids = Lookup(
        doc_stats.filter("NOT is_first OR n_rows > 1").drop("n_rows"), ["doc_id"]
    )
    duplicate_rows = Lookup(duplicate_ids.table.filter("is_first"), ["doc_id"]).join(
        docs, "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max(struct(*COLUMNS[1:])).alias("row")
    )
    return duplicate_ids.join(docs, "left_anti").union(
        deduplicated.select("doc_id", "row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span and drop documents that become empty as a result."""
    cleaned = recompression.remove_repeated_words(
        _select_documents(docs), window=35, keep=COLUMNS[1:]
    )
    changed = col("n_removed") > 0
    updates = {
        "text": when(changed, col("kept")).otherwise(col("text")),
        "n_chars": when(changed, length("kept")).otherwise(col("n_chars")),
    }
    return (
        cleaned.filter(~changed | (col("n_removed") < col("n_words")))
        .withColumns(updates)
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    docs = _select_documents(docs)
    matches = decontamination.find_copies(docs, read_table(spark, sf_dir, "benchmark"))
    return Lookup(matches.select("doc_id").distinct(), ["doc_id"]).join(
        docs, "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, pack them into sequences and return the segments with their IDs."""
    return packing.pack(
        _select_documents(docs),
        Encoder(tokenizer_path(TOKENIZER), END_ID),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output`` for the next stage to read."""
    writer = Output(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = writer.write(name, stage(spark, docs, sf_dir))
    return docs
