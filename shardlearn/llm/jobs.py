"""Job entry points for the corpus tables. Each takes a session and a data directory and returns a report DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shardlearn.llm import (
    collocations,
    decontamination,
    language,
    multi_index,
    packing,
    recompression,
    separator_scan,
    simhash,
    spelling,
    suffix_array,
    token_files,
    toxicity,
)
from shardlearn.llm.corpus import CATEGORIES, read_labels, read_table
from shardlearn.llm.tokenizing import Encoder, tokenizer_path
from shardlearn.llm.vector_search import VectorIndex
from shardlearn.plans.storage import Output


def substring_dedup(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove repeated spans of ``window`` words, and report counts and a digest of each document's remaining words."""
    deduplicated = recompression.remove_repeated_words(
        read_table(spark, data_dir, "documents"), window
    )
    normalised_text = trim(
        regexp_replace("kept", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_dedup(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, and report each segment's position and checksum."""
    encoder = Encoder(tokenizer_path(tokenizer), end_id)
    segments = packing.pack(read_table(spark, data_dir, "documents"), encoder, capacity)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove repeated spans of at least ``min_bytes`` bytes, and report counts and a digest of the remaining text."""
    deduplicated = suffix_array.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def maximal_repeats(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """List the groups of maximal repeats that ``suffix_array_dedup`` removes, each with all its occurrences."""
    return suffix_array.find_repeat_groups(
        read_table(spark, data_dir, "documents"), min_bytes
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Write all documents as indexed token files under ``tokens``, then read them back and report on each document."""
    token_dir = Output(spark, output).path("tokens")
    encoder = Encoder(tokenizer_path(tokenizer), end_id)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, encoder
    )
    documents = token_files.read_token_files(spark, token_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: int = 50256,
    dtype: str = "<u2",
    pattern: str = "*.bin",
) -> DataFrame:
    """Count tokens per document in a directory of flat, unindexed token files."""
    return separator_scan.count_tokens(
        spark, data_dir, separator, dtype, pattern=pattern
    )


def toxicity_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = CATEGORIES,
    threshold: float = 0.5,
) -> DataFrame:
    """Fit a classifier chain on ``categories``, and flag documents that score at least ``threshold`` on the last."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.fit(docs, read_labels(spark, data_dir), categories).score(docs)
    score = col("probability")[categories[-1]]
    return scored.select(
        "doc_id", score.alias("toxicity"), (score >= threshold).alias("toxic")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, predict on all, and flag the held-out rows."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = language.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Link embeddings with cosine similarity >= ``threshold``, and keep the smallest id per connected component."""
    return multi_index.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.5
) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report the most similar item for each."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.find_copies(
        docs, benchmark, min_similarity=min_similarity
    )
    best_matches = matches.groupBy("doc_id").agg(
        count("*").alias("n"), expr("max(struct(similarity, item_id)) AS top")
    )
    return (
        docs.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "zeroifnull(n) AS n_items",
            "zeroifnull(top.similarity) AS similarity",
            "top.item_id",
        )
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 10,
    max_words: int = 3,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by association strength, and report the ``top`` collocations."""
    docs = read_table(spark, data_dir, "documents")
    return collocations.find_collocations(
        docs, min_count=min_count, max_words=max_words, top=top
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, *, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Map each word to its canonical spelling by following links to much more frequent words at edit distance 1."""
    words = spelling.extract_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(words, min_length=min_length, min_count=min_count)


def embedding_search(
    spark: SparkSession, data_dir: str, *, k: int = 20, every: int = 20
) -> DataFrame:
    """Index all embeddings, and run a top-``k`` inner product search for those whose id is divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings, k).search(
        embeddings.filter(col("vec_id") % every == 0), k
    )
