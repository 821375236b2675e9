"""Collocations: frequent phrases whose parts rarely occur separately, ranked within each language."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from shardlearn.llm import frequent_phrases
from shardlearn.llm.corpus import stored
from shardlearn.plans.limits import partition_count
from shardlearn.plans.skew import Lookup, salted_join

SCORE_SCALE = 1_000_000
TOP_K_MERGE_FAN_IN = 32


def _drop_nested_phrases(candidates_df: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates nested in a longer one that accounts for at least ``nested_percent`` percent of their count."""
    spans_df = candidates_df.filter("n_words > 2").selectExpr(
        "*", "explode(sequence(2, n_words - 1)) AS width"
    )
    spans_df = spans_df.selectExpr(
        "*", "explode(sequence(1, n_words - width + 1)) AS first"
    )
    subphrase_col = expr(
        "array_join(slice(split(phrase, ' '), first, width), ' ') AS phrase"
    )
    nested_df = spans_df.groupBy("lang", subphrase_col).agg(
        F.max("a").cast("decimal(20)").alias("longer")
    )
    joined_df = candidates_df.join(nested_df, ["lang", "phrase"], "left")
    return joined_df.filter(
        f"longer IS NULL OR 100 * longer < {nested_percent:d} * CAST(a AS decimal(20))"
    ).drop("longer")


def _min_split_scores(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each candidate's minimum ``score`` over all splits, with that split's part counts ``l`` and ``r``."""
    splits_df = candidates_df.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    parts_expr = "array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - n_words))"
    parts_df = splits_df.selectExpr(
        "lang", "phrase", "a", "k", f"posexplode({parts_expr}) AS (side, part)"
    )
    part_counts_df = salted_join(
        parts_df, counts_df.selectExpr("lang", "phrase AS part", "n"), ["lang", "part"]
    )
    split_counts = part_counts_df.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "k"
    )
    split_counts = split_counts.agg(
        expr("min_by(n, side) AS l"), expr("max_by(n, side) AS r")
    )
    score_col = expr(
        f"(CAST(a AS decimal(38)) * a * {SCORE_SCALE}) DIV (CAST(l AS decimal(38)) * r)"
    )
    rank_col = row_number().over(
        Window.partitionBy("lang", "phrase").orderBy("score", "k")
    )
    return (
        split_counts.withColumn("score", score_col)
        .withColumn("place", rank_col)
        .filter("place = 1")
        .drop("place", "k")
    )


def _top_k_per_language(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language by merging per-bucket top-k results, so no task sorts a whole language."""
    n_buckets = partition_count(scored_df)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        )
        rank_col = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank_col).filter(col("rank") <= top)
        if n_buckets == 1:
            return scored_df
        n_buckets = -(-n_buckets // TOP_K_MERGE_FAN_IN)


def rank_phrases(
    phrases_df: DataFrame, top: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` from :func:`shardlearn.llm.frequent_phrases.mine_frequent_phrases`.

    A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores ``1_000_000 * a * a / (l * r)``,
    rounded down using exact arithmetic. The lowest-scoring split is used, with ties going to the earliest. A phrase
    is dropped if a longer phrase containing it has at least ``nested_percent`` percent of its count. ``rank`` is
    1-based, ordered by score descending, ``a`` descending, then phrase in byte order. ``n`` is the language's total
    word count.
    """
    candidates_df = phrases_df.filter("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "n AS a"
    )
    scored_df = _min_split_scores(
        stored(_drop_nested_phrases(candidates_df, nested_percent), "candidates"),
        phrases_df,
    )
    ranked_df = Lookup(
        phrases_df.filter("n_words = 0").select("lang", "n"), ["lang"]
    ).join(_top_k_per_language(scored_df, top))
    return ranked_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def find_collocations(
    docs_df: DataFrame,
    *,
    min_count: int = 10,
    max_words: int = 3,
    top: int = 2000,
    nested_percent: int = 50,
) -> DataFrame:
    """Mine phrases of 2 to ``max_words`` words occurring at least ``min_count`` times and apply :func:`rank_phrases`.

    Only the ``text`` and ``lang`` columns are read. A null ``lang`` defaults to ``und``, and null or empty text has no
    words. Long text is not truncated, duplicate rows are counted separately, and empty input produces an empty result.
    """
    return rank_phrases(
        frequent_phrases.mine_frequent_phrases(docs_df, min_count, max_words),
        top,
        nested_percent,
    )
