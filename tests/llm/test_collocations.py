"""Tests for phrase mining and ranking against brute-force counts."""

import random
import re
from collections import Counter

import pytest

from shardlearn.llm import frequent_phrases, jobs
from shardlearn.llm.collocations import find_collocations, rank_phrases
from shardlearn.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, tables_folder
from tests.support import override_task_limits, table


def corpus(spark, rows):
    internal_columns = ["phrase", "n", "bucket", "name", "rank", "score", "doc_id"]
    return table(spark, "lang string, text string", rows).selectExpr(
        "*", *[f"int(NULL) AS {name}" for name in internal_columns]
    )


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            spans = [
                (start, end)
                for start in range(len(words))
                for end in range(start, min(start + max_words, len(words)) + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, words[start:end])
                for start, end in spans
            )
    return counts


def reference_ranking(rows, min_count=10, max_words=3, top_k=2000):
    counts = count_phrases(rows, max_words)
    by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested_phrases = {
        (lang, words[start : start + width])
        for (lang, words), count in candidates.items()
        for width in range(2, len(words))
        for start in range(len(words) - width + 1)
        if 100 * count >= 50 * counts[lang, words[start : start + width]]
    }
    for lang, words in candidates.keys() - nested_phrases:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        by_lang.setdefault(lang, []).append(
            (" ".join(words), count, left, right, counts[lang, ()], score)
        )
    ranked = {
        lang: sorted(phrases, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, phrases in by_lang.items()
    }
    return sorted(
        (lang, rank, *row)
        for lang, phrases in ranked.items()
        for rank, row in enumerate(phrases[:top_k], 1)
    )


def small_vocabulary_texts(n_texts):
    """Generate texts from a small vocabulary, so that many phrases are near the count threshold and many scores tie."""
    rng = random.Random(0)
    words = ["The", "the", "É", "é", "￿", "😀", "a b", *(f"w{i}" for i in range(60))]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\x0b", "\r\n"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = []
    for _ in range(n_texts):
        text = "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=30)
        )
        rows.append((rng.choice(["en", "en", "fr", "", "und", None]), text.rstrip()))
    return (
        rows
        + [("en", text) for text in EDGE_CASE_TEXTS] * 3
        + [("rare", "hot dog stand")] * 3
        + [("mute", None)]
    )


@pytest.mark.parametrize(
    "share, bits, fails",
    [(0, 2**27, True), (0.1, 2**27, True), (1, 2**27, False), (0.1, 0, False)],
)
def test_counts_are_exact_for_any_sample_fraction(
    spark, monkeypatch, share, bits, fails
):
    monkeypatch.setattr(frequent_phrases, "MOST_FILTER_BITS", bits)
    monkeypatch.setattr(frequent_phrases, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(frequent_phrases, "FAN_OUT_BITS", 2)
    rows = small_vocabulary_texts(400)
    actual = frequent_phrases.mine_frequent_phrases(
        corpus(spark, rows), 3, 4, sample_share=share
    ).collect()
    counts = count_phrases(rows, 4)
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n >= 3
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert any(row.found_in > 1 for row in actual) == fails


def test_ranking_handles_ties_nested_phrases_and_edge_cases(spark):
    rows = [*small_vocabulary_texts(400), ("en", "one very long text " * 300_000)]
    with override_task_limits(spark, 16):
        actual = find_collocations(
            corpus(spark, rows), min_count=3, max_words=4, top=150
        ).collect()
    assert sorted(map(tuple, actual)) == reference_ranking(rows, 3, 4, 150)


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = [
        ("", 0, 9 * large_count),
        ("x", 1, large_count),
        ("y", 1, large_count + 1),
        ("x y", 2, large_count),
        ("x x", 2, large_count),
    ]
    phrases_df = table(spark, "phrase string, n_words int, n long", counts).selectExpr(
        "*", "'en' AS lang"
    )
    assert {row.phrase: row.score for row in rank_phrases(phrases_df).collect()} == {
        "x x": 10**6,
        "x y": 10**6 - 1,
    }


def test_empty_corpus_returns_no_collocations(spark):
    assert find_collocations(corpus(spark, [])).collect() == []


def test_collocations_job_matches_reference(spark):
    rows = read_table(spark, tables_folder(), "documents")["lang", "text"].collect()
    assert sorted(
        map(tuple, jobs.phrase_collocations(spark, tables_folder()).collect())
    ) == reference_ranking(rows)
