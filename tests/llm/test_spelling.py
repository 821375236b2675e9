"""Spelling variants, against trying every edit. The misspelt words are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations_with_replacement, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shardlearn.llm import jobs, spelling
from shardlearn.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, tables_folder
from tests.support import disable_broadcast, table


def letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_spelling_groups(occurrences, min_length=5, min_count=3):
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = set("".join(counts))
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skipped :])
            for i in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        edits = (
            left + letter + right
            for left, right in splits
            for letter in ["", *alphabet]
        )
        neighbors[word] = {candidate for candidate in edits if candidate in counts} - {
            word
        }
        best = min(
            neighbors[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )


def words(spark, occurrences):
    df = table(spark, "word string", [(word,) for word in occurrences])
    return df.selectExpr(
        "*",
        *[
            f"'clash' AS {name}"
            for name in ("n", "bits", "form", "root", "other", "count")
        ],
    )


@pytest.mark.parametrize(
    "n_partitions, n_parts", [(1, 3), (1, 4), (1, 6), (2, 2), (2, 3), (3, 1)]
)
def test_vectors_within_hamming_distance_two_share_a_signature(n_partitions, n_parts):
    masks = spelling.signature_masks(n_partitions, n_parts)
    assert all(masks)
    for first, second in combinations_with_replacement(range(64), 2):
        assert any(mask & (1 << first | 1 << second) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [2, 10**6])
def test_dense_vocabulary_with_ties_and_chains_matches_reference(spark, bucket_size):
    rng = random.Random(0)
    occurrences = [
        "".join(rng.choices("abé漢😀", [8, 4, 2, 1, 1], k=rng.randint(1, 7)))
        for _ in range(8000)
    ]
    chain = [word for step in range(10) for word in ["chain" + "z" * step] * 2**step]
    occurrences += [
        *chain,
        None,
        "",
        "q" * 2000,
        "q" * 2000,
        "q" * 1000 + "é" + "q" * 999,
    ]
    result = spelling.group_variants(
        words(spark, occurrences), min_length=0, min_count=1, bucket_size=bucket_size
    )
    assert sorted(map(tuple, result.collect())) == reference_spelling_groups(
        occurrences, 0, 1
    )


def test_anagram_buckets_respect_size_limit(spark):
    anagrams = ["common" + "".join(suffix) for suffix in permutations("abcdef")]
    vocabulary = words(spark, [*anagrams, "commonabcde"]).withColumn(
        "bits", spelling.letter_vector(col("word"))
    )
    with disable_broadcast(spark):
        buckets = spelling._assign_buckets(
            vocabulary, spelling.signature_masks(1, 4), bucket_size=30
        )
        assert buckets.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 30
    assert (
        spelling.find_single_edit_pairs(
            vocabulary, n_partitions=2, n_parts=3, bucket_size=30
        ).count()
        == 6
    )


def test_extracts_words_from_edge_case_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ÉCOLE École a×b l'Eau2go"), (3, "one")]
    actual = Counter(
        map(tuple, spelling.extract_words(documents(spark, rows)).collect())
    )
    assert actual == Counter(
        (doc_id, word) for doc_id, text in rows for word in letter_runs(text)
    )


def test_empty_input(spark):
    assert (
        spelling.group_variants(spelling.extract_words(documents(spark, []))).collect()
        == []
    )


def test_job_matches_reference_on_stored_documents(spark):
    docs = read_table(spark, tables_folder("sf0.001"), "documents").collect()
    result = jobs.spelling_variants(spark, tables_folder("sf0.001")).collect()
    assert sorted(map(tuple, result)) == reference_spelling_groups(
        word for row in docs for word in letter_runs(row.text)
    )
