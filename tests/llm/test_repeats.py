"""Test word- and byte-level substring deduplication against brute-force references."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from shardlearn.llm import recompression, suffix_array
from shardlearn.llm.repeats import Corpus
from shardlearn.llm.text import Texts, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    by_id,
    repeated_window_masks,
    documents,
    random_text,
)
from tests.support import override_task_limits


def rows_with_repeats():
    passage = random_text("passage", 60)
    full_text = random_text("whole", 150)
    edited = full_text.split()
    edited[70] = "changed"
    texts = [
        *EDGE_CASE_TEXTS,
        full_text,
        full_text,
        " ".join(edited),
        "\n\t ".join(full_text.split()[:50]),
        f"{random_text('self', 40)} between {random_text('self', 40)}",
        *[
            f"{random_text(n, 20)} {random_text('just short', 34)} end{n}"
            for n in range(2)
        ],
        *[
            f"{random_text(n + 2, 20)} {random_text('just enough', 35)} end{n}"
            for n in range(2)
        ],
        *[
            f"{random_text(n + 10, n % 40)} {passage} {random_text(-n - 10, 25)}"
            for n in range(80)
        ],
        "é" + random_text("accents", 50) + "é",
        "©" + random_text("accents", 50) + "è",
        *[f"just{n} " * n for n in (28, 29, 30, 35, 36)],
        *[f"{random_text(f'period {n}', n)} " * (44 // n + 1) for n in range(2, 9)],
        random_text("long", 40_000) + " " + passage,
    ]
    duplicate_row = (900, random_text("twice", 80))
    same_id_rows = [
        (901, random_text("first", 50)),
        (901, passage),
        (None, full_text),
        (None, random_text("no id", 50)),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *same_id_rows]


def random_rows(alphabet):
    rng = random.Random(7)
    return [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(150)))) for n in range(60)
    ]


def masks_by_row(rows, tokenize, window):
    distinct_rows = list(dict.fromkeys(rows))
    sequences = [tokenize(text or "") for _, text in distinct_rows]
    lookup = dict(
        zip(distinct_rows, zip(sequences, repeated_window_masks(sequences, window)))
    )
    return [(row[0], *lookup[row]) for row in rows]


def assert_words_removed(spark, rows, window):
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            [word for word, is_dup in zip(words, mask) if not is_dup],
        )
        for doc_id, words, mask in masks_by_row(
            rows, lambda text: tuple(WORD.findall(text)), window
        )
    ]
    result = recompression.remove_repeated_words(
        documents(spark, rows), window, keep=["text"]
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, WORD.findall(row.kept))
        for row in result
    ]
    assert sorted(actual, key=by_id) == sorted(expected, key=by_id)
    assert all(row.kept == (row.text or "") for row in result if not row.n_removed)


def assert_bytes_removed(spark, rows, window):
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            sum(is_dup for is_dup, _ in groupby(mask)),
            np.array(list(data))[~np.bool_(mask)],
        )
        for doc_id, data, mask in masks_by_row(rows, str.encode, window)
    ]
    result = suffix_array.remove_repeated_bytes(
        documents(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), list(row.kept))
        for row in result
    ]
    assert sorted(actual, key=by_id) == sorted(
        [(*row[:-1], row[-1].tolist()) for row in expected], key=by_id
    )


def test_repeated_words_are_removed(spark, either_way):
    assert_words_removed(spark, rows_with_repeats(), 35)


def test_repeated_bytes_are_removed(spark, either_way):
    assert_bytes_removed(spark, rows_with_repeats(), 200)


def test_handles_oversized_buckets_from_small_alphabet(spark):
    with override_task_limits(spark, 8):
        assert_words_removed(spark, random_rows(["a ", "b\n", "a  "]), 14)
        assert_bytes_removed(spark, random_rows("ab"), 15)


def test_null_id_texts_stay_distinct_on_32_bit_hash_collision(spark):
    texts = spark.range(300_000).selectExpr("md5(string(id)) AS text")
    collisions = (
        texts.groupBy(F.hash("text"))
        .agg(collect_list("text").alias("texts"))
        .filter("size(texts) > 1")
    )
    assert_words_removed(spark, [(None, text) for text in collisions.first().texts], 35)


def test_duplicate_rows_do_not_duplicate_spans(spark):
    corpus = Corpus.of(documents(spark, [(1, "same text")] * 50))
    result = corpus.with_spans(corpus.rows.selectExpr("doc", "0 AS start", "4 AS end"))
    assert [row.spans for row in result.collect()] == [[(0, 4)]] * 50


@pytest.mark.parametrize(
    "remove", [recompression.remove_repeated_words, suffix_array.remove_repeated_bytes]
)
def test_passthrough_columns_allow_conflicting_names(spark, remove):
    (row,) = remove(
        documents(spark, [(1, "text")]), keep=["doc", "spans", "kept", "doc_id"]
    ).collect()
    assert (
        row[:3] == (1, "clash", "clash")
        and len(row) == 7
        and row.kept in ("text", b"text")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert_words_removed(spark, rows, 35)
    assert_bytes_removed(spark, rows, 200)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40), st.integers(1, 50))
def test_anchor_depends_only_on_window_contents(data, window, vocab_size):
    word_ids = data.draw(
        st.lists(st.integers(1, vocab_size), min_size=window, max_size=window + 40)
    )
    hashes = mix64(mix64(np.array(word_ids, np.uint64)))
    windows = sliding_window_view(hashes, window)
    slack = data.draw(st.integers(0, window - 1))
    expected = [
        recompression.window_anchors(window_hashes, window, slack)[0]
        for window_hashes in windows
    ]
    assert recompression.window_anchors(hashes, window, slack).tolist() == expected
    assert len(set(recompression.window_anchors(hashes, window, 0))) == len(
        set(map(tuple, windows))
    )


def test_random_windows_use_few_anchors_from_final_round():
    anchors = recompression.window_anchors(
        np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64), 35
    )
    assert np.mean(anchors >> np.uint64(64 - recompression.LEVEL_BITS) == 0) > 0.99
    assert len(set(anchors.tolist())) < len(anchors) / 10


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abc", min_size=3, max_size=14), min_size=1, max_size=5))
def test_stack_scan_finds_exactly_the_maximal_repeats(segments):
    texts = Texts.of(pa.array(segments))
    occurrences = {}
    for offset, segment in zip(texts.offsets.tolist(), segments):
        for start in range(len(segment)):
            for end in range(start + 3, len(segment) + 1):
                context = (
                    segment[start - 1 : start] or offset + start,
                    segment[end : end + 1] or offset + start,
                )
                occurrences.setdefault(segment[start:end], {})[offset + start] = context
    expected = {
        (len(repeat), frozenset(context_by_start))
        for repeat, context_by_start in occurrences.items()
        if all(len(set(side)) > 1 for side in zip(*context_by_start.values()))
    }
    array = suffix_array.build_enhanced_suffix_array(
        texts, np.zeros(len(segments), bool), 3
    )
    intervals = suffix_array.maximal_intervals(array, 3)
    assert {
        (length, frozenset(array.starts[lo:hi].tolist()))
        for length, lo, hi in intervals
    } == expected


def collect_repeat_groups(spark, rows, window):
    groups = {}
    for row in suffix_array.find_repeat_groups(
        documents(spark, rows), window
    ).collect():
        groups.setdefault((row.group_id, row.length, row.n_occurrences), []).append(
            (row.doc_id, row.start)
        )
    assert all(
        n_occurrences == len(occurrences)
        for (_, _, n_occurrences), occurrences in groups.items()
    )
    return sorted(
        (length, tuple(sorted(occurrences)))
        for (_, length, _), occurrences in groups.items()
    )


def reference_repeat_groups(rows, window):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    occurrences = {}
    groups = set()
    for doc_id, data in sorted(texts.items()):
        for start in range(len(data) - window + 1):
            occurrences.setdefault(data[start : start + window], []).append(
                (doc_id, start)
            )
    for matches in filter(lambda matches: len(matches) > 1, occurrences.values()):
        left = len(
            commonprefix([texts[doc_id][:start][::-1] for doc_id, start in matches])
        )
        right = len(commonprefix([texts[doc_id][start:] for doc_id, start in matches]))
        groups.add(
            (left + right, tuple((doc_id, start - left) for doc_id, start in matches))
        )
    return sorted(groups)


def test_group_lists_every_occurrence_of_long_repeat(spark):
    passage = random_text("passage", 400)
    other = random_text("other", 60)
    rows = [
        (1, f"A{passage}B"),
        (2, f"xxC{passage}D E{passage}"),
        (3, passage),
        (4, f"F{other}"),
        (5, f"G{other}H"),
    ]
    assert collect_repeat_groups(spark, rows, 200) == [
        (len(other), ((4, 1), (5, 1))),
        (len(passage), ((1, 1), (2, 3), (2, len(passage) + 6), (3, 0))),
    ]


def test_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    inner = random_text("inner", 300, "abcdé漢")
    outer = f"{random_text('head', 50)}X{inner}Y{random_text('tail', 50)}"
    rows = [
        (1, f"A{outer}B"),
        (1, f"A{outer}B"),
        (2, outer),
        (3, f"C{inner}D"),
        (4, "x" * 900),
        (5, "la " * 400),
    ]
    groups = collect_repeat_groups(spark, rows, 200)
    assert (len(outer.encode()), ((1, 1), (2, 0))) in groups
    assert groups == reference_repeat_groups(rows, 200)


def test_groups_match_maximal_extensions_of_repeated_windows(spark, either_way):
    assert collect_repeat_groups(
        spark, random_rows("ab"), 15
    ) == reference_repeat_groups(random_rows("ab"), 15)


def test_returns_no_groups_without_repeats(spark):
    assert collect_repeat_groups(spark, [(1, None), (None, "")], 200) == []
