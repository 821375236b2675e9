"""Seeds and alignment, on test items and deliberately edited copies that are made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardlearn.llm import decontamination
from shardlearn.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_copies,
    score_upper_bound,
    smith_waterman,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import disable_broadcast, table

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def local_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    (score,), (start,), (end,) = smith_waterman(
        np.array([item + [-1]]), np.array([passage + [-2]])
    )
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    (upper_bound,) = score_upper_bound(
        np.array([item + [-1]]), np.array([passage + [-2]])
    )
    assert upper_bound >= local_alignment_score(item, passage)


def test_finds_verbatim_and_edited_copies_without_false_positives(spark):
    item = random_text("item", 40).split()
    long_item = random_text("long item", 900).split()
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (3, "a short test item"),
        (4, None),
    ]
    items += [(5, "one"), (6, ""), (None, random_text("no id", 20))]
    edited_item = ["other" if i % 4 == 3 else word for i, word in enumerate(item)]
    leaks = {
        (100, 1): " ".join(item),
        (101, 1): ",\n".join(item).upper(),
        (102, 1): " ".join(edited_item),
        (103, 1): " ".join(item[:10] + ["new", "words"] + item[10:20] + item[23:]),
        (104, 2): " ".join(long_item[500:520]),
        (105, 2): " ".join(long_item),
        (106, 3): "A short test item.",
        (None, None): random_text("no id", 20),
    }
    clean_texts = [
        " ".join(item[:6]),
        " ".join(reversed(item)),
        "a short test",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (key[0], f"{random_text(key[0], 125)} {text} {random_text('after', 50)}")
        for key, text in leaks.items()
    ]
    rows += [
        *enumerate(clean_texts),
        rows[0],
        (107, random_text("long", 40_000) + " " + " ".join(item)),
    ]
    copies = find_copies(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    ).collect()
    actual = {(row.doc_id, row.item_id): row[2:] for row in copies}
    assert len(copies) == len(actual) and set(actual) == {*leaks, (107, 1)}
    assert actual[100, 1] == actual[101, 1] == (80, 1.0, 125, 165)
    assert actual[105, 2] == (1800, 1.0, 125, 1025)
    assert actual[102, 1][0] == local_alignment_score(item, edited_item)


def test_finds_every_copy_of_frequently_leaked_item(spark):
    item = random_text("item", 30)
    rows = [(n, f"{random_text(n, n)} {item}") for n in range(60)]
    with disable_broadcast(spark):
        assert (
            find_copies(
                documents(spark, rows),
                table(spark, ITEM_SCHEMA, [(1, item)]),
                rare_count=5,
            ).count()
            == 60
        )


@pytest.mark.parametrize("n_documents", [1, 64, 5000])
def test_finds_excerpts_and_edited_copies_at_any_leak_frequency(spark, n_documents):
    item = random_text("item", 40).split()
    long_item = random_text("long item", 900).split()
    # These edits leave only the first trigram intact.
    edited_item = ["other" if i and i % 3 == 0 else word for i, word in enumerate(item)]
    leaks = {
        1: (edited_item, local_alignment_score(item, edited_item), 39),
        2: (long_item[500:520], 40, 20),
    }
    rows, expected = [], []
    for n in range(n_documents):
        prefix = random_text(n, n % 7)
        rows.append((len(rows), f"{prefix} {' '.join(item[:6])}"))
        for item_id, (words, score, length) in leaks.items():
            expected.append((len(rows), item_id, score, n % 7, n % 7 + length))
            rows.append((len(rows), f"{prefix} {' '.join(words)}"))
    copies_df = find_copies(
        documents(spark, rows),
        table(spark, ITEM_SCHEMA, [(1, " ".join(item)), (2, " ".join(long_item))]),
    )
    actual = sorted(map(tuple, copies_df.drop("similarity").collect()))
    assert len(actual) == 2 * n_documents
    assert actual == expected


def test_find_copies_matches_all_pairs_alignment(spark):
    def get_trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    items = [random_text(f"item {n}", rng.randint(4, 40)).split() for n in range(12)]
    docs = []
    expected = {}
    for doc_id in range(80):
        edit_rate, words = rng.random() * 0.6, random_text(doc_id, 10).split()
        for word in rng.choice(items)[rng.choice([0, 0, 5]) :]:
            words += (
                rng.choice([[], ["other"], [word, "more"]])
                if rng.random() < edit_rate
                else [word]
            )
        docs.append(words)
        for item_id, item in enumerate(items):
            score = local_alignment_score(item, words)
            min_score = MATCH * min(max(len(item) / 2, min(len(item), 8)), 13)
            if score >= min_score and get_trigrams(item) & get_trigrams(words):
                expected[doc_id, item_id] = score
    items_df = table(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    actual = find_copies(
        documents(spark, enumerate(map(" ".join, docs))), items_df
    ).collect()
    assert {row[:2]: row.score for row in actual} == expected and 20 < len(
        expected
    ) < 70


def test_shared_template_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch
):
    pair_counts = []
    original_candidates = decontamination._candidates

    def count_candidates(passages, seeds):
        pair_counts.append(original_candidates(passages, seeds).count())
        return original_candidates(passages, seeds)

    monkeypatch.setattr(decontamination, "_candidates", count_candidates)
    template = f"{random_text('opening', 11)} one of the"
    questions = [random_text(n, 30) for n in range(200)]
    items = [(n, f"{template} {question}") for n, question in enumerate(questions)]
    # Every trigram in these items is common, so only the full text identifies an item.
    items += [(1000 + n, f"{template} {' '.join(f'{n:010b}')}") for n in range(256)]
    rows = [
        (n, f"{random_text(n + 0.5, 20)} {template} {questions[0].split()[0]}")
        for n in range(300)
    ]
    leaks = {-1: items[7], -2: (8, questions[8]), -3: items[-5]}
    rows += [(doc_id, text) for doc_id, (_, text) in leaks.items()]
    actual = find_copies(
        documents(spark, rows), table(spark, ITEM_SCHEMA, items)
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (doc_id, item_id) for doc_id, (item_id, _) in leaks.items()
    )
    assert max(actual).similarity == 1 and pair_counts[0] <= 1.1 * len(rows)


def test_reports_later_copy_when_scores_tie(spark):
    item = random_text("item", 20)
    docs_df = documents(spark, [(1, f"{item} {random_text('between', 500)} {item}")])
    assert find_copies(docs_df, table(spark, ITEM_SCHEMA, [(1, item)])).first()[
        -2:
    ] == (520, 540)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a short test item")]), ([(1, "a short test item")], [])]
)
def test_returns_no_copies_when_either_input_is_empty(spark, rows, items):
    assert (
        find_copies(documents(spark, rows), table(spark, ITEM_SCHEMA, items)).collect()
        == []
    )
