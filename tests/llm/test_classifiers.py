"""Toxicity chains and language identification on texts that are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from shardlearn.llm import classifier_chain, language, toxicity
from shardlearn.llm.classifier_chain import SparseMatrix
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, random_text
from tests.support import table

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
TRAINING_TEXTS = [
    ("en", "The cat and the dog. The end!"),
    ("en", "Something is happening"),
    ("de", "Die Katze und der Hund, über die Straße"),
    ("de", None),
    (None, "the the the und und und"),
    ("el", "Η γάτα και ο σκύλος"),
]


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseMatrix(
        rows, columns, matrix[rows, columns].astype(float), matrix.shape
    )


def comment(number):
    """Generate a synthetic comment and its labels. The stem 'grumbl' marks insults and 'zwack' marks threats."""
    rng = random.Random(number)
    is_insult = number % 5 == 0
    is_threat = number % 7 == 0
    toxic_words = [
        stem + random_text(rng.random(), 1)
        for stem in ["Grumbl"] * 2 * is_insult + ["zwack"] * 2 * is_threat
    ]
    return (
        " ".join([random_text(number, rng.randint(5, 80)), *toxic_words]),
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.3, (200, 12))
    targets = rng.integers(2, size=200).astype(float)
    train_mask = np.arange(200) < 150
    penalty = np.full(12, 0.5)
    weights = classifier_chain.fit_logistic(
        to_sparse(matrix), targets, train_mask, penalty
    )
    gradient = (
        matrix[train_mask].T
        @ (1 / (1 + np.exp(-matrix[train_mask] @ weights)) - targets[train_mask])
        + penalty * weights
    )
    assert np.abs(gradient).max() < 0.05


def test_out_of_fold_probabilities_ignore_held_out_labels():
    rng = np.random.default_rng(2)
    matrix = rng.poisson(0.2, (300, 6))
    dense = rng.random((300, 1))
    folds = np.arange(300) % 3
    labels = (matrix[:, 0] > 0).astype(float)
    baseline, flipped = (
        classifier_chain.predict_out_of_fold(to_sparse(matrix), dense, targets, folds)
        for targets in (labels, np.where(folds == 0, 1 - labels, labels))
    )
    assert np.allclose(baseline[folds == 0], flipped[folds == 0]) and not np.allclose(
        baseline, flipped
    )


def test_chain_uses_earlier_predictions_as_features():
    # The second category has too few labels for any term to be selected, but it is correlated with the first.
    matrix = np.random.default_rng(3).random((3000, 40)) < 0.01
    first_labels = matrix.any(axis=1).astype(float)
    dense = np.zeros((3000, 0))
    second_labels = np.where(np.arange(3000) < 60, first_labels, np.nan)
    links = classifier_chain.fit_chain(
        to_sparse(matrix), dense, [first_labels, second_labels], np.arange(3000) % 5
    )
    assert not links[1].term_weights.any()
    assert (
        np.mean(
            (
                classifier_chain.predict_chain(links, to_sparse(matrix), dense)[:, 1]
                > 0.5
            )
            == first_labels
        )
        > 0.99
    )


def test_predicts_categories_for_unseen_documents(spark):
    train_df = documents(
        spark,
        [(n, comment(n)[0]) for n in range(400)]
        + [(400, None), (0, comment(0)[0]), (None, "x")],
    )
    edge_case_labels = [
        (400, 1, 1, 1),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (5, None, None, None),
        (5, 0, 0, 0),
    ]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(n, *comment(n)[1:]) for n in range(400)] + edge_case_labels,
    )
    chain = toxicity.fit(train_df, labels_df, CATEGORIES, max_examples=350)

    unseen = [comment(n) for n in range(1000, 1200)] + [
        (text, 0, 0, 0) for text in EDGE_CASE_TEXTS
    ]
    unseen += [
        (random_text("long", 30_000), 0, 0, 0),
        (random_text("long", 30_000) + " zwacking, ZWACKED, zwacks", 0, 1, 1),
    ]
    rows = [(n % 100 or None, text) for n, (text, *_) in enumerate(unseen + unseen[:3])]
    scored_rows = chain.score(documents(spark, rows), keep=["text"]).collect()
    assert Counter(
        (row.text, *map(round, row.probability)) for row in scored_rows
    ) == Counter(unseen + unseen[:3])
    assert chain.score(documents(spark, [])).collect() == []


def reference_features(texts):
    """Return clipped word and prefix counts, plus dense text statistics, for ASCII texts."""
    token_lists = [regex.findall(r"[a-z0-9]+", text.lower()) for text in texts]
    prefix_lists = [
        [
            word[:width] + "-"
            for word in tokens
            for width in range(4, min(len(word), 8) + 1)
        ]
        for tokens in token_lists
    ]
    term_counts = [
        Counter(tokens + prefixes)
        for tokens, prefixes in zip(token_lists, prefix_lists)
    ]
    vocabulary = [
        term
        for term, n in Counter(
            term for counts in term_counts for term in counts
        ).items()
        if n > 1
    ]
    text_stats = []
    for text, tokens in zip(texts, token_lists):
        n, n_chars = len(tokens), sum(map(len, tokens))
        text_stats.append(
            [
                *np.log1p([n, n_chars / (n + 1)]),
                n_chars / (len(text) + 1),
                len(set(tokens)) / (n + 1),
            ]
        )
    return np.minimum(
        [[counts[term] for term in vocabulary] for counts in term_counts], 3
    ), np.array(text_stats)


def reference_probabilities(counts, dense, labels, train_mask):
    """Fit a penalised logistic regression on the ``train_mask`` rows with dense Newton steps, and score every row."""
    has_term = counts[train_mask] > 0
    is_positive = labels[train_mask] == 1
    observed = np.array(
        [
            [
                (term_mask[class_mask]).sum(axis=0)
                for class_mask in (is_positive, ~is_positive)
            ]
            for term_mask in (has_term, ~has_term)
        ]
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / train_mask.sum()
    )
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    is_selected = (g_statistic >= 15) & (
        has_term[is_positive].mean(axis=0) >= 4 * has_term[~is_positive].mean(axis=0)
    )
    scaled = (dense - dense[train_mask].mean(axis=0)) / (
        dense[train_mask].std(axis=0) + 0.05
    )
    inputs = np.column_stack([counts[:, is_selected], scaled, np.ones(len(labels))])
    penalty = (
        np.concatenate(
            [(15 / g_statistic[is_selected]) ** 2, np.ones(dense.shape[1]), [0]]
        )
        + 0.01
    )
    weights = np.zeros(len(penalty))
    train_inputs = inputs[train_mask]
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-train_inputs @ weights))
        hessian = train_inputs.T * (
            predicted * (1 - predicted)
        ) @ train_inputs + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, train_inputs.T @ (predicted - is_positive) + penalty * weights
        )
    return 1 / (1 + np.exp(-inputs @ weights))


def test_chain_matches_reference(spark):
    texts, *labels = map(np.array, zip(*map(comment, range(300))))
    labels = np.array(labels) ^ (np.random.default_rng(0).random((3, 300)) < 0.03)
    docs_df = documents(spark, enumerate(texts.tolist()))
    labels_df = table(spark, LABEL_SCHEMA, zip(range(300), *labels.tolist()))
    chain = toxicity.fit(docs_df, labels_df, CATEGORIES)
    scored_df = chain.score(
        docs_df.withColumn("probability", docs_df.doc), keep=["text", "probability"]
    )
    rows = (
        scored_df.selectExpr("doc_id", "probability", "pmod(xxhash64(text), 5) AS fold")
        .sort("doc_id")
        .collect()
    )

    (counts, dense), folds = reference_features(texts), np.array(
        [row.fold for row in rows]
    )
    train_dense = dense
    for category, targets in zip(CATEGORIES, labels):
        stacked_args = (
            np.vstack([counts] * 2),
            np.vstack([train_dense, dense]),
            np.tile(targets, 2),
            np.arange(600) < 300,
        )
        predicted = reference_probabilities(*stacked_args)[300:]
        np.testing.assert_allclose(
            [row.probability[category] for row in rows], predicted, atol=0.01
        )
        fold_predictions = [
            reference_probabilities(counts, train_dense, targets, folds != fold)
            for fold in range(5)
        ]
        train_dense = np.column_stack([train_dense, np.choose(folds, fold_predictions)])
        dense = np.column_stack([dense, predicted])


@pytest.mark.parametrize("labels", [[], [(1, 0, 0, 0)]])
def test_probabilities_are_zero_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, "grumble"), (2, None)])
    scored_rows = (
        toxicity.fit(docs_df, table(spark, LABEL_SCHEMA, labels), CATEGORIES)
        .score(docs_df)
        .collect()
    )
    assert [tuple(row.probability) for row in scored_rows] == [(0, 0, 0)] * 2


def backoff_gains(word, least):
    def extract_features(text, order):
        tokens = regex.findall(r"[\p{L}\p{M}]+", text.lower())
        return (
            [
                f" {token} "[start : start + order]
                for token in tokens
                for start in range(len(token) + 3 - order)
            ]
            if order
            else tokens
        )

    for order in (0, 5, 4, 3, 2, 1):
        texts = [
            " ".join(
                text for lang, text in TRAINING_TEXTS if lang == target_lang and text
            )
            for target_lang in ("de", "el", "en")
        ]
        lang_counts = [Counter(extract_features(text, order)) for text in texts]
        if known_features := [
            feature
            for feature in extract_features(word, order)
            if any(feature in counts for counts in lang_counts)
        ]:
            return [
                np.mean(
                    [
                        math.log(2 * counts[feature] / counts.total() / least or 1)
                        for feature in known_features
                    ]
                )
                for counts in lang_counts
            ]


def test_language_scoring_backs_off_from_words_to_shorter_ngrams(spark):
    model = language.fit(
        table(spark, "lang string, text string", TRAINING_TEXTS), rarest=1e-3
    )
    words = ["the", "über", "nothing", "straßen", "γάτες", "tu", "漢"]
    expected = [backoff_gains(word, least=1e-3) for word in words]
    np.testing.assert_allclose(
        model.word_gains(pa.array(words, pa.large_string())), expected
    )

    lang_by_text = {
        "THE DOG": "en",
        "Katzen": "de",
        "σκύλοι": "el",
        "der " * 500 + "the " * 90_000: "en",
    }
    lang_by_text |= dict.fromkeys([None, "", "123 ... 😀", "́"], "und")
    rows = [*enumerate(lang_by_text), (0, "THE DOG"), (None, "Katzen")]
    actual = model.predict(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, lang_by_text[text]) for doc_id, text in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in actual
    )
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_bytes", [2**23, 20])
def test_identifies_rare_word_with_and_without_broadcast(spark, max_bytes):
    # Backing off to n-grams would assign the rare word to the other language.
    train_rows = [("a", "lala " * 1_000_000 + "kattun"), ("b", "kattunen skattun")]
    model = language.fit(
        table(spark, "lang string, text string", train_rows), max_bytes=max_bytes
    )
    predictions_df = model.predict(documents(spark, [(1, "kattun"), (2, "kattunen")]))
    assert dict(predictions_df.drop("score").collect()) == {1: "a", 2: "b"}


@pytest.mark.parametrize("max_bytes", [0, 100, 2**20])
def test_language_scores_match_reference_for_any_broadcast_limit(spark, max_bytes):
    model = language.fit(
        table(spark, "lang string, text string", TRAINING_TEXTS),
        rarest=1e-3,
        max_bytes=max_bytes,
    )
    assert isinstance(model, language.StoredLanguageModel) == (max_bytes < 2**20)
    assert max_bytes != 100 or sorted(model.frequent.features.to_pylist()) == [
        "die",
        "the",
    ]
    texts = [
        "the the und",
        "nothing straßen",
        "γάτες tu 漢",
        "漢",
        "123",
        *EDGE_CASE_TEXTS,
    ]
    rows, expected = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "Katzen"),
        (None, "der dog"),
    ], []
    for doc_id, text in rows:
        word_counts = Counter(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()))
        totals = sum(
            (
                n * np.array(backoff_gains(word, least=1e-3))
                for word, n in word_counts.items()
            ),
            np.zeros(3),
        )
        odds = np.exp((totals - totals.max()) / math.sqrt(word_counts.total() or 1))
        expected.append(
            (doc_id, ["de", "el", "en"][totals.argmax()], 1 / odds.sum())
            if word_counts
            else (doc_id, "und", 0)
        )
    actual, expected = (
        sorted(results, key=by_id)
        for results in (model.predict(documents(spark, rows)).collect(), expected)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row.score for row in actual], [row[2] for row in expected]
    )
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "lessons, expected",
    [([], ("und", 0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_data_and_tied_languages(spark, lessons, expected):
    model = language.fit(table(spark, "lang string, text string", lessons))
    assert model.predict(documents(spark, [(1, "same words")])).first()[1:] == expected
