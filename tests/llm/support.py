"""Small synthetic corpora and brute-force reference implementations of the operators."""

import os
import random
import re
from collections import Counter

from tests.support import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünïcödé\u00a0text \u3000 漢字 😀\x00\x1f end\x0b",
    "x" * 5000,
    "la " * 3000,
]


def tables_folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def random_text(seed, n_words, letters="abcdefghijklmnop"):
    """Generate a text of random words. Texts with different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal columns."""
    internal_columns = "doc, spans, kept, anchor, start, fingerprint, component_id, ids, shard, score, toxic, words, count"
    df = table(spark, "doc_id long, text string", list(rows))
    return df.selectExpr(
        "*", *[f"'clash' AS {name}" for name in internal_columns.split(", ")]
    )


def by_id(row):
    """Return a null-safe sort key for a tuple whose first element is an ID."""
    return row[0] is not None, row[0] or 0, *row[1:]


def repeated_window_masks(sequences, window):
    """Return a mask per sequence, marking items covered by an n-gram of length ``window`` that repeats in the corpus."""
    ngrams_by_sequence = [
        [items[start : start + window] for start in range(len(items) - window + 1)]
        for items in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    masks = [[False] * len(items) for items in sequences]
    for mask, ngrams in zip(masks, ngrams_by_sequence):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


def connected_component_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}
