"""Multi-label toxicity scoring with a classifier chain.

A document's terms are its lowercased words and their prefixes, which approximate stemming. Spark counts the terms in
the labelled sample and selects those that are discriminative for some category. The chain is fitted on these counts
and then applied to every document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, count_if, log, xxhash64

from shardlearn.functions.arrow import Columns, columns_to_dict, to_vector
from shardlearn.llm.classifier_chain import (
    ChainClassifier,
    SparseMatrix,
    g_test,
    fit_chain,
    predict_chain,
)
from shardlearn.llm.corpus import (
    broadcast,
    split_lowercase_words,
    map_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
    select_texts,
)
from shardlearn.llm.text import Spans, lengths_to_offsets
from shardlearn.plans.tasks import build_output_schema

STEM_BYTES = (4, 5, 6, 7, 8)
# Cap on per-document term frequency; further occurrences add no signal.
MAX_TERM_FREQUENCY = 3
N_SHAPE_FEATURES = 4


def _features(
    column: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, SparseMatrix, np.ndarray]:
    """Return the hashed vocabulary (by default all observed terms), term frequencies and dense text-shape features."""
    texts, words = split_lowercase_words(column)
    rows, (codes, word_hashes) = texts.row_of(words.starts), pd.factorize(
        texts.hash(words)
    )
    occurrence_idx = np.empty(len(word_hashes), np.int64)
    occurrence_idx[codes] = np.arange(len(codes))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]

    terms = np.zeros((len(word_hashes), 1 + len(STEM_BYTES)), np.int64)
    terms[:, 0] = word_hashes.view(np.int64)
    for i, prefix_len in enumerate(STEM_BYTES, 1):
        has_prefix = ends - starts >= prefix_len
        terms[has_prefix, i] = ~texts.hash(
            Spans(starts[has_prefix], starts[has_prefix] + prefix_len)
        ).view(np.int64)
    vocabulary = pd.unique(terms[terms != 0]) if vocabulary is None else vocabulary
    vocab_indices = pd.Index(vocabulary).get_indexer(terms.ravel()).reshape(terms.shape)
    matched_words = np.flatnonzero((vocab_indices >= 0).any(axis=1)[codes])
    term_indices = vocab_indices[codes[matched_words]]
    coords, counts = np.unique(
        (rows[matched_words, None] << 32 | term_indices)[term_indices >= 0],
        return_counts=True,
    )
    term_freqs = SparseMatrix(
        coords >> 32,
        coords & 0xFFFFFFFF,
        np.minimum(counts, MAX_TERM_FREQUENCY),
        (len(column), len(vocabulary)),
    )

    bounds = texts.bounds(words)
    n_words = np.diff(bounds)
    n_letters = np.diff(lengths_to_offsets(words.ends - words.starts)[bounds])
    row_word_pairs = np.sort(rows << 32 | codes)
    n_distinct = np.bincount(
        row_word_pairs[np.diff(row_word_pairs, prepend=-1) > 0] >> 32,
        minlength=len(column),
    )
    ratios = n_letters / (np.diff(texts.offsets) + 1), n_distinct / (n_words + 1)
    return (
        vocabulary,
        term_freqs,
        np.column_stack(
            [np.log1p(n_words), np.log1p(n_letters / (n_words + 1)), *ratios]
        ),
    )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: ordered ``categories``, a hashed vocabulary and one classifier per category.

    Text-shape features are clipped to the ``shape_range`` seen in training.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[ChainClassifier]
    shape_range: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the ``keep`` columns and a ``probability`` struct with one field per category.

        Every row is scored on its text alone, even if its id is null or duplicated. A text without words, including a
        null one, has probability 0 in every category. Long texts are not truncated, and empty input returns no rows.
        Passthrough columns may have any name, but one called ``probability`` is overwritten by the result.
        """
        broadcast_chain, (docs, passthrough) = broadcast(
            docs.sparkSession, self
        ), alias_passthrough_columns(docs, keep)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            chain = broadcast_chain.value
            _, term_freqs, shape_features = _features(batch["text"], chain.vocabulary)
            probs = predict_chain(
                chain.links, term_freqs, shape_features.clip(*chain.shape_range)
            ) * (shape_features[:, :1] > 0)
            return columns_to_dict(batch) | {
                "probability": pa.StructArray.from_arrays(
                    list(probs.T), chain.categories
                )
            }

        texts = select_texts(docs, list(passthrough))
        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        schema = build_output_schema(
            texts, ["doc_id", *passthrough], f"probability struct<{fields}>"
        )
        return restore_passthrough_columns(
            map_texts(texts, score_batch, schema), passthrough
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample labelled documents as ``text``, ``label_0``, ``label_1``, ..., deduplicated by text."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    doc_labels = labels.select(
        "doc_id",
        *[
            labels[category].cast("double").alias(name)
            for category, name in zip(categories, label_cols)
        ],
    )
    matched_labels = (
        doc_labels.groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(stored(sample, "sample")), "doc_id"
    )
    return stored(
        labelled.groupBy(F.col("text").cast("string").alias("text")).agg(*max_labels),
        "examples",
    )


def _select_informative_terms(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the terms that pass the G-test for at least one category."""
    classes = {
        f"{name}_{value}": (name, value)
        for name in examples.columns[1:]
        for value in (1, 0)
    }
    totals = examples.agg(
        *[count_if(F.col(name) == value) for name, value in classes.values()]
    ).first()

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        terms, term_freqs, _ = _features(batch["text"])
        masks = {
            col: to_vector(batch[name]) == value
            for col, (name, value) in classes.items()
        }
        return {
            col: np.bincount(term_freqs.columns, mask[term_freqs.rows])
            for col, mask in masks.items()
        } | {"term": terms}

    partial_counts = map_texts(
        examples,
        count_doc_frequencies,
        ", ".join(["term long", *[f"{col} long" for col in classes]]),
    )
    counts = partial_counts.groupBy("term").agg(
        *[F.sum(col).alias(col) for col in classes]
    )
    count_cols = list(map(F.col, classes))
    tests = [
        g_test(*count_cols[i : i + 2], *totals[i : i + 2], log)
        for i in range(0, len(classes), 2)
    ]
    informative_terms = counts.filter(
        array_max(array(*[is_significant for _, is_significant in tests]))
    )
    return np.sort(to_vector(informative_terms.select("term").toArrow()["term"]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 2**15,
    n_folds: int = 5,
) -> ToxicityChain:
    """Fit a classifier chain that predicts ``categories``, the 0/1 columns of ``labels``, in the order given.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``. Term frequencies are
    collected to the driver only for the informative terms; texts stay on the executors.

    A null label excludes a document from that category only, and labels with a null or unknown id are ignored.
    Duplicate texts count once, with the maximum of their labels. A category without a positive example is never
    predicted.
    """
    examples = _sample_examples(docs, labels, categories, max_examples)
    vocabulary = _select_informative_terms(examples)
    label_cols = examples.columns[1:]

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        _, batch_freqs, shape_features = _features(batch["text"], vocabulary)
        offsets = np.searchsorted(
            batch_freqs.rows, np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        terms, counts = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (batch_freqs.columns, batch_freqs.values)
        )
        return columns_to_dict(batch) | {
            "terms": terms,
            "uses": counts,
            "shape": shape_features,
        }

    keyed = examples.withColumn("key", xxhash64("text"))
    schema = build_output_schema(
        keyed,
        ["key", *label_cols],
        "terms array<int>, uses array<tinyint>, shape array<double>",
    )
    sample = map_texts(keyed, featurize_batch, schema).toArrow().sort_by("key")
    coo_arrays = (
        pc.list_parent_indices(sample["terms"]),
        pc.list_flatten(sample["terms"]),
        pc.list_flatten(sample["uses"]),
    )
    term_freqs = SparseMatrix(
        *map(to_vector, coo_arrays), (sample.num_rows, len(vocabulary))
    )
    shape_features = to_vector(pc.list_flatten(sample["shape"])).reshape(
        -1, N_SHAPE_FEATURES
    )
    classifiers = fit_chain(
        term_freqs,
        shape_features,
        [to_vector(sample[name]) for name in label_cols],
        to_vector(sample["key"]) % n_folds,
    )
    shape_range = shape_features.min(
        axis=0, initial=shape_features.max(initial=0)
    ), shape_features.max(axis=0, initial=0)
    return ToxicityChain(tuple(categories), vocabulary, classifiers, shape_range)
