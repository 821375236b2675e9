"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al. 2016).

The cost of an in-vocabulary word in each language is its negative log relative frequency in that language. An
out-of-vocabulary word uses the mean cost of its longest known character n-grams. The predicted language is the one
with the lowest total cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, columns_to_dict, to_matrix, to_vector
from shardlearn.llm.corpus import (
    broadcast,
    split_lowercase_words,
    map_texts,
    iter_chunks,
    stored,
    select_texts,
)
from shardlearn.llm.text import (
    Spans,
    Texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shardlearn.plans.skew import Lookup, salted_join, ensure_parallelism
from shardlearn.plans.tasks import map_batches

UNDETERMINED_LANG = "und"
# A feature's order is its character n-gram length. Whole words use this sentinel value.
WORD_FEATURE_ORDER = 0
CHUNK_BYTES = 2**23
BAG_OF_WORDS_SCHEMA = "doc_id long, has_letter boolean, n_words long, totals array<double>, word array<string>, n array<int>"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"


def _extract_words(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lowercase words (runs of letters and marks) and return their row indices and the words."""
    texts, word_spans = split_lowercase_words(column, "LM")
    separators = Spans(
        np.append(0, word_spans.ends), np.append(word_spans.starts, len(texts.data))
    )
    words = Texts(
        texts.without(separators).data,
        lengths_to_offsets(word_spans.ends - word_spans.starts),
    )
    return lengths_to_segment_ids(np.diff(texts.bounds(word_spans))), words.to_arrow()


def _extract_char_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and character n-grams of length ``order``, padding each word with a space on both sides."""
    padded = Texts.of(pc.binary_join_element_wise("", words.cast(pa.string()), "", " "))
    char_offsets = np.append(
        np.flatnonzero(padded.data & 0xC0 != 0x80), len(padded.data)
    )
    bounds = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(bounds) - order + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return (
        lengths_to_segment_ids(counts),
        padded.cut(
            Spans(char_offsets[starts], char_offsets[starts + order])
        ).to_arrow(),
    )


def _chunk_bytes(languages: pa.Array) -> int:
    """Return the chunk size in bytes, scaled down to bound the score matrix (distinct words x languages)."""
    return CHUNK_BYTES // max(len(languages) // 16, 1)


def _has_letter(column: pa.Array) -> pa.Array:
    return pc.match_substring_regex(column, r"\pL").fill_null(False)


def _predict_language(
    languages: pa.Array, totals: np.ndarray, n_words: np.ndarray, has_letter: pa.Array
) -> Columns:
    """Compute ``lang_pred`` and ``score`` from each text's total gain per language."""
    # Words are strongly correlated, so assume the evidence grows with the square root of the word count.
    temperature = np.sqrt(np.maximum(n_words, 1))[:, None]
    odds = np.exp((totals - totals.max(axis=1, keepdims=True)) / temperature)
    predictions = pc.if_else(
        has_letter, languages.take(totals.argmax(axis=1)), UNDETERMINED_LANG
    )
    return {"lang_pred": predictions, "score": to_vector(has_letter) / odds.sum(axis=1)}


class FeatureGains(NamedTuple):
    """Sparse per-language gains for features of one order. A gain is the cost reduction over an unseen feature."""

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.Table) -> FeatureGains:
        """Build from a table of ``feature`` and ``known_in``, a list of (``language``, ``gain``) structs."""
        known_in = features["known_in"].combine_chunks()
        languages, values = map(to_vector, known_in.values.flatten())
        vocabulary = features["feature"].cast(pa.large_string()).combine_chunks()
        return cls(
            vocabulary,
            lengths_to_offsets(to_vector(known_in.value_lengths())),
            languages,
            values,
        )

    def means(
        self, word_ids: np.ndarray, features: pa.Array, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of words with known ``features`` and their mean gain per language."""
        # Build the hash table from the requested features, since the model is the larger side.
        encoded = features.dictionary_encode()
        positions = pc.index_in(self.features, encoded.dictionary)
        feature_ids = np.full(len(encoded.dictionary), -1)
        feature_ids[to_vector(positions.drop_null())] = np.flatnonzero(
            to_vector(positions.is_valid())
        )
        feature_ids = feature_ids[to_vector(encoded.indices)]
        matched_ids, word_ids, n_features = np.unique(
            word_ids[feature_ids >= 0], return_inverse=True, return_counts=True
        )
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], sizes)
        flat_indices = (
            np.repeat(word_ids, sizes) * n_languages + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.values[entries], len(matched_ids) * n_languages
        )
        return (
            matched_ids,
            sums.reshape(len(matched_ids), n_languages) / n_features[:, None],
        )


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with alphabetically sorted ``languages`` and word and n-gram ``gains`` indexed by order."""

    languages: pa.Array
    gains: list[FeatureGains]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, backing off to the longest known n-grams for unknown words."""
        result = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        if not len(self.languages):
            return result
        for order in (
            WORD_FEATURE_ORDER,
            *range(len(self.gains) - 1, WORD_FEATURE_ORDER, -1),
        ):
            features = (
                (pending, words)
                if order == WORD_FEATURE_ORDER
                else _extract_char_ngrams(words.take(pending), order)
            )
            matched_ids, means = self.gains[order].means(*features, len(self.languages))
            result[pending[matched_ids]] = means
            pending = np.delete(pending, matched_ids)
        return result

    def _classify(self, column: pa.Array) -> Columns:
        if not len(self.languages):
            return {"lang_pred": UNDETERMINED_LANG, "score": 0.0}
        row_ids, words = _extract_words(column)
        encoded = words.dictionary_encode()
        codes = to_vector(encoded.indices)
        gains_by_language = self.word_gains(encoded.dictionary).T.copy()
        totals = np.column_stack(
            [
                np.bincount(row_ids, gains[codes], len(column))
                for gains in gains_by_language
            ]
        )
        return _predict_language(
            self.languages,
            totals,
            np.bincount(row_ids, minlength=len(column)),
            _has_letter(column),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each text's language and return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

        Every row is scored independently, including rows with null or duplicate ids. Ties are broken alphabetically.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Long
        texts are not truncated, other columns are ignored, and empty input returns no rows.
        """
        broadcast_model = broadcast(docs.sparkSession, self)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                **broadcast_model.value._classify(batch["text"]),
            }

        return map_texts(
            select_texts(docs),
            predict_batch,
            PREDICTION_SCHEMA,
            _chunk_bytes(self.languages),
        )


def _with_unique_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique id column, ``number``, and materialise the result so the ids are stable across reads."""
    return stored(df.withColumn("number", monotonically_increasing_id()), name)


@dataclass(frozen=True)
class StoredLanguageModel:
    """A model too large to broadcast, whose ``features`` stay in a table of ``order``, ``feature`` and ``known_in``.

    The ``frequent`` words are still broadcast, since they make up most of any text.
    """

    languages: pa.Array
    frequent: FeatureGains
    features: DataFrame
    max_order: int

    def _each_gain(self) -> list[Column]:
        return [
            zeroifnull(col("gains")[language])
            for language in range(len(self.languages))
        ]

    def _of_orders(self, orders: Sequence[int]) -> DataFrame:
        filtered = self.features.filter(col("order").isin(*orders))
        return filtered.select(
            "order", "feature", map_from_entries("known_in").alias("gains")
        )

    def _by_grams(self, words: DataFrame, orders: Sequence[int]) -> DataFrame:
        """Average ``gains`` over each word's longest known n-grams among ``orders``, dropping unmatched words."""

        def explode_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
            for chunk in iter_chunks(batch, "word"):
                for order in orders:
                    row_ids, ngrams = _extract_char_ngrams(chunk["word"], order)
                    yield {
                        "number": chunk["number"].take(row_ids),
                        "order": order,
                        "feature": ngrams,
                    }

        ngrams = map_batches(
            words,
            explode_ngrams,
            StructType.fromDDL("number long, order int, feature string"),
        )
        matched = salted_join(ngrams, self._of_orders(orders), ["order", "feature"])
        means = matched.groupBy("number", "order").agg(
            array(*map(avg, self._each_gain())).alias("gains")
        )
        highest_order_gains = means.groupBy("number").agg(
            max_by("gains", "order").alias("gains")
        )
        return stored(words.join(highest_order_gains, "number"), "gains")

    def _word_gains(self, words: DataFrame) -> DataFrame:
        """Return ``gains`` for the whole vocabulary, plus n-gram backoff gains for out-of-vocabulary ``words``."""
        gains = (
            self._of_orders([WORD_FEATURE_ORDER])
            .select("feature", array(*self._each_gain()))
            .toDF("word", "gains")
        )
        pending = _with_unique_id(words.join(gains, "word", "left_anti"), "unknown")
        # Nearly every word matches at the highest order, so generate shorter n-grams only for the unmatched words.
        for orders in filter(
            None, (range(1, self.max_order + 1)[-1:], range(1, self.max_order))
        ):
            matched = self._by_grams(pending, orders)
            gains = gains.union(matched.select("word", "gains"))
            pending = pending.join(matched, "number", "left_anti")
        return gains

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the same result as :meth:`LanguageModel.predict`, joining infrequent words to the feature table."""
        languages = self.languages
        broadcast_gains = broadcast(docs.sparkSession, self.frequent)

        def build_bag_of_words(batch: pa.RecordBatch) -> Columns:
            row_ids, words = _extract_words(batch["text"])
            encoded = words.dictionary_encode()
            codes = to_vector(encoded.indices)
            n_distinct = len(encoded.dictionary)
            matched_ids, means = broadcast_gains.value.means(
                np.arange(n_distinct), encoded.dictionary, len(languages)
            )
            gains = np.zeros((len(languages), n_distinct))
            is_rare = np.ones(n_distinct, bool)
            gains[:, matched_ids], is_rare[matched_ids] = means.T, False
            row_word_keys, counts = np.unique(
                (row_ids << 32 | codes)[is_rare[codes]], return_counts=True
            )
            offsets = lengths_to_offsets(
                np.bincount(row_word_keys >> 32, minlength=batch.num_rows)
            ).astype(np.int32)
            return {
                "doc_id": batch["doc_id"],
                "has_letter": _has_letter(batch["text"]),
                "n_words": np.bincount(row_ids, minlength=batch.num_rows),
                "totals": np.column_stack(
                    [
                        np.bincount(row_ids, lang_gains[codes], batch.num_rows)
                        for lang_gains in gains
                    ]
                ),
                "word": pa.ListArray.from_arrays(
                    offsets, encoded.dictionary.take(row_word_keys & 0xFFFFFFFF)
                ),
                "n": pa.ListArray.from_arrays(offsets, counts),
            }

        def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            totals = to_matrix(batch["totals"])
            n_words = to_vector(batch["n_words"])
            yield {
                "doc_id": batch["doc_id"],
                **_predict_language(languages, totals, n_words, batch["has_letter"]),
            }

        bags = _with_unique_id(
            map_texts(
                select_texts(docs),
                build_bag_of_words,
                BAG_OF_WORDS_SCHEMA,
                _chunk_bytes(languages),
            ),
            "bags",
        )
        rare_words = bags.select("number", inline(arrays_zip("word", "n")))
        by_doc = salted_join(
            rare_words, self._word_gains(rare_words.select("word").distinct()), ["word"]
        ).groupBy("number")
        rare_totals = by_doc.agg(
            array(*[F.sum(col("n") * gain) for gain in self._each_gain()]).alias("rest")
        )
        doc_gains = bags.drop("word", "n").join(rare_totals, "number", "left")
        totals = expr("transform(totals, (total, at) -> total + zeroifnull(rest[at]))")
        return map_batches(
            doc_gains.withColumn("totals", totals),
            predict_batch,
            StructType.fromDDL(PREDICTION_SCHEMA),
        )


def _sum_feature_counts(
    languages: pa.Array, features: pa.Array, counts: np.ndarray | pa.Array, order: int
) -> Columns:
    table = pa.table({"lang": languages, "feature": features, "n": counts})
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return columns_to_dict(sums) | {"n": sums["n_sum"], "order": order}


def _count_features(docs: DataFrame, max_order: int) -> DataFrame:
    """Count occurrences ``n`` by ``lang``, ``order`` and ``feature``. N-gram counts are derived from word counts."""
    schema = StructType.fromDDL("lang string, order int, feature string, n long")

    def count_words(batch: pa.RecordBatch) -> Columns:
        row_ids, words = _extract_words(batch["text"])
        return _sum_feature_counts(
            batch["lang"].take(row_ids),
            words.cast(pa.string()),
            np.ones(len(row_ids), np.int64),
            WORD_FEATURE_ORDER,
        )

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch, "feature"):
            for order in range(1, max_order + 1):
                row_ids, ngrams = _extract_char_ngrams(chunk["feature"], order)
                yield _sum_feature_counts(
                    chunk["lang"].take(row_ids),
                    ngrams.cast(pa.string()),
                    chunk["n"].take(row_ids),
                    order,
                )

    def merge_counts(partial_counts: DataFrame, name: str) -> DataFrame:
        sums = partial_counts.groupBy("lang", "order", "feature").agg(
            F.sum("n").alias("n")
        )
        # Sort so that words in the same batch share most of their n-grams.
        return stored(sums.sortWithinPartitions("feature"), name)

    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    word_counts = merge_counts(
        map_texts(
            ensure_parallelism(labelled, "text"), count_words, schema, CHUNK_BYTES
        ),
        "words",
    )
    return word_counts.union(
        merge_counts(map_batches(word_counts, count_ngrams, schema), "grams")
    )


def _select_frequent_features(features: DataFrame, max_bytes: int) -> DataFrame:
    """Bucket features by log2 count and keep the most frequent buckets whose total ``n_bytes`` fits ``max_bytes``."""
    count_bucket = length(F.bin("n"))
    sizes = sorted(
        features.groupBy(count_bucket).agg(F.sum("n_bytes")).collect(), reverse=True
    )
    top_buckets = [
        bucket
        for (bucket, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= max_bytes
    ]
    return features.filter(count_bucket.isin(top_buckets))


def fit(
    docs: DataFrame, *, max_order: int = 5, rarest: float = 3e-6, max_bytes: int = 2**24
) -> LanguageModel | StoredLanguageModel:
    """Fit a model on the ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    The model keeps all words and all n-grams of up to ``max_order`` characters, with no frequency cutoff. Unseen
    features are assigned half the minimum observed relative frequency. That minimum is capped at ``rarest``, because
    a small sample gives a poor estimate of it.

    At most ``max_bytes`` of the model are broadcast. If the full model does not fit, only the most frequent words are
    broadcast and the remaining features are looked up with a join. Predictions are the same either way.
    """
    counts = _count_features(docs, max_order)
    count_aggs = F.sum("n").alias("total"), F.min("n").alias("fewest")
    totals = Lookup(counts.groupBy("lang", "order").agg(*count_aggs), ["lang", "order"])
    groups = totals.table.collect()
    language_names = sorted({group.lang for group in groups})
    languages = pa.array(language_names, pa.string())
    if not language_names:
        return LanguageModel(languages, [])

    min_frequency = min(rarest, *(group.fewest / group.total for group in groups))
    gain = (log(col("n") / col("total")) - math.log(min_frequency / 2)).alias("gain")
    language = (
        (array_position(lit(language_names), col("lang")) - 1)
        .cast("int")
        .alias("language")
    )
    feature_aggs = collect_list(struct(language, gain)).alias("known_in"), F.sum(
        "n"
    ).alias("n")
    features = stored(
        totals.join(counts).groupBy("order", "feature").agg(*feature_aggs), "features"
    )
    features_with_size = features.withColumn(
        "n_bytes", expr("octet_length(feature) + 16 + 12 * size(known_in)")
    )

    def collect_gains(df: DataFrame) -> FeatureGains:
        return FeatureGains.of(df.select("feature", "known_in").toArrow())

    by_order = [
        features_with_size.filter(col("order") == order)
        for order in range(max_order + 1)
    ]
    if features_with_size.agg(F.sum("n_bytes")).first()[0] > max_bytes:
        return StoredLanguageModel(
            languages,
            collect_gains(
                _select_frequent_features(by_order[WORD_FEATURE_ORDER], max_bytes)
            ),
            features,
            max_order,
        )
    return LanguageModel(languages, list(map(collect_gains, by_order)))
