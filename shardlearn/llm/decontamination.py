"""Detect exact and edited copies of benchmark items in training documents using seed matching and local alignment.

Words are lowercased runs of letters and digits. An item's *seeds* are its rare word n-grams. Frequency is measured
across distinct items, so leaks into the corpus cannot affect it. Words covered by the item's common n-grams, such as a
shared instruction prefix, form its *template*; the rest are item-specific. A single pass extracts the passages around
the seeds. Deduplicated passages are joined to items on the seed, and each pair is scored with the Smith-Waterman
algorithm unless an upper bound on its score rules out a copy.

Neither texts nor items need to be broadcast: tasks only receive a size-bounded Bloom filter of the seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shardlearn.functions.arrow import Columns, columns_to_dict, to_vector
from shardlearn.llm.corpus import (
    broadcast,
    split_lowercase_words,
    map_texts,
    stored,
    select_texts,
)
from shardlearn.llm.text import (
    BLOCK_SIZE,
    Texts,
    gram_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    hash_windows,
    concat_ranges,
)
from shardlearn.llm.tokenizing import ids_to_binary
from shardlearn.plans.skew import Lookup
from shardlearn.plans.tasks import map_batches, build_output_schema

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
SLOTS_PER_SEED, MOST_SLOT_BITS = 256, 25


class HashedWords(NamedTuple):
    """Texts encoded as 32-bit word hashes. Text ``i`` is ``names[bounds[i]:bounds[i + 1]]``."""

    names: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> HashedWords:
        """Tokenize a text column and hash its words."""
        texts, words = split_lowercase_words(column)
        return cls(texts.hash(words).astype(np.uint32), texts.bounds(words))

    @classmethod
    def unpack(cls, column: pa.Array) -> HashedWords:
        """Decode a binary column of word hashes."""
        data, offsets = Texts.of(column)
        return cls(data.view(np.uint32), offsets // 4)

    def seeds(self, seed_words: int) -> np.ndarray:
        """Hash the n-gram starting at each word, including n-grams that cross text boundaries."""
        return hash_windows(self.names, seed_words, gram_hashes).view(np.int64)

    def padded(self, rows: np.ndarray, fill_value: int) -> np.ndarray:
        """Return the word hashes of the selected ``rows`` as a matrix, right-padded with ``fill_value``."""
        lengths = np.diff(self.bounds)[rows]
        matrix = np.full((len(rows), lengths.max()), fill_value, np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = self.names[
            concat_ranges(self.bounds[rows], lengths)
        ]
        return matrix


def smith_waterman(
    items: np.ndarray, passages: np.ndarray, match_scores: np.ndarray | int = MATCH
) -> tuple[np.ndarray, ...]:
    """Return the best local alignment's score and its start and end in the passage, for each pair of rows.

    A matching word scores its entry in ``match_scores``. Each cell is encoded as ``score * radix + start``, so a single
    maximum tracks both values. With a linear gap penalty, gaps along the passage reduce to a cumulative maximum, and
    each item word takes only a few vectorised operations.
    """
    n_pairs = len(passages)
    radix = passages.shape[1] + 1
    positions = np.arange(radix)
    pair_idx = np.arange(n_pairs)
    cells = np.tile(positions, (n_pairs, 1))
    gap_offsets = GAP * radix * positions
    best = np.zeros(n_pairs, np.int64)
    ends = np.zeros(n_pairs, np.int64)
    for word, match_score in zip(items.T, np.broadcast_to(match_scores, items.shape).T):
        diagonal = cells[:, :-1] + np.where(
            passages == word[:, None], match_score[:, None] * radix, MISMATCH * radix
        )
        cells = np.maximum(cells + GAP * radix, positions)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_offsets, axis=1) + gap_offsets
        end = cells.argmax(axis=1)
        improved = cells[pair_idx, end] // radix > best // radix
        best = np.where(improved, cells[pair_idx, end], best)
        ends = np.where(improved, end, ends)
    return best // radix, best % radix, ends


def score_upper_bound(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return an upper bound on each pair's alignment score by allowing the item's words to match at any position."""
    in_item = np.zeros(passages.shape, bool)
    for word in items.T:
        in_item |= passages == word[:, None]
    prefix_sums = np.where(in_item, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


class SeedBloomFilter(NamedTuple):
    """Byte-valued Bloom filter. Both slots of a seed store at least the ``scale`` of the longest item containing it."""

    slots: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedBloomFilter:
        """Build a filter from ``seeds``. Exceeding its maximum capacity only sends more false positives to the join."""
        n_seeds, widths = seeds.agg(count("*"), collect_set("width")).first()
        n_slots = 2 ** min((SLOTS_PER_SEED * n_seeds).bit_length(), MOST_SLOT_BITS)
        hash_halves = seeds.selectExpr(
            "explode(array(seed, shiftright(seed, 32))) AS half", "scale"
        )
        slot_scales = (
            hash_halves.groupBy(expr(f"int(half & {n_slots - 1})"))
            .agg(F.max("scale").cast("byte"))
            .toArrow()
        )
        slots = np.zeros(n_slots, np.uint8)
        slots[to_vector(slot_scales[0])] = to_vector(slot_scales[1])
        return cls(slots, widths or [1])

    def hits(
        self, words: HashedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position, hash and scale of each n-gram that may be a seed."""
        return tuple(
            map(
                np.concatenate,
                zip(*(self._hits(words, width) for width in self.widths)),
            )
        )

    def _hits(self, words: HashedWords, width: int) -> tuple[np.ndarray, ...]:
        seeds = words.seeds(width)
        mask = len(self.slots) - 1
        indices = np.flatnonzero(self.slots[seeds & mask])
        scales = np.minimum(
            self.slots[seeds[indices] & mask], self.slots[seeds[indices] >> 32 & mask]
        ).astype(np.int64)
        rows = np.searchsorted(words.bounds, indices, "right") - 1
        is_hit = (scales > 0) & (indices + width <= words.bounds[rows + 1])
        return (
            rows[is_hit],
            (indices - words.bounds[rows])[is_hit],
            seeds[indices[is_hit]],
            scales[is_hit],
        )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return each ``item_id``, its words and their hash, ``item``. A copy is within ``2 ** scale`` words of a seed."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = HashedWords.of(batch["text"])
        lengths = np.diff(words.bounds)
        size_cols = {"n_words": lengths, "scale": np.frexp(2 * lengths - 1)[1]}
        return (
            columns_to_dict(batch) | size_cols | {"item_words": ids_to_binary(*words)}
        )

    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    tokenized = map_texts(
        items,
        tokenize_batch,
        build_output_schema(
            items, ["item_id"], "item_words binary, n_words long, scale int"
        ),
    )
    return stored(tokenized.withColumn("item", xxhash64("item_words")), "items")


def _extract_ngrams(items: DataFrame, width: Column) -> DataFrame:
    """Return each item's n-gram hashes (``seed``) with their positions (``places``) and item counts (``n_items``)."""

    def hash_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for n_words in np.unique(batch["width"]).tolist():
            group = batch.filter(to_vector(batch["width"]) == n_words)
            words = HashedWords.unpack(group["item_words"])
            counts = np.maximum(np.diff(words.bounds) - n_words + 1, 0)
            ngram_cols = {
                "place": concat_ranges(0, counts),
                "seed": words.seeds(n_words)[concat_ranges(words.bounds[:-1], counts)],
            }
            yield columns_to_dict(
                group.select(item_cols).take(lengths_to_segment_ids(counts))
            ) | ngram_cols

    item_cols = ["item", "scale", "width"]
    items_with_width = items.withColumn("width", width)
    occurrences = map_batches(
        items_with_width,
        hash_ngrams,
        build_output_schema(items_with_width, item_cols, "place int, seed long"),
    )
    ngrams = stored(
        occurrences.groupBy(*item_cols, "seed").agg(
            collect_list("place").alias("places")
        ),
        "grams",
    )
    shared_ngrams = Lookup(
        ngrams.groupBy("seed").agg(count("*").alias("n_items")).filter("n_items > 1"),
        ["seed"],
    )
    return shared_ngrams.join(ngrams, "left").fillna(1, "n_items")


def _select_seeds(
    items: DataFrame, seed_words: int, rare_count: int
) -> tuple[DataFrame, Lookup]:
    """Return the seeds of distinct items, and a lookup of ``template`` word positions for items with a template.

    An item with no rare n-gram only matches when copied in full. Its n-gram width is doubled as long as it fits in the
    item, and the rarest n-gram of that width becomes its only seed.
    """
    ngrams = _extract_ngrams(items, lit(seed_words))
    covered_positions = expr(
        f"array_distinct(flatten(transform(places, at -> sequence(at, at + {seed_words - 1}))))"
    )
    common_ngrams = ngrams.filter(col("n_items") > rare_count).groupBy("item")
    templates = Lookup(
        common_ngrams.agg(
            array_distinct(flatten(collect_list(covered_positions))).alias("template")
        ),
        ["item"],
    )
    seeds = ngrams.filter(col("n_items") <= rare_count).select(
        "item", "scale", "width", "seed"
    )
    if templates.is_empty:
        return seeds, templates
    unseeded_items = templates.join(items, "left_semi").join(seeds, "item", "left_anti")
    long_ngrams = _extract_ngrams(
        unseeded_items,
        expr(f"shiftleft({seed_words}, length(bin(n_words DIV {seed_words})) - 1)"),
    )
    fallback_seeds = long_ngrams.groupBy("item", "scale", "width").agg(
        expr("min((n_items, seed)).seed AS seed")
    )
    return stored(seeds.union(fallback_seeds), "seeds"), templates


def _find_candidate_passages(
    texts: DataFrame, seed_filter: SeedBloomFilter
) -> DataFrame:
    """Extract each block of ``2 ** scale`` words with filter hits, plus both adjacent blocks and the matched ``seeds``.

    Passages with the same words and seeds have the same 128-bit ``digest``.
    """
    filter_bc = broadcast(texts.sparkSession, seed_filter)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = HashedWords.of(batch["text"])
        rows, positions, seeds, scales = filter_bc.value.hits(words)
        blocks = positions >> scales
        lengths = np.diff(words.bounds)[rows]
        span_cols = {
            "first": np.maximum(blocks - 1, 0) << scales,
            "beyond": np.minimum(blocks + 2 << scales, lengths),
        }
        hits = pa.table({"row": rows, **span_cols, "seed": seeds})
        passages = hits.group_by(
            ["row", "first", "beyond"], use_threads=False
        ).aggregate([("seed", "distinct")])
        rows, starts, ends = (
            to_vector(passages[name]) for name in ("row", "first", "beyond")
        )
        word_hashes = words.names[
            concat_ranges(words.bounds[rows] + starts, ends - starts)
        ]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "first": starts,
            "passage": ids_to_binary(word_hashes, lengths_to_offsets(ends - starts)),
            "seeds": passages["seed_distinct"],
        }

    passages = map_texts(
        texts,
        extract_passages,
        "doc_id long, first long, passage binary, seeds array<long>",
    )
    return passages.withColumn(
        "digest", expr("unhex(md5(concat(binary(string(sort_array(seeds))), passage)))")
    )


def _align_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield pairs whose item-specific words reach the ``needed`` score. Pairs of similar shape are aligned together."""
    items = HashedWords.unpack(batch["item_words"])
    passages = HashedWords.unpack(batch["passage"])
    min_scores = to_vector(batch["needed"])
    template_rows = to_vector(pc.list_parent_indices(batch["template"]))
    log_heights, log_widths = (
        np.frexp(np.diff(words.bounds))[1] for words in (items, passages)
    )
    match_scores = HashedWords(np.full(len(items.names), MATCH), items.bounds)
    match_scores.names[
        items.bounds[template_rows] + to_vector(batch["template"].flatten())
    ] = 0

    def iter_padded_blocks(
        mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for log_height, log_width in set(
            zip(log_heights[mask].tolist(), log_widths[mask].tolist())
        ):
            group = np.flatnonzero(
                mask & (log_heights == log_height) & (log_widths == log_width)
            )
            for rows in np.array_split(
                group, min(len(group), 1 + (len(group) << log_width) // BLOCK_SIZE)
            ):
                yield rows, items.padded(rows, -1), passages.padded(rows, -2)

    is_candidate = np.ones(batch.num_rows, bool)
    results = np.zeros((3, batch.num_rows), np.int64)
    for rows, *matrices in iter_padded_blocks(is_candidate.copy()):
        is_candidate[rows] = score_upper_bound(*matrices) >= min_scores[rows]
    for rows, *matrices in iter_padded_blocks(
        is_candidate & to_vector(batch["template"].is_valid())
    ):
        is_candidate[rows] = (
            smith_waterman(*matrices, match_scores.padded(rows, 0))[0]
            >= min_scores[rows]
        )
    for rows, *matrices in iter_padded_blocks(is_candidate):
        results[:, rows] = smith_waterman(*matrices)
    matched_rows = np.flatnonzero(results[0] >= min_scores)
    yield columns_to_dict(batch.take(matched_rows)) | dict(
        zip(("score", "start", "end"), results[:, matched_rows].copy())
    )


def _candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct (``digest``, ``item``) pairs that share a seed."""
    hits = passages.select("digest", explode("seeds").alias("seed")).distinct()
    return (
        Lookup(seeds.select("seed", "item"), ["seed"])
        .join(hits)
        .select("digest", "item")
        .distinct()
    )


def find_copies(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 3,
    rare_count: int = 4,
    min_similarity: float = 0.5,
    min_words: int = 8,
    enough_words: int = 13,
) -> DataFrame:
    """Find copies of ``benchmark`` items (``item_id``, ``text``) in ``docs``, with one row per document-item pair.

    Returns ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1 for a verbatim copy of the
    whole item) and its ``start`` and ``end`` word offsets in the document.

    An n-gram of ``seed_words`` words is rare if it occurs in at most ``rare_count`` distinct items. A copy is detected
    if it retains a rare n-gram, however many documents contain it. Only item-specific (non-template) words count
    towards a match. They must reach both ``min_similarity`` and the score of ``min_words`` verbatim words, or else the
    score of ``enough_words``. An item with fewer than ``min_words`` item-specific words must be copied in full.

    Null and empty texts, and items shorter than a seed, match nothing. Long texts are not truncated. Rows with the same
    id, including null, are reported once with their best alignment; ties between passages go to the later one. Other
    columns are not read, and the result is empty if either input is empty.
    """
    tokenized_items = _tokenize_benchmark(benchmark)
    items = tokenized_items.drop("item_id").dropDuplicates(["item"])
    seeds, templates = _select_seeds(items, seed_words, rare_count)
    passages = stored(
        _find_candidate_passages(select_texts(docs), SeedBloomFilter.of(seeds)),
        "passages",
    )
    distinct_passages = passages.select("digest", "passage").dropDuplicates(["digest"])

    n_words = col("n_words")
    n_specific = expr("n_words - zeroifnull(array_size(template))")
    required_words = least(
        greatest(min_similarity * n_specific, lit(min_words)), lit(enough_words)
    )
    min_score = MATCH * when(n_specific >= min_words, required_words).otherwise(n_words)
    scoring_cols = {
        "needed": min_score,
        "template": when(n_specific >= min_words, col("template")),
    }
    item_lookup = Lookup(
        templates.join(items.drop("scale"), "left").withColumns(scoring_cols), ["item"]
    )
    pairs = item_lookup.join(
        _candidates(passages, seeds).join(distinct_passages, "digest")
    )
    schema = build_output_schema(
        pairs, ["digest", "item", "n_words"], "score long, start long, end long"
    )
    alignments = map_batches(pairs, _align_pairs, schema).join(
        tokenized_items.select("item", "item_id"), "item"
    )
    matches = Lookup(alignments, ["digest"]).join(
        passages.select("digest", "doc_id", "first")
    )

    span_cols = [(col("first") + col(name)).alias(name) for name in ("start", "end")]
    match_struct = struct(
        "score", (col("score") / (MATCH * n_words)).alias("similarity"), *span_cols
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(F.max(match_struct).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
