"""Group the occurrences of repeated word or byte windows without shuffling one row per window.

Each window is assigned an *anchor*: a hash that depends only on its content and that adjacent windows tend to share.
A run of windows with the same anchor is a *stretch*, and its text is a *piece*. Equal windows have equal anchors, so

1. stretches with a unique anchor are filtered out before any text is shuffled, unless they may be periodic;
2. identical pieces are deduplicated across all documents;
3. the distinct pieces of each anchor, a *bucket*, are compared exactly within a single task.

Oversized buckets are searched recursively as a separate corpus, using anchors that cover more of the window. In the
base case the anchor is a hash of the entire window, so every bucket gets split and no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from shardlearn.functions.arrow import Columns, columns_to_dict, to_batch, to_vector
from shardlearn.llm.corpus import iter_chunks, stored, select_texts
from shardlearn.llm.text import (
    Spans,
    Texts,
    gram_hashes,
    lengths_to_segment_ids,
    hash_windows,
    concat_ranges,
    rolling_reduce,
)
from shardlearn.plans.limits import TASK_ROWS, partition_count
from shardlearn.plans.skew import Lookup, salted_join, bloom_prefilter
from shardlearn.plans.tasks import map_batches, build_output_schema, without

# Each recursive search of an oversized bucket reduces the windows that can share an anchor by this factor.
NARROWING = 8
# Number of pieces a task compares per batch, rounded up to whole buckets.
PIECES_PER_BATCH = 2048
SPANS_TYPE = "array<struct<start: int, end: int>>"


def minimizers(units: np.ndarray, window: int, slack: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash over its substrings of length ``window - slack``."""
    return rolling_reduce(gram_hashes(units, window - slack), slack + 1, np.minimum)


@dataclass(frozen=True)
class AnchorStrategy:
    """A ``window`` size in words or bytes, and a function that assigns one anchor to up to ``slack + 1`` windows."""

    window: int
    of_words: bool
    slack: int
    anchors: Callable[[np.ndarray, int, int], np.ndarray]

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs a positive length")

    def narrowed(self) -> AnchorStrategy:
        """Return a copy with less slack, which makes anchors more selective."""
        return replace(self, slack=self.slack // NARROWING)

    def stretches(self, texts: Texts) -> tuple[np.ndarray, Spans, list[bool]]:
        """Return each stretch's anchor, byte span and whether it may be periodic. Pieces are under two windows long."""
        words = texts.words() if self.of_words else None
        units, bounds = (texts.hash(words), texts.bounds(words)) if words else texts
        anchors = hash_windows(
            units, self.window, partial(self.anchors, slack=self.slack)
        )
        starts = np.union1d(
            np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
            bounds[bounds < len(anchors)],
        )
        text_ends = bounds[np.searchsorted(bounds, starts, "right")]
        run_ends = np.minimum(
            np.append(starts, len(anchors))[1:], text_ends - self.window + 1
        )
        n_parts = np.maximum(-((starts - run_ends) // self.window), 0)
        run_ids = lengths_to_segment_ids(n_parts)
        starts = starts[run_ids] + self.window * concat_ranges(0, n_parts)
        ends = np.minimum(run_ends[run_ids], starts + self.window) + self.window - 1
        # If two windows in a stretch are equal, the overlap of all its windows occurs again at a later offset.
        buffer, itemsize = units.tobytes(), units.itemsize
        overlaps = zip(
            *(
                itemsize * np.stack([ends - self.window, starts + self.window, ends])
            ).tolist()
        )
        periodic = [
            buffer.find(buffer[start:stop], start + itemsize, limit) >= 0
            for start, stop, limit in overlaps
        ]
        return (
            anchors[starts],
            (
                Spans(words.starts[starts], words.ends[ends - 1])
                if words
                else Spans(starts, ends)
            ),
            periodic,
        )


@dataclass(frozen=True)
class ComparisonStrategy:
    """A strategy for finding repeats among the pieces of complete buckets.

    ``find(pieces, repeated)`` receives a mask of the pieces that occur more than once. It returns the repeated spans
    in the pieces' buffer and, for each span, the values of the extra columns declared as DDL in ``further``.
    """

    find: Callable[[Texts, np.ndarray], tuple[Spans, Columns]]
    further: Sequence[str] = ()


def _rank_within_duplicates(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return ranks


def _find_candidate_spans(
    corpus: DataFrame, anchor_strategy: AnchorStrategy
) -> DataFrame:
    """Return ``doc``, ``anchor``, ``piece`` (a digest), ``start`` and ``length`` of stretches with possible repeats."""

    def extract_stretches(batch: pa.RecordBatch) -> pa.Table:
        texts = Texts.of(batch["text"])
        anchors, (starts, ends), periodic = anchor_strategy.stretches(texts)
        buffer = texts.data.tobytes()
        rows = texts.row_of(starts)
        digests = [
            xxh3_128_digest(buffer[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        location_cols = {
            "doc": batch["doc"].take(rows),
            "start": starts - texts.offsets[rows],
            "length": ends - starts,
        }
        content_cols = {
            "piece": pa.array(digests, pa.binary()),
            "periodic": pa.array(periodic, pa.bool_()),
        }
        return pa.table(
            {"anchor": anchors.view(np.int64), **content_cols, **location_cols}
        )

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_stretches = pa.concat_tables(map(extract_stretches, iter_chunks(batch)))
        yield columns_to_dict(batch_stretches) | {
            "lane": _rank_within_duplicates(to_vector(batch_stretches["anchor"])) // 2
        }

    # The lane column salts hot anchors. Two stretches prove that an anchor repeats, so each batch sends only the first
    # two to lane 0 for counting and spreads out the rest. Sorting keeps batches and lanes deterministic on task retry.
    schema = build_output_schema(
        corpus,
        ["doc"],
        "anchor long, piece binary, start int, length int, periodic boolean, lane int",
    )
    stretches = map_batches(
        corpus.select("doc", "text").sortWithinPartitions("doc"), scan_batch, schema
    )
    with_counts = stretches.withColumn(
        "n", count("*").over(Window.partitionBy("anchor", "lane"))
    )
    return with_counts.filter("n > 1 OR lane > 0 OR periodic").drop(
        "n", "lane", "periodic"
    )


def _collect_spans_by_doc(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("doc").agg(
        collect_list(struct(*without(pieces, "doc"))).alias("wanted")
    )


def _extract_span_texts(texts_with_spans: DataFrame) -> DataFrame:
    spans = texts_with_spans.select(col("text").cast("binary"), "wanted").select(
        "text", inline("wanted")
    )
    return spans.withColumn("text", expr("substring(text, start + 1, length)")).drop(
        "start", "length"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``anchor`` so that no bucket is split across batches."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [batch] if pending is None else [*pending.to_batches(), batch]
        )
        anchors, start = to_vector(pending["anchor"]), 0
        while (
            start + PIECES_PER_BATCH < len(anchors)
            and anchors[start + PIECES_PER_BATCH] != anchors[-1]
        ):
            end = int(
                np.searchsorted(anchors, anchors[start + PIECES_PER_BATCH], "right")
            )
            yield pending.slice(start, end - start)
            start = end
        pending = pending.slice(start)
    if pending is not None:
        yield pending


def _compare_pieces(pieces: DataFrame, comparison: ComparisonStrategy) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(["piece binary", "start int", "end int", *comparison.further])
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_anchor(batches):
            texts = Texts.of(buckets["text"])
            (starts, ends), extra_cols = comparison.find(
                texts, to_vector(buckets["repeated"])
            )
            rows = texts.row_of(starts)
            span_cols = {
                "start": starts - texts.offsets[rows],
                "end": ends - texts.offsets[rows],
            }
            yield to_batch(
                {"piece": buckets["piece"].take(rows), **span_cols, **extra_cols},
                arrow_schema,
            )

    partitioned = pieces.repartition(partition_count(pieces), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        compare_partition, schema
    )


class Corpus:
    """Rows with a ``doc`` key of any type and a ``text`` column. Rows with the same key count as one document."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        # Piece extraction and repeat removal both join this DataFrame, so they reuse one shuffle of the texts.
        self.texts = rows.select("doc", "text").dropDuplicates(["doc"])

    @classmethod
    def of(cls, docs: DataFrame, keep: Sequence[str] = ()) -> Corpus:
        """Build a corpus whose ``doc`` is a composite key of the nullable ``doc_id`` and a checksum of the text."""
        # Cast the key's fields to nullable to match stored tables; otherwise each join would reshuffle.
        key = struct("doc_id", xxhash64("text")).cast(
            "struct<doc_id: bigint, checksum: bigint>"
        )
        return cls(select_texts(docs, keep).withColumn("doc", key))

    def repeats(
        self, anchor_strategy: AnchorStrategy, comparison: ComparisonStrategy
    ) -> DataFrame:
        """Return ``doc``, byte offsets ``start`` and ``end``, and extra columns for each span ``comparison`` finds."""
        stretches = stored(
            _find_candidate_spans(self.rows, anchor_strategy), "stretches"
        )
        location = struct("doc", "start", "length")
        distinct_pieces = stretches.groupBy("anchor", "piece").agg(
            F.min(location).alias("first"),
            (F.min(location) != F.max(location)).alias("repeated"),
        )
        pieces = stored(
            distinct_pieces.select("anchor", "piece", "repeated", "first.*"), "pieces"
        )

        bucket_sizes = pieces.groupBy("anchor").count()
        oversized = Lookup(
            bucket_sizes.filter(col("count") > TASK_ROWS.of(pieces)).select("anchor"),
            ["anchor"],
        )
        should_split = anchor_strategy.slack > 0 and not oversized.is_empty
        pieces_to_compare = (
            oversized.join(pieces, "left_anti") if should_split else pieces
        )
        matches = _compare_pieces(
            _extract_span_texts(
                self.texts.join(_collect_spans_by_doc(pieces_to_compare), "doc")
            ),
            comparison,
        )
        if should_split:
            oversized_matches = self._as_corpus(
                oversized.join(pieces, "left_semi")
            ).repeats(anchor_strategy.narrowed(), comparison)
            matches = matches.unionByName(
                oversized_matches.withColumn("piece", col("doc.piece")).drop("doc")
            )

        occurrences = stretches.select(
            "piece", "doc", col("start").alias("base"), F.hash("doc").alias("spread")
        )
        doc_offsets = [expr("base + start AS start"), expr("base + end AS end")]
        return salted_join(occurrences, matches, ["piece"]).select(
            "doc", *doc_offsets, *without(matches, "piece", "start", "end")
        )

    def excerpts(self, spans: DataFrame) -> DataFrame:
        """Replace ``doc``, ``start`` and ``length`` with the span's bytes as ``text``, once per matching corpus row."""
        span_lookup = Lookup(_collect_spans_by_doc(spans), ["doc"])
        texts = self.rows.select("doc", "text")
        if span_lookup.is_small:
            return _extract_span_texts(span_lookup.join(texts))
        return _extract_span_texts(
            bloom_prefilter(texts, span_lookup.table, ["doc"]).join(
                span_lookup.table, "doc"
            )
        )

    def _as_corpus(self, pieces: DataFrame) -> Corpus:
        """Build a corpus with one document per piece, or two if the piece is repeated."""
        piece_texts = self.excerpts(pieces)
        copies = piece_texts.withColumn(
            "copy", explode(sequence(lit(0), col("repeated").cast("int")))
        )
        return Corpus(
            stored(
                copies.select(struct("piece", "copy").alias("doc"), "text"), "crowded"
            )
        )

    def with_spans(self, repeats: DataFrame) -> DataFrame:
        """Return every row with its document's ``repeats`` in a ``spans`` array, which is null if there are none."""
        spans = repeats.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return (
            self.rows.drop("text")
            .join(self.texts.join(spans, "doc", "left"), "doc")
            .drop("doc")
        )


def merge_covered_spans(texts: Texts, spans: pa.ListArray) -> Spans:
    """Convert per-text ``spans`` to offsets in the ``texts`` buffer and merge them into maximal ranges."""
    text_offsets = texts.offsets[to_vector(pc.list_parent_indices(spans))]
    flat_spans = spans.flatten()
    return texts.union(
        Spans(
            text_offsets + to_vector(flat_spans.field("start")),
            text_offsets + to_vector(flat_spans.field("end")),
        )
    )


def to_span_lists(texts: Texts, spans: Spans) -> pa.ListArray:
    """Group sorted buffer spans into one list per text, with offsets relative to the start of that text."""
    text_offsets = texts.offsets[texts.row_of(spans.starts)]
    flat_spans = pa.StructArray.from_arrays(
        [spans.starts - text_offsets, spans.ends - text_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(texts.bounds(spans).astype(np.int32), flat_spans)
