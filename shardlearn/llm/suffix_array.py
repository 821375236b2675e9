"""Find maximal byte repeats using the LCP interval tree of an enhanced suffix array (Abouelhoda et al. 2004).

The suffix array is partitioned by the minimizer of each suffix's first ``min_bytes`` bytes, so every interval at
least that deep is contained in one task. Each suffix is truncated at the end of its minimizer's span. A task sorts its
suffixes, computes the longest common prefix (LCP) of adjacent ones and traverses the intervals with a stack. An
interval holds all occurrences of a right-maximal repeat; the repeat is maximal if it is left-diverse, meaning that
its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    decode,
    expr,
    max_by,
    md5,
    min_by,
    posexplode,
    reverse,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shardlearn.functions.arrow import Columns, columns_to_dict
from shardlearn.llm.corpus import (
    map_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from shardlearn.llm.repeats import (
    SPANS_TYPE,
    AnchorStrategy,
    ComparisonStrategy,
    Corpus,
    merge_covered_spans,
    minimizers,
    to_span_lists,
)
from shardlearn.llm.text import (
    Spans,
    Texts,
    gram_hashes,
    lengths_to_segment_ids,
    hash_windows,
    concat_ranges,
)
from shardlearn.plans.skew import salted_join, bloom_prefilter
from shardlearn.plans.tasks import build_output_schema

# Sentinel for the preceding byte of a left-diverse interval, or of a suffix with no preceding byte.
DIVERSE = -1
# Number of bytes initially compared next to a repeat; also the growth factor for each later iteration.
INITIAL_EXTENSION_BYTES = 32
CLOSED_COLUMNS = ("closed_left", "closed_right")


class SuffixArray(NamedTuple):
    """Sorted suffixes: each one's start offset, preceding byte and LCP length with the next suffix."""

    starts: np.ndarray
    before: np.ndarray
    shared: list[int]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


def build_enhanced_suffix_array(
    pieces: Texts, repeated: np.ndarray, min_bytes: int
) -> SuffixArray:
    """Build a suffix array of the maximal repeat candidates in ``pieces``. Pieces flagged ``repeated`` are added twice.

    Left diversity propagates from an interval to all enclosing intervals. Suffixes whose first ``min_bytes`` bytes are
    unique, or always preceded by the same byte, therefore cannot start a maximal repeat and are pruned before sorting.
    """
    counts = np.diff(pieces.offsets) - min_bytes + 1
    starts = np.concatenate(
        [concat_ranges(pieces.offsets[:-1], counts), pieces.offsets[:-1][repeated]]
    )
    prev_bytes = np.roll(pieces.data, 1).astype(np.int16)
    prev_bytes[pieces.offsets[:-1]] = DIVERSE
    prev_bytes = prev_bytes[starts]

    prefix_ids, unique_hashes = pd.factorize(
        hash_windows(pieces.data, min_bytes, gram_hashes)[starts]
    )
    reference_bytes = np.empty(len(unique_hashes), np.int16)
    is_diverse = np.zeros(len(unique_hashes), bool)
    reference_bytes[prefix_ids] = prev_bytes
    is_diverse[
        prefix_ids[
            (prev_bytes != reference_bytes[prefix_ids]) | (prev_bytes == DIVERSE)
        ]
    ] = True
    is_candidate = (is_diverse & (np.bincount(prefix_ids) > 1))[prefix_ids]
    starts, prev_bytes = starts[is_candidate], prev_bytes[is_candidate]

    raw = pieces.data.tobytes()
    ends = pieces.offsets[pieces.row_of(starts) + 1]
    suffixes = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        _common_prefix_length(left, right)
        for left, right in pairwise([*map(suffixes.__getitem__, order), b""])
    ]
    return SuffixArray(starts[order], prev_bytes[order], lcp)


def maximal_intervals(
    suffix_array: SuffixArray, min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length and half-open rank range of each maximal repeat, child intervals before their parents."""
    stack = [(0, 0, DIVERSE)]
    for rank, (lcp, prev_byte) in enumerate(
        zip(suffix_array.shared, suffix_array.before.tolist())
    ):
        depth, lo = lcp if lcp >= min_bytes else 0, rank
        while depth < stack[-1][0]:
            length, lo, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if prev_byte == DIVERSE:
                yield length, lo, rank + 1
        if depth > stack[-1][0]:
            stack.append((depth, lo, prev_byte))
        elif prev_byte != stack[-1][2]:
            stack[-1] = (depth, stack[-1][1], DIVERSE)


def _find_repeated_spans(
    pieces: Texts, repeated: np.ndarray, min_bytes: int
) -> tuple[Spans, Columns]:
    suffix_array = build_enhanced_suffix_array(pieces, repeated, min_bytes)
    max_lengths = np.zeros(len(suffix_array.starts), np.int64)
    for length, lo, hi in reversed(list(maximal_intervals(suffix_array, min_bytes))):
        max_lengths[lo:hi] = length
    starts = suffix_array.starts[max_lengths > 0]
    lengths = max_lengths[max_lengths > 0]
    return pieces.union(Spans(starts, starts + lengths)), {}


def _varies_within_group(
    pieces: Texts, positions: np.ndarray, in_bounds: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return, for each position, whether the bytes at its group's in-bounds positions differ."""
    valid_group_ids = group_ids[in_bounds]
    values = pieces.data[positions[in_bounds]]
    reference_bytes = np.empty(len(group_ids), values.dtype)
    varies = np.zeros(len(group_ids), bool)
    reference_bytes[valid_group_ids] = values
    varies[valid_group_ids[values != reference_bytes[valid_group_ids]]] = True
    return varies[group_ids]


def _find_repeat_occurrences(
    pieces: Texts, repeated: np.ndarray, min_bytes: int
) -> tuple[Spans, Columns]:
    """Find repeats that occur as often as their rarest window, so no occurrence can be missed at a piece boundary.

    A repeat is *closed* on a side if the bytes adjacent to its occurrences already differ within the pieces.
    """
    suffix_array = build_enhanced_suffix_array(pieces, repeated, min_bytes)
    window_starts = concat_ranges(
        pieces.offsets[:-1], np.diff(pieces.offsets) - min_bytes + 1
    )
    window_ids, _ = pd.factorize(
        hash_windows(pieces.data, min_bytes, gram_hashes)[window_starts]
    )
    window_counts = np.zeros(len(pieces.data), np.int64)
    window_counts[window_starts] = np.bincount(window_ids)[window_ids]
    intervals = [
        (length, lo, hi)
        for length, lo, hi in maximal_intervals(suffix_array, min_bytes)
        if window_counts[suffix_array.starts[lo] :][: length - min_bytes + 1].min()
        == len(np.unique(suffix_array.starts[lo:hi]))
    ]
    lengths, lo, hi = np.array(intervals, np.int64).reshape(-1, 3).T
    digests = [
        xxh3_128_digest(pieces.data[start : start + n])
        for start, n in zip(suffix_array.starts[lo], lengths)
    ]
    group_ids = lengths_to_segment_ids(hi - lo)
    starts = suffix_array.starts[concat_ranges(lo, hi - lo)]
    ends = starts + lengths[group_ids]
    rows = pieces.row_of(starts)
    return Spans(starts, ends), {
        "part": pa.array(digests, pa.binary()).take(group_ids),
        "closed_left": _varies_within_group(
            pieces, starts - 1, starts > pieces.offsets[rows], group_ids
        ),
        "closed_right": _varies_within_group(
            pieces, ends, ends < pieces.offsets[rows + 1], group_ids
        ),
    }


def _build_anchor_strategy(min_bytes: int) -> AnchorStrategy:
    return AnchorStrategy(
        min_bytes, of_words=False, slack=3 * min_bytes // 4, anchors=minimizers
    )


def _chain_overlapping_parts(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping, co-occurring parts into chains, returning each chain's leading ``part`` and first occurrence.

    A chain is closed on the left if its first part is, and on the right if its last part is.
    """
    first_occurrences = occurrences.groupBy("part").agg(
        F.min(struct("doc", "start", "end", *CLOSED_COLUMNS)).alias("first")
    )
    # Parts of one repeat have the same offsets relative to their first occurrence; fingerprint them by XORing hashes.
    layout = bit_xor(xxhash64("doc", col("start") - col("first.start"))).alias("layout")
    joined = salted_join(occurrences.drop(*CLOSED_COLUMNS), first_occurrences, ["part"])
    parts = joined.groupBy("part", "first").agg(layout, count("*").alias("n"))

    window = Window.partitionBy("doc", "layout").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    chained = parts.select("part", "layout", "n", "first.*").withColumn(
        "opens", col("start") > prev_max_end
    )
    chained = chained.withColumn("chain", count_if("opens").over(window))
    return chained.groupBy("doc", "layout", "chain").agg(
        min_by("part", struct("start", "end")).alias("part"),
        F.min("start").alias("start"),
        (F.max("end") - F.min("start")).alias("length"),
        F.max("n").alias("n_occurrences"),
        min_by("closed_left", struct("start", "end")).alias("closed_left"),
        max_by("closed_right", struct("end", "start")).alias("closed_right"),
    )


def _common_margins(corpus: Corpus, edges: DataFrame, max_bytes: int) -> DataFrame:
    """Count the bytes that match beyond every edge, up to ``max_bytes``, as ``margin`` per ``part`` and ``side``.

    Side 0 is the left. Reading outwards, the common prefix of all excerpts is that of their lexicographic min and max.
    """
    start = f"if(side = 0, greatest(edge - {max_bytes}, 0), edge) AS start"
    length = f"if(side = 0, least(edge, {max_bytes}), {max_bytes}) AS length"
    excerpts = corpus.excerpts(edges.selectExpr("part", "side", "doc", start, length))
    # ISO-8859-1 maps each byte to exactly one character.
    text = decode("text", "ISO-8859-1")
    outward_text = when(col("side") == 0, reverse(text)).otherwise(text)
    min_max = excerpts.groupBy("part", "side").agg(
        F.min(outward_text).alias("low"), F.max(outward_text).alias("high")
    )
    matches = "zip_with(split(low, ''), split(high, ''), (one, other) -> one <=> other) || array(false)"
    return min_max.selectExpr(
        "part",
        "side",
        f"least(array_position({matches}, false) - 1, length(low)) AS margin",
    )


def _compute_extensions(
    corpus: Corpus, occurrences: DataFrame, chains: DataFrame
) -> DataFrame:
    """Compute how far each open chain extends with all occurrences matching: to the ``left``, and in total (``both``)."""
    open_chains = chains.filter("NOT (closed_left AND closed_right)").select(
        "part", "length", *CLOSED_COLUMNS
    )
    open_occurrences = salted_join(
        bloom_prefilter(occurrences.drop(*CLOSED_COLUMNS), open_chains, ["part"]),
        open_chains,
        ["part"],
    )
    endpoints = posexplode(
        expr(
            "array(if(closed_left, NULL, start), if(closed_right, NULL, start + length))"
        )
    )
    exploded = open_occurrences.select(
        "part", "doc", "spread", endpoints.alias("side", "edge")
    )
    edges = pending = stored(exploded.filter("edge IS NOT NULL"), "edges")
    resolved, max_bytes = [], INITIAL_EXTENSION_BYTES
    while True:
        margins = stored(_common_margins(corpus, pending, max_bytes), "margins")
        resolved.append(margins.filter(col("margin") < max_bytes))
        unresolved = margins.filter(col("margin") == max_bytes)
        if unresolved.isEmpty():
            break
        candidates = bloom_prefilter(edges, unresolved, ["part", "side"])
        pending = salted_join(candidates, unresolved, ["part", "side"], "left_semi")
        max_bytes = max_bytes * INITIAL_EXTENSION_BYTES
    by_part = reduce(DataFrame.union, resolved).groupBy("part")
    return by_part.agg(
        expr("sum(if(side = 0, margin, 0))").alias("left"),
        F.sum("margin").alias("both"),
    )


def find_repeat_groups(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes`` bytes, returning one row per occurrence.

    Every repeated substring of ``min_bytes`` is extended while all its occurrences match, and each distinct result
    is a group. A substring of a longer repeat therefore forms its own group if it also occurs elsewhere. A repeat
    made up entirely of such more frequent substrings is not reported separately.

    Returns ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. Input rows are handled as in
    :func:`remove_repeated_bytes`, and the groups cover exactly the bytes that it removes.
    """
    corpus = Corpus.of(docs)
    extra_fields = ["part binary", *(f"{name} boolean" for name in CLOSED_COLUMNS)]
    comparison = ComparisonStrategy(
        partial(_find_repeat_occurrences, min_bytes=min_bytes), extra_fields
    )
    occurrences = stored(
        corpus.repeats(_build_anchor_strategy(min_bytes), comparison).distinct(),
        "parts",
    )
    occurrences = occurrences.withColumn("spread", F.hash("doc"))
    chains = stored(_chain_overlapping_parts(occurrences), "chains")

    # A more frequent substring splits a repeat into several chains, which all extend to the same string.
    extended = chains.join(
        _compute_extensions(corpus, occurrences, chains), "part", "left"
    ).fillna(0, ["left", "both"])
    start = (col("start") - col("left")).alias("start")
    length = (col("length") + col("both")).alias("length")
    groups = extended.groupBy("doc", start, length).agg(
        F.min(struct("part", "left", "n_occurrences")).alias("head")
    )
    group_id = md5(to_json(struct("doc", "start", "length"))).alias("group_id")
    group_occurrences = salted_join(
        occurrences.drop(*CLOSED_COLUMNS),
        groups.select(group_id, "length", "head.*"),
        ["part"],
    )
    return group_occurrences.select(
        "group_id", "length", "n_occurrences", "doc.doc_id", start
    )


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    spans = merge_covered_spans(texts, batch["spans"])
    remaining = texts.without(spans)
    return columns_to_dict(batch) | {
        "kept": remaining.to_arrow(pa.large_binary()),
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.diff(texts.offsets - remaining.offsets),
        "removed": to_span_lists(texts, spans),
    }


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove every occurrence of each maximal repeat of at least ``min_bytes`` UTF-8 bytes.

    Occurrences may overlap or fall within one document, but never cross document boundaries. For each row, returns
    ``doc_id``, the passthrough columns in ``keep``, ``n_bytes``, ``n_removed``, the merged ``removed`` byte ranges and
    the ``kept`` bytes. ``kept`` is binary because a repeat may end inside a multi-byte character.

    Null text is treated as empty. Rows with the same id and text are all returned, but count as one document rather
    than as a repeat; rows that share only an id, including null, are separate documents. Long texts are searched in
    full, and empty input returns no rows. Passthrough columns may have any name, but output columns take precedence
    on a name collision.
    """
    docs, passthrough = alias_passthrough_columns(docs, keep)
    corpus = Corpus.of(docs, list(passthrough))
    comparison = ComparisonStrategy(partial(_find_repeated_spans, min_bytes=min_bytes))
    annotated = corpus.with_spans(
        corpus.repeats(_build_anchor_strategy(min_bytes), comparison)
    )
    extra_fields = f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    return restore_passthrough_columns(
        map_texts(
            annotated,
            _remove_repeats,
            build_output_schema(annotated, ["doc_id", *passthrough], extra_fields),
        ),
        passthrough,
    )
