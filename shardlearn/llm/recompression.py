"""Remove repeated word sequences using recompression (Jeż 2015).

Each round replaces every run of equal symbols with a single symbol, partitions the alphabet into left and right sets,
and merges each left symbol that is followed by a right symbol. Symbol IDs and the left/right assignment are derived
from content hashes, so they are consistent across the corpus without a shared dictionary, and all rounds run in one
pass. Equal substrings are therefore parsed into equal symbols, except near their boundaries.

Each symbol tracks its *context*: the span of words it depends on. If the context lies inside a window, every
occurrence of that window contains the same symbol. The highest-level such symbol is the window's anchor, and windows
that share an anchor are compared word by word. If too many windows share an anchor, the contexts are extended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shardlearn.functions.arrow import Columns, columns_to_dict, to_vector
from shardlearn.llm.corpus import (
    map_texts,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from shardlearn.llm.repeats import (
    SPANS_TYPE,
    AnchorStrategy,
    ComparisonStrategy,
    Corpus,
    merge_covered_spans,
    to_span_lists,
)
from shardlearn.llm.text import (
    GOLDEN,
    Spans,
    Texts,
    gram_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from shardlearn.plans.tasks import build_output_schema

NO_ANCHOR = np.uint64(2**64 - 1)
# The high bits of an anchor encode its level's priority; the remaining bits are a hash.
LEVEL_BITS = 4


class Symbols(NamedTuple):
    """A parsed word sequence. The context of symbol ``i`` spans the words from ``starts[i]`` to ``ends[i]``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def widened(self) -> Spans:
        """Extend each context to cover both neighbors. A missing neighbor gives a bound outside every window."""
        sentinel = np.array([2**30], np.int32)
        return Spans(
            np.concatenate([-sentinel + 1, self.starts[:-1]]),
            np.concatenate([self.ends[1:], sentinel]),
        )


def compress_runs(symbols: Symbols) -> Symbols:
    """Collapse each maximal run of equal symbols. Maximality depends on both neighbors, so the context covers them."""
    symbol_ids = symbols.names
    widened = symbols.widened()
    run_bounds = np.flatnonzero(
        np.concatenate([[True], symbol_ids[1:] != symbol_ids[:-1], [True]])
    )
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    return Symbols(
        mix64(symbol_ids[first] + GOLDEN * np.diff(run_bounds).astype(np.uint64)),
        widened.starts[first],
        widened.ends[last],
    )


def compress_pairs(symbols: Symbols) -> Symbols:
    """Merge each adjacent left-right pair. An unpaired symbol's context still covers the neighbor that was checked."""
    symbol_ids = symbols.names.copy()
    widened = symbols.widened()
    is_left = symbol_ids >> np.uint64(63) == 0
    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbol_ids[pairs] = mix64(symbol_ids[pairs]) + symbol_ids[pairs + 1]
    keep_mask = np.ones(len(symbol_ids), bool)
    keep_mask[pairs + 1] = False
    keep_idx = np.flatnonzero(keep_mask)
    starts = np.where(is_left, symbols.starts, widened.starts)
    ends = np.where(is_left, widened.ends, symbols.ends)
    return Symbols(symbol_ids[keep_idx], starts[keep_idx], ends[keep_idx])


def iter_parses(words: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the initial parse, with one symbol per word hash, then the parse after each round."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1)
    yield symbols
    for _ in range(n_rounds):
        symbols = compress_pairs(compress_runs(symbols))
        yield symbols


def window_anchors(
    words: np.ndarray, window: int, slack: int | None = None
) -> np.ndarray:
    """Return a hash of each window's highest-level interior symbol and its context, breaking ties by minimum hash.

    Compression stops while contexts are still shorter than half a window, so many windows share an anchor. To make
    anchors more selective, each context is extended to the right until it is at most ``slack`` words shorter than a
    window.
    """
    min_context = 1 if slack is None else window - slack
    ngram_hashes = (
        gram_hashes(words, min_context) if min_context > 1 else np.zeros_like(words)
    )
    n_rounds = min(max(window.bit_length() - 3, 1), 2**LEVEL_BITS - 1)
    n_windows = len(words) - window + 1
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    # Row k holds range-minimum updates for 2**k consecutive windows; two such updates cover any range.
    sparse_table = np.full((window.bit_length(), n_windows), NO_ANCHOR)
    for level, (symbol_ids, starts, ends) in enumerate(iter_parses(words, n_rounds)):
        ends = np.maximum(ends, starts + min_context)
        range_starts = np.maximum(ends - window, 0)
        range_ends = np.minimum(starts + 1, n_windows)
        interior = np.flatnonzero(range_starts < range_ends)
        range_starts = range_starts[interior]
        range_ends = range_ends[interior]
        hashes = mix64(
            mix64(symbol_ids[interior])
            + GOLDEN * ngram_hashes[starts[interior]]
            + prefix_sums[ends[interior]]
            - prefix_sums[starts[interior]]
        )
        anchors = hashes >> np.uint64(LEVEL_BITS) | np.uint64(
            (n_rounds - level) << (64 - LEVEL_BITS)
        )
        row = np.frexp(range_ends - range_starts)[1].astype(np.int64) - 1
        np.minimum.at(sparse_table.ravel(), row * n_windows + range_starts, anchors)
        np.minimum.at(
            sparse_table.ravel(), row * n_windows + range_ends - (1 << row), anchors
        )
    for row in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (row - 1)
        lower_row = sparse_table[row - 1]
        np.minimum(lower_row, sparse_table[row], out=lower_row)
        np.minimum(lower_row[half:], sparse_table[row, :-half], out=lower_row[half:])
    return sparse_table[0]


def _find_repeated_windows(
    pieces: Texts, repeated: np.ndarray, window: int
) -> tuple[Spans, Columns]:
    """Return the byte spans of windows that occur more than once in ``pieces``, using exact word comparison."""
    words = pieces.words()
    bounds = pieces.bounds(words)
    word_ids = to_vector(
        pieces.cut(words).to_arrow(pa.large_binary()).dictionary_encode().indices
    )
    n_windows = np.diff(bounds) - window + 1
    window_starts = concat_ranges(bounds[:-1], n_windows)
    windows = sliding_window_view(word_ids, window)[window_starts]
    packed = pa.Array.from_buffers(
        pa.binary(window * word_ids.itemsize),
        len(window_starts),
        [None, pa.py_buffer(windows)],
    )
    window_ids = to_vector(packed.dictionary_encode().indices)
    window_starts = window_starts[
        (np.bincount(window_ids)[window_ids] > 1) | np.repeat(repeated, n_windows)
    ]
    return (
        pieces.union(
            Spans(words.starts[window_starts], words.ends[window_starts + window - 1])
        ),
        {},
    )


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    words = texts.words()
    spans = merge_covered_spans(texts, batch["spans"])
    start_idx = np.searchsorted(words.starts, spans.starts)
    end_idx = np.searchsorted(words.starts, spans.ends)
    next_word_starts = np.append(words.starts, len(texts.data))[end_idx]
    removed_spans = texts.union(
        Spans(
            spans.starts,
            np.minimum(next_word_starts, texts.offsets[texts.row_of(spans.starts) + 1]),
        )
    )
    return columns_to_dict(batch) | {
        "kept": texts.without(removed_spans).to_arrow(),
        "n_words": np.diff(texts.bounds(words)),
        "n_removed": np.diff(
            lengths_to_offsets(end_idx - start_idx)[texts.bounds(spans)]
        ),
        "removed": to_span_lists(texts, removed_spans),
    }


def remove_repeated_words(
    docs: DataFrame, window: int = 35, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed. Each output row has ``doc_id``, the passthrough columns in ``keep``,
    ``n_words``, ``n_removed``, the ``removed`` byte ranges (words plus trailing whitespace) and the ``kept`` text,
    which is otherwise unchanged.

    Null text is treated as empty. Rows with the same ID and text count as one document and are not matched against
    each other; rows that share only an ID, including a null ID, are separate documents. Long texts are not truncated,
    and empty input returns no rows. Passthrough columns may have any name, but result columns take precedence on a
    name collision.
    """
    docs, passthrough_cols = alias_passthrough_columns(docs, keep)
    anchor_strategy = AnchorStrategy(
        window, of_words=True, slack=window - 1, anchors=window_anchors
    )
    corpus = Corpus.of(docs, list(passthrough_cols))
    annotated_docs = corpus.with_spans(
        corpus.repeats(
            anchor_strategy,
            ComparisonStrategy(partial(_find_repeated_windows, window=window)),
        )
    )
    result_ddl = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept string"
    return restore_passthrough_columns(
        map_texts(
            annotated_docs,
            _remove_repeats,
            build_output_schema(
                annotated_docs, ["doc_id", *passthrough_cols], result_ddl
            ),
        ),
        passthrough_cols,
    )
