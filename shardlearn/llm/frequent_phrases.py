"""Exact frequent phrase mining using sampling and a negative border (Toivonen 1996).

Mining a sample of the documents at a lowered threshold generates *candidate* phrases. Their negative border consists of
the non-candidates whose prefix and suffix, each one word shorter, are both candidates. A full pass counts the
candidates and the border. Any frequent border phrase becomes a candidate too, and another pass counts the additions to
the border. Once a pass adds no candidates, no uncounted phrase can be frequent.

The border is never materialised, since it contains every pair of candidate words. Tasks detect border phrases in the
text using a size-bounded Bloom filter of the candidates; a false positive only causes an extra phrase to be counted.
Counts are keyed by phrase text, never by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, columns_to_dict, first_value, to_vector
from shardlearn.llm.corpus import broadcast, iter_chunks, stored
from shardlearn.llm.text import Texts, mix64, lengths_to_offsets
from shardlearn.plans.limits import partition_count
from shardlearn.plans.skew import ensure_parallelism
from shardlearn.plans.tasks import map_batches, stream_groups

UNDETERMINED_LANG = "und"
# Word delimiters, and delimiters that also end a phrase.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
# Lowers the sample's proportional count threshold so that fewer frequent phrases are missed.
SAMPLE_THRESHOLD_FACTOR = 0.8
BITS_PER_PROPOSAL, MOST_FILTER_BITS = 16, 2**27
CHUNK_BYTES = 2**21
# Phrases are shuffled in packed rows (packets), which is much faster than one row per phrase. Each chunk a task holds
# is split into a fixed number of packets, so packet size is independent of corpus size.
PACKET = "lang string, bucket long, lines binary, counts binary"
FAN_OUT_BITS = 8
BUCKET_BYTES = 2**23
FREQUENT_PHRASES_SCHEMA = "lang string, phrase binary, n_words int, n long, name long"


class _TokenizedTexts(NamedTuple):
    """One language's words (``spellings``), hashes (``names``), segment ids (``pieces``) and per-text ``bounds``."""

    spellings: pa.Array
    names: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lang: str) -> _TokenizedTexts:
        data, offsets = Texts.of(column)
        lowercased = data.tobytes().lower()
        classified = lowercased.translate(
            bytes(2 if byte in BREAKS else byte in BLANKS for byte in range(256))
        )
        texts = Texts(np.frombuffer(lowercased, np.uint8), offsets)
        byte_classes = np.frombuffer(classified, np.uint8)
        words = texts.runs(byte_classes == 0)
        segment_starts = np.searchsorted(
            words.starts, np.concatenate([np.flatnonzero(byte_classes == 2), offsets])
        )
        segment_ids = np.bincount(segment_starts, minlength=len(words.starts) + 1)[
            :-1
        ].cumsum()
        tokens = Texts(
            texts.data[byte_classes == 0], lengths_to_offsets(words.ends - words.starts)
        ).to_arrow(pa.large_binary())
        hashes = texts.hash(words) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        return cls(tokens, hashes, segment_ids, texts.bounds(words))

    def phrase_names(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the n-gram hashes for n from 1 to ``max_words``, including n-grams that cross segment boundaries."""
        hashes = mix64(self.names)
        for n_words in range(1, max_words + 1):
            yield hashes
            hashes = mix64(mix64(hashes[:-1]) + self.names[n_words:])

    def lines(self, starts: np.ndarray, n_words: int) -> pa.Array:
        """Return the phrases of ``n_words`` words at ``starts``, each terminated by a space and a newline."""
        space, newline = (pa.scalar(text, pa.large_binary()) for text in (b" ", b"\n"))
        return pc.binary_join_element_wise(
            *[self.spellings.take(starts + i) for i in range(n_words)], newline, space
        )


class CandidateBloomFilter(NamedTuple):
    """Blocked Bloom filter of phrase hashes. Each hash sets three bits in one 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def with_room_for(cls, n_phrases: int) -> CandidateBloomFilter:
        """Create an empty filter sized for ``n_phrases``, up to the size limit."""
        return cls(
            np.zeros(
                min(BITS_PER_PROPOSAL * n_phrases, MOST_FILTER_BITS) // 64 + 1,
                np.uint64,
            )
        )

    def adding(self, phrases: DataFrame) -> CandidateBloomFilter:
        """Return a copy with each phrase's hash (``name``) added. The driver collects at most one row per cell."""
        cell_idx = expr(
            f"int(shiftright(shiftrightunsigned(name, 32) * {len(self.cells)}, 32))"
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(name, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        updates = phrases.groupBy(cell_idx).agg(bit_or(expr(bitmask_sql))).toArrow()
        cells = self.cells.copy()
        cells[to_vector(updates[0])] |= to_vector(updates[1]).view(np.uint64)
        return CandidateBloomFilter(cells)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        cells = self.cells[((hashes >> 32) * len(self.cells) >> 32).view(np.int64)]
        return (
            cells >> (hashes & 63)
            & cells >> (hashes >> 6 & 63)
            & cells >> (hashes >> 12 & 63)
            & 1
        ).astype(bool)

    def admits(self, subphrase_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that are candidates or on the negative border, given the (n-1)-gram hashes."""
        is_candidate = self.has(subphrase_hashes)
        return is_candidate[:-1] & is_candidate[1:]


def _pack_by_bucket(
    lines: pa.Array, counts: np.ndarray, hashes: np.ndarray, n_bits: int
) -> Columns:
    """Pack phrases, already sorted by hash, into one row per bucket. The bucket is the top ``n_bits`` of the hash."""
    buckets = (hashes >> 64 - n_bits).view(np.int64)
    bounds, (data, offsets) = np.flatnonzero(
        np.diff(buckets, prepend=-1, append=2**n_bits)
    ), Texts.of(lines)
    return {
        "bucket": buckets[bounds[:-1]],
        "lines": Texts(data, offsets[bounds]).to_arrow(pa.large_binary()),
        "counts": Texts(counts.view(np.uint8), counts.itemsize * bounds).to_arrow(
            pa.large_binary()
        ),
    }


def _count_phrases(
    words: _TokenizedTexts, n_words: int, starts: np.ndarray, hashes: np.ndarray
) -> Columns:
    """Count and pack the phrases at ``starts``, sorting by hash to group duplicates and comparing text to confirm."""
    sorted_keys = np.sort(hashes[starts] >> 32 << 32 | starts.view(np.uint64))
    lines = words.lines((sorted_keys & 0xFFFFFFFF).view(np.int64), n_words)
    run_starts = np.flatnonzero(
        np.append(True, to_vector(pc.not_equal(lines[1:], lines[:-1])))
    )
    counts = np.diff(run_starts, append=len(lines)).astype(np.int32)
    return _pack_by_bucket(
        lines.take(run_starts), counts, sorted_keys[run_starts], FAN_OUT_BITS
    )


@dataclass(frozen=True)
class _PhraseCounter:
    """Counts phrases that pass the ``proposals`` filter (all if None), except those that pass the ``earlier`` one."""

    max_words: int
    proposals: CandidateBloomFilter | None = None
    earlier: CandidateBloomFilter | None = None

    def _count_words(self, words: _TokenizedTexts) -> Iterator[Columns]:
        if self.earlier is None:
            yield {
                "bucket": 0,
                "lines": b" \n",
                "counts": np.int32(len(words.names)).tobytes(),
            }
        subphrase_hashes = None
        for n_words, hashes in enumerate(words.phrase_names(self.max_words), 1):
            mask = words.pieces[: len(hashes)] == words.pieces[n_words - 1 :]
            if self.proposals is not None and n_words > 1:
                mask &= self.proposals.admits(subphrase_hashes)
            if self.earlier is not None:
                mask &= n_words > 1 and ~self.earlier.admits(subphrase_hashes)
            starts = np.flatnonzero(mask)
            subphrase_hashes = hashes
            if len(starts):
                yield _count_phrases(words, n_words, starts, hashes)

    def count(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch, size=CHUNK_BYTES):
            for lang in chunk["lang"].unique().to_pylist():
                words = _TokenizedTexts.of(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), lang
                )
                yield from (
                    packed | {"lang": lang} for packed in self._count_words(words)
                )


def _sum_counts(partial_counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(partial_counts)
    encoded = combined["line"].combine_chunks().dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, to_vector(encoded.indices), to_vector(combined["n"]))
    return pa.table({"line": encoded.dictionary, "n": sums})


def _aggregate_frequent_phrases(
    packets: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[Columns]:
    """Sum one language's packets and yield phrases reaching ``min_count``. The buffer is compacted when it doubles."""
    buffer = []
    for batch in packets:
        data = Texts.of(batch["lines"]).data
        counts = Texts.of(batch["counts"]).data
        lang = first_value(batch, "lang")
        lines = Texts(
            data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        ).to_arrow(pa.large_binary())
        if buffer and sum(table.num_rows for table in buffer) > 2 * buffer[0].num_rows:
            buffer = [_sum_counts(buffer)]
        buffer.append(
            pa.table(
                {
                    "line": lines,
                    "n": counts.view(f"i{len(counts) // len(lines)}").astype(np.int64),
                }
            )
        )
    totals = _sum_counts(buffer)
    frequent = totals.filter(to_vector(totals["n"]) >= min_count)
    if frequent.num_rows:
        words = _TokenizedTexts.of(frequent["line"], lang)
        lengths = np.diff(words.bounds)
        phrase_hashes = np.zeros(frequent.num_rows, np.int64)
        for n_words, hashes in enumerate(words.phrase_names(lengths.max()), 1):
            phrase_hashes[lengths == n_words] = hashes[
                words.bounds[:-1][lengths == n_words]
            ].view(np.int64)
        phrases = pc.binary_slice(frequent["line"], 0, -2)
        yield columns_to_dict(frequent) | {
            "phrase": phrases,
            "n_words": lengths,
            "name": phrase_hashes,
        }


def _split_bucket(packets: Iterator[pa.RecordBatch], n_bits: int) -> Iterator[Columns]:
    """Aggregate a subset of a bucket's packets and repack it into finer buckets keyed by ``n_bits`` hash bits."""
    for totals in _aggregate_frequent_phrases(packets, min_count=1):
        order = np.argsort(hashes := totals["name"].view(np.uint64))
        yield _pack_by_bucket(
            totals["line"].take(order),
            to_vector(totals["n"])[order],
            hashes[order],
            n_bits,
        )


def _run_counting_pass(
    texts: DataFrame, n_bytes: float, counter: _PhraseCounter, min_count: int
) -> DataFrame:
    """Run one counting pass, splitting buckets in successive shuffles until each covers ``BUCKET_BYTES`` of text."""
    counter_bc = broadcast(texts.sparkSession, counter)
    schema = StructType.fromDDL(PACKET)
    n_bits = FAN_OUT_BITS
    packets = map_batches(texts, lambda batch: counter_bc.value.count(batch), schema)
    target_buckets = math.ceil(n_bytes / BUCKET_BYTES)
    while (n_salts := math.ceil(target_buckets / 2**n_bits)) > 1:
        n_bits = n_bits + FAN_OUT_BITS
        salted = packets.withColumn("lane", pmod(xxhash64("lines"), lit(n_salts)))
        packets = stream_groups(
            salted,
            ["lang", "bucket"],
            partial(_split_bucket, n_bits=n_bits),
            schema,
            piece="lane",
        )
    packets = packets.withColumn(
        "bucket", col("bucket") % max(4 * target_buckets, partition_count(texts))
    )
    aggregate = partial(_aggregate_frequent_phrases, min_count=min_count)
    frequent = stored(
        stream_groups(
            packets,
            ["lang"],
            aggregate,
            StructType.fromDDL(FREQUENT_PHRASES_SCHEMA),
            piece="bucket",
        ),
        "phrases",
    )
    counter_bc.unpersist()
    return frequent


def mine_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, *, sample_share: float = 0.25
) -> DataFrame:
    """Find every ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times in its ``lang``.

    Also returns ``n_words``, the exact count ``n`` (including overlaps) and ``found_in``, the 1-based full pass that
    found the phrase. The empty phrase is counted once per word. ``sample_share`` only affects cost and ``found_in``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span ``.,;:!?`` or a line break.
    Only ``text`` and ``lang`` are read, so other columns may have any name or value. A null ``lang`` becomes ``und``,
    null or empty texts have no words, long texts are not truncated, duplicate rows are each counted, and empty input
    gives an empty result.
    """
    if min_count < 1 or max_words < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "min_count and max_words must be positive, and sample_share between 0 and 1"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).alias("lang")
    texts = docs.select(lang, col("text").cast("binary"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    sample = ensure_parallelism(texts.sample(float(sample_share), seed=0), "text")
    texts = ensure_parallelism(texts, "text")
    is_extensible = col("n_words").between(1, max_words - 1)

    sample_min_count = max(
        math.floor(SAMPLE_THRESHOLD_FACTOR * sample_share * min_count), 1
    )
    # Maximum-length phrases are counted whether they are candidates or on the border, so the sample pass skips them.
    candidates = _run_counting_pass(
        sample, sample_share * n_bytes, _PhraseCounter(max_words - 1), sample_min_count
    ).filter(is_extensible)
    previous_filter = None
    candidate_filter = CandidateBloomFilter.with_room_for(
        max(candidates.count(), 1024)
    ).adding(candidates)
    results = []
    for pass_number in count(1):
        frequent = _run_counting_pass(
            texts,
            n_bytes,
            _PhraseCounter(max_words, candidate_filter, previous_filter),
            min_count,
        )
        results.append(
            frequent.selectExpr(
                "lang",
                "string(phrase) AS phrase",
                "n_words",
                "n",
                f"{pass_number} AS found_in",
            )
        )
        previous_filter = candidate_filter
        candidate_filter = candidate_filter.adding(frequent.filter(is_extensible))
        if np.array_equal(candidate_filter.cells, previous_filter.cells):
            return reduce(DataFrame.union, results)
