"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

A histogram counts the partially filled sequences at each fill level. Each piece is placed at the level that minimises
the sum of squared counts, which keeps gaps of all sizes available for later pieces. The algorithm is online and
sequential, so the corpus is partitioned into shards of bounded size that are packed in parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    reduce,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardlearn.functions.arrow import Columns, first_value, to_vector
from shardlearn.llm.corpus import (
    broadcast,
    map_texts,
    iter_chunks,
    stored,
    select_texts,
)
from shardlearn.llm.text import Texts, lengths_to_segment_ids, concat_ranges
from shardlearn.llm.tokenizing import ENCODING_BYTES, Encoder, ids_to_binary
from shardlearn.plans.skew import Sharding
from shardlearn.plans.tasks import map_batches, map_groups

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECES_PER_BATCH = 512

# One (item index, token offset within the item, length) tuple per piece in the sequence.
PackedSequence = list[tuple[int, int, int]]


def find_best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding ``size`` tokens minimises the sum of squared ``counts``.

    Ties go to the highest level, and level 0 starts a new sequence. Empty and full sequences (the first and last
    entries of ``counts``) are excluded from the sum.
    """
    source_counts = counts[: len(counts) - size]
    source_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
    target_delta = 2 * counts[size:] + 1
    source_delta[0] = target_delta[-1] = 0
    return len(source_counts) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))


def pack_sum_of_squares(sizes: list[int], capacity: int) -> list[PackedSequence]:
    """Pack items into sequences in input order. All ``sizes`` must be between 1 and ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    open_by_level = defaultdict(list)
    sequences: list[PackedSequence] = []
    for item, size in enumerate(sizes):
        if level := find_best_fill_level(counts, size):
            sequence = open_by_level[level].pop()
            counts[level] -= 1
        else:
            sequences.append(sequence := [])
        sequence.append((item, 0, size))
        if level + size < capacity:
            open_by_level[level + size].append(sequence)
            counts[level + size] += 1
    return sequences


def _sequence_length(sequence: PackedSequence) -> int:
    return sum(length for _, _, length in sequence)


def fill_sequence_gaps(
    sequences: list[PackedSequence], capacity: int
) -> list[PackedSequence]:
    """Move tokens from the emptiest sequences to the fullest, splitting items as needed, until at most one has a gap."""
    sequences = [list(sequence) for sequence in sequences]
    underfilled = deque(
        sorted(
            (
                sequence
                for sequence in sequences
                if _sequence_length(sequence) < capacity
            ),
            key=_sequence_length,
        )
    )
    while len(underfilled) > 1:
        target = underfilled.pop()
        gap = capacity - _sequence_length(target)
        while gap and underfilled:
            item, start, length = underfilled[0].pop()
            n_moved = min(gap, length)
            target.append((item, start + length - n_moved, n_moved))
            gap -= n_moved
            if n_moved < length:
                underfilled[0].append((item, start, length - n_moved))
            elif not underfilled[0]:
                underfilled.popleft()
    return [sequence for sequence in sequences if sequence]


def _tokenize_into_chunks(
    texts: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenise each document into chunks of ``capacity`` token ids. The last chunk may be shorter."""
    broadcast_encoder = broadcast(texts.sparkSession, encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // capacity)
        row_ids = lengths_to_segment_ids(n_chunks)
        starts = capacity * concat_ranges(0, n_chunks)
        chunks = ids_to_binary(ids, np.append(offsets[row_ids] + starts, len(ids)))
        return {
            "doc_id": batch["doc_id"].take(row_ids),
            "start": starts,
            "doc_tokens": doc_tokens[row_ids],
            "ids": chunks,
        }

    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, start long, doc_tokens long, ids binary",
        ENCODING_BYTES,
    )


def _chunks_with_shard_key(
    docs: DataFrame, encoder: Encoder, capacity: int, shard_chunks: int
) -> DataFrame:
    """Return token chunks with a shard key column, ``draw``, computed as a hash of their content.

    A content hash would send all duplicates of a row to one shard, so ids with more than ``shard_chunks`` rows hash a
    generated chunk id instead. Those chunks are materialised, since a retried task could generate different ids.
    """
    key = xxhash64(col("doc_id").cast("long")).alias("key")
    sharding = Sharding(docs.select(key), ["key"], shard_chunks)
    texts = select_texts(docs).select("*", key)
    chunks = _tokenize_into_chunks(sharding.small_groups(texts), encoder, capacity)
    keyed_chunks = chunks.withColumn("draw", xxhash64("doc_id", "start", "ids"))
    if not sharding.any_split:
        return keyed_chunks
    skewed_chunks = _tokenize_into_chunks(
        sharding.large_groups(texts), encoder, capacity
    )
    return keyed_chunks.union(
        stored(
            skewed_chunks.withColumn("draw", xxhash64(monotonically_increasing_id())),
            "copies",
        )
    )


def pack(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    *,
    fill_gaps: bool = True,
    shard_chunks: int = 8192,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, and return one row per piece.

    Each piece has its document's ``doc_id`` and ``doc_tokens``, its ``start`` within the document, its ``length``, its
    ``sequence_id``, its ``offset`` within that sequence, and its token ``ids`` as little-endian unsigned 32-bit
    integers. Documents are split every ``capacity`` tokens. With ``fill_gaps``, a final pass splits pieces from the
    emptiest sequences to fill the others, leaving at most one short sequence per shard. On average, a shard holds no
    more than ``shard_chunks`` chunks.

    Every row is packed, including rows with null or duplicate ids. A null or empty text produces only the end token.
    Sequence ids are unique but not consecutive. Placement is independent of input partitioning unless more than
    ``shard_chunks`` rows share an id. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token")
    # Each token covers at least one byte, so this bounds the chunk count without tokenising twice.
    max_chunks = docs.agg(
        F.sum(floor(coalesce(octet_length("text"), lit(0)) / capacity) + 1)
    ).first()[0]
    n_shards = math.ceil((max_chunks or 1) / shard_chunks)
    dtype = encoder.dtype

    def pack_shard(chunks: pa.Table) -> Iterator[Columns]:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        data, offsets = Texts.of(chunks["ids"])
        ids = data.view(dtype)
        offsets = offsets // dtype.itemsize
        sequences = pack_sum_of_squares(np.diff(offsets).tolist(), capacity)
        pieces = []
        for sequence_idx, sequence in enumerate(
            fill_sequence_gaps(sequences, capacity) if fill_gaps else sequences
        ):
            offset = 0
            for chunk_idx, start, length in sequence:
                pieces.append((chunk_idx, start, length, sequence_idx, offset))
                offset += length
        pieces.sort()
        for batch_start in range(0, len(pieces), PIECES_PER_BATCH):
            chunk_idx, start, length, sequence_idx, offset = np.array(
                pieces[batch_start : batch_start + PIECES_PER_BATCH]
            ).T
            bounds = np.append(
                offsets[chunk_idx] + start,
                offsets[chunk_idx[-1]] + start[-1] + length[-1],
            )
            yield {
                "doc_id": chunks["doc_id"].take(chunk_idx),
                "start": to_vector(chunks["start"])[chunk_idx] + start,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
                "sequence_id": sequence_idx * n_shards + first_value(chunks, "shard"),
                "offset": offset,
                "ids": ids_to_binary(
                    ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                ),
            }

    keyed_chunks = _chunks_with_shard_key(docs, encoder, capacity, shard_chunks)
    sharded_chunks = keyed_chunks.withColumns(
        {"corpus": lit(0), "shard": pmod("draw", lit(n_shards))}
    ).drop("draw")
    return map_groups(
        sharded_chunks,
        ["corpus"],
        pack_shard,
        StructType.fromDDL(PIECES_SCHEMA),
        piece="shard",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group :func:`pack` output into ``sequence_id``, ``input_ids`` padded to ``capacity``, and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    concatenated_ids = reduce(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", col("parts.length"), concatenated_ids)
    )

    def pad_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for sub_batch in iter_chunks(batch, "ids"):
            padded = np.full((sub_batch.num_rows, capacity), pad_id, np.int32)
            token_mask = (
                np.arange(capacity)
                < to_vector(pc.binary_length(sub_batch["ids"]))[:, None] // 4
            )
            padded[token_mask] = Texts.of(sub_batch["ids"]).data.view("<u4")
            yield {
                "sequence_id": sub_batch["sequence_id"],
                "input_ids": padded,
                "lengths": sub_batch["length"],
            }

    return map_batches(
        sequences,
        pad_batch,
        StructType.fromDDL(
            "sequence_id long, input_ids array<int>, lengths array<long>"
        ),
    )
