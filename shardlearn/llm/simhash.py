"""Detect near-duplicate documents using SimHash (Charikar 2002) and meet-in-the-middle Hamming ball hashing.

Any two fingerprints within Hamming distance ``radius`` have a midpoint. Each distinct fingerprint therefore emits all
variants within half the radius, and a shuffle on the variant groups the candidates. The number of fingerprints per
variant is bounded by the size of one Hamming ball (65 for radius 2), regardless of how many duplicates the corpus has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, expr, when
from xxhash import xxh64_intdigest

from shardlearn.llm.components import connected_components
from shardlearn.llm.corpus import map_texts, stored, select_texts
from shardlearn.llm.text import (
    BLOCK_SIZE,
    Texts,
    is_space,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from shardlearn.plans.skew import salted_join

SEED = 42
MAX_RADIUS = 4


def _compute_simhashes(column: pa.Array, shingle_words: int) -> np.ndarray:
    texts = Texts.of(pc.binary_join_element_wise(pc.ascii_lower(column), "", " "))
    words = texts.words()
    # Keep each word and one trailing space so that every shingle is a slice of a single buffer.
    space_mask = is_space(texts.data)
    keep_mask = ~space_mask
    keep_mask[words.ends] = True
    normalized = np.where(space_mask, np.uint8(0x20), texts.data)[keep_mask].tobytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    bounds = texts.bounds(words)

    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows = lengths_to_segment_ids(n_shingles)
    first_word_idx = concat_ranges(bounds[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[np.minimum(first_word_idx + shingle_words, bounds[rows + 1])] - 1
    bit_counts = np.zeros((len(column), 64), np.int64)
    for offset in range(0, len(rows), BLOCK_SIZE):
        block = slice(offset, offset + BLOCK_SIZE)
        spans = zip(starts[block].tolist(), ends[block].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            "<u8",
        )
        # Per-block counts fit in 16 bits, so pack four counters into each 64-bit integer and add them at once.
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .view(np.uint64)
        )
        row_starts = np.flatnonzero(np.diff(rows[block], prepend=-1))
        bit_counts[rows[block][row_starts]] += np.add.reduceat(
            bits.reshape(-1, 16), row_starts
        ).view(np.uint16)
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint``, as a signed long, for each row.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the XXH64 hashes of the space-joined shingles; ties leave it unset. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _compute_simhashes(batch["text"], shingle_words),
        }

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_hamming_ball_links(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return enough (``fingerprint``, ``other``) edges within ``radius`` bits to preserve the connected components.

    A fingerprint within ``radius // 2`` of a variant is within ``radius`` of every fingerprint that emits the variant,
    so each of those is linked only to the smallest such fingerprint instead of to all the others.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range((radius + 3) // 2)
        for bits in combinations(range(64), n)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    hamming_balls = distinct_fingerprints.select(
        "fingerprint", expr(f"explode(array({mask_literals})) AS flip")
    )
    # Shuffle the flip mask instead of the fingerprint: it is mostly zeros, so it compresses well.
    variants = hamming_balls.selectExpr("fingerprint ^ flip AS variant", "flip")
    source_fingerprint = expr("variant ^ flip")
    representative = F.min(
        when(bit_count("flip") <= radius // 2, source_fingerprint)
    ).over(Window.partitionBy("variant"))
    candidate_pairs = variants.select("*", representative.alias("other")).select(
        source_fingerprint.alias("fingerprint"), "other"
    )
    return candidate_pairs.filter(
        bit_count(expr("fingerprint ^ other")).between(1, radius)
    ).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ID in the connected component. Null and empty texts are linked like any other. Duplicate rows are preserved. Rows
    with a null ID are linked too, but ``component_id`` is null only if every ID in the component is null. Long texts
    are not truncated, other columns are not read, and empty input returns no rows.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    fingerprints = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    roots = connected_components(
        find_hamming_ball_links(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = distinct_fingerprints.join(
        salted_join(roots, component_ids, ["root"]), "fingerprint", "left"
    ).select("fingerprint", coalesce("component_id", "first_id").alias("component_id"))
    return salted_join(fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )
