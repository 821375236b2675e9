"""Group spelling variants with a similarity join on PartEnum signatures (Arasu, Ganti and Kaushik 2006).

Each word is encoded as a binary vector with one dimension per letter occurrence (first ``e``, second ``e``, etc.), so
one edit changes at most two dimensions. The dimensions are partitioned and subsets of the parts are enumerated so that
vectors within that distance match on at least one subset, or *signature*. Words are self-joined on their signatures,
and the candidate pairs are verified by edit distance.

Anagrams share all their signatures, which skews the join key. Oversized buckets are split by the range of positions
that may contain the edit; both words must match outside that range. The range is bisected until the bucket is small
enough, without losing any pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    split,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shardlearn.llm.corpus import stored, select_texts
from shardlearn.plans.limits import partition_count
from shardlearn.plans.skew import Lookup, salted_join

# Runs of ASCII and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MAX_HAMMING, VECTOR_BITS = 2, 64


def extract_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in the full ``text``, lowercasing ASCII letters.

    Null or empty texts produce no rows, duplicate rows are not deduplicated, and other columns are not read.
    """
    words = select_texts(docs).select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    # translate() is slow, and most words are already lowercase.
    lowercased = when(
        col("word").rlike("[A-Z]"), translate("word", ascii_uppercase, ascii_lowercase)
    )
    return words.withColumn("word", lowercased.otherwise(col("word")))


def letter_vector(word: Column) -> Column:
    """Encode a word's letters as a binary vector XOR-folded into a long. Folding never increases Hamming distance."""

    def add_letter(bits: Column, letter: Column) -> Column:
        def add_occurrence(acc: Column, occurrence: Column) -> Column:
            dimension = pmod(xxhash64(letter, occurrence), lit(VECTOR_BITS)).cast("int")
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("long"), dimension)
            )

        return aggregate(
            sequence(lit(1), length(word) - length(replace(word, letter))),
            bits,
            add_occurrence,
        )

    return aggregate(array_distinct(split(word, "")), lit(0).cast("long"), add_letter)


def signature_masks(n_partitions: int, n_parts: int) -> list[int]:
    """Return the dimensions of each signature as a signed 64-bit mask.

    Vectors within ``MAX_HAMMING`` differ in at most ``MAX_HAMMING // n_partitions`` dimensions of some partition. Each
    partition is split into ``n_parts``, and every combination that omits that many parts is a signature.
    """
    if n_partitions < 1 or n_parts <= MAX_HAMMING // n_partitions:
        raise ValueError(
            f"{n_partitions} partitions of {n_parts} parts leave nothing for a signature"
        )
    masks = []
    for partition in range(n_partitions):
        part_ids = range(partition * n_parts, (partition + 1) * n_parts)
        for subset in combinations(part_ids, n_parts - MAX_HAMMING // n_partitions):
            mask = sum(
                1 << bit
                for bit in range(VECTOR_BITS)
                if bit % (n_partitions * n_parts) in subset
            )
            masks.append(int.from_bytes(mask.to_bytes(8), signed=True))
    return masks


def _assign_buckets(
    vocabulary: DataFrame, masks: list[int], bucket_size: int
) -> DataFrame:
    """Assign each word to every ``bucket`` that may contain a word one edit away.

    ``length`` is the length of the shorter word of the pair; ``low`` and ``high`` bound the edit position in that word.
    """
    lengths = explode(array(length("word"), length("word") - 1)).alias("length")
    mask_col = explode(array(*[lit(mask).cast("long") for mask in masks])).alias("mask")
    pending = vocabulary.select("word", "bits", lengths).select("*", mask_col)
    pending = pending.selectExpr(
        "*",
        "xxhash64(mask, bits & mask, length) AS signature",
        "0 AS low",
        "length AS high",
    )
    bucket = expr(
        "xxhash64(signature, low, high, left(word, low), right(word, length - high))"
    )
    midpoint = "shiftright(low + high, 1)"
    bisect_expr = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"

    assigned = []
    while True:
        pending = pending.withColumn("bucket", bucket).withColumn(
            "divisible", expr("high - low > 1")
        )
        sizes = pending.filter("divisible").groupBy("bucket", "divisible").count()
        oversized = Lookup(
            sizes.filter(col("count") > bucket_size).drop("count"),
            ["bucket", "divisible"],
        )
        assigned.append(
            oversized.join(pending, "left_anti").select(
                "bucket", "word", "bits", "length"
            )
        )
        if oversized.is_empty:
            return reduce(DataFrame.union, assigned)
        to_split = stored(
            oversized.join(pending, "left_semi").drop("bucket", "divisible", "mask"),
            "crowded",
        )
        pending = to_split.selectExpr(
            "word", "bits", "length", "signature", bisect_expr
        )


def find_single_edit_pairs(
    vocabulary: DataFrame,
    n_partitions: int = 1,
    n_parts: int = 4,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each pair of ``word`` and ``other`` at Levenshtein distance 1, once per pair.

    ``vocabulary`` must contain distinct, non-empty words with their :func:`letter_vector` in ``bits``. The other
    parameters affect only performance, not the result.
    """
    buckets = _assign_buckets(
        vocabulary, signature_masks(n_partitions, n_parts), bucket_size
    )
    shorter = buckets.filter("length = length(word)").drop("length")
    others = buckets.selectExpr(
        "bucket",
        "word AS other",
        "bits AS other_bits",
        "length < length(word) AS longer",
    )
    sides = [
        side.repartition(partition_count(buckets), "bucket")
        for side in (shorter, others)
    ]
    prefilter = (
        f"bit_count(bits ^ other_bits) <= {MAX_HAMMING} AND (longer OR word < other)"
    )
    verified = (
        sides[0]
        .join(sides[1].hint("merge"), "bucket")
        .filter(f"{prefilter} AND levenshtein(word, other, 1) = 1")
    )
    return verified.select("word", "other").distinct()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a ``form`` by pointer jumping.

    Counts grow geometrically along a chain, and each iteration halves the chain length.
    """
    roots = forms.selectExpr("word", "form AS root")
    while True:
        joined = salted_join(
            roots, roots.selectExpr("word AS root", "root AS further"), ["root"], "left"
        )
        updated = stored(
            joined.withColumn("root", coalesce("further", "root")), "roots"
        )
        roots = updated.select("word", "root")
        if updated.filter("further IS NOT NULL").isEmpty():
            return roots


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Map each distinct ``word`` in ``occurrences`` to the more frequent word that it is likely a misspelling of.

    Only words with at least ``min_length`` code points and ``n >= min_count`` occurrences are included. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the neighbour count.
    ``form`` is the most frequent neighbour, with ties broken by code-point order, provided its count ``form_n`` is at
    least ``dominance * n``; otherwise both are null. ``root`` is the last word in the chain of ``form`` links.

    Each row counts as one occurrence, including duplicates. Null and empty words are dropped, long words are not
    truncated, other columns are not read, and empty input returns no rows.
    """
    if not dominance > 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    eligible = counts.filter(
        (length("word") >= max(min_length, 1)) & (col("n") >= min_count)
    )
    repartitioned = eligible.repartition(partition_count(eligible), "n", "word")
    vocabulary = stored(
        repartitioned.withColumn("bits", letter_vector(col("word"))), "vocabulary"
    )

    pairs = find_single_edit_pairs(vocabulary, bucket_size=bucket_size)
    edges = pairs.selectExpr(
        "inline(array(struct(word, other), struct(other AS word, word AS other)))"
    )
    neighbours = edges.join(
        vocabulary.selectExpr("word AS other", "n AS other_n").hint("shuffle_hash"),
        "other",
    )
    most_frequent = expr("min(struct(-other_n AS less, other)) AS top")
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    is_dominant = -col("top.less") >= dominance * col("n")
    with_forms = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_dominant, col("top.other")).alias("form"),
        when(is_dominant, -col("top.less")).alias("form_n"),
    )
    words = stored(with_forms, "forms")
    with_roots = words.join(
        _resolve_roots(words.filter("form IS NOT NULL")).hint("shuffle_hash"),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
