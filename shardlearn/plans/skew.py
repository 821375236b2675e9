"""Joins and sharding that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shardlearn.plans.limits import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    TASK_ROWS,
    max_splits,
)
from shardlearn.plans.storage import checkpoint

# Maximum number of hot keys to salt. Any less frequent key holds at most 1/4096 of the rows.
SALTED_KEYS = 4096
# Bloom filter size in 64-bit words. A million keys give a false positive rate of about 6%.
BLOOM_FILTER_WORDS = 2**18


def row_hash(df: DataFrame) -> Column:
    """Hash each row's scalar columns. Unlike ``rand``, this is deterministic across task retries."""
    return xxhash64(
        *[field.name for field in df.schema if isinstance(field.dataType, AtomicType)]
    )


def explode_range(count: Column) -> Column:
    """Generate one row for each index from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0).cast("long"), count - 1))


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables, where ``rows`` may have hot keys and ``lookup_df`` has few rows per key.

    The rows of each hot key are spread over several salts, and lookup rows are replicated only for those keys.
    """
    keys = list(keys)
    n_salts = least(ceil(col("_rows") / TASK_ROWS.of(rows)), lit(max_splits(rows)))
    hot_keys_df = broadcast(
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(n_salts > 1)
        .orderBy(desc("_rows"), *keys)
        .limit(SALTED_KEYS)
        .select(*keys, n_salts.alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    salted_df = (
        rows.join(hot_keys_df, keys, "left")
        .withColumn("_salt", pmod(row_hash(rows), salts_per_key))
        .drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", explode_range(salts_per_key))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without a shuffle, allowing false positives. Key types must match.

    A Bloom filter of bounded size is broadcast, so a subsequent join avoids shuffling rows that it would drop.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined_df = rows.select("*", word_index).join(bitmap_df, "_word")
    return joined_df.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(
        *rows.columns
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: 8 bytes per field or element, plus the length of string and binary data."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            expr("0L"),
            lambda total, item: total + _estimate_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _estimate_bytes(map_keys(value), keys_type) + _estimate_bytes(
            map_values(value), values_type
        )
    else:
        return lit(8)
    return zeroifnull(payload_bytes).cast("long") + 8


class Lookup:
    """A lookup table that is materialised and measured once, then joined to DataFrames with hot keys.

    Executors measure its size while checkpointing it to the shared directory. It is broadcast if it is within
    the broadcast thresholds, and otherwise joined with :func:`salted_join`.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.keys, observation = list(keys), Observation()
        n_bytes = zeroifnull(F.sum(_estimate_bytes(struct("*"), lookup_df.schema)))
        self.table = checkpoint(
            lookup_df.observe(
                observation, F.count("*").alias("rows"), n_bytes.alias("bytes")
            )
        )
        metrics = observation.get
        self.n_rows = metrics["rows"]
        self.is_empty = metrics["rows"] == 0
        self.is_small = self.n_rows <= BROADCAST_ROWS.of(lookup_df) and metrics[
            "bytes"
        ] <= BROADCAST_BYTES.of(lookup_df)
        if self.is_empty:
            # limit(0) lets Catalyst eliminate joins with this table.
            self.table = self.table.limit(0)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (left side) with the lookup table."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)


class Sharding:
    """Separates groups that fit in one task from those that must be split into shards.

    ``load`` is the weight of one row and ``capacity`` is the target weight per shard; by default both count rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        capacity: int | None = None,
        load: Column | None = None,
    ):
        group_load = F.count("*") if load is None else F.sum(load)
        n_shards = ceil(group_load / (capacity or TASK_ROWS.of(rows))).alias("n_shards")
        self.oversized = Lookup(
            rows.groupBy(*keys).agg(n_shards).filter("n_shards > 1"), keys
        )

    @property
    def any_split(self) -> bool:
        """Whether any group needs more than one shard."""
        return not self.oversized.is_empty

    def small_groups(self, rows: DataFrame) -> DataFrame:
        """Return the rows of groups that fit in one task."""
        return self.oversized.join(rows, "left_anti") if self.any_split else rows

    def large_groups(self, rows: DataFrame) -> DataFrame:
        """Return the rows of groups that need more than one shard."""
        return self.oversized.join(rows, "left_semi")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each group's ``n_shards`` and each row's ``shard``, assigned by hashing only its ``row_id``."""
        joined_df = self.oversized.join(rows, "left").withColumn(
            "n_shards", coalesce("n_shards", lit(1))
        )
        return joined_df.withColumn("shard", pmod(xxhash64("row_id"), col("n_shards")))
