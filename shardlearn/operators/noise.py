"""Add noise to groups of binary images by flipping an exact number of pixels, sampled without replacement."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, xxhash64

from shardlearn.functions.arrow import (
    Columns,
    columns_to_dict,
    first_value,
    from_bit_matrix,
    to_bit_matrix,
    to_vector,
)
from shardlearn.plans.skew import Sharding
from shardlearn.plans.tasks import map_groups, build_output_schema

# Unlike the session limits, these are fixed: changing them would change the output for a given seed.
SHARD_IMAGES = 512
FAN_OUT = 4096


def sample_counts_per_pool(
    sizes: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_samples`` items without replacement and return the number drawn from each pool.

    Each pass samples every candidate with the same probability. If too few are sampled they are all selected; if
    too many, they become the only candidates. No pass favours any item, so the sample is uniform, and it works
    on pools far larger than NumPy's hypergeometric sampler accepts.
    """
    selected, candidates = np.zeros_like(sizes), sizes
    while n_samples:
        sampled = rng.binomial(candidates, n_samples / candidates.sum())
        if sampled.sum() <= n_samples:
            selected = selected + sampled
            candidates = candidates - sampled
            n_samples = n_samples - sampled.sum()
        else:
            candidates = sampled
    return selected


def _create_rng(rows: pa.Table) -> np.random.Generator:
    return np.random.default_rng(first_value(rows, "seed") % 2**64)


def _share_out(shards: pa.Table) -> Iterator[Columns]:
    """Split the parent's ``quota`` among its shards. At the root of the tree, the quota is ``ratio`` of all pixels."""
    sizes = to_vector(shards["n_pixels"])
    rng = _create_rng(shards)
    if "quota" in shards.column_names:
        quota = first_value(shards, "quota")
    elif 0 <= (ratio := Fraction(str(first_value(shards, "ratio")))) <= 1:
        quota = round(int(sizes.sum()) * ratio)
    else:
        raise ValueError(f"ratio must lie between 0 and 1, not {float(ratio)}")
    quotas = sample_counts_per_pool(sizes, quota, rng)
    # A single child reuses its parent's seed, so a group's flips do not change when other groups deepen the tree.
    seeds = rng.integers(2**63, size=len(sizes)) if len(sizes) > 1 else shards["seed"]
    yield {"shard": shards["shard"], "quota": quotas, "seed": seeds}


def _allocate_flip_quotas(
    sizes: DataFrame, keys: Sequence[str], n_shards: int, seed: int
) -> DataFrame:
    """Recursively assign a ``quota`` and ``seed`` to up to ``n_shards`` shards per group, ``FAN_OUT`` per task."""
    children = sizes.withColumn("parent", expr(f"shard DIV {FAN_OUT}"))
    if n_shards <= FAN_OUT:
        seeded_shards = children.withColumn("seed", xxhash64(lit(seed), *keys))
    else:
        parents = children.groupBy(*keys, col("parent").alias("shard")).agg(
            F.sum("n_pixels").alias("n_pixels"), F.max("ratio").alias("ratio")
        )
        quotas = _allocate_flip_quotas(
            parents, keys, -(-n_shards // FAN_OUT), seed
        ).withColumnRenamed("shard", "parent")
        seeded_shards = children.join(quotas.hint("shuffle_hash"), [*keys, "parent"])
    schema = build_output_schema(sizes, [*keys, "shard"], "quota bigint, seed bigint")
    return map_groups(
        seeded_shards, keys, _share_out, schema, piece="parent", order="shard"
    )


def _flip_bits(shard: pa.Table) -> Iterator[Columns]:
    bits = to_bit_matrix(shard["bits"])
    rng = _create_rng(shard)
    n_flipped = sample_counts_per_pool(
        np.full(len(bits), bits.shape[1]), first_value(shard, "quota"), rng
    )
    flip_mask = rng.permuted(np.arange(bits.shape[1]) < n_flipped[:, None], axis=1)
    yield {
        **columns_to_dict(shard),
        "noisy": from_bit_matrix(bits ^ flip_mask),
        "n_flipped": n_flipped,
    }


def add_noise(
    images: DataFrame, keys: Sequence[str], ratio: Column | float, seed: int
) -> DataFrame:
    """Add ``noisy`` and ``n_flipped`` to images that have a ``row_id`` and ``bits``.

    Exactly ``ratio`` of each group's pixels are flipped, with the count rounded half to even. Flip quotas are
    first allocated to the group's shards using only their sizes, and then each shard samples the pixels to flip.
    ``images`` is read more than once, so checkpoint it if it is expensive to compute.
    """
    shard_keys = [*keys, "shard"]
    sharding = Sharding(images, keys, SHARD_IMAGES)
    sharded = sharding.assign(images)
    sizes = sharded.groupBy(*shard_keys).agg(
        F.sum(octet_length("bits")).alias("n_pixels"),
        F.max(lit(ratio).cast("double")).alias("ratio"),
    )
    quotas = _allocate_flip_quotas(
        sizes,
        keys,
        sharding.oversized.table.agg(F.max("n_shards")).first()[0] or 1,
        seed,
    )
    images_with_quotas = sharded.join(quotas.hint("shuffle_hash"), shard_keys)
    schema = build_output_schema(images, images.columns, "noisy string, n_flipped int")
    return map_groups(
        images_with_quotas, keys, _flip_bits, schema, piece="shard", order="row_id"
    )
