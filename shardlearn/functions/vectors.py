"""Column expressions for numbers and numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    concat,
    forall,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
    zip_with,
)


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(values: Column | str) -> Column:
    """Check whether the array is non-null and contains only finite numbers."""
    infinity = lit(math.inf).cast("float")
    return forall(values, lambda value: F.abs(value) < infinity).eqNullSafe(True)


def is_vector(values: Column | str, length: Column | int) -> Column:
    """Check whether the array contains exactly ``length`` numbers, all finite."""
    return array_size(values).eqNullSafe(length) & all_finite(values)


def fingerprint(values: Column | str) -> list[Column]:
    """Hash an array to a 128-bit key for grouping duplicates. Sorting by long arrays directly is very slow."""
    return [
        xxhash64(lit(seed), values).alias(f"_fingerprint_{seed}") for seed in range(2)
    ]


def euclidean_distance(
    left: Column, right: Column, length: int | None = None
) -> Column:
    """Compute the Euclidean distance in double precision. Passing ``length`` unrolls the sum to enable codegen."""

    def squared_difference(x: Column, y: Column) -> Column:
        difference = x.cast("double") - y.cast("double")
        return difference * difference

    if length is not None:
        return sqrt(
            reduce(
                add,
                (
                    squared_difference(left[position], right[position])
                    for position in range(length)
                ),
            )
        )
    return sqrt(
        aggregate(
            zip_with(left, right, squared_difference), lit(0.0), lambda acc, x: acc + x
        )
    )


def drop_position(values: Column, position: Column | int) -> Column:
    """Remove the array element at the zero-based ``position``."""
    return concat(
        F.slice(values, 1, position), F.slice(values, position + 2, array_size(values))
    )


def keep_positions(values: Column, positions: Sequence[int]) -> Column:
    """Select the array elements at the zero-based ``positions``."""
    return array(*[values[position] for position in positions])


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. Spark's ``div`` truncates towards zero instead."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Generate a uniform value in [0, 1) that depends only on ``seed`` and ``keys``, regardless of partitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53
