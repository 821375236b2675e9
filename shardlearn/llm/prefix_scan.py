"""Distributed prefix sums and maxima over a whole table, without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, zeroifnull

from shardlearn.plans.ordering import with_range_blocks


def _scan(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute an exclusive scan within each range of rows and combine it with the aggregate of the preceding ranges."""
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    with_ranges = with_range_blocks(df, order_by[:-1], order_by[-1], "_range")
    range_totals = with_ranges.groupBy("_range").agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    range_prefixes = range_totals.withColumns(
        {
            name: aggregate(name).over(preceding_rows.orderBy("_range"))
            for name in values
        }
    )
    local_window = preceding_rows.partitionBy("_range").orderBy(*order_by)
    scan_columns = {
        name: combine(zeroifnull(name), zeroifnull(aggregate(value).over(local_window)))
        for name, value in values.items()
    }
    # The prefix table has one row per partition, so it is small enough to broadcast.
    return (
        with_ranges.join(broadcast(range_prefixes), "_range")
        .withColumns(scan_columns)
        .drop("_range")
    )


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over the preceding rows. The ``order_by`` key must be unique."""
    return _scan(df, order_by, values, F.sum, lambda left, right: left + right)


def with_exclusive_prefix_maxima(
    df: DataFrame, order_by: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add a column for each of ``values`` with its maximum over the preceding rows by ``order_by``, floored at 0."""
    return _scan(df, order_by, values, F.max, greatest)
