"""Accuracy metrics, candidate ranking, and plateau detection in loss histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    rank,
    row_number,
    when,
)

from shardlearn.operators.windows import CountWindow
from shardlearn.plans.limits import TASK_ROWS
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint


def accuracy(
    predictions: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Compute the row count (named ``count_col``), ``n_correct`` and ``accuracy`` of ``prediction`` per group."""
    counts = predictions.groupBy(*keys).agg(
        count("*").alias(count_col),
        count_if(col("prediction") == col("label")).alias("n_correct"),
    )
    return with_accuracy(counts, count_col)


def with_accuracy(counts: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Add ``accuracy``: ``n_correct`` divided by the column named by ``count_col``."""
    return counts.withColumn("accuracy", col("n_correct") / col(count_col))


def summarise_series(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the batch scores of each accuracy series. ``mean_accuracy`` weights all batches equally."""
    return batches.groupBy(*keys).agg(
        count("*").alias("n_batches"),
        F.sum("n_rows").alias("n_tested"),
        F.sum("n_correct").alias("n_correct"),
        avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
    )


def mark_best(
    candidates: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Add ``best``: true for each group's highest ``n_correct``, breaking ties by ascending ``tie_breakers``."""
    rank_window = Window.partitionBy(*keys).orderBy(desc("n_correct"), *tie_breakers)
    return candidates.withColumn("best", row_number().over(rank_window) == 1)


def with_rank(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``: the 1-based rank in the group by descending ``n_correct``. Ties share a rank and leave gaps."""
    return candidates.withColumn(
        "place", rank().over(Window.partitionBy(*keys).orderBy(desc("n_correct")))
    )


def find_plateaus(
    losses: DataFrame,
    keys: Sequence[str],
    window_size: int = 5,
    min_change: float = 1e-7,
    min_loss: float = 0.0,
) -> DataFrame:
    """Apply the early stopping rule to training histories with one finite ``loss`` per ``epoch``.

    ``loss_change`` is (max - min) / min over the last ``window_size`` losses, if the window is full and all are
    positive. A ``plateau`` is a change of at most ``min_change``. ``first_stop`` marks a run's first epoch that
    is a plateau or has reached ``min_loss``. Long runs are partitioned into overlapping segments.
    """
    segments = CountWindow(window_size, 1).segments(TASK_ROWS.of(losses))
    step = col("step")
    exploded = number_rows(losses, keys, "epoch", "step").withColumn(
        "segment", explode(segments.batches_using(step))
    )

    loss_window = (
        Window.partitionBy(*keys, "segment")
        .orderBy("step")
        .rowsBetween(1 - window_size, 0)
    )
    loss = col("loss").cast("double")
    ranges = exploded.withColumns(
        {"low": F.min(loss).over(loss_window), "high": F.max(loss).over(loss_window)}
    )
    deduplicated = ranges.filter(
        col("segment") == greatest(segments.batch_of(step), lit(0))
    )
    change = when(
        (step >= window_size - 1) & (col("low") > 0),
        expr("try_divide(high - low, low)"),
    )
    is_plateau = coalesce(change <= min_change, lit(False))
    changes = checkpoint(
        deduplicated.select(
            *losses.columns, change.alias("loss_change"), is_plateau.alias("plateau")
        )
    )

    stop_epochs = (
        changes.filter(col("plateau") | (loss <= min_loss))
        .groupBy(*keys)
        .agg(F.min("epoch").alias("stop"))
    )
    joined = Lookup(stop_epochs, keys).join(changes, "left")
    return joined.withColumn("first_stop", col("epoch").eqNullSafe(col("stop"))).drop(
        "stop"
    )
