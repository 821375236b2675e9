"""Select, batch, window and encode the rows of stored streams and datasets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnull, lit

from shardlearn.functions.vectors import is_finite
from shardlearn.jobs import inputs
from shardlearn.operators import batches, encoding, windows
from shardlearn.operators.windows import CountWindow
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.sources import readings
from shardlearn.sources.instances import DATASET_KEYS, Catalogue
from shardlearn.sources.readings import READING_KEYS, MEASURES, STREAM_KEYS
from shardlearn.sources.tables import read_table


def select_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    positions: batches.Selection = "old_pos >= n_rows div 2",
    mask: batches.Selection = "label = 1",
) -> DataFrame:
    """Select rows from each stream by a range of ``positions`` and by a ``mask``, preserving order.

    Each selection is either a first and last position, or a predicate on a reading's columns, its ``old_pos`` and its
    stream's ``n_rows``. The defaults select the second half of the stream and the price increases, respectively.
    """
    numbered = number_rows(
        inputs.load_all_readings(spark, data_dir),
        STREAM_KEYS,
        "seq",
        "old_pos",
        total="n_rows",
    )
    in_range, in_mask = (
        batches.as_condition(selection, "old_pos") for selection in (positions, mask)
    )
    selected = batches.select_rows(
        numbered, STREAM_KEYS, "old_pos", range=in_range, mask=in_mask
    )
    return selected.select("selection", *READING_KEYS, "old_pos", "new_pos", "label")


def gather_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a new batch from each index list, preserving the list's order and duplicates.

    Writes ``unmatched_picks``: the entries with no matching reading.
    """
    readings_df = inputs.load_all_readings(spark, data_dir).select(
        *READING_KEYS, array(*MEASURES).alias("features"), "label"
    )
    gathered = checkpoint(
        batches.gather(
            read_table(spark, data_dir, "row_picks"), readings_df, READING_KEYS
        )
    )
    Output(spark, output).write(
        "unmatched_picks",
        gathered.filter("NOT found").select("pick_id", "list_id", *READING_KEYS),
    )
    numbered = number_rows(
        gathered.filter("found"), ["list_id"], "pick_id", "new_pos", sparse=True
    )
    return numbered.select(
        "pick_id", "list_id", "new_pos", *READING_KEYS, "features", "label"
    )


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each dataset's test instances to its training instances, preserving order and duplicates."""
    catalogue = Catalogue(spark, data_dir)
    combined = batches.concat(
        catalogue.train(), catalogue.test(), DATASET_KEYS, "row_id"
    )
    return combined.select(
        col("row_id").alias("instance_id"),
        *DATASET_KEYS,
        "side",
        "new_pos",
        "features",
        "label",
    )


def _summarize_groups(rows: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        expr("count_if(label = 1)").alias("n_positive"),
        *[expr(agg_expr).alias(name) for name, agg_expr in extra_aggs.items()],
    )


def divide_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Split each stream into consecutive batches and return summary statistics per batch.

    Writes ``batched_readings``: every reading with its position and batch ID.
    """
    batched = batches.assign_batches(
        inputs.load_all_readings(spark, data_dir), STREAM_KEYS, "seq", batch_size
    )
    return _summarize_groups(
        Output(spark, output).write("batched_readings", batched),
        *STREAM_KEYS,
        "batch_id",
    )


def shuffle_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = 100, seed: int = 0
) -> DataFrame:
    """Shuffle each stream deterministically and split it into fixed-size batches."""
    readings_df = inputs.load_all_readings(spark, data_dir).select(
        *READING_KEYS, "label"
    )
    return batches.shuffle(readings_df, STREAM_KEYS, "seq", batch_size, seed)


def stream_split(
    spark: SparkSession,
    data_dir: str,
    *,
    window_size: int = 1000,
    batch_size: int = 100,
) -> DataFrame:
    """Split each stream's valid readings into an initial window (batch -1) and subsequent batches."""
    labelled = readings.to_labelled_rows(
        inputs.load_valid_readings(spark, data_dir), readings.raw_features()
    )
    batch_id = (
        CountWindow(window_size, batch_size).batch_of(col("row_pos")).alias("batch_id")
    )
    return number_rows(labelled, STREAM_KEYS, "seq", "row_pos").select(
        *READING_KEYS, "row_pos", batch_id, "features", "label"
    )


def stream_batch_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    window_size: int = 1000,
    batch_size: int = 100,
) -> DataFrame:
    """Compute the row count, feature means and positive label rate of each ``stream_split`` batch to show drift."""
    batched = stream_split(
        spark, data_dir, window_size=window_size, batch_size=batch_size
    )
    return batches.profile_batches(
        batched, [*STREAM_KEYS, "batch_id"], n_features=1 + len(readings.LEVELS)
    )


def sliding_window(
    spark: SparkSession,
    data_dir: str,
    *,
    window_size: int = 1000,
    batch_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Slide a window over each stream one batch at a time and return summary statistics per window state.

    Writes ``memory_rows``: one row per reading, with the first and last window state that contain it.
    ``windows.memory_states`` expands that table into the rows of every state.
    """
    readings_df = inputs.load_valid_readings(spark, data_dir).select(
        *READING_KEYS, readings.WEEKDAY, *readings.LEVELS, "label"
    )
    numbered = number_rows(readings_df, STREAM_KEYS, "seq", "row_pos", total="length")
    spans = windows.with_memory_span(
        numbered, "row_pos", "length", CountWindow(window_size, batch_size)
    )
    states = windows.memory_states(
        Output(spark, output).write("memory_rows", spans.drop("length"))
    )
    return _summarize_groups(states, *STREAM_KEYS, "n_added", mean_c5="avg(c5)")


def expire_by_age(
    spark: SparkSession, data_dir: str, *, window_size: int = 1000
) -> DataFrame:
    """Compute the age of rows retained by learners relative to their stream's latest row, and drop expired rows."""
    readings_df = read_table(spark, data_dir, "stream_readings").select(*READING_KEYS)
    unexpired = windows.drop_expired_rows(
        read_table(spark, data_dir, "row_picks"),
        readings_df,
        STREAM_KEYS,
        "seq",
        window_size,
    )
    return unexpired.select("pick_id", "list_id", *READING_KEYS, "age")


def discrete_step(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Detect whether values lie on a regular grid and report the step size, per stream and column."""
    readings_df = read_table(spark, data_dir, "stream_readings")
    grid_stats = encoding.compute_grid_stats(
        encoding.rank_distinct_values(readings_df, STREAM_KEYS, columns), STREAM_KEYS
    )
    stream_columns = (
        readings_df.select(*STREAM_KEYS)
        .distinct()
        .withColumn("column_name", explode(lit(list(columns))))
    )
    joined = stream_columns.join(grid_stats, [*STREAM_KEYS, "column_name"], "left")
    return joined.select(*STREAM_KEYS, "column_name", "n_distinct", "grid_step").fillna(
        0, ["n_distinct", "grid_step"]
    )


def cyclical_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("c3", "c5"),
    output: str | None = None,
) -> DataFrame:
    """Apply a cyclical (sine and cosine) encoding to the columns, fitted per stream.

    Saves the fitted encodings so they can be loaded with ``CyclicalEncoding.load`` and applied to new rows.
    """
    encoder = encoding.CyclicalEncoding.fit(
        read_table(spark, data_dir, "stream_readings"), STREAM_KEYS, columns
    )
    saved_encoder = encoder.save(Output(spark, output))
    readings_df = inputs.load_all_readings(spark, data_dir).select(
        *READING_KEYS, *columns
    )
    return saved_encoder.transform(readings_df, *columns).drop(*columns)


def cyclical_encode_later_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("c3", "c5"),
    output: str | None = None,
) -> DataFrame:
    """Fit cyclical encodings on the first half of each stream, save them, and apply them to the second half.

    ``<column>_unseen`` flags finite values that a discrete encoding did not see during fitting.
    """
    writer = Output(spark, output)
    readings_df = inputs.load_all_readings(spark, data_dir).select(
        *READING_KEYS, *columns
    )
    numbered = checkpoint(
        number_rows(readings_df, STREAM_KEYS, "seq", "row_pos", total="n_rows")
    )
    encoding.CyclicalEncoding.fit(
        numbered.filter("2 * row_pos < n_rows"), STREAM_KEYS, columns
    ).save(writer)
    saved_encoder = encoding.CyclicalEncoding.load(spark, writer.folder, STREAM_KEYS)
    output_columns = [
        (
            f"{name}_sin",
            f"{name}_cos",
            (is_finite(name) & isnull(f"{name}_sin")).alias(f"{name}_unseen"),
        )
        for name in columns
    ]
    return saved_encoder.transform(
        numbered.filter("2 * row_pos >= n_rows"), *columns
    ).select(*READING_KEYS, *chain(*output_columns))
