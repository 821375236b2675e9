"""Unit tests for batching, count windows, encodings and plateau detection."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shardlearn.operators import batches, encoding, metrics, windows
from shardlearn.operators.encoding import CyclicalEncoding
from shardlearn.operators.windows import CountWindow
from shardlearn.plans.storage import Output
from tests.support import disable_broadcast, settings, table, to_pandas


def make_series(spark, values_by_key):
    rows = [
        (key, index, value)
        for key, values in values_by_key.items()
        for index, value in enumerate(values)
    ]
    return table(spark, "key string, row_id long, x double", rows)


def test_assign_batches_keeps_partial_last_batch(spark):
    df = spark.range(0, 3 * 208, 3).selectExpr("1 AS key", "id")
    sizes = batches.assign_batches(df, ["key"], "id", 100).groupBy("batch_id").count()
    assert sorted(sizes.collect()) == [(0, 100), (1, 100), (2, 8)]


def test_concat_orders_first_batch_before_second(spark):
    first_df = table(spark, "key int, id long", [(1, 90000), (1, 5)])
    second_df = table(spark, "key int, id long", [(1, 5), (1, 1), (2, 7)])
    result = to_pandas(
        batches.concat(first_df, second_df, ["key"], "id"), ["key", "new_pos"]
    )
    assert result.values.tolist() == [
        [1, 5, 0, 0],
        [1, 90000, 0, 1],
        [1, 1, 1, 2],
        [1, 5, 1, 3],
        [2, 7, 1, 0],
    ]


def test_gather_keeps_duplicates_and_flags_unmatched_keys(spark, either_way):
    keys_df = table(
        spark,
        "pick long, id long",
        [(index, 1) for index in range(60)] + [(60, None), (61, 9)],
    )
    gathered = to_pandas(
        batches.gather(
            keys_df, table(spark, "id long, value string", [(1, "a")]), ["id"]
        ),
        "pick",
    )
    assert (
        list(gathered.found) == [True] * 60 + [False] * 2
        and list(gathered.value) == ["a"] * 60 + [None] * 2
    )


def test_rest_label_keeps_rows_with_unlisted_labels(spark):
    df = spark.range(4).selectExpr("int(id) AS label")
    assert [row.label for row in batches.select_labels(df, [3, 1]).collect()] == [1, 3]
    assert [
        row.label
        for row in batches.select_labels(df, [3, batches.REST_LABEL]).collect()
    ] == [-1, -1, -1, 3]


def test_shuffle_depends_on_seed_not_partitioning(spark):
    def get_shuffled_positions(n_partitions, seed):
        df = spark.range(20000, numPartitions=n_partitions).selectExpr(
            "int(id < 0) AS key", "id"
        )
        return list(
            to_pandas(batches.shuffle(df, ["key"], "id", 100, seed), "id").new_pos
        )

    shuffled = get_shuffled_positions(1, seed=1)
    assert (
        sorted(shuffled) == list(range(20000))
        and abs(np.corrcoef(shuffled, range(20000))[0, 1]) < 0.03
    )
    assert (
        shuffled
        == get_shuffled_positions(7, seed=1)
        != get_shuffled_positions(1, seed=2)
    )


@pytest.mark.parametrize("size, batch", [(10, 3), (4, 9), (5, 5), (50, 3)])
def test_memory_states_match_sequential_sliding_window(spark, size, batch):
    stream = list(range(26))
    expected = [stream[:size]]
    for start in range(size, len(stream), batch):
        expected.append((expected[-1] + stream[start : start + batch])[-size:])
    spans = windows.with_memory_span(
        spark.range(26).withColumn("n", lit(26)), "id", "n", CountWindow(size, batch)
    )
    assert (
        list(
            to_pandas(windows.memory_states(spans), "id")
            .groupby("n_added")
            .id.agg(list)
        )
        == expected
    )


@pytest.mark.parametrize(
    "size, batch, n_batches", [(1000, 100, 444), (1000, 500, 89), (500, 500, 90)]
)
def test_batch_count_for_45312_row_stream(spark, size, batch, n_batches):
    assert (
        spark.range(45312)
        .agg(F.max(CountWindow(size, batch).batch_of(col("id"))))
        .first()[0]
        + 1
        == n_batches
    )


def test_expiry_counts_dropped_positions_and_keeps_boundary_rows(spark):
    stream = table(
        spark, "key int, at long", [(1, pos) for pos in (-(2**63), 5, 6, 10, 10)]
    )
    retained = table(
        spark,
        "key int, at long",
        [(1, pos) for pos in (-(2**63), 5, 6, 6, 8, 10, None)] + [(2, 10)],
    )
    assert sorted(
        row.age
        for row in windows.drop_expired_rows(
            retained, stream, ["key"], "at", 5
        ).collect()
    ) == [1, 5, 5]


def test_grid_steps_across_range_partitions(spark):
    values = {
        "uneven": [0, 1, 3, 3],
        "fine": [index / 47 for index in range(48)],
        "continuous": [*range(40), 40.4],
        "constant": [0.0, -0.0, None, math.nan, math.inf],
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = encoding.rank_distinct_values(
            make_series(spark, values), ["key"], ["x"]
        )
        grid_stats = encoding.compute_grid_stats(ranked_df, ["key"]).collect()
    actual = {row.key: (row.n_distinct, row.grid_step) for row in grid_stats}
    assert actual == {
        "uneven": (3, 1),
        "fine": (48, pytest.approx(1 / 47)),
        "continuous": (41, 0),
        "constant": (1, 0),
    }


def test_cyclical_encoding_of_discrete_continuous_and_degenerate_columns(spark):
    values = {
        "week": [1, 2, 3, 2, 1, 0, -1, -2, -3],
        "ranked": [0, 1, 3],
        "free": [1, 1.7, 3],
    }
    phases = {
        "week": (np.array(values["week"]) + 3) / 7,
        "ranked": [0, 1 / 3, 2 / 3],
        "free": [0, 0.35, 1],
    }
    values["one"], phases["one"] = [4, math.nan, None], [0, math.nan, math.nan]
    df = make_series(spark, values)
    with disable_broadcast(spark):
        encoded = to_pandas(
            CyclicalEncoding.fit(df, ["key"], ["x"]).transform(df, "x"), "row_id"
        )
    for key, group in encoded.groupby("key"):
        np.testing.assert_allclose(
            group.x_cos + 1j * group.x_sin,
            np.exp(2j * np.pi * np.array(phases[key])),
            atol=1e-12,
        )
    assert encoded.x_sin[encoded.key == "free"].iloc[-1] == 0


def test_saved_encoding_transforms_new_rows(spark, tmp_path):
    CyclicalEncoding.fit(
        make_series(spark, {"days": [1, 2, 3, 4]}), ["key"], ["x"]
    ).save(Output(spark, str(tmp_path)))
    new_df = make_series(spark, {"days": [2, 2.5], "unknown": [2]})
    encoded = (
        CyclicalEncoding.load(spark, str(tmp_path), ["key"])
        .transform(new_df, "x")
        .orderBy("key", "row_id")
    )
    assert [(row.x_sin, row.x_cos) for row in encoded.collect()] == [
        (1, 0),
        (None, None),
        (None, None),
    ]


def test_finds_plateaus_across_segments_and_gaps(spark, either_way):
    losses = [1 / (1 + min(step, 30)) for step in range(50)] + [0.0]
    df = table(
        spark,
        "run int, epoch int, loss double",
        [(1, 3 * step, loss) for step, loss in enumerate(losses)],
    )
    result = to_pandas(metrics.find_plateaus(df, ["run"]), "epoch")
    expected_changes = (
        [math.nan] * 4
        + [losses[step - 4] / losses[step] - 1 for step in range(4, 50)]
        + [math.nan]
    )
    np.testing.assert_allclose(result.loss_change, expected_changes)
    assert list(np.flatnonzero(result.plateau)) == list(range(34, 50)) and list(
        np.flatnonzero(result.first_stop)
    ) == [34]
