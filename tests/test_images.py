"""Unit tests for image expressions, exact-count noise, Hopfield memories and template matching."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shardlearn.functions import images
from shardlearn.operators import hopfield, noise, templates
from shardlearn.operators.hopfield import HopfieldMemory
from tests import brute_force
from tests.support import bit_matrix, bit_strings, table, to_pandas

PATTERNS = ["1100", "1011", "1010", "1000"]


@pytest.mark.parametrize(
    "height, width, resolution", [(1, 1, 3), (2, 7, 4), (9, 3, 2), (4, 4, 4)]
)
def test_resize_and_tensor_round_trip(spark, height, width, resolution):
    image = np.random.default_rng(0).random((height, width))
    pixels = col("pixels")
    shape = (lit(height), lit(width))
    tensor = images.to_tensor(pixels, *shape)
    df = table(spark, "pixels array<double>", [(image.ravel(),)])
    result_df = df.select(
        images.resize(pixels, *shape, resolution), tensor, images.from_tensor(tensor)
    )
    resized, nested, flat = result_df.first()
    np.testing.assert_allclose(resized, brute_force.resize(image, resolution).ravel())
    assert nested == [image.tolist()] and flat == list(image.ravel())


@pytest.mark.parametrize(
    "width, ratio, kept",
    [(8, 0.25, 6), (22, 0.25, 16), (2, 0.25, 2), (5, 0, 5), (5, 1, 0)],
)
def test_mask_right(spark, width, ratio, kept):
    bits = lit("1" * width * 3)
    masked = images.mask_right(bits, lit(width), ratio)
    expected = ("1" * kept).ljust(width, "0") * 3
    assert spark.range(1).select(
        masked, images.hamming_distance(bits, masked)
    ).first() == (expected, 3 * (width - kept))


def test_sample_counts_per_pool_is_exact_and_hypergeometric():
    rng = np.random.default_rng(0)
    draws = np.array(
        [
            noise.sample_counts_per_pool(np.array([10, 30, 60]), 40, rng)
            for _ in range(4000)
        ]
    )
    assert set(draws.sum(axis=1)) == {40}
    np.testing.assert_allclose(draws.mean(axis=0), [4, 12, 24], rtol=0.03)
    np.testing.assert_allclose(
        draws.var(axis=0), 40 * np.array([0.09, 0.21, 0.24]) * 60 / 99, rtol=0.1
    )
    assert (
        noise.sample_counts_per_pool(np.full(1000, 10**12), 10**14 + 1, rng).sum()
        == 10**14 + 1
    )


@pytest.mark.parametrize("fan_out", [noise.FAN_OUT, 2])
def test_noise_is_exact_per_group_and_independent_of_partitioning(
    spark, monkeypatch, fan_out
):
    def allocate_with_fan_out_check(shards, allocate=noise._share_out):
        if shards.num_rows > fan_out:
            raise ValueError("one task holds too many shard sizes")
        return allocate(shards)

    monkeypatch.setattr(noise, "FAN_OUT", fan_out)
    monkeypatch.setattr(noise, "_share_out", allocate_with_fan_out_check)

    def run_add_noise(n_partitions, seed):
        patterns_df = spark.range(1510, numPartitions=n_partitions).selectExpr(
            "CASE WHEN id < 1 THEN 'a' WHEN id < 4 THEN 'b' ELSE 'hot' END AS key",
            "id AS row_id",
            "'10011' AS bits",
        )
        return to_pandas(noise.add_noise(patterns_df, ["key"], 0.1, seed), "row_id")

    noisy = run_add_noise(1, seed=3)
    assert noisy.groupby("key").n_flipped.sum().to_dict() == {
        "a": 0,
        "b": 2,
        "hot": 753,
    }
    assert list(
        (bit_matrix(noisy.bits) != bit_matrix(noisy.noisy)).sum(axis=1)
    ) == list(noisy.n_flipped)
    assert noisy.equals(run_add_noise(5, seed=3)) and not noisy.equals(
        run_add_noise(1, seed=4)
    )


@pytest.mark.parametrize(
    "patterns, expected",
    [
        (
            ["1111", "1111", "1101", "1001"],
            [[0, 0.5, 0, 1], [0.5, 0, 0.5, 0.5], [0, 0.5, 0, 0], [1, 0.5, 0, 0]],
        ),
        (
            ["1101", "1100", "1001", "1000"],
            [[0, 0, -1, 0], [0, 0, 0, 0], [-1, 0, 0, 0], [0, 0, 0, 0]],
        ),
        (
            PATTERNS,
            [
                [0, -0.5, 0, -0.5],
                [-0.5, 0, -0.5, 0],
                [0, -0.5, 0, 0.5],
                [-0.5, 0, 0.5, 0],
            ],
        ),
    ],
)
def test_hopfield_weights_match_known_values(patterns, expected):
    assert HopfieldMemory.of(bit_matrix(patterns)).weights().tolist() == expected


def test_hopfield_handles_zero_sums_and_cycles():
    memory = HopfieldMemory.of(bit_matrix(PATTERNS))
    assert memory.update(np.array([[-1.0, -1, 1, 1]])).tolist() == [[0, 0, 1, 1]]
    assert bit_strings(memory.update(bit_matrix(["0101"]))) == ["0111"]
    states, n_updates, unconverged = memory.recall(bit_matrix(["1011", "0100"]))
    assert (bit_strings(states), list(n_updates), list(unconverged)) == (
        ["1011", "1101"],
        [1, 3],
        [False, True],
    )


def test_hopfield_update_treats_rounding_error_as_zero():
    memory = HopfieldMemory.of(np.array([[0.1, 0.3, 0.3], [0.7, 0.2, 0.2]]))
    assert memory.update(np.array([[0.37, 0.9, -0.9]]))[0, 0] == 0


def test_recall_from_reloaded_memories_matches_brute_force(spark, either_way, tmp_path):
    rng = np.random.default_rng(1)
    groups = {"few": rng.random((3, 20)) < 0.5, "hot": rng.random((200, 20)) < 0.5}
    rows = [
        (key, index, bits)
        for key, patterns in groups.items()
        for index, bits in enumerate(bit_strings(patterns))
    ]
    patterns = table(spark, "key string, row_id long, bits string", rows)
    hopfield.store(patterns, ["key"], "bits").write.parquet(str(tmp_path / "memories"))
    memories = spark.read.parquet(str(tmp_path / "memories"))
    recalled = hopfield.recall_groups(patterns, "bits", memories, ["key"]).collect()
    assert len(recalled) == len(rows)
    for row in recalled:
        signs = 2 * groups[row.key] - 1
        state, *convergence_info = brute_force.hopfield_recall(
            brute_force.hopfield_weights(signs), signs[row.row_id]
        )
        assert [row.recalled, row.n_updates, row.unsettled] == [
            *bit_strings([state]),
            *convergence_info,
        ]


def test_match_prefers_last_duplicate_template(spark):
    templates_df = table(
        spark,
        "template_id long, bits string, label int",
        [(1, "10", 2), (2, "01", 8), (3, "10", 5)],
    )
    queries_df = table(spark, "id int, bits string", [(0, "01"), (1, "10"), (2, "11")])
    matched_df = (
        templates.match(queries_df, templates_df)
        .orderBy("id")
        .select("matched", "template_id", "prediction")
    )
    assert matched_df.collect() == [(True, 2, 8), (True, 3, 5), (False, None, -1)]


def test_templates_are_averaged_before_thresholding_and_ties_use_last_class(spark):
    rows = [(5, 2, [1.0, 0.0, 0.9]), (6, 2, [0.0, 0.9, 0.9]), (1, 8, [0.5, 0.0, 1.0])]
    train = table(spark, "image_id long, label int, pixels array<float>", rows)
    model, untrained = templates.fit_models(train, [((2, 8), 0.5), ((3, 4), 0.5)])
    assert (model.classes, model.templates) == ([8, 2], ["101", "101"])
    assert templates.models_from_table(
        templates.models_to_table(spark, [model, untrained])
    ) == [model, untrained]
    assert templates.classify(train.filter("label = 8"), model).first().prediction == 2
    assert {
        row.prediction for row in templates.classify(train, untrained).collect()
    } == {templates.NO_MATCH}
