"""Tests for the SVM operators on small datasets, covering both single-task and sharded training."""

import numpy as np
import pytest

from shardlearn.operators.svm import expiring, interior
from shardlearn.operators.svm.interior import Path, solve_central_path
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.operators.svm.machine import fit_svm
from shardlearn.operators.svm.regional import RegionalSvm
from shardlearn.plans.filesystem import BlockStore
from shardlearn.plans.iteration import Block
from shardlearn.plans.storage import Output
from tests import brute_force
from tests.brute_force import assert_optimal, linear, quadratic, rbf
from tests.support import labelled_groups, override_task_limits, to_pandas

RBF_SETTINGS = SvmSettings(Kernel("rbf", gamma=3))
QUADRATIC_SETTINGS = SvmSettings(Kernel("poly", gamma=3, degree=2, coef0=2), cost=100)


def make_noisy_classes(n_rows, seed, width=2):
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, width))
    return (
        features,
        features[:, 0] + features[:, 1] ** 2 + rng.normal(0, 0.15, n_rows) > 0.8,
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="unknown kernel"):
        Kernel("RBF")
    with pytest.raises(ValueError, match="cost"):
        SvmSettings(Kernel("rbf"), cost=0)


@pytest.mark.parametrize("degree, coef0", [(1, 0), (2, 2), (3, 0.5)])
def test_explicit_features_reproduce_the_polynomial_kernel(degree, coef0):
    kernel = Kernel("poly", 3, degree, coef0)
    features = np.random.default_rng(0).normal(size=(6, 4))
    explicit_features = kernel.explicit_features(features)
    assert explicit_features.shape[1] == kernel.explicit_size(4)
    np.testing.assert_allclose(
        explicit_features @ explicit_features.T,
        (3 * features @ features.T + coef0) ** degree,
    )


@pytest.mark.parametrize("cost, weight", [(0.1, 0.2), (10, 1)])
def test_two_point_fit_matches_analytic_solution(cost, weight):
    model = fit_svm(
        SvmSettings(Kernel("linear"), cost),
        np.array([[-1.0], [1.0]]),
        np.array([False, True]),
    )
    assert (model.weights[0], model.bias) == pytest.approx((weight, 0), abs=1e-6)


@pytest.mark.parametrize("scale", [1, 30])
@pytest.mark.parametrize(
    "settings, kernel",
    [(QUADRATIC_SETTINGS, quadratic), (SvmSettings(Kernel("linear")), linear)],
)
def test_fit_is_optimal_on_small_wide_duplicated_and_unscaled_data(
    settings, kernel, scale
):
    rng = np.random.default_rng(0)
    for _ in range(150):
        n_rows = rng.integers(2, 40)
        n_features = rng.choice([1, 2, 5, 50])
        features = scale * rng.integers(5, size=(n_rows, n_features)) / 4
        labels = rng.random(n_rows) < 0.4
        model = fit_svm(settings, features, labels)
        assert_optimal(
            kernel, settings.cost, features, labels, abs(model.coefs), model.bias
        )


def test_path_coefficients_are_independent_of_block_partitioning():
    features, labels = make_noisy_classes(200, 0, width=6)
    full_block = Block(features, labels)
    path = solve_central_path(QUADRATIC_SETTINGS, full_block)
    single_row_coefs = [
        path.coefs(Block(features[[i]], labels[[i]]))[0] for i in range(len(labels))
    ]
    assert single_row_coefs == list(path.coefs(full_block))


def test_path_replays_only_steps_since_last_block_checkpoint(spark, monkeypatch):
    (features, labels), block_store = make_noisy_classes(50, 0), BlockStore(spark)
    steps = solve_central_path(QUADRATIC_SETTINGS, Block(features, labels)).steps
    expected = Path(QUADRATIC_SETTINGS, steps).coefs(Block(features, labels))
    replayed = []
    original_take = interior._RowVariables.take
    monkeypatch.setattr(
        interior._RowVariables,
        "take",
        lambda self, step: replayed.append(original_take(self, step)),
    )
    for n_steps in range(len(steps) + 1):
        replayed.clear()
        coefs = Path(QUADRATIC_SETTINGS, steps[:n_steps]).coefs(
            Block(features, labels, block_store, "block")
        )
        assert len(replayed) <= interior.STEPS_PER_CHECKPOINT < len(steps) / 3
    assert list(coefs) == list(expected)


def make_three_class_blobs(n_rows, seed):
    rng = np.random.default_rng(seed)
    classes = rng.integers(3, size=n_rows)
    return (
        np.eye(3)[classes] + rng.normal(0, 0.12, (n_rows, 3)),
        np.array(["ant", "bee", "cat"])[classes],
    )


def test_reloaded_regional_svm_classifies_held_out_rows(spark, tmp_path):
    features, labels = make_three_class_blobs(150, 0)
    features[:50], labels[:50] = features[0], labels[0]
    train_df, test_df = (
        labelled_groups(spark, {"a": group}, "string")
        for group in ((features, labels), make_three_class_blobs(60, 1))
    )
    RegionalSvm.fit(train_df, ["key"], RBF_SETTINGS, region_size=40).save(
        Output(spark, str(tmp_path))
    )
    predictions = (
        RegionalSvm.load(spark, str(tmp_path), ["key"]).predict(test_df).collect()
    )
    assert len(predictions) == 60 and all(
        row.prediction == row.label for row in predictions
    )


@pytest.mark.parametrize("lead_in_windows", [1, expiring.LEAD_IN_WINDOWS])
def test_segmented_expiring_accuracy_matches_sequential_result(
    spark, monkeypatch, lead_in_windows
):
    """A one-window warm-up is too short to reproduce the correct initial state, so segments must be recomputed."""
    monkeypatch.setattr(expiring, "LEAD_IN_WINDOWS", lead_in_windows)
    features, labels = make_noisy_classes(395, 0)
    labels[100:170] = True
    df = labelled_groups(spark, {"a": (features, labels)})
    stream_df = df.selectExpr("*", "row_id AS position", "row_id div 10 AS step")
    with override_task_limits(spark, 16):
        actual = to_pandas(
            expiring.expiring_accuracy(
                stream_df, ["key"], 35, 10, SvmSettings(RBF_SETTINGS.kernel, 10)
            ),
            "step",
        )
    expected = brute_force.expiring_series(
        rbf(3), 10, np.arange(395), np.arange(395) // 10, features, labels, 35
    )
    np.testing.assert_array_equal(
        actual[["step", "n_rows", "n_correct", "n_support"]], expected
    )
