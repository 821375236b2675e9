"""Test cascade network jobs on the stored tables using a brute-force reference and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from shardlearn.jobs import networks
from tests.brute_force import CascadeNetwork
from tests.support import override_task_limits, to_pandas


def is_well_formed(row):
    def is_valid_unit(unit, n_inputs):
        if unit is None or unit["weights"] is None or len(unit["weights"]) != n_inputs:
            return False
        return np.isfinite(np.array([unit["bias"], *unit["weights"]], float)).all()

    hidden = row.hidden_units
    outputs = row.output_units
    return (
        hidden is not None
        and outputs is not None
        and len(outputs) == (1 if row.n_classes == 2 else row.n_classes)
        and all(
            is_valid_unit(unit, row.n_features + index)
            for index, unit in enumerate(hidden)
        )
        and all(unit["transfer"] in ("sigmoid", "tanh") for unit in hidden)
        and all(is_valid_unit(unit, row.n_features + len(hidden)) for unit in outputs)
    )


@pytest.fixture
def stored(tables):
    rows = tables.query(
        "SELECT * FROM cascade_networks JOIN datasets USING (dataset_id) ORDER BY network_id"
    )
    return [row for row in rows.itertuples() if is_well_formed(row)]


def test_cascade_score(tables, stored, tmp_path):
    result = tables.run(
        networks.cascade_score, ["network_id", "instance_id"], output=str(tmp_path)
    )
    instances = tables.view("shaped_instances", "instance_id")
    n_scored = 0
    for row in stored:
        group = instances[instances.dataset_id == row.dataset_id]
        scored = result[result.network_id == row.network_id]
        if len(row.hidden_units) and len(group):
            network = CascadeNetwork(row.hidden_units, row.output_units)
            features = np.stack(group.features)
            hidden, probabilities = network.forward(features)
            np.testing.assert_allclose(
                np.stack(scored.hidden_values), hidden, atol=1e-12
            )
            np.testing.assert_allclose(
                np.stack(scored.probabilities), probabilities, atol=1e-12
            )
            assert list(scored.prediction) == list(network.predict(features))
            n_scored += len(group)
    assert len(result) == n_scored
    quarantined_ids = {
        row.network_id
        for row in tables.spark.read.parquet(str(tmp_path / "quarantine")).collect()
    }
    all_ids = set(tables.query("SELECT network_id FROM cascade_networks").network_id)
    assert quarantined_ids == all_ids - {row.network_id for row in stored}


def test_linear_score(tables, stored):
    result = tables.run(networks.linear_score, ["network_id", "instance_id"])
    instances = dict(
        list(tables.view("shaped_instances", "instance_id").groupby("dataset_id"))
    )
    expected = []
    for row in stored:
        if not len(row.hidden_units) and row.dataset_id in instances:
            expected.extend(
                CascadeNetwork([], row.output_units).forward(
                    np.stack(instances[row.dataset_id].features)
                )[1]
            )
    np.testing.assert_allclose(
        np.concatenate(result.probabilities), np.concatenate(expected), atol=1e-12
    )


def test_network_evaluate(tables, stored):
    instances = tables.view("usable_instances", "instance_id")
    expected = []
    for row in stored:
        network = CascadeNetwork(row.hidden_units, row.output_units)
        for split, group in instances[instances.dataset_id == row.dataset_id].groupby(
            "split"
        ):
            features = np.stack(group.features)
            labels = group.label.to_numpy()
            n_correct = (network.predict(features) == labels).sum()
            expected.append(
                (
                    row.network_id,
                    split,
                    len(group),
                    n_correct,
                    n_correct / len(group),
                    network.loss(features, labels),
                )
            )
    result = tables.run(networks.network_evaluate, ["network_id", "split"])
    pd.testing.assert_frame_equal(
        result, pd.DataFrame(expected, columns=result.columns), rtol=1e-10
    )


def test_cascade_grow(tables, stored, tmp_path):
    result = tables.run(networks.cascade_grow, "network_id", output=str(tmp_path))
    saved = tables.spark.read.parquet(str(tmp_path / "networks"))
    assert (
        saved.dtypes
        == tables.spark.read.parquet(f"{tables.folder}/cascade_networks.parquet").dtypes
    )
    for old, new, reloaded in zip(
        stored,
        result.itertuples(),
        to_pandas(saved, "network_id").itertuples(),
        strict=True,
    ):
        assert (new.n_units, new.n_inputs) == (
            len(old.hidden_units) + 1,
            old.n_features + len(old.hidden_units),
        )
        assert len(set(new.new_weights)) == new.n_inputs
        assert abs(new.new_weights).max() <= np.sqrt(6 / (new.n_inputs + 1))
        assert [list(weights) for weights in new.output_weights] == [
            [*unit["weights"], 0] for unit in old.output_units
        ]
        features = np.random.default_rng(0).random((5, old.n_features))
        before, after = (
            CascadeNetwork(row.hidden_units, row.output_units).forward(features)[1]
            for row in (old, reloaded)
        )
        np.testing.assert_allclose(after, before, rtol=1e-12)


@pytest.mark.parametrize(
    "job, min_units, frozen, transfer",
    [
        (networks.network_fit, 0, False, None),
        (networks.network_fit_frozen, 1, True, None),
        (networks.network_fit_custom_transfer, 1, False, "softsign"),
    ],
)
def test_training_losses_match_brute_force(
    tables, stored, job, min_units, frozen, transfer
):
    train = tables.view("usable_instances", "instance_id", "split = 'train'")
    expected = []
    for row in stored:
        group = train[train.dataset_id == row.dataset_id]
        if len(group) and len(row.hidden_units) >= min_units:
            network = CascadeNetwork(row.hidden_units, row.output_units, transfer)
            losses = network.train(
                np.stack(group.features), group.label.to_numpy(), 5, 0.01, frozen
            )
            expected += [
                (row.network_id, epoch, loss) for epoch, loss in enumerate(losses)
            ]
    np.testing.assert_allclose(
        tables.run(job, ["network_id", "epoch"]).values, expected, rtol=1e-8
    )


def test_extends_stored_networks_with_custom_transfer_function(tables, stored):
    result = tables.run(
        networks.cascade_extend_custom_transfer, "network_id"
    ).set_index("network_id")
    train = tables.view("usable_instances", "instance_id", "split = 'train'")
    trained = [row for row in stored if row.dataset_id in train.dataset_id.values]
    assert list(result.index) == [row.network_id for row in trained]
    assert (
        np.mean([row.losses[-1] < row.first_loss for row in result.itertuples()]) >= 0.8
    )
    for row in trained[:12]:
        group = train[train.dataset_id == row.dataset_id]
        actual = result.loc[row.network_id]
        train_data, hidden, outputs = (
            (np.stack(group.features), group.label.to_numpy()),
            list(row.hidden_units),
            row.output_units,
        )
        losses = [CascadeNetwork(hidden, outputs).loss(*train_data)]
        for weights in actual.start_weights:
            hidden.append({"transfer": "softsign", "weights": weights, "bias": 0.0})
            outputs = [unit | {"weights": [*unit["weights"], 0]} for unit in outputs]
            network = CascadeNetwork(hidden, outputs)
            for frozen in (True, False)[len(hidden) == 1 :]:
                losses += network.train(*train_data, 5, 0.01, frozen)[1:]
            for unit, parameters in zip(
                hidden + outputs, np.split(network.parameters, network.starts[1:])
            ):
                unit.update(bias=parameters[0], weights=parameters[1:])
        assert actual.n_units == len(hidden)
        np.testing.assert_allclose(
            [actual.first_loss, *actual.losses], losses, rtol=1e-7
        )


def test_digit_classifier_is_independent_of_task_size(tables):
    parameters = {
        "n_units": 1,
        "transfer": networks.SOFTSIGN,
        "training": networks.FINE_TUNING,
    }
    baseline = tables.run(networks.cascade_digit_classifier, "image_id", **parameters)
    with override_task_limits(tables.spark, 512):
        sharded = tables.run(
            networks.cascade_digit_classifier, "image_id", **parameters
        )
    np.testing.assert_allclose(
        np.stack(sharded.probabilities), np.stack(baseline.probabilities), atol=1e-8
    )


def test_dataset_folder_cascade_fit(tables, tmp_path):
    result = tables.run(
        networks.dataset_folder_cascade_fit,
        ["file_path", "phase"],
        output=str(tmp_path),
    )
    records = tables.view("dataset_folder_load", "row_pos").groupby("file_path")
    saved = to_pandas(
        tables.spark.read.parquet(str(tmp_path / "networks")), "file_path"
    )
    assert list(saved.file_path) == list(records.groups)
    improved = []
    for row in saved.itertuples():
        phases = result[result.file_path == row.file_path]
        group = records.get_group(row.file_path)
        assert list(phases.n_units) == [0, 1, 2, 2, 3, 3, 4, 4] and set(
            phases.n_rows
        ) == {len(group)}
        assert list(phases.frozen) == [
            False,
            False,
            True,
            False,
            True,
            False,
            True,
            False,
        ]
        losses = list(phases.losses)
        assert max(map(len, losses)) <= 11
        assert all(
            current[0] == pytest.approx(previous[-1])
            for previous, current in zip(losses, losses[1:])
        )
        final_loss = CascadeNetwork(row.hidden_units, row.output_units).loss(
            np.stack(group.features), group.label.to_numpy(int)
        )
        assert losses[-1][-1] == pytest.approx(final_loss, rel=1e-5)
        improved.append(losses[-1][-1] < losses[0][0])
    assert np.mean(improved) >= 0.95


@pytest.mark.parametrize(
    "job, classes, floor",
    [
        (networks.cascade_fit_binary, "n_classes = 2", 0.78),
        (networks.cascade_fit_multiclass, "n_classes > 2", 0.68),
    ],
)
def test_cascade_fit_meets_min_held_out_accuracy(tables, tmp_path, job, classes, floor):
    result = tables.run(job, "instance_id", output=str(tmp_path))
    instances = tables.view("usable_instances", "instance_id", classes)
    trainable = instances.dataset_id.isin(
        instances.dataset_id[instances.split == "train"]
    )
    test = instances[trainable & (instances.split == "test")]
    assert list(result.instance_id) == list(test.instance_id)
    assert (result.prediction == result.label).mean() >= floor
    for row in to_pandas(
        tables.spark.read.parquet(str(tmp_path / "networks")), "dataset_id"
    ).itertuples():
        if len(group := test[test.dataset_id == row.dataset_id]):
            reloaded_predictions = CascadeNetwork(
                row.hidden_units, row.output_units
            ).predict(np.stack(group.features))
            assert list(result.prediction[result.dataset_id == row.dataset_id]) == list(
                reloaded_predictions
            )


def test_cascade_digit_classifier(tables):
    result = tables.run(networks.cascade_digit_classifier, "image_id")
    assert list(result.image_id) == list(
        tables.view("usable_digits", "image_id", "split = 'test'").image_id
    )
    probabilities = np.stack(result.probabilities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(probabilities.argmax(axis=1)) == list(result.prediction)
    assert (result.prediction == result.label).mean() >= 0.8
