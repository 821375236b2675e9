"""Test SVM jobs on the stored tables against the optimality conditions and an independent dense solver."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shardlearn.jobs import neighbors, svm
from tests import brute_force
from tests.brute_force import (
    Svm,
    assert_optimal,
    correct_count_bounds,
    linear,
    quadratic,
    rbf,
    sigmoid_kernel,
)
from tests.support import override_task_limits


def load_datasets(tables, class_filter="n_classes = 2", need_test=False):
    """Yield ``(dataset_id, train, test)`` for each dataset with training rows (and test rows, if ``need_test``)."""
    for dataset_id, rows in tables.view(
        "usable_instances", "instance_id", class_filter
    ).groupby("dataset_id"):
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        if len(train) and (len(test) or not need_test):
            yield dataset_id, train, test


def to_features_and_labels(rows):
    return np.stack(rows.features).astype(float), rows.label.to_numpy()


@pytest.mark.parametrize(
    "job, kernel", [(svm.svm_fit_rbf, rbf(3)), (svm.svm_fit_sigmoid, sigmoid_kernel)]
)
def test_kernel_fits_are_optimal(tables, job, kernel):
    result = tables.run(job, "instance_id")
    for dataset_id, train, _ in load_datasets(tables):
        fitted = result[result.dataset_id == dataset_id]
        assert (
            list(fitted.instance_id) == list(train.instance_id)
            and fitted.bias.nunique() == 1
        )
        decisions = assert_optimal(
            kernel, 1, *to_features_and_labels(train), fitted.alpha, fitted.bias.iloc[0]
        )
        np.testing.assert_allclose(fitted.decision, decisions, atol=1e-8)


def test_svm_fit_linear(tables):
    result = tables.run(svm.svm_fit_linear, "dataset_id")
    for row, (dataset_id, train, _) in zip(
        result.itertuples(), load_datasets(tables), strict=True
    ):
        features, labels = to_features_and_labels(train)
        hinge_loss = np.maximum(
            1 - (2 * labels - 1) * (features @ row.weights + row.bias), 0
        ).sum()
        assert (row.dataset_id, row.n_train) == (dataset_id, len(train))
        assert row.objective == pytest.approx(
            row.weights @ row.weights / 2 + hinge_loss, abs=1e-9
        )
        assert row.objective == pytest.approx(
            Svm(linear, 1, features, labels).objective, rel=1e-5
        )


def test_svm_fit_poly(tables):
    result = tables.run(svm.svm_fit_poly, "instance_id")
    assert (result.prediction == (result.decision > 0)).all()
    for dataset_id, train, test in load_datasets(tables, need_test=True):
        expected = Svm(quadratic, 100, *to_features_and_labels(train)).decide(
            to_features_and_labels(test)[0]
        )
        np.testing.assert_allclose(
            result.decision[result.dataset_id == dataset_id], expected, atol=5e-3
        )


def test_svm_fit_multiclass(tables):
    result = tables.run(svm.svm_fit_multiclass, "instance_id")
    for dataset_id, train, test in load_datasets(
        tables, "n_classes > 2", need_test=True
    ):
        rows = result[result.dataset_id == dataset_id]
        pairs = list(combinations(sorted(set(train.label)), 2))
        votes = np.stack(rows.votes)
        min_votes = np.zeros((len(test), train.n_classes.iloc[0]), int)
        for lower, higher in pairs:
            features, labels = to_features_and_labels(
                train[train.label.isin([lower, higher])]
            )
            decisions = Svm(rbf(2), 1, features, labels == higher).decide(
                to_features_and_labels(test)[0]
            )
            min_votes[:, lower] += decisions < -0.02
            min_votes[:, higher] += decisions > 0.02
        assert (votes >= min_votes).all() and set(votes.sum(axis=1)) == set(
            rows.n_models
        ) == {len(pairs)}
        assert (
            votes[np.arange(len(votes)), rows.prediction] == votes.max(axis=1)
        ).all()
        assert set(rows.prediction) <= set(train.label)


def test_svm_fit_incremental(tables):
    result = tables.run(svm.svm_fit_incremental, "instance_id")
    errors = []
    for dataset_id, train, test in load_datasets(tables, need_test=True):
        (features, labels), support_indices = to_features_and_labels(train), np.zeros(
            0, int
        )
        batch_starts = range(0, len(train), max(100, -(-len(train) // 10)))
        for start in batch_starts:
            train_indices = np.concatenate(
                [
                    support_indices,
                    np.arange(len(train))[start : start + batch_starts.step],
                ]
            )
            model = Svm(rbf(4), 10, features[train_indices], labels[train_indices])
            support_indices = train_indices[model.is_support]
        rows = result[result.dataset_id == dataset_id]
        assert set(rows.n_batches) == {len(batch_starts)}
        errors.extend(
            abs(rows.decision - model.decide(to_features_and_labels(test)[0]))
        )
    assert len(errors) == len(result) and np.mean(np.array(errors) <= 0.05) >= 0.98


def test_svm_fit_incremental_multiclass(tables):
    result = tables.run(svm.svm_fit_incremental_multiclass, "instance_id")
    within_tolerance = []
    for dataset_id, train, test in load_datasets(
        tables, "n_classes > 2", need_test=True
    ):
        batch_ids = np.arange(len(train)) // max(100, -(-len(train) // 10))
        classes, models = brute_force.last_pair_fits(
            rbf(4), 10, *to_features_and_labels(train), batch_ids
        )
        for row, features in zip(
            result[result.dataset_id == dataset_id].itertuples(),
            to_features_and_labels(test)[0],
            strict=True,
        ):
            assert (row.n_batches, list(row.model_labels)) == (
                batch_ids[-1] + 1,
                classes,
            )
            votes = [
                pair[int(decision > 0)]
                for pair, decision in zip(combinations(classes, 2), row.decisions)
            ]
            assert row.prediction == max(classes, key=votes.count)
            within_tolerance.append(
                np.allclose(
                    row.decisions,
                    [model.decide(features[None])[0] for model in models],
                    atol=0.05,
                )
            )
    assert len(within_tolerance) == len(result) and np.mean(within_tolerance) >= 0.95

    with_string_labels = tables.view(
        "usable_instances", "instance_id", "n_classes > 2"
    ).astype({"label": str})
    string_label_df = tables.spark.createDataFrame(pa.table(with_string_labels))
    string_label_result = tables.run(
        svm.svm_fit_incremental_multiclass, "instance_id", rows=string_label_df
    )
    assert list(string_label_result.prediction) == list(result.prediction.astype(str))


def test_svm_update_support_vectors(tables):
    result = tables.run(svm.svm_update_support_vectors, "instance_id")
    for dataset_id, train, _ in load_datasets(tables):
        rows, (features, labels) = result[
            result.dataset_id == dataset_id
        ], to_features_and_labels(train)
        is_old = np.arange(len(train)) < len(train) / 2
        is_support = (rows.first_alpha > 0).to_numpy()
        assert (
            list(rows.origin == "old") == list(is_old) == list(rows.first_alpha.notna())
        )
        assert (
            list(rows.second_alpha.notna())
            == list(is_support | ~is_old)
            == list(rows.source_pos.notna())
        )
        assert list(rows.source_pos.dropna()) == [
            *range(is_support.sum()),
            *range((~is_old).sum()),
        ]
        for mask, alphas in (
            (is_old, rows.first_alpha),
            (is_support | ~is_old, rows.second_alpha),
        ):
            if mask.any():
                assert_optimal(
                    quadratic, 100, features[mask], labels[mask], alphas[mask]
                )


def test_svm_parameter_search(tables, tmp_path):
    result = tables.run(
        svm.svm_parameter_search, ["dataset_id", "cost", "gamma"], output=str(tmp_path)
    )
    for dataset_id, train, test in load_datasets(tables, need_test=True):
        rows = result[result.dataset_id == dataset_id]
        assert len(rows) == 6 and list(np.flatnonzero(rows.best)) == [
            rows.n_correct.argmax()
        ]
        for row in rows.itertuples():
            model = Svm(rbf(row.gamma), row.cost, *to_features_and_labels(train))
            min_correct, max_correct = correct_count_bounds(
                model.decide(to_features_and_labels(test)[0]), test.label
            )
            assert (
                row.n_test == len(test) and min_correct <= row.n_correct <= max_correct
            )
    saved = (
        tables.spark.read.parquet(str(tmp_path / "models"))
        .select("dataset_id", "cost", "kernel.gamma")
        .distinct()
    )
    assert (
        sorted(map(list, saved.collect()))
        == result[result.best][["dataset_id", "cost", "gamma"]].values.tolist()
    )


def test_dataset_folder_svm_fit(tables):
    result = tables.run(svm.dataset_folder_svm_fit, "file_path")
    files = tables.view("dataset_folder_load", "row_pos").groupby("file_path")
    for row, (file_path, records) in zip(result.itertuples(), files, strict=True):
        features, labels = to_features_and_labels(records)
        model = Svm(rbf(3), 1, features, labels)
        min_correct, max_correct = correct_count_bounds(model.decide(features), labels)
        assert (row.file_path, row.n_rows, row.n_true) == (
            file_path,
            len(labels),
            labels.sum(),
        )
        assert (
            row.objective == pytest.approx(model.objective, rel=2e-3)
            and min_correct <= row.n_correct <= max_correct
        )


def scorable_lines(lines):
    """Yield ``(line_no, label, features)`` for each line of a file whose non-target cells are all numeric."""

    def parse_number(cell):
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell
        )
        return (
            float(cell)
            if is_decimal and abs(float(cell)) <= float(np.finfo(np.float32).max)
            else None
        )

    header, *records = (
        [cell.strip(" \r") for cell in line.split("\t")] for line in lines.line
    )
    for line_no, cells in zip(lines.line_no[1:], records):
        if any(cells) and len(cells) == len(header):
            label = {0: False, 1: True}.get(
                parse_number(cells.pop(header.index("target")))
            )
            if None not in map(parse_number, cells):
                yield line_no, label, np.float32(list(map(parse_number, cells))).astype(
                    float
                )


def test_dataset_folder_svm_predict(tables):
    result = tables.run(svm.dataset_folder_svm_predict, "line_no")
    lines = tables.query("SELECT * FROM dataset_lines ORDER BY line_no").groupby(
        "file_path"
    )
    files = tables.view("dataset_folder_load", "row_pos").groupby("file_path")
    for (_, scored), (file_path, records) in zip(
        result.groupby("file_path"), files, strict=True
    ):
        line_numbers, labels, features = zip(
            *scorable_lines(lines.get_group(file_path))
        )
        assert (tuple(scored.line_no), tuple(scored.label)) == (line_numbers, labels)
        np.testing.assert_allclose(
            scored.decision,
            Svm(rbf(3), 1, *to_features_and_labels(records)).decide(np.stack(features)),
            atol=5e-3,
        )
    assert list(result.prediction) == list(result.decision > 0)


def test_svm_predict_nearby_approximates_saved_model_decisions(tables, tmp_path):
    approximate = tables.run(
        svm.svm_predict_nearby, "instance_id", output=str(tmp_path)
    )
    exact = tables.run(
        svm.svm_predict_saved, "instance_id", models=f"{tmp_path}/models"
    )
    np.testing.assert_allclose(approximate.decision, exact.decision, rtol=0, atol=0.001)
    assert approximate.n_kernels.sum() < approximate.n_vectors.sum()


def test_knn_svm_predict(tables):
    result = tables.run(neighbors.knn_svm_predict, "instance_id").set_index(
        "instance_id"
    )
    datasets = [
        (train, test)
        for _, train, test in load_datasets(tables, "true", need_test=True)
        if len(train) >= 7
    ]
    assert len(result) == sum(len(test) for _, test in datasets)
    for train, test in datasets:
        (features, labels), queries = (
            to_features_and_labels(train),
            to_features_and_labels(test)[0],
        )
        for instance_id, query, knn_indices in zip(
            test.instance_id,
            queries,
            brute_force.nearest_neighbors(queries, features, 7)[0],
        ):
            min_votes, max_votes = np.zeros(5), np.zeros(5)
            for pair in map(list, combinations(sorted(set(labels[knn_indices])), 2)):
                train_indices = knn_indices[np.isin(labels[knn_indices], pair)]
                (decision,) = Svm(
                    linear, 1, features[train_indices], labels[train_indices] == pair[1]
                ).decide(query[None])
                min_votes[pair] += np.array([-decision, decision]) > 0.02
                max_votes[pair] += np.array([-decision, decision]) >= -0.02
            row = result.loc[instance_id]
            assert (
                row.n_labels == len(set(labels[knn_indices]))
                and row.prediction in labels[knn_indices]
            )
            assert max_votes[row.prediction] >= min_votes.max()


def test_svm_digit_classifier(tables):
    result = tables.run(svm.svm_digit_classifier, "image_id")
    assert list(result.image_id) == list(
        tables.view("usable_digits", "image_id", "split = 'test'").image_id
    )
    assert (result.prediction == result.label).mean() >= 0.89


def test_digit_classifier_is_independent_of_task_size(tables):
    results = []
    for task_rows in (64, 8192):
        with override_task_limits(tables.spark, task_rows):
            results.append(
                tables.run(svm.svm_digit_classifier, "image_id", region_size=400)
            )
    assert results[0].equals(results[1])


def test_saved_models_score_unlabelled_rows(tables, tmp_path):
    result = tables.run(svm.svm_predict_saved, "instance_id", output=str(tmp_path))
    instances = tables.view("shaped_instances", "instance_id")
    n_scored = 0
    for dataset_id, train, _ in load_datasets(tables, "n_classes = 2"):
        group = instances[instances.dataset_id == dataset_id]
        expected = Svm(rbf(3), 1, *to_features_and_labels(train)).decide(
            np.stack(group.features)
        )
        np.testing.assert_allclose(
            result.decision[result.dataset_id == dataset_id], expected, atol=5e-3
        )
        n_scored += len(group)
    assert len(result) == n_scored and list(result.prediction) == list(
        result.decision > 0
    )
    unlabelled_df = tables.spark.read.parquet(
        f"{tables.folder}/instances.parquet"
    ).drop("label", "split")
    rescored = tables.run(
        svm.svm_predict_saved,
        "instance_id",
        models=f"{tmp_path}/models",
        rows=unlabelled_df,
    )
    np.testing.assert_allclose(rescored.values, result.values, atol=1e-12)


def load_feeds(tables):
    return tables.view("stream_dataset_load", "row_pos").rename(
        columns={"feed_id": "key", "row_pos": "position"}
    )
