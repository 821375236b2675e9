"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.functions.nearest import majority_vote, find_k_nearest
from shardlearn.jobs.neighbors import (
    classify_unlabelled_rows,
    dataset_folder_cross_validate,
    knn_digit_outliers,
    knn_digit_predict,
    knn_join_approx,
)
from shardlearn.operators import cells
from shardlearn.operators.cells import build_cells
from tests import brute_force
from tests.support import labelled_groups, override_task_limits, to_pandas


@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1e-100, 1.0, 1e100]),
    st.sampled_from([0.0, 1e9]),
)
def test_block_search_is_exact_with_ties_and_at_any_scale(
    seed, n_points, n_features, k, scale, offset
):
    rng = np.random.default_rng(seed)
    points, queries = (
        (rng.integers(4, size=(n, n_features)) / 7 + offset) * scale
        for n in (n_points, 20)
    )
    queries[0] *= 1e20
    for actual, expected in zip(
        find_k_nearest(queries, points, k),
        brute_force.nearest_neighbors(queries, points, k),
    ):
        np.testing.assert_array_equal(actual, expected)


@given(st.lists(st.sampled_from("abc"), min_size=1, max_size=9))
def test_majority_vote_breaks_ties_by_first_label_to_reach_max_count(labels):
    assert majority_vote(np.array([labels]))[0] == brute_force.first_to_top_count(
        labels
    )
    assert majority_vote(np.array([[1, 2, 2, 1]]))[0] == 2


def test_cell_size_is_bounded_and_routing_prunes_only_irrelevant_cells(spark):
    features = np.random.default_rng(0).random((1500, 2)) ** 3
    df = labelled_groups(spark, {"a": (features, [True] * 1500)})
    index, points_df = build_cells(df, ["key"], target_rows=60, max_rows=70)
    cell_ids = to_pandas(points_df, "row_id").cell
    assert (
        cell_ids.value_counts().max() <= 70
        and index.centres.select("depth").distinct().count() > 1
    )
    routes = index.route(
        df.filter("row_id < 100").selectExpr("*", "0.02d AS reach")
    ).toPandas()
    assert len(routes) < 100 * cell_ids.nunique() / 4
    for row_id, query_routes in routes.groupby("row_id"):
        assert set(
            cell_ids[np.linalg.norm(features - features[row_id], axis=1) <= 0.02]
        ) <= set(query_routes.cell)


def test_approximate_search_has_high_recall_and_exact_distances(tables):
    digits = tables.view("usable_digits", "image_id")
    test, train = (digits[digits.split == split] for split in ("test", "train"))
    distances = np.sqrt(
        brute_force.squared_distances(
            *(np.stack(pdf.pixels).astype(float) for pdf in (test, train))
        )
    )
    result = tables.run(
        knn_join_approx, ["image_id", "neighbor_pos"], cell_size=len(train) // 36
    )
    with override_task_limits(tables.spark, 32):
        assert result.equals(
            tables.run(
                knn_join_approx,
                ["image_id", "neighbor_pos"],
                cell_size=len(train) // 36,
            )
        )
    indices = np.searchsorted(train.image_id, result.neighbor_id).reshape(len(test), 10)
    exact_distances = np.take_along_axis(distances, indices, axis=1)
    np.testing.assert_allclose(result.distance, exact_distances.ravel())
    assert (np.diff(exact_distances) >= 0).all() and (
        np.diff(np.sort(indices)) > 0
    ).all()
    assert (exact_distances <= np.sort(distances)[:, [9]]).mean() >= 0.95


def test_digit_knn_is_exact_and_prunes_most_distance_computations(tables, tmp_path):
    digits = tables.view("usable_digits", "image_id")
    test, train = (digits[digits.split == split] for split in ("test", "train"))
    indices, distances = brute_force.nearest_neighbors(
        *(np.stack(pdf.pixels).astype(float) for pdf in (test, train)), 10
    )
    labels = train.label.to_numpy()[indices]
    with override_task_limits(tables.spark, len(train) // 2 + 1):
        predictions = tables.run(knn_digit_predict, "image_id")
        knn_digit_outliers(tables.spark, tables.folder, output=str(tmp_path))
    outliers = to_pandas(tables.spark.read.parquet(f"{tmp_path}/outliers"), "image_id")
    assert list(predictions.prediction) == list(
        map(brute_force.first_to_top_count, labels)
    )
    assert list(predictions.nearest_id) == list(
        train.image_id.to_numpy()[indices[:, 0]]
    )
    np.testing.assert_array_equal(
        outliers[["nearest_distance", "kth_distance"]], distances[:, [0, -1]]
    )
    assert list(outliers.n_agreeing) == list(
        (labels == test.label.to_numpy()[:, None]).sum(axis=1)
    )
    assert outliers.n_skipped.mean() > len(train) / 2


def test_unsplittable_cell_raises(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_DEPTH", 1)
    with pytest.raises(ValueError, match="together"):
        build_cells(
            labelled_groups(spark, {"a": (np.ones((9, 2)), [True] * 9)}),
            ["key"],
            target_rows=2,
            max_rows=4,
        )


def test_classifies_rows_with_missing_or_invalid_labels(tables):
    result = tables.run(classify_unlabelled_rows, "instance_id")
    queries = tables.view(
        "shaped_instances",
        "instance_id",
        "coalesce(label NOT BETWEEN 0 AND n_classes - 1, true)",
    )
    train = tables.view("usable_instances", "instance_id", "split = 'train'")
    assert len(result) and list(result.instance_id) == list(queries.instance_id)
    for query, row in zip(queries.itertuples(), result.itertuples()):
        subset = train[train.dataset_id == query.dataset_id]
        assert row.n_train == len(subset)
        assert (np.isnan(row.knn_prediction), np.isnan(row.svm_prediction)) == (
            len(subset) < 10,
            len(subset) < 7,
        )
        if len(subset) >= 10:
            (neighbor_indices,), _ = brute_force.nearest_neighbors(
                query.features[None], np.stack(subset.features), 10
            )
            assert row.knn_prediction == brute_force.first_to_top_count(
                subset.label.to_numpy()[neighbor_indices]
            )
            assert row.svm_prediction in subset.label.to_numpy()[neighbor_indices[:7]]


def test_cross_validation_trains_on_out_of_fold_rows_per_file(tables, tmp_path):
    folds = ["row_pos % 5 = 3", (2, 40), "row_pos > 6"]
    expected = []
    small_folds = []
    for path, pdf in tables.view("dataset_folder_load", "row_pos").groupby("file_path"):
        features = np.stack(pdf.features).astype(float)
        labels = pdf.label.to_numpy()
        row_pos = pdf.row_pos.to_numpy()
        for fold, is_test in enumerate(
            [row_pos % 5 == 3, (row_pos >= 2) & (row_pos <= 40), row_pos > 6]
        ):
            if (~is_test).sum() < 10:
                small_folds.append((path, fold, (~is_test).sum()))
            elif is_test.any():
                votes = labels[~is_test][
                    brute_force.nearest_neighbors(
                        features[is_test], features[~is_test], 10
                    )[0]
                ]
                is_correct = np.equal(
                    list(map(brute_force.first_to_top_count, votes)), labels[is_test]
                )
                expected.append(
                    (
                        path,
                        fold,
                        (~is_test).sum(),
                        is_test.sum(),
                        is_correct.sum(),
                        is_correct.mean(),
                    )
                )
    result = dataset_folder_cross_validate(
        tables.spark, tables.folder, folds=folds, output=str(tmp_path)
    )
    assert sorted(result.collect()) == expected
    assert (
        sorted(tables.spark.read.parquet(f"{tmp_path}/small_folds").collect())
        == small_folds
    )
