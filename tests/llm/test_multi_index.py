"""Test the inverted multi-index against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shardlearn.llm import multi_index
from shardlearn.llm.multi_index import MultiIndex
from tests.llm.support import connected_component_roots
from tests.support import override_task_limits, table


def make_embeddings(spark, rows):
    df = table(spark, "vec_id long, embedding array<double>", rows)
    return df.selectExpr("*", "1 AS node", "2 AS digest", "3 AS n_links")


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered_vectors(n_vectors, dim, noise_scale):
    rng = np.random.default_rng(n_vectors)
    centroids = l2_normalise(rng.standard_normal((n_vectors // 4, dim)))
    return rng.choice(centroids, n_vectors) + noise_scale * l2_normalise(
        rng.standard_normal((n_vectors, dim))
    )


def reference_adjacency(vectors):
    return (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def summarise_components(adjacency):
    roots = connected_component_roots(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def test_cells_are_probed_in_distance_order():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.standard_normal((5, 3)), rng.standard_normal((4, 2)))
    vectors = rng.standard_normal((30, 5))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2), axis=1)
    assert np.array_equal(np.column_stack(list(index.nearest_cells(vectors))), expected)


@pytest.mark.parametrize("task_rows", [4096, 100])
def test_near_threshold_pairs_are_found_and_counted_once(spark, monkeypatch, task_rows):
    vectors = clustered_vectors(1200, 24, 0.33)
    indexes = []

    def spy_replace(index, n_probes):
        indexes.append(replace(index, n_probes=n_probes))
        return indexes[-1]

    vectors[800:1000] = vectors[0]
    vectors[1000:] = vectors[1] + 0.01 * vectors[:200]
    monkeypatch.setattr(multi_index, "replace", spy_replace)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    with override_task_limits(spark, task_rows):
        result = multi_index.find_near_duplicates(df, cell_size=8)
        recall = multi_index.measure_recall(df, result)

    probes = indexes[-1].probes(pa.array(vectors.tolist()))
    probed = (probes[:, None, :] == probes[None, :, :1]).any(axis=2)
    adjacency = reference_adjacency(vectors)
    retrieved = adjacency & (probed | probed.T)
    assert sorted(map(tuple, result.collect())) == summarise_components(retrieved)
    assert recall == retrieved[::20].sum() / adjacency[::20].sum()
    assert (
        retrieved[2:800, 2:800].sum() >= 0.95 * adjacency[2:800, 2:800].sum()
        and probed[:800, :800].mean() < 0.25
    )


def near_threshold_pairs(kind, n_pairs, dim=128, rank=32):
    """Generate low-rank vectors, uniform or clustered, where rows 2i and 2i + 1 have cosine similarity 0.90 to 0.92."""
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.standard_normal((n_pairs, rank)))
    directions = rng.standard_normal((n_pairs, rank))
    if kind == "clustered":
        base = l2_normalise(rng.choice(base[:20], n_pairs) + base)
    orthogonal = l2_normalise(
        directions - np.sum(directions * base, axis=1, keepdims=True) * base
    )
    cosines = rng.uniform(0.901, 0.92, (n_pairs, 1))
    pairs = np.stack(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal], axis=1
    ).reshape(-1, rank)
    return pairs @ np.linalg.qr(rng.standard_normal((dim, rank))).Q.T


@pytest.mark.parametrize("kind", ["spread", "clustered"])
@pytest.mark.parametrize("n_codes", [13, 40, 125])
def test_recall_of_pairs_within_data_subspace_across_codebook_sizes(kind, n_codes):
    vectors = near_threshold_pairs(kind, 4000)
    probes = MultiIndex.fit(vectors[:6000], n_codes, 0.9, 0.97).probes(
        pa.array(vectors[6000:].tolist())
    )
    left, right = probes[::2], probes[1::2]
    assert ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean() >= 0.95


def test_low_recall_increases_probe_count(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "_probes_needed", lambda *args: 1)
    df = make_embeddings(
        spark, enumerate(near_threshold_pairs("spread", 1000).tolist())
    )
    assert (
        multi_index.find_near_duplicates(df, n_checks=500).filter("n_links > 0").count()
        >= 0.93 * 2000
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (0, [1.0, 0.0, 0.0, 0.0]),
        (1, [9.0, 3.0, 3.0, 1.0]),
        (2, [9.0, -3.0, -3.0, -1.000001]),
    ]
    assert [
        row.n_links
        for row in sorted(
            multi_index.find_near_duplicates(make_embeddings(spark, rows)).collect()
        )
    ] == [1, 1, 0]


def test_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, -1.0]),
    ]
    edge_cases = [
        (24, [1.0, 1.0, 0.0]),
        (25, [1.0, 1.0, 0.1]),
        (20, [1.0, 1.0]),
        (20, [0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    result = multi_index.find_near_duplicates(
        make_embeddings(spark, [*enumerate(invalid), *valid, *edge_cases])
    )
    expected_2d = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    expected_3d = [(24, 1, 24, True), (25, 1, 24, False)]
    assert (
        sorted(map(tuple, result.collect()))
        == [(n, 0, n, True) for n in range(len(invalid))] + expected_2d + expected_3d
    )


def test_empty_input(spark):
    assert multi_index.find_near_duplicates(make_embeddings(spark, [])).collect() == []
