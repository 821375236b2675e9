"""Test small-world graphs and sharded vector search against a brute-force reference."""

import numpy as np
import pytest

from shardlearn.llm import jobs
from shardlearn.llm.corpus import read_table
from shardlearn.llm.small_world import NO_NEIGHBOR, Graph
from shardlearn.llm.vector_search import VectorIndex
from tests.llm.support import tables_folder
from tests.support import override_task_limits, table


def make_embeddings(spark, rows):
    df = table(spark, "vec_id long, embedding array<double>", rows)
    return df.selectExpr(
        "*",
        *[
            f"'clash' AS {name}"
            for name in ("row_id", "width", "shard", "score", "rank")
        ],
    )


def reference_neighbors(ids, vectors, k=20):
    ids, rows = np.asarray(ids), []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query]).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query][:k]
        rows += [
            (ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(rows)


def compute_recall(actual, expected):
    """Return recall, requiring exact score matches, after asserting that each query has a complete, ranked result."""
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_vectors(kind, n_vectors=3000, dim=32):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((n_vectors, dim))
    if kind == "lengths":
        vectors *= rng.lognormal(0, 1, (n_vectors, 1))
    if kind == "clusters":
        vectors = rng.choice(vectors[:30], n_vectors) + 0.05 * vectors
    if kind == "copies":
        vectors[::3], vectors[1::6] = vectors[0], vectors[1] + 1e-6 * vectors[1::6]
    return vectors


def test_layer_sizes_decrease_and_search_scores_few_nodes(monkeypatch):
    vectors = make_vectors("plain", 6000, 8)
    scored_counts = []
    score_fn = Graph._scores
    original_graph = Graph.build(vectors, degree=8, beam=32)
    graph = Graph.from_flat(vectors, original_graph.flat(), degree=8)
    assert [layer.shape for layer in graph.layers] == [
        (6000, 17),
        (750, 8),
        (93, 8),
        (11, 8),
    ]
    assert all(
        NO_NEIGHBOR <= layer.min() and layer.max() < len(layer)
        for layer in graph.layers
    )
    assert sorted(graph.search(vectors[:1], beam=6000)[0]) == list(range(6000))

    monkeypatch.setattr(
        Graph,
        "_scores",
        lambda *args: scored_counts.append((args[2] != NO_NEIGHBOR).sum())
        or score_fn(*args),
    )
    assert graph.recall(k=10, beam=32, n_probes=100) >= 0.95
    assert sum(scored_counts) < 0.1 * 100 * 6000


@pytest.mark.parametrize("kind", ["plain", "lengths", "clusters", "copies"])
def test_sharded_search_meets_recall_target(spark, kind):
    vectors = make_vectors(kind)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, shard_size=1100)
    queries = df.filter("vec_id % 20 = 0")
    shards = index.shards.select("ids", "recall").collect()
    assert len(shards) == 3 and min(shard.recall for shard in shards) >= 0.97
    assert sorted(vec_id for shard in shards for vec_id in shard.ids) == list(
        range(len(vectors))
    )
    with override_task_limits(spark, 200):
        recall = compute_recall(
            index.search(queries).collect(),
            reference_neighbors(range(len(vectors)), vectors),
        )
    assert recall >= 0.95 and index.measure_recall(queries) == pytest.approx(recall)


def test_saved_index_handles_edge_case_rows(spark, tmp_path):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, [0.0, 9.0]),
        (-21, [1.0, 1.0]),
        (22, [2.0, 0.0]),
    ]
    valid += [(23, [-1.0, 0.0]), (24, [1.0, 1.0, 1.0])]
    df = make_embeddings(spark, [*enumerate(invalid), *valid, (None, [5.0, 5.0])])
    VectorIndex.build(df).shards.write.parquet(str(tmp_path / "index"))
    result = VectorIndex(spark.read.parquet(str(tmp_path / "index"))).search(
        df.filter("vec_id NOT IN (-21, 22)")
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(20, 1, -21, 2.0), (20, 2, 22, 2.0), (20, 3, 23, -1.0)],
        *[(23, 1, -21, -1.0), (23, 2, 20, -1.0), (23, 3, 22, -2.0)],
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        VectorIndex.build(make_embeddings(spark, []))
        .search(make_embeddings(spark, [(0, [1.0])]))
        .collect()
        == []
    )


def test_job_meets_recall_target_on_stored_embeddings(spark):
    ids, vectors = zip(
        *read_table(spark, tables_folder("sf0.1"), "embeddings").collect()
    )
    result = jobs.embedding_search(spark, tables_folder("sf0.1")).collect()
    assert compute_recall(result, reference_neighbors(ids, np.array(vectors))) >= 0.95
