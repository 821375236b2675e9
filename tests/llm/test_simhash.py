"""Test SimHash grouping and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shardlearn.llm import components, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    by_id,
    documents,
    random_text,
    connected_component_roots,
)
from tests.support import settings, table


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(values, radius):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def test_groups_match_brute_force(spark, either_way):
    base = random_text("base", 600).split()
    edits = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in range(0, 600, 15)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords\n",
        "a b c d",
        "É",
        "é",
        random_text("long", 40_000),
        *edits,
    ]
    rows = [
        *enumerate(texts + ["a copy"] * 40),
        (3, "one"),
        (None, "one"),
        (None, "only without an id"),
        (4, "other"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = connected_component_roots(
        set(fingerprints), close_pairs(set(fingerprints), 2)
    )
    assert len(set(roots.values())) < len(roots)

    def get_min_doc_id(root):
        return min(
            (
                n
                for (n, _), fp in zip(rows, fingerprints)
                if roots[fp] == root and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, fp, get_min_doc_id(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    result = simhash.near_duplicates(documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=by_id) == sorted(expected, key=by_id)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_ball_components_match_pairwise_components(spark, radius):
    rng = random.Random(radius)
    bitmasks = {
        sum(1 << bit for bit in rng.sample(range(42, 64), rng.randrange(7)))
        for _ in range(80)
    }
    values = np.array(sorted(bitmasks), np.uint64).view(np.int64).tolist()
    edges = simhash.find_hamming_ball_links(
        table(spark, "fingerprint long", zip(values)), radius
    ).collect()
    assert connected_component_roots(values, edges) == connected_component_roots(
        values, close_pairs(values, radius)
    )


def test_components_of_chain_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 32)
    chain = random.Random(1).sample(range(-200, 200), 400)
    edges = [*pairwise(chain), *[(1100, leaf) for leaf in range(1000, 1200)]]
    multi_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    with settings(spark, multi_task_conf):
        actual = dict(
            components.connected_components(
                table(spark, "a long, b long", edges)
            ).collect()
        )
    assert actual == connected_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
