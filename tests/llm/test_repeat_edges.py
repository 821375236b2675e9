"""Test which texts are re-read to resolve repeat boundaries."""

from shardlearn.llm.repeats import Corpus
from shardlearn.plans.skew import bloom_prefilter
from tests.llm.support import random_text
from tests.llm.test_repeats import (
    reference_repeat_groups,
    collect_repeat_groups,
    random_rows,
)
from tests.support import disable_broadcast


def test_boundaries_within_segments_need_no_text_lookup(spark, monkeypatch):
    passage = random_text("passage", 400)
    lookup_counts = []
    original_excerpts = Corpus.excerpts
    rows = [
        (
            i,
            f"{random_text(f'head{i}', 60)}{i}{passage}{i}{random_text(f'tail{i}', 60)}",
        )
        for i in range(10)
    ]

    def spy_excerpts(corpus, locations):
        lookup_counts.append(locations.count())
        return original_excerpts(corpus, locations)

    monkeypatch.setattr(Corpus, "excerpts", spy_excerpts)
    assert (
        collect_repeat_groups(spark, rows, 200)
        == reference_repeat_groups(rows, 200)
        != []
    )
    assert sum(lookup_counts) == 0


def test_groups_match_reference_without_broadcast(spark):
    with disable_broadcast(spark):
        assert collect_repeat_groups(
            spark, random_rows("ab"), 15
        ) == reference_repeat_groups(random_rows("ab"), 15)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20000).selectExpr("id", "struct(nullif(id, 0) AS number) AS key")
    candidate_ids = {
        row.id
        for row in bloom_prefilter(df, df.filter("id % 10 = 0"), ["key"]).collect()
    }
    assert candidate_ids >= set(range(0, 20000, 10)) and len(candidate_ids) < 2020
