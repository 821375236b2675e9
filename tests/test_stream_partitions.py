"""Tests for the limit on stream rows sorted per task."""

import pytest

from shardlearn.operators.prequential import (
    NeighborLearner,
    SvmLearner,
    sliding_accuracy,
)
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.operators.windows import CountWindow
from shardlearn.session import settings
from tests.test_feed_partitions import LOW_SORT_LIMIT_SETTINGS

RBF_SETTINGS = SvmSettings(Kernel("rbf"))


def make_streams(spark):
    columns = (
        "id % 40 AS feed_id",
        "id DIV 40 AS position",
        "array(sin(id)) AS features",
        "sin(id) > 0.2 AS label",
    )
    return spark.range(2400).selectExpr(*columns)


@pytest.mark.parametrize("learner", [NeighborLearner(3), SvmLearner(RBF_SETTINGS)])
def test_scoring_partitions_scale_with_row_count(spark, learner):
    expected = sorted(
        sliding_accuracy(
            make_streams(spark), ["feed_id"], CountWindow(20, 10), learner
        ).collect()
    )
    with settings(spark, LOW_SORT_LIMIT_SETTINGS):
        scores_df = sliding_accuracy(
            make_streams(spark), ["feed_id"], CountWindow(20, 10), learner
        )
        assert scores_df.rdd.getNumPartitions() == 12
        assert sorted(scores_df.collect()) == expected and len(expected) == 160
