"""Tests for the incremental SVM's limit on stream rows sorted per task."""

from shardlearn.operators.svm.expiring import expiring_accuracy
from shardlearn.session import settings
from tests.test_feed_partitions import LOW_SORT_LIMIT_SETTINGS
from tests.test_stream_partitions import RBF_SETTINGS, make_streams


def test_expiring_accuracy_scales_partitions_with_row_count(spark):
    steps_df = make_streams(spark).selectExpr("*", "position DIV 10 AS step")
    expected = sorted(
        expiring_accuracy(steps_df, ["feed_id"], 20, 10, RBF_SETTINGS).collect()
    )
    with settings(spark, LOW_SORT_LIMIT_SETTINGS):
        scores_df = expiring_accuracy(steps_df, ["feed_id"], 20, 10, RBF_SETTINGS)
        assert scores_df.rdd.getNumPartitions() == 12
        assert sorted(scores_df.collect()) == expected and len(expected) == 200
