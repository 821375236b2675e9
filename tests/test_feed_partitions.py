"""Tests for partition sizing when pairing feed data and label lines."""

from pyspark.sql.functions import lit, spark_partition_id

from shardlearn.plans.storage import Output
from shardlearn.session import settings
from shardlearn.sources.feeds import POWER_MARKET, pair_lines, to_stream
from shardlearn.streaming.feeds import _Pairing

LOW_SORT_LIMIT_SETTINGS = {"spark.shardlearn.sortedRows": 200}


def lines(spark):
    return spark.range(2000).selectExpr(
        "id % 20 AS feed_id", "id AS line_no", "string(id) AS line"
    )


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_pair_lines_scales_partitions_with_line_count(spark):
    with settings(spark, LOW_SORT_LIMIT_SETTINGS):
        pairs_df = pair_lines(lines(spark), lines(spark))
        sizes = partition_sizes(
            pairs_df.filter("data_line = label_line AND row_pos = data_line_no DIV 20")
        )
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_streaming_pairing_scales_partitions_with_micro_batch_size(spark):
    batch_df = lines(spark).selectExpr("*", "explode(array('data', 'label')) AS side")
    with settings(spark, LOW_SORT_LIMIT_SETTINGS):
        pairs_df = _Pairing(batch_df, Output(spark), POWER_MARKET)._pair(
            batch_df.withColumn("n_paired", lit(5))
        )
        sizes = partition_sizes(pairs_df.filter("pair_pos = 5 + data_line_no DIV 20"))
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_to_stream_scales_partitions_with_pair_count(spark):
    measures_expr = "array_repeat(double(id % 7), 8) AS measures"
    key_exprs = "id % 200 AS feed_id", "2 * (id DIV 200) AS row_pos"
    pairs_df = spark.range(4000).selectExpr(*key_exprs, measures_expr, "true AS label")
    with settings(spark, LOW_SORT_LIMIT_SETTINGS):
        sizes = partition_sizes(to_stream(pairs_df).filter("row_pos < 20"))
    assert sum(sizes) == 4000 and max(sizes) < 500
