"""Tests for the size of the Arrow batches of image files sent to Python workers."""

import numpy as np
from pyspark.sql.functions import lit

from shardlearn.functions.arrow import columns_to_dict
from shardlearn.jobs.inputs import decode_images
from shardlearn.plans.storage import Output
from shardlearn.plans.tasks import map_batches, build_output_schema
from tests.support import tiff_bytes


def test_image_arrow_batches_stay_under_4_mib(spark):
    metadata_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS file_id", "'a' AS folder", "id || '.tif' AS file_name"
    )
    files_df = metadata_df.withColumn(
        "content", lit(tiff_bytes(np.zeros((256, 256, 1))))
    )
    schema = build_output_schema(files_df, files_df.columns, "n_bytes long")
    sized_df = map_batches(
        files_df,
        lambda batch: [columns_to_dict(batch) | {"n_bytes": batch.nbytes}],
        schema,
    )
    images_df = decode_images(sized_df, Output(spark), 4, compressed=True)
    n_images, max_batch_bytes = images_df.selectExpr("count(*)", "max(n_bytes)").first()
    assert n_images == 200 and max_batch_bytes < 2**22
