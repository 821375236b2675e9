"""Cross-check jobs that also have reference SQL against a brute-force NumPy implementation."""

import numpy as np
import pandas as pd

from shardlearn.jobs import batches, hopfield
from tests import brute_force

MEASURES = ["c2", "c3", "c5", "c6", "c7", "c8"]


def load_valid_streams(tables):
    readings = tables.query(
        "SELECT * FROM stream_readings ORDER BY seq"
    ).drop_duplicates(["stream_id", "seq"])
    return readings[
        np.isfinite(readings[MEASURES]).all(axis=1) & readings.label.isin([0, 1])
    ].groupby("stream_id")


def test_stream_split(tables):
    result = tables.run(batches.stream_split, ["stream_id", "seq"])
    expected = pd.concat(
        group.assign(row_pos=range(len(group)))
        for _, group in load_valid_streams(tables)
    )
    columns = ["stream_id", "seq", "row_pos", "label"]
    np.testing.assert_array_equal(result[columns].astype(float), expected[columns])
    np.testing.assert_array_equal(
        result.batch_id, np.maximum((expected.row_pos - 1000) // 100, -1)
    )
    np.testing.assert_array_equal(
        np.stack(result.features), expected[MEASURES].astype(np.float32)
    )


def test_hopfield_fit_real(tables):
    train = tables.view("usable_instances", "instance_id", "split = 'train'").groupby(
        "dataset_id"
    )
    expected = [
        brute_force.hopfield_weights(2 * np.stack(group.features) - 1).ravel()
        / len(group)
        for _, group in train
    ]
    result = tables.run(hopfield.hopfield_fit_real, ["dataset_id", "i", "j"])
    np.testing.assert_allclose(
        result.weight, np.concatenate(expected), rtol=2e-7, atol=1e-12
    )
