"""Tests that streaming jobs match batch results however input arrives, including restarts and replayed batches."""

import uuid

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from shardlearn.jobs import sql
from shardlearn.plans.storage import Output
from shardlearn.streaming.sinks import Log, latest_snapshot, take_snapshot
from tests.support import assert_same_table, table, to_pandas


@pytest.fixture
def deliver(tables, tmp_path):
    """Return a function that appends a source table's matching rows to the same-named table under ``tmp_path``."""

    def append_rows(name, condition="true"):
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        arrow_table = tables.connection.sql(
            f"SELECT * FROM {name} WHERE {condition}"
        ).to_arrow_table()
        pq.write_table(
            arrow_table, tmp_path / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )

    return append_rows


@pytest.fixture
def resume(spark, tmp_path):
    """Return a function that runs a job on the available input, reusing the same output directory on every run."""
    return lambda job, **parameters: job(
        spark, str(tmp_path), output=str(tmp_path / "out"), **parameters
    )


@pytest.fixture
def crash(resume, monkeypatch):
    """Return a job runner that injects a failure after the write to table ``name``, before Spark commits the batch."""

    def run_and_fail(job, name):
        original_write = DataFrameWriter.parquet

        def write_and_fail(self, path):
            original_write(self, path)
            if f"/{name}/" in path:
                raise OSError("a failure made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_and_fail)
            resume(job)

    return run_and_fail


@pytest.fixture
def snapshot(spark, tmp_path):
    """Return a function that reads a table's latest snapshot directly from Parquet."""
    return lambda name: spark.read.parquet(
        latest_snapshot(Output(spark, str(tmp_path / "out")), name)
    )


def assert_equals_sql(tables, job, actual_df):
    assert_same_table(
        actual_df.toArrow(),
        tables.connection.sql(sql.render_sql(job.__name__)).to_arrow_table(),
    )


def test_snapshot_applies_changes_to_latest_complete_snapshot(spark):
    output = Output(spark)
    schema = "key long, value string"
    change_log = Log(output, "notes", StructType.fromDDL(schema))
    assert take_snapshot(change_log, ["key"]).collect() == []
    change_log.append(table(spark, schema, [(1, "old"), (1, "older"), (2, "kept")]), 0)
    assert take_snapshot(change_log, ["key"]).count() == 3
    change_log.append(table(spark, schema, [(1, "interrupted")]), 1)
    change_log.append(table(spark, schema, [(1, "new"), (3, "added")]), 1)
    partial_snapshot_writer = table(spark, schema, [(2, "half written")]).write
    partial_snapshot_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    partial_snapshot_writer.parquet(output.path("notes_snapshots/0000000002-000002"))
    for _ in range(2):
        assert sorted(take_snapshot(change_log, ["key"]).collect()) == [
            (1, "new"),
            (2, "kept"),
            (3, "added"),
        ]
    assert len(output.entries("notes_snapshots")) == 4
