"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from shardlearn.__main__ import all_jobs, main
from shardlearn.operators.svm.kernels import Kernel, SvmSettings


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)$", text, re.MULTILINE) == list(all_jobs())


def test_job_writes_result_to_parquet(tables, tmp_path):
    main(
        [
            "random_images",
            tables.folder,
            "n_images=5",
            "resolution=3",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert [
        len(row.bits)
        for row in tables.spark.read.parquet(str(tmp_path / "result")).collect()
    ] == [9] * 5
