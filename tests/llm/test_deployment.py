"""Check that the jobs run when only the Spark driver can import the package."""

import os
import subprocess
import sys
from pathlib import Path

from tests.llm.support import tables_folder

PROGRAM = """
import importlib.util, sys
root, tables, tokens = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from shardlearn.__main__ import all_jobs
from shardlearn.llm import corpus, jobs, token_files, tokenizing
from shardlearn.session import build_session

spark = build_session(cores=2)
assert spark.sparkContext.parallelize(["shardlearn"], 1).map(importlib.util.find_spec).collect() == [None]
encoder = tokenizing.Encoder(tokenizing.tokenizer_path("byte_bpe_50k.json"), 50256)
token_files.write_token_stream(corpus.read_table(spark, tables, "documents"), tokens, encoder)
for job in [*all_jobs([jobs]).values(), corpus_pipeline.run]:
    assert job(spark, tokens if job is jobs.token_counts else tables).toArrow().num_rows, job
"""


def test_workers_do_not_need_the_package(tmp_path):
    arguments = [
        str(Path(__file__).parents[2]),
        tables_folder("sf0.001"),
        str(tmp_path / "tokens"),
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", PROGRAM, *arguments],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=1800,
    )
