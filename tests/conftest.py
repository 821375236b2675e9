"""Shared fixtures: the Spark session, the test tables, and task limits low enough to force group splitting."""

import os
from contextlib import nullcontext

import duckdb
import pytest

from shardlearn.session import build_session
from shardlearn.sources.tables import SCHEMAS
from tests.support import Tables, override_task_limits

# The tests run thousands of tiny stages, where the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the job tests read",
    )
    parser.addoption(
        "--task-rows",
        type=int,
        help="run the job tests with groups split beyond this many rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=min(os.cpu_count(), 4), memory="6g", settings=FAST_STARTUP_JVM_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def tables(spark, pytestconfig):
    """Provide the Parquet test tables as job inputs and as DuckDB views."""
    data_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--tables")
    )
    task_rows = pytestconfig.getoption("--task-rows")
    with duckdb.connect() as connection, (
        override_task_limits(spark, task_rows) if task_rows else nullcontext()
    ):
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield Tables(spark, data_dir, connection)


@pytest.fixture(params=["whole", "split"])
def either_way(request, spark):
    """Run a test twice: with the default task limits, and with a 16-row limit so small groups count as hot keys."""
    with override_task_limits(spark, 16) if request.param == "split" else nullcontext():
        yield request.param
