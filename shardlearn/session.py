"""A Spark session tuned for this library. Any other session works too."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative fits checkpoint on every iteration, so let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has dozens of stages, and loops repeat them; the default cache of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local session with ``cores`` and ``memory``, or use the ``spark-submit`` config if ``cores`` is None."""
    builder = SparkSession.builder.appName("shardlearn").config(map=SETTINGS)
    if cores is not None:
        local_settings = {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.driver.memory": memory,
        }
        builder = builder.master(f"local[{cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings for jobs started inside the ``with`` block."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
