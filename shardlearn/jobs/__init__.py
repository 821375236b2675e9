"""Spark jobs: functions that take a session and a data directory and return a DataFrame.

Job parameters are keyword arguments. Output tables are written under ``output``, or under a new directory in
``spark.checkpoint.dir``. The ``sql`` directory contains equivalent DuckDB queries for many of the jobs.
"""
