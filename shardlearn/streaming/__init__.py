"""Structured Streaming versions of the operators.

Each function returns a ``LiveTable``: a query that is ready to start, and the table that it maintains.
Rows may be late, out of order or duplicated. Lateness is unbounded, so there are no watermarks, and state is
kept on disk in RocksDB. Restarting with the same output folder resumes where the query stopped.

A mutable table is stored as a change log in ``<name>_log``. At the end of each run, a snapshot of its current rows is
written to a new folder in ``<name>_snapshots``. Use ``sinks.latest_snapshot`` to find the most recent one.
"""
