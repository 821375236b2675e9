"""Reference DuckDB queries for jobs with default parameters. Tests compare each job's output with its query."""

from __future__ import annotations

from importlib.resources import files


def render_sql(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text()
