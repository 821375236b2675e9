"""DuckDB reference queries that compute job results from the stored tables, assuming default parameters.

The tests compare each job with the SQL file of the same name. ``views`` contains shared subqueries.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql_files(*path_parts: str) -> dict[str, str]:
    entries = files(__name__).joinpath(*path_parts).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_read_sql_files())


def render_sql(name: str) -> str:
    """Return the SQL for a job or view, recursively expanding each ``${view}`` placeholder into a subquery."""
    template = (_read_sql_files() | _read_sql_files("views"))[name]
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template)
