"""The named jobs, each a function of (spark, tables_dir[, parameters]).

``reference_sql()`` returns, for the jobs whose result can be stated in SQL,
an equivalent DuckDB query over the same tables (registered as views under
their table names). The test suite compares each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating the job's result."""
    folder = resources.files(__package__) / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
