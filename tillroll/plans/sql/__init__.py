"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favour simplicity, using self-joins and global windows, and the tests validate the Spark jobs against
them. ``$name`` expands to the statement in ``name.sql``; files that start with an underscore are
shared subqueries.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )


def load_statement(name: str) -> str:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z0-9_]+)", lambda match: f"(\n{load_statement(match[1])})", sql
    )
