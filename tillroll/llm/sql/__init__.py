"""Brute-force DuckDB reference queries over the input tables, for the parts of the corpus jobs that SQL can express."""

from importlib.resources import files


def read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
