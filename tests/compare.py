"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a statement in an in-process DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_columns = sorted(
        table.column_names, key=lambda name: is_float[table.column_names.index(name)]
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, order and types, and the same rows in any order."""
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
