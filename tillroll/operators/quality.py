"""Data quality checks for the primary key, foreign key and not-null constraints of the base tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tillroll.functions import measures as M
from tillroll.operators.joins import lookup
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import (
    BASE_TABLES,
    CUSTOMERS,
    MASTER_TABLE_BY_KEY,
    TableSchema,
)


def row_counts(
    tables: dict[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    count_dfs = [
        df.agg(lit(name).alias(label_col), M.rows().alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def table_row_counts(mart: Mart) -> DataFrame:
    return row_counts({layout.name: mart.table(layout) for layout in BASE_TABLES})


def check_constraints(mart: Mart) -> DataFrame:
    """Return the table row count and violation count for each constraint declared on the base tables."""
    results = [
        check(mart, layout)
        for layout in BASE_TABLES
        for check in (_check_primary_key, _check_row_constraints)
    ]
    return reduce(DataFrame.union, results)


def _aggregate_violations(
    df: DataFrame,
    layout: TableSchema,
    row_count: Column,
    violation_counts: dict[tuple[str, str], Column],
) -> DataFrame:
    result_structs = [
        struct(
            lit(layout.name).alias("table_name"),
            lit(constraint_type).alias("constraint_type"),
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            violation_count.alias("violations"),
        )
        for (constraint_type, column), violation_count in violation_counts.items()
    ]
    return df.agg(array(*result_structs).alias("findings")).select(inline("findings"))


def _check_primary_key(mart: Mart, layout: TableSchema) -> DataFrame:
    """Count primary key duplicates. This is the only check that shuffles, and it shuffles only the key columns."""
    key_counts = mart.table(layout).groupBy(*layout.primary_key).count()
    row_count = M.zero_if_null(F.sum("count"))
    return _aggregate_violations(
        key_counts,
        layout,
        row_count,
        {("primary_key", ",".join(layout.primary_key)): row_count - M.rows()},
    )


def _check_row_constraints(mart: Mart, layout: TableSchema) -> DataFrame:
    """Run all foreign key and not-null checks for a table in a single pass."""
    df, violation_counts = mart.table(layout), {}
    for key in layout.foreign_keys:
        master_keys = (
            mart.table(MASTER_TABLE_BY_KEY[key])
            .select(key)
            .distinct()
            .withColumn(f"known_{key}", lit(True))
        )
        df = (
            lookup(df, master_keys, key, "left")
            if MASTER_TABLE_BY_KEY[key] is CUSTOMERS
            else df.join(master_keys, key, "left")
        )
        violation_counts["foreign_key", key] = count_if(col(f"known_{key}").isNull())
    for field in layout.fields:
        if field.required:
            violation_counts["not_null", field.name] = count_if(
                col(field.name).isNull()
            )
    return _aggregate_violations(df, layout, M.rows(), violation_counts)
