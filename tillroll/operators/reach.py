"""Distinct customer and basket counts for any period, computed from daily summaries instead of sales lines.

HyperLogLog sketches give estimates from a few kilobytes per day. Bitmaps are exact but grow with the number of ids.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillroll.functions import measures as M
from tillroll.operators.distinct_counts import merge_bitmap_counts, build_bitmaps
from tillroll.operators.following import changed_sales, overwrite_days
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, product_lines
from tillroll.sources.mart import Mart
from tillroll.sources.table import Table

SKETCH_BITS = (
    14  # HyperLogLog with 2^14 registers: at most 16 KB and a standard error of 0.8%
)
SUMMARY_PARTITION = "trunc(sales_date, 'month')"


def daily_summaries(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute exact sales and mergeable sketches of customer and basket ids per day and large category."""
    return (
        product_lines(mart, scope)
        .groupBy(col("transaction_date").alias("sales_date"), "category_large")
        .agg(
            M.sales().alias("total_sales"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customer_sketch"),
            hll_sketch_agg("basket_id", SKETCH_BITS).alias("basket_sketch"),
        )
    )


def daily_bitmaps(mart: Mart) -> DataFrame:
    """Compute sales and mergeable bitmaps of customer and basket ids per day and large category."""
    lines = product_lines(mart).withColumnsRenamed(
        {"transaction_date": "sales_date", "sales_amount": "total_sales"}
    )
    return build_bitmaps(
        lines,
        ["sales_date", "category_large"],
        ["customer_id", "basket_id"],
        ["total_sales"],
    )


def refresh_summaries(
    summary_table: Table,
    mart: Mart,
    since: date | None = None,
    summarise: Callable[[Mart], DataFrame] = daily_summaries,
) -> DataFrame:
    """Incrementally refresh the summary table and return its contents.

    Recomputes the days whose sales lines or products changed, plus every day from ``since`` onwards.
    """
    with changed_sales(summary_table, mart, "category_large", since) as (
        changed_days,
        changed_mart,
    ):
        overwrite_days(
            summary_table, summarise(changed_mart), "sales_date", changed_days
        )
    return summary_table.read()


def filter_to_periods(
    summaries: DataFrame, start: date | None, end: date | None
) -> tuple[DataFrame, list[str]]:
    """Return the summaries to merge and the columns to group them by.

    Filters to the inclusive range from ``start`` to ``end``; a missing bound leaves that side open. If both are
    missing, each row is exploded into three periods: its month (``yyyy-MM``), its year (``yyyy``) and ``all``.
    """
    sales_date = col("sales_date")
    if start or end:
        return summaries.filter(
            sales_date.between(start or sales_date, end or sales_date)
        ), ["category_large"]
    periods = array(
        date_format(sales_date, "yyyy-MM"), date_format(sales_date, "yyyy"), lit("all")
    )
    return summaries.withColumn("period", explode(periods)), [
        "category_large",
        "period",
    ]


def approx_reach(summaries: DataFrame, group_cols: list[str]) -> DataFrame:
    def estimate_distinct(sketch_col: str):
        return greatest(hll_sketch_estimate(hll_union_agg(sketch_col)), lit(1))

    return summaries.groupBy(group_cols).agg(
        F.sum("total_sales").alias("total_sales"),
        estimate_distinct("customer_sketch").alias("approx_customers"),
        estimate_distinct("basket_sketch").alias("approx_baskets"),
    )


def reach_between(
    summaries: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Estimate each category's reach over the periods selected by `filter_to_periods`."""
    return approx_reach(*filter_to_periods(summaries, start, end))


def exact_reach(bitmaps: DataFrame, group_cols: list[str]) -> DataFrame:
    return merge_bitmap_counts(
        bitmaps, group_cols, ["customer_count", "basket_count"], ["total_sales"]
    )
