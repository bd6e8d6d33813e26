"""Aggregates over receipt lines, defined once to keep reports consistent.

Duplicate rows are included, returns are subtracted, and sums skip nulls. Distinct counts are exact; Spark shuffles
them by the counted id as well as the grouping key, so a skewed group is still distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit


def sales() -> Column:
    return F.sum("sales_amount")


def units() -> Column:
    return F.sum("quantity")


def rows() -> Column:
    return count(lit(1))


def count_distinct_lines() -> Column:
    """Count receipt lines, ignoring duplicate deliveries of the same line."""
    return count_distinct("transaction_id")


def baskets() -> Column:
    return count_distinct("basket_id")


def buyers() -> Column:
    return count_distinct("customer_id")


def stores() -> Column:
    return count_distinct("store_id")


def products() -> Column:
    return count_distinct("product_id")


def line_profit() -> Column:
    """Return a line's gross profit, or null if the amount, quantity or cost price is null."""
    return col("sales_amount") - col("quantity") * col("cost_price")


def profit() -> Column:
    return F.sum(line_profit())


def line_discount() -> Column:
    """Return a line's total discount; the POS terminals record it per unit."""
    return col("discount_amount") * col("quantity")


def sum_discounts() -> Column:
    return F.sum(line_discount())


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))
