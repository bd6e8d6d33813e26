"""Sales and margin reports by product, category, manufacturer and time.

Lines are aggregated by id before the wide name columns are joined, which keeps those columns out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, try_divide

from tillroll.functions import measures as M
from tillroll.functions.calendar import hour_of_day, sales_month
from tillroll.functions.ratios import (
    percent,
    rounded_percent,
    rounded_ratio,
    to_wide_decimal,
)
from tillroll.operators.distinct_counts import BitmapAggregator
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, product_lines
from tillroll.sources.mart import Mart

PRODUCT_LABELS = [
    "product_id",
    "product_name",
    "brand_name",
    "manufacturer_name",
    "category_large",
]
CATEGORY_LEVELS = ("category_large", "category_medium", "category_small")


def check_category_level(level: str) -> None:
    if level not in CATEGORY_LEVELS:
        raise ValueError(f"level must be one of {CATEGORY_LEVELS}, not {level!r}")


def sales_summary(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return a single row of sales KPIs, all zero when no lines are in scope."""
    totals = product_lines(mart, scope).agg(
        M.zero_if_null(M.sales()).alias("total_sales"),
        M.zero_if_null(M.units()).alias("total_quantity"),
        M.count_distinct_lines().alias("transaction_count"),
        M.buyers().alias("unique_customers"),
        M.baskets().alias("basket_count"),
        M.zero_if_null(M.profit()).alias("gross_profit"),
    )
    return totals.withColumns(
        {
            "gross_margin": M.zero_if_null(percent("gross_profit", "total_sales")),
            "avg_basket": M.zero_if_null(try_divide("total_sales", "basket_count")),
        }
    )


def daily_sales(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate sales and units by day, omitting days with no lines."""
    by_date = product_lines(mart, scope).groupBy("transaction_date")
    return by_date.agg(
        M.sales().alias("sales_amount"), M.units().alias("quantity")
    ).orderBy("transaction_date")


def category_sales(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate sales, units and gross profit by large category, ordered by sales descending."""
    return (
        product_lines(mart, scope)
        .groupBy("category_large")
        .agg(
            M.sales().alias("sales_amount"),
            M.units().alias("quantity"),
            M.profit().alias("gross_profit"),
        )
        .orderBy(desc("sales_amount"), "category_large")
    )


def top_products(
    mart: Mart, scope: Scope = DEFAULT_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the top products by sales with their margin and customer count, breaking ties by lowest id."""
    sort_order = [desc("sales_amount"), "product_id"]
    top_sellers = (
        product_lines(mart, scope)
        .groupBy("product_id")
        .agg(
            M.sales().alias("sales_amount"),
            M.units().alias("quantity"),
            M.profit().alias("gross_profit"),
            rounded_percent(M.profit(), M.sales(), 1).alias("gross_margin_pct"),
            M.buyers().alias("unique_customers"),
        )
        .orderBy(sort_order)
        .limit(limit)
    )
    return (
        mart.products.select(*PRODUCT_LABELS, "is_new_product")
        .join(top_sellers, "product_id")
        .orderBy(sort_order)
    )


def product_monthly_sales(mart: Mart) -> DataFrame:
    """Compute sales, discount, weighted average selling price and margin by product and month."""
    monthly = mart.lines.groupBy("product_id", sales_month()).agg(
        M.baskets().alias("basket_count"),
        M.rows().alias("transaction_count"),
        M.units().alias("total_quantity"),
        M.sales().alias("total_sales"),
        M.sum_discounts().alias("total_discount"),
    )
    products = mart.products.select(
        *PRODUCT_LABELS,
        "category_medium",
        "category_small",
        "unit_price",
        "cost_price",
        "is_new_product",
    )
    profit = col("total_sales") - to_wide_decimal("total_quantity") * col("cost_price")
    return products.join(monthly, "product_id").withColumns(
        {
            "avg_selling_price": rounded_ratio("total_sales", "total_quantity"),
            "gross_margin_pct": rounded_percent(profit, "total_sales", 1),
        }
    )


def category_monthly_trend(mart: Mart) -> DataFrame:
    """Aggregate sales, basket counts and customer counts by month and medium category."""
    monthly = BitmapAggregator.by(
        product_lines(mart),
        [sales_month(), col("category_large"), col("category_medium")],
        {
            "basket_count": lambda agg: agg.distinct("basket_id"),
            "total_quantity": lambda agg: agg.sum("quantity"),
            "total_sales": lambda agg: agg.sum("sales_amount"),
            "unique_customers": lambda agg: agg.distinct("customer_id"),
        },
    )
    return monthly.withColumn(
        "avg_basket_value", rounded_ratio("total_sales", "basket_count")
    )


def _monthly_product_sales(mart: Mart) -> DataFrame:
    """Pre-aggregate known products by month, keeping window inputs small regardless of the number of lines."""
    monthly = mart.lines.groupBy("product_id", sales_month())
    return monthly.agg(
        M.sales().alias("sales_amount"), M.units().alias("quantity")
    ).join(mart.products, "product_id")


def manufacturer_share(mart: Mart) -> DataFrame:
    """Compute each manufacturer's monthly sales per medium category as a share of the large category total."""
    category_total = F.sum("total_sales").over(
        Window.partitionBy("category_large", "sales_month")
    )
    return (
        _monthly_product_sales(mart)
        .groupBy(
            "category_large", "category_medium", "manufacturer_name", "sales_month"
        )
        .agg(M.sales().alias("total_sales"), M.units().alias("total_quantity"))
        .withColumn("whole", category_total)
        .withColumn("sales_share_pct", rounded_percent("total_sales", "whole", 2))
        .drop("whole")
    )


def share_trend(
    mart: Mart, level: str = "category_small", category: str | None = None
) -> DataFrame:
    """Compute monthly manufacturer share within each category at ``level``, optionally for a single ``category``."""
    check_category_level(level)
    return (
        _monthly_product_sales(mart)
        .filter(col(level).isNotNull() if category is None else col(level) == category)
        .groupBy(level, "sales_month", "manufacturer_name")
        .agg(M.sales().alias("total_sales"))
        .withColumn(
            "whole", F.sum("total_sales").over(Window.partitionBy(level, "sales_month"))
        )
        .withColumn("share_pct", rounded_percent("total_sales", "whole", 2))
        .drop("whole")
    )


def weekday_hour_sales(mart: Mart) -> DataFrame:
    """Aggregate sales by weekday (as labelled by the POS), hour and large category."""
    return (
        product_lines(mart)
        .groupBy("day_of_week", hour_of_day().alias("hour_of_day"), "category_large")
        .agg(
            M.rows().alias("transaction_count"),
            M.sales().alias("total_sales"),
            M.baskets().alias("basket_count"),
        )
    )


def category_stats(mart: Mart) -> DataFrame:
    """Compute selling days, sales and line counts per medium category to find series dense enough to forecast."""
    return (
        product_lines(mart)
        .groupBy("category_medium")
        .agg(
            count_distinct("transaction_date").alias("days"),
            M.sales().alias("total_sales"),
            M.rows().alias("transaction_count"),
        )
        .orderBy(desc("total_sales"), "category_medium")
    )
