"""Sales reports for the buyer dashboard and for analysts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope, Workspace
from tillroll.operators import reach, sales
from tillroll.operators.scope import LAST_30_DAYS

MOTHERS_IN_THEIR_THIRTIES = Scope(
    genders=["F"], age_groups=["30s"], customer_condition="has_children"
)


def sales_summary(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_30_DAYS
) -> DataFrame:
    """Return sales, profit, customer and basket KPIs."""
    return sales.sales_summary(Mart(spark, data_dir), scope)


def daily_sales(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_30_DAYS
) -> DataFrame:
    """Return sales and units per day for a trend chart."""
    return sales.daily_sales(Mart(spark, data_dir), scope)


def category_sales(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_30_DAYS
) -> DataFrame:
    """Return sales, units and gross profit per large category."""
    return sales.category_sales(Mart(spark, data_dir), scope)


def top_products(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_30_DAYS, limit: int = 20
) -> DataFrame:
    """Return the top-selling products with their margins and buyer counts."""
    return sales.top_products(Mart(spark, data_dir), scope, limit)


def segment_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = MOTHERS_IN_THEIR_THIRTIES,
    limit: int = 20,
) -> DataFrame:
    """Return the all-time top-selling products for a customer segment; ``scope`` accepts any customer filter."""
    return sales.top_products(Mart(spark, data_dir), scope, limit)


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, discount, selling price and margin per product."""
    return sales.product_monthly_sales(Mart(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, basket counts and buyer counts per category."""
    return sales.category_monthly_trend(Mart(spark, data_dir))


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's monthly share of its large category."""
    return sales.manufacturer_share(Mart(spark, data_dir))


def share_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str = "category_small",
    category: str | None = None,
) -> DataFrame:
    """Return monthly manufacturer shares within each category for shelf space allocation."""
    return sales.share_trend(Mart(spark, data_dir), level, category)


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by weekday and hour for each large category."""
    return sales.weekday_hour_sales(Mart(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density statistics for each medium category's sales time series."""
    return sales.category_stats(Mart(spark, data_dir))


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    refresh_since: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct buyers and baskets per category from stored daily sketches, without rescanning sales.

    Results are monthly, yearly and overall, or for the single period from ``start`` to ``end`` if given. Sketches
    refresh automatically when sales or products change; ``refresh_since`` forces a recompute from that date onward.
    """
    sketch_table = Workspace(spark, work_dir).table(
        "daily_reach", reach.SUMMARY_PARTITION
    )
    summaries = reach.refresh_summaries(
        sketch_table, Mart(spark, data_dir), refresh_since
    )
    return reach.reach_between(summaries, start, end)


def exact_category_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Count distinct buyers and baskets per category exactly from stored daily bitmaps, without rescanning sales.

    Periods and automatic refresh work as in `approx_category_reach`.
    """
    bitmap_table = Workspace(spark, work_dir).table(
        "daily_reach_bitmaps", reach.SUMMARY_PARTITION
    )
    bitmaps = reach.refresh_summaries(
        bitmap_table, Mart(spark, data_dir), summarise=reach.daily_bitmaps
    )
    return reach.exact_reach(*reach.filter_to_periods(bitmaps, start, end))
