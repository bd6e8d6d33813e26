"""The analytical views that SQL users query by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillroll.operators import baskets, customers, inventory, launches, sales
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.watchers import register_watcher


def register_views(mart: Mart, as_of: date) -> list[str]:
    """Create or replace the eight temporary views and return their names.

    The views query the mart's tables and are not materialised. Files added to a plain Parquet directory become visible
    after ``REFRESH TABLE``; for stored tables, see `publish_views`.
    """
    views = {
        "product_monthly_sales": sales.product_monthly_sales(mart),
        "basket_pairs": baskets.basket_pairs(mart, lazy=True),
        "customer_profile": customers.customer_profile(mart),
        "new_product_daily": launches.new_product_daily(mart, as_of),
        "inventory_status": inventory.inventory_status(mart, as_of),
        "category_monthly_trend": sales.category_monthly_trend(mart),
        "manufacturer_share": sales.manufacturer_share(mart),
        "weekday_hour_sales": sales.weekday_hour_sales(mart),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_views(spark: SparkSession, data_dir: str, as_of: date) -> list[str]:
    """Register the views over ``data_dir``, and refresh them whenever a job in this process changes one of its tables.

    Call this again after another process changes a table.
    """

    def refresh_views(session: SparkSession) -> list[str]:
        return register_views(Mart(session, data_dir), as_of)

    register_watcher(
        spark,
        "analytic views",
        (f"{data_dir}/{table_spec.name}" for table_spec in BASE_TABLES),
        refresh_views,
    )
    return refresh_views(spark)
