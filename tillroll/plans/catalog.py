"""Jobs for dashboard lookup tables, data extracts and views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope, Workspace
from tillroll.operators import catalog
from tillroll.operators.quality import row_counts
from tillroll.operators.views import publish_views
from tillroll.plans.calendar import CLOSING_DAY
from tillroll.session import run_in_parallel, create_small_df
from tillroll.sources.schemas import LINES

CORE_FRESH_SHOPPERS = Scope(
    start=date(2025, 10, 1),
    end=CLOSING_DAY,
    genders=["F"],
    age_groups=["30s", "40s", "50s"],
    tiers=["plus", "prime", "royal"],
    categories=["青果", "惣菜", "飲みもの"],
)


def filter_options(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the category, store and product lookup tables, and return all dashboard filter values."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    lookup_tables = {
        "category_tree": catalog.category_tree(mart.products),
        "store_list": catalog.list_stores(mart.stores),
        "product_list": catalog.list_products(mart.products),
    }
    run_in_parallel(
        spark,
        lambda name: workspace.table(name).replace(lookup_tables[name]),
        list(lookup_tables),
    )
    return catalog.filter_options(mart)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sales dates."""
    return catalog.date_range(Mart(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category hierarchy as distinct combinations of large, medium and small categories."""
    return catalog.category_tree(Mart(spark, data_dir).products)


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store lookup table for dashboard filters."""
    return catalog.list_stores(Mart(spark, data_dir).stores)


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product lookup table for dashboard filters."""
    return catalog.list_products(Mart(spark, data_dir).products)


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin at its list price."""
    return catalog.product_margins(Mart(spark, data_dir).products)


def filter_sales(
    spark: SparkSession, data_dir: str, *, scope: Scope = CORE_FRESH_SHOPPERS
) -> DataFrame:
    """Extract the line items that match a dashboard filter."""
    return catalog.filter_sales(Mart(spark, data_dir), scope)


def lookup_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    basket_id: str | None = "B000000007",
    transaction_id: str | None = "T000001000",
) -> DataFrame:
    """Look up a receipt by basket ID and a line item by transaction ID in the full sales history."""
    return catalog.lookup_transactions(
        Mart(spark, data_dir).lines, basket_id, transaction_id
    )


def trace_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    transaction_ids: Sequence[str] = ("T000001000", "T000002500", "T000040000"),
    work_dir: str | None = None,
) -> DataFrame:
    """Look up the full receipts for ``transaction_ids`` (e.g. from a complaint) in the keyed working sales table.

    On first use, history still backed by the source Parquet files is compacted with sorted IDs and Bloom filters.
    """
    sales_table = Workspace(spark, work_dir).working_copy(data_dir, LINES)
    _, shared_history, _ = sales_table.contents()
    if shared_history:
        sales_table.compact()
    ids_df = create_small_df(
        spark,
        [{"transaction_id": txn_id} for txn_id in transaction_ids],
        "transaction_id string",
    )
    return catalog.lookup_receipts(sales_table.read(), ids_df)


def publish_analytic_views(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Register the analytical views for SQL users, and return each view's row count."""
    view_names = publish_views(spark, data_dir, as_of)
    return row_counts({name: spark.table(name) for name in view_names}, "view_name")
