"""Pick lists, filter options and sales line extracts for the dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    concat,
    desc,
    explode,
    lit,
    when,
)

from tillroll.functions.ratios import percent
from tillroll.operators.scope import Scope, customer_lines
from tillroll.session import create_small_df
from tillroll.sources.keyed_files import filter_by_keys
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

CUSTOMER_FILTERS = [
    "gender",
    "age_group",
    "prefecture",
    "membership_tier",
    "occupation",
]
PRODUCT_FILTERS = ["category_large", "category_medium", "manufacturer_name"]


def date_range(mart: Mart) -> DataFrame:
    """Return a single row with the earliest and latest sales dates."""
    min_date, max_date = mart.sales_dates
    return create_small_df(
        mart.spark,
        [{"min_date": min_date, "max_date": max_date}],
        "min_date date, max_date date",
    )


def filter_options(mart: Mart) -> DataFrame:
    """Return the distinct dashboard filter values and the date range bounds as ``(attribute, value)`` rows."""

    def unpivot_attributes(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select([col(name).cast("string") for name in columns]).unpivot(
            [], columns, "attribute", "value"
        )

    options = (
        unpivot_attributes(mart.customers, CUSTOMER_FILTERS)
        .union(unpivot_attributes(mart.products, PRODUCT_FILTERS))
        .union(unpivot_attributes(mart.stores, ["store_id"]))
        .union(unpivot_attributes(date_range(mart), ["min_date", "max_date"]))
    )
    return options.dropna().distinct().orderBy("attribute", "value")


def category_tree(products: DataFrame) -> DataFrame:
    levels = ["category_large", "category_medium", "category_small"]
    return (
        products.select(levels)
        .distinct()
        .orderBy([asc_nulls_last(level) for level in levels])
    )


def list_stores(stores: DataFrame) -> DataFrame:
    return stores.select(
        "store_id", "store_name", "prefecture", "store_format"
    ).orderBy("store_id")


def list_products(products: DataFrame) -> DataFrame:
    product_options = products.select(
        "product_id", "product_name", "category_large", "brand_name"
    )
    return product_options.orderBy("category_large", "product_name", "product_id")


def list_price_margin() -> Column:
    """Return the margin as a percentage of the list price, or 0 if the price is 0."""
    price = col("unit_price")
    return when(price == 0, 0.0).otherwise(percent(price - col("cost_price"), price))


def product_margins(products: DataFrame, new_suffix: str = " [NEW]") -> DataFrame:
    """Return each product's list price margin and display name, with ``new_suffix`` appended for new products."""
    suffix = when(col("is_new_product"), new_suffix).otherwise("")
    return products.select(
        "product_id",
        concat("product_name", suffix).alias("display_name"),
        "unit_price",
        "cost_price",
        list_price_margin().alias("margin_pct"),
    )


def filter_sales(mart: Mart, scope: Scope) -> DataFrame:
    """Return the in-scope sales lines with a known customer and product, keeping their original columns."""
    return customer_lines(mart, scope).select(mart.lines.columns)


def lookup_transactions(
    lines: DataFrame, basket_id: str | None = None, transaction_id: str | None = None
) -> DataFrame:
    """Return lines matching ``basket_id`` or ``transaction_id``, newest first within each ``lookup`` match type.

    Both lookups share one scan, and both equality predicates are pushed down to the Parquet reader.
    """
    matches_basket = col("basket_id") == lit(basket_id)
    matches_transaction = col("transaction_id") == lit(transaction_id)
    match_types = array_compact(
        array(when(matches_basket, "basket"), when(matches_transaction, "line"))
    )
    matched_lines = lines.filter(matches_basket | matches_transaction).select(
        explode(match_types).alias("lookup"), "*"
    )
    # A global sort samples its input first; shuffling the matches beforehand avoids a second scan of the sales history.
    return matched_lines.hint("rebalance").orderBy(
        "lookup", desc("transaction_date"), desc("transaction_time"), "transaction_id"
    )


def lookup_receipts(lines: DataFrame, transaction_ids: DataFrame) -> DataFrame:
    """Return all lines of the baskets that contain any ``transaction_id`` in ``transaction_ids``.

    Where the files are keyed, both steps use key lookups instead of a full scan of the sales history.
    """
    basket_ids = checkpoint(
        filter_by_keys(lines, transaction_ids, "transaction_id")
        .select("basket_id")
        .distinct()
    )
    return filter_by_keys(lines, basket_ids, "basket_id")
