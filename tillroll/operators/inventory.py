"""Stock risk, sales velocity and reorder policy per store and product."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.ratios import integer_divide, rounded_ratio
from tillroll.functions.stock import STOCK_LABELS, StockLabels, stock_status
from tillroll.operators.ranking import filter_to_max, custom_sort_key
from tillroll.sources.mart import Mart

VELOCITY_WINDOW_DAYS = 30
MAX_DAYS_OF_SUPPLY = 999.0

_POSITION_KEY = ["store_id", "product_id"]
_PRODUCT_LABELS = ["product_name", "category_large", "manufacturer_name"]
_STOCK_FIGURES = ["stock_quantity", "reorder_point", "safety_stock", "days_of_supply"]


def sales_velocity(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute recent units sold and the daily average per store and product.

    By the retailer's convention, the window includes both ``as_of`` and the date 30 days earlier, but the total is
    divided by 30.
    """
    recent_lines = lines.filter(
        col("transaction_date").between(as_of - timedelta(VELOCITY_WINDOW_DAYS), as_of)
    )
    return (
        recent_lines.groupBy(_POSITION_KEY)
        .agg(M.units().alias("last_30d_sales"))
        .withColumn(
            "avg_daily_sales",
            rounded_ratio("last_30d_sales", lit(VELOCITY_WINDOW_DAYS), 2),
        )
    )


def inventory_status(
    mart: Mart, as_of: date, labels: StockLabels = STOCK_LABELS
) -> DataFrame:
    """Return all snapshot rows for known stores and products, with stock status and sales velocity at ``as_of``."""
    return (
        mart.inventory.join(sales_velocity(mart.lines, as_of), _POSITION_KEY, "left")
        .join(mart.products, "product_id")
        .join(mart.stores, "store_id")
        .select(
            "inventory_date",
            "store_name",
            col("prefecture").alias("store_prefecture"),
            *_POSITION_KEY,
            *_PRODUCT_LABELS,
            *_STOCK_FIGURES,
            "last_replenishment_date",
            "last_30d_sales",
            "avg_daily_sales",
            stock_status(labels).alias("stock_status"),
        )
    )


def latest_inventory(mart: Mart, labels: StockLabels = STOCK_LABELS) -> DataFrame:
    """Return the latest snapshot with each row's stock status and a flag for whether it needs reordering."""
    return (
        filter_to_max(mart.inventory, "inventory_date")
        .join(mart.products, "product_id")
        .join(mart.stores, "store_id")
        .select(
            "store_id", "store_name", "product_id", *_PRODUCT_LABELS, *_STOCK_FIGURES
        )
        .withColumn("stock_status", stock_status(labels))
        .withColumn(
            "needs_attention", col("stock_status").isin(labels.needing_an_order)
        )
    )


def sort_by_urgency(
    inventory: DataFrame, labels: StockLabels = STOCK_LABELS
) -> DataFrame:
    """Sort `latest_inventory` rows by status (out of stock, urgent, due for reorder, other), then by product name."""
    return inventory.orderBy(
        custom_sort_key("stock_status", labels.needing_an_order),
        "product_name",
        *_POSITION_KEY,
    )


def attention_list(
    inventory: DataFrame,
    product_id: str | None = None,
    labels: StockLabels = STOCK_LABELS,
) -> DataFrame:
    """Return the `latest_inventory` rows that need reordering, most urgent first, optionally for a single product."""
    if product_id is not None:
        inventory = inventory.filter(col("product_id") == product_id)
    return sort_by_urgency(inventory.filter("needs_attention"), labels)


def status_counts(
    inventory: DataFrame, labels: StockLabels = STOCK_LABELS
) -> DataFrame:
    """Count `latest_inventory` rows by stock status. Statuses with no rows are omitted."""
    counts = inventory.groupBy("stock_status").agg(M.rows().alias("row_count"))
    return counts.orderBy(custom_sort_key("stock_status", labels))


def _join_stock_and_velocity(mart: Mart, as_of: date, how: str = "left") -> DataFrame:
    stock = (
        filter_to_max(mart.inventory, "inventory_date")
        .select(*_POSITION_KEY, "inventory_date", "stock_quantity")
        .distinct()
    )
    return stock.join(sales_velocity(mart.lines, as_of), _POSITION_KEY, how)


def stock_sales_gaps(mart: Mart, as_of: date) -> DataFrame:
    """Find store-product pairs with a mismatch between the latest snapshot and recent sales.

    ``gap`` is ``idle`` for stock that is not selling, ``sold_out`` for demand without stock, and ``untracked`` for
    demand with no matching snapshot row.
    """
    stock = col("stock_quantity")
    has_recent_sales = M.zero_if_null("last_30d_sales") > 0
    gap = (
        when(~has_recent_sales & (stock > 0), "idle")
        .when(has_recent_sales & (stock <= 0), "sold_out")
        .when(has_recent_sales & col("inventory_date").isNull(), "untracked")
    )
    positions = _join_stock_and_velocity(mart, as_of, "full")
    return positions.select(
        *_POSITION_KEY, "stock_quantity", "last_30d_sales", gap.alias("gap")
    ).dropna(subset="gap")


def days_to_stockout(mart: Mart, as_of: date) -> DataFrame:
    """Project the stockout date per store and product from the latest snapshot and recent sales velocity.

    The projection is null where there are no recent sales.
    """
    stock = col("stock_quantity")
    units_sold = col("last_30d_sales")
    unit_days = when(
        units_sold > 0, when(stock < 0, 0).otherwise(stock) * VELOCITY_WINDOW_DAYS
    )
    whole_days = integer_divide(unit_days, units_sold)
    is_within_max_date = whole_days <= (date.max - as_of).days
    return _join_stock_and_velocity(mart, as_of).select(
        *_POSITION_KEY,
        "stock_quantity",
        (units_sold / VELOCITY_WINDOW_DAYS).alias("daily_rate"),
        try_divide(unit_days, units_sold).alias("days_to_stockout"),
        when(is_within_max_date, date_add(lit(as_of), whole_days.cast("int"))).alias(
            "stockout_date"
        ),
    )


def stockout_episodes(mart: Mart) -> DataFrame:
    """Group consecutive out-of-stock snapshots into episodes per store and product, and estimate lost units.

    Dates with no stock quantity do not end an episode. Lost units are the expected sales during the episode, based on
    the preceding 30 days' sales velocity, minus the units actually sold.
    """
    snapshot_date = col("inventory_date")
    in_stock = col("stock_quantity") > 0
    next_in_stock_date = F.min(when(in_stock, snapshot_date)).over(
        Window.partitionBy(_POSITION_KEY).orderBy(snapshot_date.desc())
    )
    episodes = (
        mart.inventory.withColumn("restocked_date", next_in_stock_date)
        .filter(~in_stock)
        .groupBy(*_POSITION_KEY, "restocked_date")
        .agg(
            F.min(snapshot_date).alias("start_date"),
            F.max(snapshot_date).alias("end_date"),
        )
        .withColumn("out_days", datediff("end_date", "start_date") + 1)
    )
    daily_units = (
        mart.lines.filter(
            col("transaction_date")
            >= mart.inventory.agg(
                date_sub(F.min(snapshot_date), VELOCITY_WINDOW_DAYS)
            ).scalar()
        )
        .groupBy(*_POSITION_KEY, "transaction_date")
        .agg(M.units().alias("units"))
    )

    def sum_units_between(start_date: Column, end_date: Column) -> Column:
        return M.zero_if_null(
            F.sum(
                when(
                    col("transaction_date").between(start_date, end_date), col("units")
                )
            )
        )

    scaled_lost_units = col("prior_quantity") * col(
        "out_days"
    ) - VELOCITY_WINDOW_DAYS * col("sold_quantity")
    return (
        episodes.join(daily_units, _POSITION_KEY, "left")
        .groupBy(*_POSITION_KEY, "start_date", "end_date", "out_days", "restocked_date")
        .agg(
            sum_units_between(
                date_sub("start_date", VELOCITY_WINDOW_DAYS), date_sub("start_date", 1)
            ).alias("prior_quantity"),
            sum_units_between(col("start_date"), col("end_date")).alias(
                "sold_quantity"
            ),
        )
        .withColumn(
            "lost_units", greatest(scaled_lost_units, lit(0)) / VELOCITY_WINDOW_DAYS
        )
    )


def replenishment_policy(
    mart: Mart,
    as_of: date,
    safety_days: float = 3,
    reorder_days: float = 5.5,
    default_rate: float = 0.3,
) -> DataFrame:
    """Compute the safety stock and reorder point per store and product to cover the given days of recent demand.

    Demand defaults to ``default_rate`` units per day where there are no recent sales. Rates are kept as integer
    fractions throughout, so floating-point error cannot floor a demand of exactly 3 units to 2.
    """
    stock = col("stock_quantity")
    units_sold = col("last_30d_sales")
    fallback_rate = Fraction(str(default_rate))
    units = coalesce(units_sold, lit(fallback_rate.numerator))
    days = when(units_sold.isNull(), fallback_rate.denominator).otherwise(
        VELOCITY_WINDOW_DAYS
    )

    def estimate_demand(cover_days: float) -> Column:
        cover_fraction = Fraction(str(cover_days))
        return integer_divide(
            units * cover_fraction.numerator, days * cover_fraction.denominator
        )

    safety_stock = greatest(lit(1), estimate_demand(safety_days))
    days_of_supply = when(units > 0, rounded_ratio(stock * days, units, 1))
    return _join_stock_and_velocity(mart, as_of).select(
        *_POSITION_KEY,
        "stock_quantity",
        (units / days).alias("daily_rate"),
        safety_stock.alias("new_safety_stock"),
        greatest(safety_stock + 1, estimate_demand(reorder_days)).alias(
            "new_reorder_point"
        ),
        when(stock.isNotNull(), least(days_of_supply, lit(MAX_DAYS_OF_SUPPLY))).alias(
            "new_days_of_supply"
        ),
    )
