"""Inventory risk and replenishment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Workspace
from tillroll.operators import inventory
from tillroll.plans.calendar import CLOSING_DAY


def sales_velocity(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compute recent sales velocity per product and store."""
    return inventory.sales_velocity(Mart(spark, data_dir).lines, as_of)


def inventory_status(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return all inventory snapshot rows with their sales velocity and risk status."""
    return inventory.inventory_status(Mart(spark, data_dir), as_of)


def latest_inventory(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the inventory positions that need reordering, and return the full latest snapshot sorted by urgency."""
    snapshot_df = inventory.latest_inventory(Mart(spark, data_dir))
    Workspace(spark, work_dir).table("attention_list").replace(
        inventory.attention_list(snapshot_df)
    )
    return inventory.sort_by_urgency(snapshot_df)


def inventory_attention(
    spark: SparkSession, data_dir: str, *, product_id: str | None = None
) -> DataFrame:
    """List the stores that need to reorder, optionally filtered to one product."""
    return inventory.attention_list(
        inventory.latest_inventory(Mart(spark, data_dir)), product_id
    )


def inventory_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory positions by status in the latest snapshot."""
    return inventory.status_counts(inventory.latest_inventory(Mart(spark, data_dir)))


def stock_sales_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Find stock with no sales, and demand for out-of-stock or untracked products."""
    return inventory.stock_sales_gaps(Mart(spark, data_dir), as_of)


def days_to_stockout(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Estimate days until stockout for each inventory position at its current sales velocity."""
    return inventory.days_to_stockout(Mart(spark, data_dir), as_of)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout episode in the snapshot history, with its duration and estimated lost unit sales."""
    return inventory.stockout_episodes(Mart(spark, data_dir))


def replenishment_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DAY,
    safety_days: float = 3,
    reorder_days: float = 5.5,
    default_rate: float = 0.3,
) -> DataFrame:
    """Recalculate safety stock and reorder points from recent sales velocity."""
    return inventory.replenishment_policy(
        Mart(spark, data_dir), as_of, safety_days, reorder_days, default_rate
    )
