"""Stock risk status of an inventory row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when


class StockLabels(NamedTuple):
    """Stock status labels used by the chain's purchasing team, in report order."""

    out: str = "欠品"
    urgent: str = "要緊急発注"
    reorder: str = "要発注"
    fine: str = "適正"
    excess: str = "過剰在庫"

    @property
    def needing_an_order(self) -> list[str]:
        return [self.out, self.urgent, self.reorder]


STOCK_LABELS = StockLabels()
EXCESS_DAYS = 30


def stock_status(labels: StockLabels = STOCK_LABELS) -> Column:
    """Return the most severe status that applies. Rows with all-null inputs default to ``labels.fine``."""
    stock = col("stock_quantity")
    return (
        when(stock == 0, labels.out)
        .when(stock <= col("safety_stock"), labels.urgent)
        .when(stock <= col("reorder_point"), labels.reorder)
        .when(col("days_of_supply") > EXCESS_DAYS, labels.excess)
        .otherwise(labels.fine)
    )
