"""Incremental refresh of daily aggregate tables. Only changed days are recomputed; results match a full rebuild."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.calendar import is_in_dates
from tillroll.operators.features import daily_category_sales
from tillroll.session import create_small_df
from tillroll.sources.changes import Source, changed_days
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import LINES
from tillroll.sources.table import Table
from tillroll.sources.workspace import checkpoint

DAY_PARTITION = "sales_date"


def checkpoint_table(table: Table, name: str) -> Table:
    """Return a small checkpoint table that records the source state ``table`` was last built from."""
    return Table(table.spark, f"{table.path}.follows/{name}")


def overwrite_days(
    table: Table, df: DataFrame, date_col: str, days: Collection[date]
) -> None:
    """Replace the table's rows for ``days`` with ``df``, rewriting only the affected partitions."""
    if not table.exists():
        table.replace(df)
    elif days and table.partition_by == date_col:
        table.replace_partitions(df, set(map(str, days)))
    elif days:
        partitions = table.partitions_of(
            create_small_df(
                table.spark, [{date_col: day} for day in days], f"{date_col} date"
            )
        )
        table.replace_partitions(
            table.read(partitions).filter(~is_in_dates(date_col, days)).unionByName(df),
            partitions,
        )


@contextmanager
def changed_sales(
    table: Table, mart: Mart, attribute: str, since: date | None = None
) -> Iterator[tuple[set[date], Mart]]:
    """Yield the days whose sales by product ``attribute`` may be stale in ``table``, and a mart filtered to them.

    These are days with added or removed lines, days with sales of products that were added, removed or changed in
    that attribute, and all days from ``since`` onward. The remaining history is scanned only when products have
    changed, and then only for two narrow columns.
    """
    sales = Source(mart.spark, mart.data_dir, LINES)
    snapshot = checkpoint_table(table, "products")
    products = mart.products.select("product_id", attribute)
    affected_dfs = []
    if snapshot.exists():
        changed_products = checkpoint(
            products.exceptAll(snapshot.read()).union(
                snapshot.read().exceptAll(products)
            )
        )
        if not changed_products.isEmpty():
            affected_dfs.append(
                sales.rows.join(changed_products, "product_id", "left_semi")
            )
    if since is not None:
        affected_dfs.append(sales.rows.filter(col("transaction_date") >= since))
    extra_days = {
        row[0]
        for df in affected_dfs
        for row in df.select("transaction_date").distinct().collect()
    }

    with changed_days(
        checkpoint_table(table, "sales"), sales, col("transaction_date"), extra_days
    ) as days:
        if affected_dfs or not snapshot.exists():
            snapshot.replace(products)
        lines = sales.rows.filter(is_in_dates("transaction_date", days))
        yield days, Mart(
            mart.spark, pos_transactions=lines, product_master=mart.products
        )


def refresh_daily_sales(table: Table, mart: Mart) -> DataFrame:
    """Bring a table of `daily_category_sales` up to date with the mart's data folder, and return it.

    Of the days that are worked out again, only those that come out differently are written.
    """
    with changed_sales(table, mart, "category_medium") as (days, changed_mart):
        recomputed = daily_category_sales(changed_mart)
        if days and table.exists():
            recomputed, stored = checkpoint(recomputed), table.read(set(map(str, days)))
            days = table.partitions_of(
                recomputed.exceptAll(stored).union(stored.exceptAll(recomputed))
            )
            days = set(map(date.fromisoformat, days))
        overwrite_days(
            table,
            recomputed.filter(is_in_dates("sales_date", days)),
            "sales_date",
            days,
        )
    return table.read()
