"""Shared semantic layer: query named metrics by named dimensions across sales, inventory and master tables.

Each table is aggregated at its own grain before the results are combined, so join fan-out cannot inflate a metric.
All fact rows are included; rows with an unmatched foreign key get null attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions import measures as M
from tillroll.functions.calendar import hour_of_day
from tillroll.functions.ratios import percent
from tillroll.functions.stock import stock_status
from tillroll.operators.distinct_counts import BitmapAggregator
from tillroll.operators.joins import lookup
from tillroll.operators.reports import validate_names
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import (
    CUSTOMERS,
    INVENTORY,
    LINES,
    MASTER_TABLE_BY_KEY,
    PRODUCTS,
    STORES,
    TableSchema,
)

Filter = Collection | Callable[[Column], Column]


@dataclass(frozen=True)
class SemanticField:
    """A dimension or metric, defined by its source table, its expression and any additional table it reads.

    A metric's expression takes the `BitmapAggregator` of its table.
    """

    table: TableSchema
    value: Callable[..., Column]
    also_reads: TableSchema | None = None
    is_count: bool = False


# Customers and stores share address column names, so prefix them to avoid ambiguity.
_COLUMN_RENAMES = {
    CUSTOMERS.name: {"prefecture": "customer_prefecture", "city": "customer_city"},
    STORES.name: {"prefecture": "store_prefecture", "city": "store_city"},
}


def _fields_from_columns(
    table: TableSchema, columns: Sequence[str]
) -> dict[str, SemanticField]:
    names = [
        _COLUMN_RENAMES.get(table.name, {}).get(column, column) for column in columns
    ]
    return {name: SemanticField(table, lambda name=name: col(name)) for name in names}


DIMENSIONS = {
    **_fields_from_columns(PRODUCTS, PRODUCTS.columns[1:]),
    **_fields_from_columns(CUSTOMERS, CUSTOMERS.columns[1:]),
    **_fields_from_columns(STORES, STORES.columns[1:]),
    **_fields_from_columns(LINES, ["transaction_date", "day_of_week", "basket_id"]),
    "hour_of_day": SemanticField(LINES, hour_of_day),
    **_fields_from_columns(INVENTORY, ["inventory_date", "last_replenishment_date"]),
    "stock_status": SemanticField(INVENTORY, stock_status),
}

# Row-level values that can be used for filtering and grouping, like dimensions.
FACTS = {
    "gross_profit": SemanticField(LINES, M.line_profit, PRODUCTS),
    "total_discount": SemanticField(LINES, M.line_discount),
    "transaction_hour": SemanticField(LINES, hour_of_day),
    "stock_surplus": SemanticField(
        INVENTORY, lambda: col("stock_quantity") - col("reorder_point")
    ),
}

METRICS = {
    "total_sales": SemanticField(LINES, lambda agg: agg.sum("sales_amount")),
    "total_quantity": SemanticField(LINES, lambda agg: agg.sum("quantity")),
    "total_gross_profit": SemanticField(
        LINES, lambda agg: agg.sum(M.line_profit()), PRODUCTS
    ),
    "gross_margin_pct": SemanticField(
        LINES,
        lambda agg: percent(agg.sum(M.line_profit()), agg.sum("sales_amount")),
        PRODUCTS,
    ),
    "avg_selling_price": SemanticField(
        LINES, lambda agg: agg.mean("unit_selling_price")
    ),
    "total_discount_amount": SemanticField(
        LINES, lambda agg: agg.sum(M.line_discount())
    ),
    "transaction_count": SemanticField(LINES, BitmapAggregator.count, is_count=True),
    "basket_count": SemanticField(
        LINES, lambda agg: agg.distinct("basket_id"), is_count=True
    ),
    "unique_customer_count": SemanticField(
        LINES, lambda agg: agg.distinct("customer_id"), is_count=True
    ),
    "unique_product_count": SemanticField(
        LINES, lambda agg: agg.distinct("product_id"), is_count=True
    ),
    "unique_store_count": SemanticField(
        LINES, lambda agg: agg.distinct("store_id"), is_count=True
    ),
    "total_stock": SemanticField(INVENTORY, lambda agg: agg.sum("stock_quantity")),
    "avg_days_of_supply": SemanticField(
        INVENTORY, lambda agg: agg.mean("double(days_of_supply)")
    ),
    "inventory_item_count": SemanticField(
        INVENTORY, BitmapAggregator.count, is_count=True
    ),
    "product_count": SemanticField(PRODUCTS, BitmapAggregator.count, is_count=True),
    "customer_count": SemanticField(CUSTOMERS, BitmapAggregator.count, is_count=True),
    "store_count": SemanticField(STORES, BitmapAggregator.count, is_count=True),
}

SALES_METRICS = tuple(name for name, metric in METRICS.items() if metric.table is LINES)

_ATTRIBUTES = {**DIMENSIONS, **FACTS}


def metric_query(
    mart: Mart,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: Mapping[str, Filter] | None = None,
) -> DataFrame:
    """Compute ``metrics`` grouped by ``dimensions``.

    ``filters`` maps a dimension or fact to its allowed values, or to a function that builds a predicate on its column.
    A metric can be grouped and filtered only by fields of its own table and the master tables it references.
    """
    filters = filters or {}
    if not metrics:
        raise ValueError("name at least one metric")
    validate_names("metrics", metrics, METRICS)
    validate_names("dimensions", dimensions, _ATTRIBUTES)
    validate_names("filters", filters, _ATTRIBUTES)

    metrics_by_table: dict[TableSchema, list[str]] = {}
    for name in metrics:
        metrics_by_table.setdefault(METRICS[name].table, []).append(name)
    aggregated_dfs = [
        _aggregate(mart, table, names, dimensions, filters)
        for table, names in metrics_by_table.items()
    ]
    if len(aggregated_dfs) == 1:
        return aggregated_dfs[0]

    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aggregated_dfs,
    )
    agg_exprs = [
        (M.zero_if_null(F.max(name)) if METRICS[name].is_count else F.max(name)).alias(
            name
        )
        for name in metrics
    ]
    return union_df.groupBy(*dimensions).agg(*agg_exprs)


def _aggregate(
    mart: Mart,
    table: TableSchema,
    metrics: list[str],
    dimensions: Sequence[str],
    filters: Mapping[str, Filter],
) -> DataFrame:
    attributes = list(dict.fromkeys([*dimensions, *filters]))
    joinable_tables = {table, *(MASTER_TABLE_BY_KEY[key] for key in table.foreign_keys)}
    if invalid_attributes := [
        name for name in attributes if _ATTRIBUTES[name].table not in joinable_tables
    ]:
        raise ValueError(
            f"{metrics} of {table.name} cannot be broken down by {invalid_attributes}"
        )

    fields = [_ATTRIBUTES[name] for name in attributes] + [
        METRICS[name] for name in metrics
    ]
    master_tables = {
        source for field in fields for source in (field.table, field.also_reads)
    } - {table}
    customer_attributes = [
        name for name in attributes if _ATTRIBUTES[name].table is CUSTOMERS
    ]
    df = _model_table(mart, table)
    for master_table in (PRODUCTS, STORES):
        if master_table in master_tables:
            df = df.join(
                _model_table(mart, master_table), list(master_table.primary_key), "left"
            )
    # Filter before joining customers: it is the only join that may shuffle the sales lines.
    df = _apply_filters(
        df,
        {
            name: spec
            for name, spec in filters.items()
            if name not in customer_attributes
        },
    )
    if CUSTOMERS in master_tables:
        df = lookup(
            df,
            _model_table(mart, CUSTOMERS).select("customer_id", *customer_attributes),
            "customer_id",
            "left",
        )
    df = _apply_filters(
        df,
        {name: spec for name, spec in filters.items() if name in customer_attributes},
    )

    group_cols = [_ATTRIBUTES[name].value().alias(name) for name in dimensions]
    return BitmapAggregator.by(
        df, group_cols, {name: METRICS[name].value for name in metrics}
    )


def _model_table(mart: Mart, table: TableSchema) -> DataFrame:
    return mart.table(table).withColumnsRenamed(_COLUMN_RENAMES.get(table.name, {}))


def _apply_filters(df: DataFrame, filters: Mapping[str, Filter]) -> DataFrame:
    for name, spec in filters.items():
        column = _ATTRIBUTES[name].value()
        if callable(spec):
            df = df.filter(spec(column))
        else:
            df = df.filter(column.isin([spec] if isinstance(spec, str) else list(spec)))
    return df
