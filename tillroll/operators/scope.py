"""Dashboard filters, and the star join that applies them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillroll.operators.joins import lookup
from tillroll.sources.mart import Mart


@dataclass(frozen=True, eq=False)
class Scope:
    """Filters that select the receipt lines for an analysis. All conditions must hold; empty lists are ignored.

    ``start`` and ``end`` are inclusive. ``days_back`` is a lookback window from ``end``, or from the latest sale
    date if ``end`` is not set. ``customer_condition`` is an additional predicate on the customer dimension.
    """

    start: date | None = None
    end: date | None = None
    days_back: int | None = None
    genders: Sequence[str] = ()
    age_groups: Sequence[str] = ()
    prefectures: Sequence[str] = ()
    tiers: Sequence[str] = ()
    occupations: Sequence[str] = ()
    categories: Sequence[str] = ()
    manufacturers: Sequence[str] = ()
    stores: Sequence[str] = ()
    customer_condition: Column | str | None = None

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.default == () and isinstance(getattr(self, field.name), str):
                raise TypeError(
                    f"{field.name} takes a list of values, not a single text"
                )

    @property
    def _customer_lists(self) -> dict[str, Sequence[str]]:
        return {
            "gender": self.genders,
            "age_group": self.age_groups,
            "prefecture": self.prefectures,
            "membership_tier": self.tiers,
            "occupation": self.occupations,
        }

    @property
    def restricts_customers(self) -> bool:
        return self.customer_condition is not None or any(self._customer_lists.values())

    def line_condition(self, mart: Mart) -> Column:
        """Build the predicate that filters lines by date range and store."""
        condition = _build_isin_filter({"store_id": self.stores})
        transaction_date = col("transaction_date")
        if self.start is not None:
            condition &= transaction_date >= self.start
        if self.end is not None:
            condition &= transaction_date <= self.end
        if self.days_back is not None and (end_date := self.end or mart.sales_dates[1]):
            condition &= transaction_date >= end_date - timedelta(self.days_back)
        return condition

    def product_condition(self) -> Column:
        return _build_isin_filter(
            {"category_large": self.categories, "manufacturer_name": self.manufacturers}
        )

    def lines(self, mart: Mart) -> DataFrame:
        return mart.lines.filter(self.line_condition(mart))

    def products(self, mart: Mart) -> DataFrame:
        return mart.products.filter(self.product_condition())

    def customers(self, mart: Mart) -> DataFrame:
        customers = mart.customers.filter(_build_isin_filter(self._customer_lists))
        return (
            customers
            if self.customer_condition is None
            else customers.filter(self.customer_condition)
        )


DEFAULT_SCOPE = Scope()
LAST_30_DAYS = Scope(days_back=30)


def _build_isin_filter(filters: dict[str, Sequence[str]]) -> Column:
    return reduce(
        and_,
        (
            col(column).isin(list(values))
            for column, values in filters.items()
            if values
        ),
        lit(True),
    )


def product_lines(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Inner join the lines in scope to the product dimension.

    A matching customer is required only if the scope filters on customers. The product dimension does not grow with
    transaction volume, so the join strategy is left to Spark's size estimate.
    """
    if scope.restricts_customers:
        return customer_lines(mart, scope)
    return scope.lines(mart).join(scope.products(mart), "product_id")


def customer_lines(
    mart: Mart, scope: Scope = DEFAULT_SCOPE, attributes: Sequence[str] = ()
) -> DataFrame:
    """Inner join the lines in scope to products and customers, adding the given customer ``attributes``."""
    customers = scope.customers(mart).select("customer_id", *attributes)
    return lookup(
        scope.lines(mart).join(scope.products(mart), "product_id"),
        customers,
        "customer_id",
    )


def flag_lines_in_scope(mart: Mart, scope: Scope) -> DataFrame:
    """Return all lines with a matching product, with ``in_scope`` true for those `customer_lines` would return."""
    customers = scope.customers(mart).select("customer_id", lit(True).alias("in_scope"))
    lines = lookup(product_lines(mart), customers, "customer_id", "left")
    return lines.withColumn(
        "in_scope",
        col("in_scope") & scope.line_condition(mart) & scope.product_condition(),
    )
