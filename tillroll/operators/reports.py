"""Ad hoc reports over any combination of 20 dimensions and 9 measures."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    format_number,
    format_string,
    lit,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.ratios import integer_divide, rounded_percent, rounded_ratio
from tillroll.operators.distinct_counts import BitmapAggregator
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, customer_lines
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import CUSTOMERS


class Dimension(NamedTuple):
    label: str
    expression: str


class Measure(NamedTuple):
    label: str
    aggregate: Callable[[BitmapAggregator], Column]


DIMENSIONS = {
    "gender": Dimension("Gender", "gender"),
    "age_group": Dimension("Age group", "age_group"),
    "cust_prefecture": Dimension("Customer prefecture", "prefecture"),
    "membership_tier": Dimension("Membership tier", "membership_tier"),
    "occupation": Dimension("Occupation", "occupation"),
    "has_children": Dimension("Has children", "has_children"),
    "family_size": Dimension("Family size", "family_size"),
    "category_large": Dimension("Large category", "category_large"),
    "category_medium": Dimension("Medium category", "category_medium"),
    "category_small": Dimension("Small category", "category_small"),
    "manufacturer_name": Dimension("Manufacturer", "manufacturer_name"),
    "brand_name": Dimension("Brand", "brand_name"),
    "is_new_product": Dimension("New product", "is_new_product"),
    "store_name": Dimension("Store", "store_name"),
    "store_prefecture": Dimension("Store prefecture", "store_prefecture"),
    "store_format": Dimension("Store format", "store_format"),
    "day_of_week": Dimension("Weekday", "day_of_week"),
    "year_month": Dimension(
        "Year and month", "left(cast(transaction_date as string), 7)"
    ),
    "month": Dimension("Month", "month(transaction_date)"),
    "year": Dimension("Year", "year(transaction_date)"),
}

MEASURES = {
    "total_sales": Measure("Sales", lambda agg: agg.sum("sales_amount")),
    "total_quantity": Measure("Units", lambda agg: agg.sum("quantity")),
    "tx_count": Measure("Lines", lambda agg: agg.count()),
    "customer_count": Measure("Customers", lambda agg: agg.distinct("customer_id")),
    "basket_count": Measure("Baskets", lambda agg: agg.distinct("basket_id")),
    "avg_basket_value": Measure(
        "Sales per basket",
        lambda agg: rounded_ratio(agg.sum("sales_amount"), agg.distinct("basket_id")),
    ),
    "avg_items_per_basket": Measure(
        "Units per basket",
        lambda agg: rounded_ratio(agg.sum("quantity"), agg.distinct("basket_id"), 1),
    ),
    "product_variety": Measure(
        "Different products", lambda agg: agg.distinct("product_id")
    ),
    "discount_rate": Measure(
        "Discounted lines (%)",
        lambda agg: rounded_percent(agg.count("discount_amount > 0"), agg.count(), 1),
    ),
}

DISPLAY_NAMES = {
    name: field.label for name, field in {**DIMENSIONS, **MEASURES}.items()
}


def validate_names(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    if unknown := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"unknown {kind}: {unknown}; choose from {sorted(valid_names)}"
        )
    if len(set(names)) < len(names):
        raise ValueError(f"{kind} listed twice in {list(names)}")


@dataclass(frozen=True)
class Report:
    """A report definition. Rows are sorted by ``sort_by``, then by the dimensions ascending, with nulls last."""

    dimensions: Sequence[str] = ()
    measures: Sequence[str] = ()
    sort_by: str | None = None
    descending: bool = True
    limit: int | None = None

    def __post_init__(self) -> None:
        if not self.dimensions and not self.measures:
            raise ValueError("a report needs at least one dimension or measure")
        validate_names("dimensions", self.dimensions, DIMENSIONS)
        validate_names("measures", self.measures, MEASURES)
        if self.sort_by is not None:
            validate_names(
                "sort key", [self.sort_by], [*self.dimensions, *self.measures]
            )
        if self.limit is not None and self.limit < 1:
            raise ValueError("limit must be positive")

    def order(self) -> list[Column]:
        tiebreakers = [
            asc_nulls_last(name) for name in self.dimensions if name != self.sort_by
        ]
        if self.sort_by is None:
            return tiebreakers
        return [
            (desc_nulls_last if self.descending else asc_nulls_last)(self.sort_by),
            *tiebreakers,
        ]


def custom_report(
    mart: Mart, report: Report, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run ``report`` over the sales lines in ``scope`` that have a matching customer, product and store."""
    expressions = {name: DIMENSIONS[name].expression for name in report.dimensions}
    customer_attributes = [
        column for column in expressions.values() if column in CUSTOMERS.columns
    ]
    stores = mart.stores.select(
        "store_id",
        "store_name",
        "store_format",
        col("prefecture").alias("store_prefecture"),
    )
    lines = customer_lines(mart, scope, customer_attributes).join(stores, "store_id")

    group_cols = [
        expr(expression).alias(name) for name, expression in expressions.items()
    ]
    if report.measures:
        report_df = BitmapAggregator.by(
            lines,
            group_cols,
            {name: MEASURES[name].aggregate for name in report.measures},
        )
    else:
        report_df = lines.select(group_cols).distinct()
    if group_cols and (report.sort_by or report.limit):
        report_df = report_df.orderBy(report.order())
    return report_df.limit(report.limit) if report.limit else report_df


def abbreviate_number(value: Column) -> Column:
    """Format an integer compactly for display, e.g. ``1.2M``, ``3.4K`` or ``567``."""

    def format_scaled(scale: int, suffix: str) -> Column:
        tenths = rounded_ratio(value, lit(scale // 10))
        return format_string(
            f"%d.%d{suffix}", integer_divide(tenths, lit(10)), tenths % 10
        )

    return (
        when(value > 1_000_000, format_scaled(1_000_000, "M"))
        .when(value > 1_000, format_scaled(1_000, "K"))
        .otherwise(format_number(value, 0))
    )


def report_totals(report_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each measure over the report's rows, returning the total as an integer and as an abbreviated string.

    These are column totals: a customer in two rows counts twice. For true totals, run the report without dimensions.
    """
    totals = report_df.agg(
        *(
            F.round(M.zero_if_null(F.sum(name))).cast("long").alias(name)
            for name in measures
        )
    )
    return totals.unpivot([], list(measures), "measure", "total").withColumn(
        "display", abbreviate_number(col("total"))
    )
