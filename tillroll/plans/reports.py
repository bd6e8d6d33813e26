"""Ad hoc reports and queries on the metric model."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope, Workspace
from tillroll.operators import reports
from tillroll.operators.metrics import SALES_METRICS, metric_query
from tillroll.operators.reports import Report
from tillroll.operators.scope import DEFAULT_SCOPE
from tillroll.sources.export import export_csv
from tillroll.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

AGE_AND_GENDER = Report(
    ["age_group", "gender"],
    ["total_sales", "customer_count", "tx_count"],
    "age_group",
    limit=100,
)
ALL_MEASURES = Report(
    ["year_month", "store_format", "category_large", "has_children"],
    list(reports.MEASURES),
)
TOP_BRANDS = Report(
    ["brand_name"],
    ["total_sales", "total_quantity", "tx_count", "customer_count", "basket_count"],
    "total_sales",
    limit=100,
)


def custom_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = ALL_MEASURES,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Run a report with the given dimensions and measures."""
    return reports.custom_report(Mart(spark, data_dir), report, scope)


def custom_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = AGE_AND_GENDER,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a report and export it as CSV, using display names as column headers."""
    report_df = checkpoint(reports.custom_report(Mart(spark, data_dir), report, scope))
    path = export_csv(
        report_df,
        Workspace(spark, work_dir).path("exports", "custom_report"),
        reports.DISPLAY_NAMES,
    )
    logger.info("report exported to %s", path)
    return report_df


def report_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = TOP_BRANDS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the column totals for a report header, in full and abbreviated form."""
    return reports.report_totals(
        reports.custom_report(Mart(spark, data_dir), report, scope), report.measures
    )


def sales_metric_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = SALES_METRICS,
    dimensions: Sequence[str] = (
        "category_large",
        "membership_tier",
        "store_format",
        "hour_of_day",
    ),
    filters: dict | None = None,
) -> DataFrame:
    """Aggregate the requested sales metrics by the given dimensions."""
    return metric_query(Mart(spark, data_dir), metrics, dimensions, filters)


def sales_and_stock_metric_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = (
        "total_sales",
        "total_quantity",
        "total_stock",
        "avg_days_of_supply",
        "inventory_item_count",
        "product_count",
    ),
    dimensions: Sequence[str] = ("category_large", "manufacturer_name"),
    filters: dict | None = None,
) -> DataFrame:
    """Query sales, inventory and product count metrics together, each aggregated at its own grain."""
    return metric_query(Mart(spark, data_dir), metrics, dimensions, filters)
