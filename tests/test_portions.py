"""Test that large inputs are aggregated in bounded-size partitions with identical results. All data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.plans import largest_task_share
from tests.rows import (
    customer,
    make_df,
    line,
    make_mart,
    product,
    store,
    collect_sorted,
)
from tillroll import Mart, Workspace
from tillroll.operators import features, portions, reports, sales
from tillroll.streaming import daily_sales

CATALOGUE = [
    product(f"P{number}", category_medium=f"shelf {number}" if number else None)
    for number in range(12)
]


@pytest.fixture
def shop(spark) -> Mart:
    """Build a mart of 600 sales lines across 120 days and 12 categories, including null amounts and duplicates."""
    lines = [
        line(
            transaction_date=date(2026, 1, 1) + timedelta(number % 120),
            product_id=f"P{number // 7 % 12}",
            basket_id=f"B{number // 3}",
            customer_id=f"C{number % 17}" if number % 5 else "house card",
            sales_amount=number if number % 11 else None,
        )
        for number in range(560)
    ]
    return make_mart(spark, lines + lines[:40], product_master=CATALOGUE)


@pytest.fixture
def small_tasks(monkeypatch):
    """Return a function that targets 20 rows per task and treats inputs or groups of 100+ rows as large."""

    def lower_thresholds() -> None:
        monkeypatch.setattr(portions, "TASK_ROWS", 20)
        monkeypatch.setattr(portions, "PORTIONED_FROM", 100)
        monkeypatch.setattr(portions, "PROBE_FRACTION", 1.0)

    return lower_thresholds


def assert_balanced_tasks(job, lower_thresholds) -> None:
    expected = collect_sorted(job())
    lower_thresholds()
    assert collect_sorted(job()) == expected
    assert job().rdd.getNumPartitions() >= 25
    assert largest_task_share(job()) < 0.25


@pytest.mark.parametrize("large_key", [None, 7])
def test_partitioned_aggregation_matches_group_by_with_hot_key(
    spark, small_tasks, large_key
):
    small_tasks()
    records = [
        (large_key if number % 2 else number % 100, number % 300)
        for number in range(1200)
    ]
    df = spark.createDataFrame(records, "key int, value int")

    def aggregate_by_key(input_df):
        return input_df.groupBy("key").agg(count_distinct("value"), F.sum("value"))

    assert collect_sorted(
        portions.aggregate_in_partitions(df, ["key"], aggregate_by_key)
    ) == collect_sorted(aggregate_by_key(df))
    assert portions.aggregate_in_partitions(
        df.limit(0), ["key"], aggregate_by_key
    ).isEmpty()


def test_daily_sales_uses_bounded_partitions(shop, small_tasks):
    assert_balanced_tasks(lambda: features.daily_category_sales(shop), small_tasks)


def test_daily_detail_uses_bounded_partitions(shop, small_tasks):
    assert_balanced_tasks(lambda: features.daily_category_detail(shop), small_tasks)


def test_custom_report_uses_bounded_partitions(spark, shop, small_tasks):
    customers = [
        customer("house card"),
        *(customer(f"C{number}") for number in range(17)),
    ]
    mart = Mart(
        spark,
        pos_transactions=shop.lines,
        product_master=shop.products,
        customer_master=make_df(spark, "customer_master", customers),
        store_master=make_df(spark, "store_master", [store("S1")]),
    )
    report = reports.Report(
        ["year_month", "category_medium", "has_children"], list(reports.MEASURES)
    )
    assert_balanced_tasks(lambda: reports.custom_report(mart, report), small_tasks)


def test_monthly_trend_uses_bounded_partitions(shop, small_tasks):
    assert_balanced_tasks(lambda: sales.category_monthly_trend(shop), small_tasks)


def test_large_batches_merge_in_partitions_without_inflating_distinct_counts(
    spark, tmp_path, shop, small_tasks, monkeypatch
):
    small_tasks()
    monkeypatch.setattr(daily_sales, "BROADCAST_ROWS", 10)
    workspace = Workspace(spark, tmp_path)
    daily_table = workspace.table("daily", daily_sales.DAILY_PARTITION)
    totals = daily_sales.DailyTotals.with_ledgers(
        daily_table, workspace, "daily", shop.products
    )
    duplicates_df = shop.lines.filter("customer_id <> 'C3'")
    totals.absorb(shop.lines, "stream/0")
    assert len(totals.bulk_ledger.read().inputFiles()) >= 25
    totals.absorb(duplicates_df, "stream/1")
    combined_mart = Mart(
        spark,
        pos_transactions=shop.lines.union(duplicates_df),
        product_master=shop.products,
    )
    assert collect_sorted(daily_table.read()) == collect_sorted(
        features.daily_category_sales(combined_mart)
    )
