import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, when

from tests.plans import (
    get_scanned_columns,
    largest_task_share,
    only_scalable_plans,
    get_physical_plan,
    find_file_scans,
)
from tillroll.operators import joins
from tillroll.plans import (
    baskets,
    catalog,
    customers,
    inventory,
    launches,
    monitoring,
    sales,
    search,
)


@pytest.fixture
def plan_of(spark, data_root, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda job: get_physical_plan(job(spark, str(data_root / "sf0.001")))


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(10)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.withColumn("n", row_number().over(Window.orderBy(-col("id")))),
    ):
        with pytest.raises(AssertionError), only_scalable_plans():
            unscalable_df.toArrow()


@pytest.mark.parametrize(
    "job",
    [
        launches.new_product_potential,
        search.semantic_product_search,
        search.describe_products,
    ],
)
def test_jobs_without_reference_sql_have_scalable_plans(spark, data_root, job):
    with only_scalable_plans():
        assert job(spark, str(data_root / "sf0.001")).toArrow().num_rows > 0


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (
            catalog.filter_sales,
            "pos_transactions",
            "GreaterThanOrEqual(transaction_date,2025-10-01)",
        ),
        (catalog.filter_sales, "customer_master", "EqualTo(gender,F)"),
        (
            catalog.lookup_transactions,
            "pos_transactions",
            "EqualTo(basket_id,B000000007)",
        ),
        (
            inventory.days_to_stockout,
            "pos_transactions",
            "GreaterThanOrEqual(transaction_date,2026-08-31)",
        ),
        (
            sales.daily_sales,
            "pos_transactions",
            "GreaterThanOrEqual(transaction_date,2026-08-31)",
        ),
        (
            inventory.inventory_status_counts,
            "inventory",
            "EqualTo(inventory_date,ScalarSubquery",
        ),
        (
            monitoring.monitor_performance,
            "prediction_log",
            "LessThan(prediction_timestamp,2026-10-01T00:00)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, table, pushed):
    assert any(pushed in scan for scan in find_file_scans(plan_of(job), table))


def test_report_scans_transactions_once_with_column_pruning(plan_of):
    [scan] = find_file_scans(plan_of(sales.share_trend), "pos_transactions")
    assert get_scanned_columns(scan) == {
        "transaction_date",
        "product_id",
        "sales_amount",
    }


def test_customer_profiles_scan_transactions_once(plan_of):
    [scan] = find_file_scans(plan_of(customers.customer_profile), "pos_transactions")
    assert get_scanned_columns(scan) == {
        "basket_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "sales_amount",
    }


def test_customer_segments_scan_transactions_once(plan_of):
    [scan] = find_file_scans(plan_of(customers.customer_segments), "pos_transactions")
    assert {
        "basket_id",
        "customer_id",
        "quantity",
        "sales_amount",
    } <= get_scanned_columns(scan)


def test_large_customer_master_is_salted_not_broadcast(
    plan_of, monkeypatch, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    plan = plan_of(customers.category_buyers)
    assert "Broadcast" not in plan and "split#" in plan
    [scan] = find_file_scans(plan, "pos_transactions")
    assert get_scanned_columns(scan) == {"customer_id", "product_id", "sales_amount"}


def test_left_join_distributes_null_keys_across_partitions(spark, shuffle_joins):
    fact_df = spark.range(9000, numPartitions=16).select(
        "id", when(col("id") % 3 == 0, col("id")).alias("key")
    )
    dim_df = spark.createDataFrame(
        [(3, "three"), (None, "none")], "key bigint, name string"
    )
    joined_df = joins.lookup(fact_df, dim_df, "key", "left")
    assert joined_df.count() == 9000 and joined_df.dropna(subset="name").collect() == [
        (3, 3, "three")
    ]
    assert largest_task_share(joined_df) < 0.4


def test_related_products_applies_partial_top_k_before_shuffle(plan_of):
    assert "row_number(), 15, Partial" in plan_of(baskets.related_products)
