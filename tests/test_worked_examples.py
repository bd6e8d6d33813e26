"""Test edge cases against hand-calculated results: date boundaries, ties, nulls and division by zero."""

from datetime import date, datetime, timedelta

import pytest

from tests.plans import count_scanned_rows
from tests.rows import (
    TODAY,
    basket,
    customer,
    line,
    make_prediction_row,
    product,
    stock,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Mart
from tillroll.operators.launches import lines_near_launches
from tillroll.plans import (
    baskets,
    customers,
    forecasts,
    inventory,
    launches,
    monitoring,
    sales,
    search,
    warehouse,
)

LAUNCH_DATE = date(2026, 6, 1)


def sold(
    product_id: str,
    days_after_launch: int,
    amount: int = 100,
    customer_id: str = "C1",
    **columns,
) -> dict:
    """Build a sales line dated the given number of days after LAUNCH_DATE."""
    sale_date = LAUNCH_DATE + timedelta(days_after_launch)
    return line(
        product_id=product_id,
        transaction_date=sale_date,
        sales_amount=amount,
        customer_id=customer_id,
        **columns,
    )


def date_days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture(scope="module")
def launch(tmp_path_factory) -> str:
    common_fields = {"brand_name": "brand", "category_small": "buns"}
    products = [
        product("NEW", is_new_product=True, launch_date=LAUNCH_DATE, **common_fields),
        product("OLD", **common_fields),
    ]
    lines = [
        sold("OLD", -29, 1, "early"),
        sold("OLD", -28, 2, "switcher"),
        sold("OLD", -1, 4, "loyal"),
    ]
    lines += [
        sold("OLD", 0, 8, "unknown"),
        sold("OLD", 27, 16, "loyal"),
        sold("OLD", 28, 32, "switcher"),
    ]
    lines += [
        sold("NEW", -1, 100, "late"),
        sold("NEW", 0, 200, "loyal"),
        sold("NEW", 6, 400, "early"),
    ]
    lines += [sold("NEW", 27, 800, "switcher"), sold("NEW", 28, 1600, "late")]
    customer_rows = [
        customer(name) for name in ("early", "switcher", "loyal", "late", "idle")
    ]
    data_dir = tmp_path_factory.mktemp("launch")
    return write_tables(
        data_dir,
        pos_transactions=lines,
        product_master=products,
        customer_master=customer_rows,
    )


def test_launch_window_spans_days_minus_28_to_27(spark, launch):
    assert values(launches.cannibalization(spark, launch)) == [
        ("NEW", "OLD", LAUNCH_DATE, 6, 24, 18, 300.0, 1400)
    ]
    assert values(
        launches.cannibalization(spark, launch, pairs=["NEW", "NONE"], days=1)
    ) == [("NEW", "NONE", LAUNCH_DATE, 0, 0, 0, None, 200)]
    assert sorted(
        values(launches.new_product_daily(spark, launch), "days_after_launch")
    ) == [-1, 0, 6, 27, 28]


def test_overlap_and_switching_count_known_buyers(spark, launch):
    assert values(launches.buyer_overlap(spark, launch)) == [
        ("NEW", "OLD", 1, 0, 3, 25.0)
    ]
    assert collect_sorted(
        launches.compare_product_pairs(
            spark, launch, pairs=[["NEW", "OLD"], ["OLD", "NEW"]] * 2
        )
    ) == [
        ("NEW", "OLD", 3, 1, 0, LAUNCH_DATE, 6, 24, 1400, 1),
        ("OLD", "NEW", 3, 0, 1, None, None, None, None, None),
    ]


def test_lines_near_launches_scans_only_launch_windows(spark, tmp_path):
    lines = [
        sold(name, day)
        for day in range(-300, 100)
        for name in ("NEW", "OLD", "OTHER", "UNKNOWN")
    ]
    products = [product(name) for name in ("NEW", "OLD", "OTHER")]
    data_dir = write_tables(tmp_path, pos_transactions=lines, product_master=products)
    date_sorted_path = str(tmp_path / "by_day")
    Mart(spark, data_dir).lines.coalesce(1).write.option(
        "parquet.block.row.count.limit", 40
    ).parquet(date_sorted_path)
    mart = Mart(spark, data_dir, pos_transactions=spark.read.parquet(date_sorted_path))

    launch_rows = [
        ("NEW", LAUNCH_DATE),
        ("OLD", LAUNCH_DATE),
        ("OLD", LAUNCH_DATE + timedelta(10)),
        ("UNKNOWN", LAUNCH_DATE),
    ]
    launches_df = spark.createDataFrame(
        launch_rows, "product_id string, launch_date date"
    )
    result_df = lines_near_launches(mart, launches_df, 7)
    actual = sorted(
        (row.product_id, (row.transaction_date - LAUNCH_DATE).days)
        for row in result_df.collect()
    )
    assert actual == [("NEW", day) for day in range(-7, 7)] + [
        ("OLD", day) for day in range(-7, 17)
    ]
    assert count_scanned_rows(result_df) < len(lines) / 5
    assert lines_near_launches(mart, launches_df.limit(0), 7).isEmpty()


def test_penetration_counts_first_purchases_from_launch_date(spark, launch):
    weekly_df = launches.launch_penetration(spark, launch).drop("product_id")
    assert sorted(values(weekly_df)) == [
        (0, 2, 2, 40.0),
        (3, 1, 3, 60.0),
        (4, 1, 4, 80.0),
    ]


def test_launch_tied_with_median_gets_keep_verdict(spark, tmp_path):
    products = [
        product(name, is_new_product=True, launch_date=LAUNCH_DATE) for name in "ABC"
    ]
    lines = [
        sold("A", 0, 10),
        sold("A", 28, 999),
        sold("B", 0, 10),
        sold("B", 27, 10),
        sold("C", 1),
        sold("C", 2),
    ]
    scorecard_df = launches.launch_scorecard(
        spark, write_tables(tmp_path, pos_transactions=lines, product_master=products)
    )
    assert collect_sorted(
        scorecard_df, "product_id", "launch_sales", "repeat_rate", "verdict"
    ) == [
        ("A", 10, 0.0, "review"),
        ("B", 20, 1.0, "keep"),
        ("C", 200, 1.0, "keep"),
    ]


def test_product_and_manufacturer_metrics_handle_ties_returns_and_nulls(
    spark, tmp_path
):
    products = [
        product("A", cost_price=30),
        product("B", manufacturer_name="other", category_medium=None),
    ]
    products += [product("C", cost_price=1, category_large="soap"), product("D")]
    lines = [line(product_id="A", sales_amount=101, quantity=2, discount_amount=3)]
    lines += [line(product_id="B", sales_amount=101)]
    lines += [
        line(product_id="C"),
        line(product_id="C", sales_amount=-100, quantity=-1),
    ]
    lines += [
        line(product_id="D", transaction_date=date_days_ago(30), sales_amount=None)
    ]
    lines += [line(product_id="D", transaction_date=date_days_ago(31))]
    requests = [
        {"request_id": 1, "query_text": "NAME OF"},
        {"request_id": 2, "query_text": "nothing"},
    ]
    data_dir = write_tables(
        tmp_path,
        pos_transactions=lines,
        product_master=products,
        search_requests=requests,
    )

    assert values(
        sales.top_products(spark, data_dir),
        "product_id",
        "sales_amount",
        "gross_margin_pct",
    ) == [
        ("A", 101, 40.6),
        ("B", 101, None),
        ("C", 0, None),
        ("D", None, None),
    ]
    monthly_df = sales.product_monthly_sales(spark, data_dir).select(
        "product_id", "total_discount", "avg_selling_price"
    )
    assert collect_sorted(monthly_df) == [
        ("A", 6, 51),
        ("B", None, 101),
        ("C", None, None),
        ("D", None, 50),
    ]
    shares_df = sales.manufacturer_share(spark, data_dir).filter(
        "sales_month = '2026-09-01'"
    )
    assert collect_sorted(
        shares_df, "category_large", "category_medium", "sales_share_pct"
    ) == [
        ("food", "bread", 50.0),
        ("food", None, 50.0),
        ("soap", "bread", None),
    ]
    assert collect_sorted(search.search_hits_with_sales(spark, data_dir)) == [
        (1, 4, 4, 302, "A"),
        (2, 0, 0, 0, None),
    ]


def test_customer_segments_at_bucket_boundaries(spark, tmp_path):
    visits = {"C1": 1, "C2": 3, "C3": 4, "C4": 6, "C5": 10, "C6": 11}
    lines = [
        line(customer_id=name, transaction_date=date_days_ago(20 - n))
        for name, n in visits.items()
        for _ in range(n)
    ]
    customer_rows = [
        customer(name, gender="F" if n < 4 else None) for name, n in visits.items()
    ]
    data_dir = write_tables(
        tmp_path,
        pos_transactions=[*lines, line(customer_id="C9")],
        customer_master=customer_rows,
    )

    assert collect_sorted(customers.repeat_distribution(spark, data_dir)) == [
        ("1_Once", 1, 16.7),
        ("2_2to3", 1, 16.7),
        ("3_4to5", 1, 16.7),
        ("4_6to10", 2, 33.3),
        ("5_11plus", 1, 16.7),
    ]
    assert collect_sorted(customers.rfm_segments(spark, data_dir)) == [
        ("Active", 1, 14.0, 6.0, 600),
        ("At_Risk", 1, 16.0, 4.0, 400),
        ("Churned", 2, 18.0, 2.0, 200),
        ("VIP", 2, 9.5, 10.5, 1050),
    ]
    genders_df = customers.customer_segments(spark, data_dir).filter(
        "segmentation = 'gender_age'"
    )
    assert collect_sorted(genders_df, "segment", "customer_count", "avg_frequency") == [
        ("F", 2, 2.0),
        (None, 4, 7.75),
    ]
    profile_df = customers.buyer_profile_compare(spark, data_dir).filter(
        "attribute = 'gender'"
    )
    assert dict(values(profile_df, "value", "buyer_pct")) == pytest.approx(
        {"F": 100 / 3, None: 200 / 3}
    )


def test_category_pairs_require_at_least_ten_baskets(spark, tmp_path):
    lines = [row for n in range(10) for row in basket(f"B{n}", "aabc" if n else "ab")]
    products = [product(name, category_large=name) for name in "abc"]
    data_dir = write_tables(tmp_path, pos_transactions=lines, product_master=products)
    assert values(baskets.category_pairs(spark, data_dir)) == [("a", "b", 10)]


def test_constraint_violations_include_duplicate_rows(spark, tmp_path):
    lines = [line(store_id="GONE")] * 3 + [line(basket_id=None)]
    checks_df = warehouse.check_constraints(
        spark, write_tables(tmp_path, pos_transactions=lines, store_master=[])
    )
    assert collect_sorted(
        checks_df.filter("violations > 0"), "column_name", "row_count", "violations"
    ) == [
        ("basket_id", 4, 1),
        ("store_id", 4, 4),
        ("transaction_id", 4, 2),
    ]


def test_stockout_dates_and_gaps_use_31_day_sales_velocity(spark, tmp_path):
    stock_levels = {"A": 10, "B": -1, "C": 5}
    lines = [
        line(
            product_id=name,
            quantity=90,
            transaction_date=date_days_ago(30 + (name == "C")),
        )
        for name in "ABCD"
    ]
    snapshot = [
        stock(product_id=name, stock_quantity=units)
        for name, units in stock_levels.items()
    ]
    data_dir = write_tables(tmp_path, pos_transactions=lines, inventory=snapshot)
    assert collect_sorted(
        inventory.days_to_stockout(spark, data_dir), "product_id", "stockout_date"
    ) == [
        ("A", date_days_ago(-3)),
        ("B", TODAY),
        ("C", None),
    ]
    gaps = collect_sorted(
        inventory.stock_sales_gaps(spark, data_dir), "product_id", "gap"
    )
    assert gaps == [("B", "sold_out"), ("C", "idle"), ("D", "untracked")]


def test_stockout_episode_spans_missing_and_null_snapshots(spark, tmp_path):
    stock_levels = {9: 4, 8: 0, 7: None, 5: -2, 3: 1, 0: 0}
    snapshots = [
        stock(inventory_date=date_days_ago(days), stock_quantity=units)
        for days, units in stock_levels.items()
    ] * 2
    units_sold = {39: 500, 38: 40, 9: 5, 5: 1, 4: 7}
    lines = [
        line(transaction_date=date_days_ago(days), quantity=units)
        for days, units in units_sold.items()
    ]
    episodes_df = inventory.stockout_episodes(
        spark, write_tables(tmp_path, pos_transactions=lines, inventory=snapshots)
    )
    assert sorted(values(episodes_df)) == [
        (
            "S1",
            "P1",
            date_days_ago(8),
            date_days_ago(5),
            4,
            date_days_ago(3),
            45,
            1,
            5.0,
        ),
        ("S1", "P1", TODAY, TODAY, 1, None, 13, 0, 13 / 30),
    ]


def test_reports_on_stored_forecasts(spark, tmp_path):
    predictions = [
        (datetime(2026, 9, 28, 6), 1, 30.0),
        (datetime(2026, 9, 29, 6), 0, 70.0),
    ]
    predictions += [
        (datetime(2026, 9, 29, 7), 0, 140.0),
        (datetime(2026, 9, 29, 7), -1, 0.5),
    ]
    forecast_rows = [
        {
            "created_at": created_at,
            "forecast_date": date_days_ago(days),
            "category_medium": "bread",
            "predicted_sales": amount,
        }
        for created_at, days, amount in predictions
    ]
    data_dir = write_tables(
        tmp_path, pos_transactions=[line()], forecast_results=forecast_rows
    )
    latest_rows = values(
        forecasts.latest_forecast(spark, data_dir), "predicted_sales", "category_total"
    )
    assert latest_rows == [(140.0, 140.5), (0.5, 140.5)]
    assert values(forecasts.forecast_batch_summary(spark, data_dir)) == [
        (date_days_ago(1), 3, 1, TODAY, date_days_ago(-1), 211.0),
        (date_days_ago(2), 1, 1, date_days_ago(1), date_days_ago(1), 30.0),
    ]
    [(_, horizon, count, rmse, mae, mape)] = values(
        forecasts.forecast_accuracy_by_horizon(spark, data_dir)
    )
    assert (horizon, count, rmse**2, mae, mape) == pytest.approx(
        (1, 3, 3400 / 3, 100 / 3, 35)
    )


def test_error_metrics_skip_null_actuals_and_zero_denominators(spark, tmp_path):
    predictions = [
        ("tea", 10.0, 7.0),
        (None, 0.0, 3.0),
        ("fish", -8.0, -2.0),
        ("soap", None, 99.0),
    ]
    log_rows = [
        make_prediction_row(
            category_medium=category, actual_sales=actual, predicted_sales=predicted
        )
        for category, actual, predicted in predictions
    ]
    data_dir = write_tables(tmp_path, prediction_log=log_rows)
    worst_categories = values(
        monitoring.worst_categories(spark, data_dir), "category_medium", "avg_rmse"
    )
    assert worst_categories == [("fish", 6.0), ("tea", 3.0), (None, 3.0)]
    [(day, count, rmse, mae, mape)] = values(
        monitoring.monitor_performance(spark, data_dir)
    )
    assert day == TODAY and (count, rmse**2, mae, mape) == pytest.approx(
        (3, 18, 4, 52.5)
    )
