import csv
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward import make_edge_case_tables
from tests.rows import (
    TODAY,
    customer,
    line,
    make_mart,
    product,
    stock,
    collect_sorted,
    values,
    write_table,
    write_tables,
)
from tillroll import Mart, Scope, Workspace
from tillroll.operators import catalog, customers, inventory, metrics, reports, sales
from tillroll.operators.metrics import metric_query
from tillroll.operators.reports import Report
from tillroll.operators.views import register_views
from tillroll.plans import catalog as catalog_jobs
from tillroll.plans import inventory as inventory_jobs
from tillroll.plans import reports as report_jobs
from tillroll.sources.schemas import INVENTORY


@pytest.fixture(scope="module")
def two_of_everything(spark):
    """Build a mart with two lines that differ in every filterable attribute: "a" (1, today) and "b" (10, yesterday)."""
    attributes = ["gender", "age_group", "prefecture", "membership_tier", "occupation"]
    return make_mart(
        spark,
        [
            line(customer_id="a", product_id="a", store_id="a", sales_amount=1),
            line(
                customer_id="b",
                product_id="b",
                store_id="b",
                sales_amount=10,
                transaction_date=TODAY - timedelta(1),
            ),
        ],
        customer_master=[
            customer(key, **dict.fromkeys(attributes, key)) for key in "ab"
        ],
        product_master=[
            product(key, category_large=key, manufacturer_name=key) for key in "ab"
        ],
    )


LIST_COLUMNS = [
    "genders",
    "age_groups",
    "prefectures",
    "tiers",
    "occupations",
    "categories",
    "manufacturers",
    "stores",
]


@pytest.mark.parametrize(
    ("conditions", "total"),
    [
        ({}, 11),
        *(({name: ["b", "A"]}, 10) for name in LIST_COLUMNS),
        ({"start": TODAY}, 1),
        ({"end": TODAY - timedelta(1)}, 10),
        ({"days_back": 0}, 1),
        ({"days_back": 0, "end": TODAY - timedelta(1)}, 10),
        ({"customer_condition": "occupation < 'b'"}, 1),
        ({"genders": ["a"], "stores": ["b"]}, 0),
    ],
    ids=str,
)
def test_scope_applies_each_filter(two_of_everything, conditions, total):
    assert values(
        sales.sales_summary(two_of_everything, Scope(**conditions)), "total_sales"
    ) == [total]


def test_scope_rejects_string_for_list_filter():
    with pytest.raises(TypeError, match="tiers"):
        Scope(tiers="royal")


@pytest.mark.parametrize(
    "arguments",
    [
        ([], []),
        (["shoe_size"], []),
        ([], ["profit"]),
        (["year", "year"], []),
        (["year"], [], "total_sales"),
    ],
    ids=str,
)
def test_report_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Report(*arguments)


def test_report_supports_all_or_no_dimensions(spark, tmp_path):
    mart = Mart(spark, write_tables(tmp_path, **make_edge_case_tables()))
    detail_df = reports.custom_report(
        mart, Report(list(reports.DIMENSIONS), ["total_sales", "tx_count"])
    )
    totals_df = reports.custom_report(
        mart, Report([], ["total_sales", "tx_count"], "tx_count", limit=5)
    )
    assert len(detail_df.columns) == 22
    assert values(detail_df.agg(F.sum("total_sales"), F.sum("tx_count"))) == values(
        totals_df
    )
    genders_df = reports.custom_report(
        mart, Report(["gender"], [], "gender", descending=False)
    )
    assert values(genders_df, "gender") == ["F", "M", "f", None]


def test_csv_export_matches_returned_rows_in_order(spark, tmp_path):
    ages = ["20s", None, ' 3,"0" ', "九十"]
    tables = {
        "customer_master": [
            customer(f"C{n}", age_group=age, gender="F") for n, age in enumerate(ages)
        ],
        "pos_transactions": [line(customer_id=f"C{n}") for n in range(len(ages))],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    for _ in range(2):
        rows = values(
            report_jobs.custom_report_export(spark, data_dir, work_dir=tmp_path)
        )

    [csv_path] = (tmp_path / "exports" / "custom_report" / "000002").glob("*.csv")
    header, *csv_rows = csv.reader(csv_path.read_text(encoding="utf-8").splitlines())
    assert header == ["Age group", "Gender", "Sales", "Customers", "Lines"]
    assert [row[0] for row in rows] == ["九十", "20s", ' 3,"0" ', None]
    assert csv_rows == [
        ["" if value is None else str(value) for value in row] for row in rows
    ]


@pytest.fixture(scope="module")
def sales_and_stock(spark):
    lines = [
        line(),
        line(),
        line(sales_amount=30),
        line(product_id="unknown", sales_amount=1),
    ]
    snapshots = [
        stock(stock_quantity=0, reorder_point=4),
        stock(store_id="S2", stock_quantity=5, reorder_point=4),
    ]
    products = [product("P1", cost_price=40), product("P2", category_large="unsold")]
    return make_mart(spark, lines, inventory=snapshots, product_master=products)


def test_metrics_are_not_inflated_by_join_fanout(sales_and_stock):
    metric_names = ["total_stock", "total_sales", "transaction_count", "product_count"]
    assert collect_sorted(
        metric_query(sales_and_stock, metric_names, ["category_large"])
    ) == [
        ("food", 5, 230, 3, 1),
        ("unsold", None, None, 0, 1),
        (None, None, 1, 1, 0),
    ]
    assert values(
        metric_query(sales_and_stock, ["store_count", "customer_count", "total_sales"])
    ) == [(2, 1, 231)]


def test_metrics_can_be_filtered_by_dimensions_and_facts(sales_and_stock):
    unprofitable_df = metric_query(
        sales_and_stock,
        ["total_sales"],
        filters={"gross_profit": lambda profit: profit < 0},
    )
    assert values(unprofitable_df) == [(30,)]
    in_stock_df = metric_query(
        sales_and_stock, ["total_stock"], ["stock_surplus"], {"stock_status": "適正"}
    )
    assert values(in_stock_df) == [(1, 5)]


def test_customer_filter_applies_to_sales_and_customer_count(two_of_everything):
    filtered_df = metric_query(
        two_of_everything, ["total_sales", "customer_count"], filters={"gender": ["b"]}
    )
    assert values(filtered_df) == [(10, 1)]


def test_sales_can_be_grouped_by_all_non_inventory_dimensions(sales_and_stock):
    dimension_names = [
        name
        for name, dimension in metrics.DIMENSIONS.items()
        if dimension.table is not INVENTORY
    ]
    assert (
        sum(
            values(
                metric_query(sales_and_stock, ["total_sales"], dimension_names),
                "total_sales",
            )
        )
        == 231
    )


@pytest.mark.parametrize(
    "arguments",
    [
        (["total_stock"], ["gender"]),
        (["total_sales", "product_count"], ["store_format"]),
        (["total_sales"], [], {"inventory_date": [TODAY]}),
        (["turnover"],),
        (["total_sales"], ["colour"]),
        ([],),
    ],
    ids=str,
)
def test_metric_query_rejects_unknown_or_unjoinable_fields(sales_and_stock, arguments):
    with pytest.raises(ValueError):
        metric_query(sales_and_stock, *arguments)


def test_views_reflect_base_table_changes(spark, tmp_path):
    lines_dir = tmp_path / "lines"
    write_table(lines_dir / "first.parquet", "pos_transactions", [line()])
    data_dir = write_tables(tmp_path / "data", pos_transactions=[line()])
    view_names = register_views(
        Mart(spark, data_dir, pos_transactions=spark.read.parquet(str(lines_dir))),
        TODAY,
    )
    assert all(
        any("first.parquet" in path for path in spark.table(name).inputFiles())
        for name in view_names
    )

    write_table(
        lines_dir / "second.parquet", "pos_transactions", [line(sales_amount=5)]
    )
    spark.sql("REFRESH TABLE customer_profile")
    assert values(spark.sql("SELECT total_spend FROM customer_profile")) == [(105,)]


def test_share_trend_filters_by_category_at_given_level(spark):
    products = [
        product("A"),
        product("B", manufacturer_name="other"),
        product("C", category_large="soap"),
    ]
    lines = [
        line(product_id="A"),
        line(product_id="B", sales_amount=300),
        line(product_id="C"),
    ]
    shares_df = sales.share_trend(
        make_mart(spark, lines, product_master=products), "category_large", "food"
    )
    assert collect_sorted(shares_df, "manufacturer_name", "share_pct") == [
        ("maker", 25),
        ("other", 75),
    ]


def test_weekdays_are_sorted_from_monday(spark):
    mart = make_mart(
        spark, [line(day_of_week=label) for label in ["日", None, "月", "水"]]
    )
    assert values(customers.weekday_behavior(mart), "day_of_week") == [
        "月",
        "水",
        "日",
        None,
    ]


def test_segment_exclusive_products_across_all_stores(spark):
    customer_rows = [
        customer("R", has_children=True),
        customer("B", has_children=False),
    ]
    lines = [
        line(customer_id="R"),
        line(customer_id="B", store_id="S2"),
        line(customer_id="R", product_id="P2"),
    ]
    mart = make_mart(spark, lines, customer_master=customer_rows)
    exclusive_df = customers.segment_exclusive_products(
        mart, "has_children", ~col("has_children"), per_store=False
    )
    assert values(exclusive_df, "product_id") == ["P2"]


def test_transaction_lookup_sorts_by_date_descending(spark):
    lines = [
        line(basket_id="B", transaction_id=f"T{y}", transaction_date=date(y, 1, 1))
        for y in (2025, 2026, 2024)
    ]
    result_df = catalog.lookup_transactions(make_mart(spark, lines).lines, "B", "T2025")
    assert values(result_df, "lookup", "transaction_id") == [
        ("basket", "T2026"),
        ("basket", "T2025"),
        ("basket", "T2024"),
        ("line", "T2025"),
    ]
    assert (
        catalog.lookup_transactions(
            make_mart(spark, lines).lines, transaction_id="T2024"
        ).count()
        == 1
    )


def test_filter_options_are_written_in_sorted_order(spark, tmp_path):
    products = [
        product("P1", category_large="b"),
        product("P2", category_large="a", category_medium=None),
    ]
    products.append(product("P0", category_large="a"))
    data_dir = write_tables(
        tmp_path / "data",
        product_master=products,
        inventory=[stock(store_id="S2"), stock()],
    )
    catalog_jobs.filter_options(spark, data_dir, work_dir=tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert values(workspace.table("product_list").read(), "product_id") == [
        "P0",
        "P2",
        "P1",
    ]
    assert values(workspace.table("store_list").read(), "store_id") == ["S1", "S2"]
    category_tree = values(workspace.table("category_tree").read())
    assert category_tree == [
        ("a", "bread", None),
        ("a", None, None),
        ("b", "bread", None),
    ]


def test_attention_list_is_sorted_by_urgency_then_name(spark, tmp_path):
    stock_levels = {"A": 9, "B": 5, "D": 0, "C": 0, "E": 1}
    rows = [
        stock(product_id=key, stock_quantity=n, safety_stock=2, reorder_point=5)
        for key, n in stock_levels.items()
    ]
    latest_df = inventory_jobs.latest_inventory(
        spark, write_tables(tmp_path / "data", inventory=rows), work_dir=tmp_path
    )
    assert values(
        Workspace(spark, tmp_path).table("attention_list").read(), "product_id"
    ) == list("CDEB")
    assert values(latest_df, "product_id") == list("CDEBA")


def test_sales_velocity_window_covers_31_days_and_excludes_future_dates(spark):
    mart = make_mart(
        spark,
        [line(transaction_date=TODAY - timedelta(days)) for days in range(-1, 32)],
    )
    assert values(
        inventory.sales_velocity(mart.lines, TODAY), "last_30d_sales", "avg_daily_sales"
    ) == [(31, 1.03)]


def test_replenishment_policy_floors_without_floating_point_error(spark):
    mart = make_mart(spark, inventory=[stock(stock_quantity=29)])
    policy_df = inventory.replenishment_policy(
        mart, TODAY, safety_days=100, reorder_days=200, default_rate=0.29
    )
    assert values(
        policy_df, "new_safety_stock", "new_reorder_point", "new_days_of_supply"
    ) == [(29, 58, 100.0)]
