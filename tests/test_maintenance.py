from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from tests.rows import (
    TODAY,
    make_df,
    line,
    make_prediction_row,
    make_mart,
    product,
    stock,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Table, Workspace
from tillroll.operators import descriptions, maintenance
from tillroll.plans import catalog, search, warehouse
from tillroll.plans.sales import approx_category_reach
from tillroll.sources.schemas import FORECASTS, INVENTORY, LINES, PREDICTION_LOG


def stored(spark, tmp_path, layout, rows) -> Table:
    return Table(spark, tmp_path / layout.name, layout.partition_by).replace(
        make_df(spark, layout.name, rows)
    )


def make_sale_line(
    number: int, seconds: int | None, day: date = date(2024, 3, 1)
) -> dict:
    return line(
        transaction_id=f"T{number}",
        basket_id=f"B{number}",
        transaction_date=day,
        transaction_time=seconds,
    )


def test_replay_appends_completed_hour_with_sequential_ids(spark, tmp_path):
    lines = [
        make_sale_line(7, 32_399),
        make_sale_line(2, 36_000),
        make_sale_line(3, 32_400),
        make_sale_line(4, None),
        line(transaction_id="T99x"),
    ]
    sales = stored(spark, tmp_path, LINES, lines)
    ten_am = datetime(2025, 3, 1, 10)
    eleven_am = datetime(2025, 3, 1, 11)

    appended_df = maintenance.replay_prior_year(sales, ten_am)
    assert collect_sorted(
        appended_df, "transaction_id", "basket_id", "transaction_date", "day_of_week"
    ) == [
        ("T000000008", "B3", date(2025, 3, 1), "土"),
        ("T000000009", "B2", date(2025, 3, 1), "土"),
    ]
    catchup_df = maintenance.replay_prior_year(sales, [eleven_am, ten_am])
    assert values(catchup_df, "transaction_id", "basket_id") == [("T000000010", "B2")]
    assert maintenance.replay_prior_year(sales, [ten_am, eleven_am]).isEmpty()
    assert sales.read().count() == len(lines) + 3


def test_replay_uses_february_28_for_leap_day(spark):
    lines_df = make_df(spark, LINES.name, [make_sale_line(1, 3600, date(2027, 2, 28))])
    replayed_df = maintenance.build_replay_lines(lines_df, [datetime(2028, 2, 29, 1)])
    assert values(replayed_df, "transaction_date") == [date(2028, 2, 29)]


def test_replay_raises_on_transaction_id_overflow(spark, tmp_path):
    sales = stored(
        spark,
        tmp_path,
        LINES,
        [make_sale_line(999_999_998, 100), make_sale_line(1, 200)],
    )
    with pytest.raises(OverflowError):
        maintenance.replay_prior_year(sales, datetime(2025, 3, 1, 1))
    assert sales.read().count() == 2


def test_snapshot_rollover_is_atomic_and_idempotent(
    spark, tmp_path, stop_before_publishing
):
    rows = [
        stock(inventory_date=TODAY + timedelta(days), product_id=f"P{days}")
        for days in (-5, -2, -2, 0, 1)
    ]
    inventory = stored(spark, tmp_path, INVENTORY, rows)
    stop_before_publishing(INVENTORY.name)
    with pytest.raises(OSError, match="stopped on purpose"):
        maintenance.roll_inventory_snapshot(inventory, TODAY)
    assert values(inventory.read({str(TODAY)}), "product_id") == ["P0"]

    for _ in range(2):
        maintenance.roll_inventory_snapshot(inventory, TODAY)
    assert values(inventory.read({str(TODAY)}), "product_id") == ["P-2", "P-2"]
    assert inventory.read().count() == 6


def test_snapshot_rollover_clears_today_without_prior_snapshot(spark, tmp_path):
    inventory = stored(spark, tmp_path, INVENTORY, [stock()])
    maintenance.roll_inventory_snapshot(inventory, TODAY)
    assert inventory.read().isEmpty()


def test_expiry_retains_forecasts_exactly_thirty_days_old(spark, tmp_path):
    cutoff = datetime(2026, 9, 4)
    timestamps = [
        cutoff - timedelta(40),
        cutoff - timedelta(microseconds=1),
        cutoff,
        cutoff,
        cutoff + timedelta(20),
    ]
    results = stored(
        spark,
        tmp_path,
        FORECASTS,
        [{"created_at": timestamp} for timestamp in timestamps],
    )
    maintenance.expire_forecasts(results, datetime(2026, 10, 4))
    revision = results.revision()
    maintenance.expire_forecasts(results, datetime(2026, 10, 4))
    assert sorted(values(results.read(), "created_at")) == timestamps[2:]
    assert results.revision() == revision


def test_backfill_fills_only_null_actuals_with_known_sales(spark, tmp_path):
    products = [
        product("P1"),
        product("P2", category_medium=None),
        product("P3", category_medium="tea"),
    ]
    lines = [
        line(),
        line(product_id="P2", sales_amount=7),
        line(product_id="P3", sales_amount=None),
    ]
    mart = make_mart(spark, lines, product_master=products)
    rows = [
        make_prediction_row(prediction_id="a", sales_lag_1=1.5),
        make_prediction_row(prediction_id="b", actual_sales=5.0),
        make_prediction_row(prediction_id="c", category_medium=None),
        make_prediction_row(prediction_id="d", category_medium="tea"),
    ]
    log = stored(spark, tmp_path, PREDICTION_LOG, rows)
    columns = ["prediction_id", "sales_lag_1", "actual_sales", "was_filled"]
    first_run = collect_sorted(maintenance.backfill_actuals(log, mart), *columns)
    assert first_run == [
        ("a", 1.5, 100, True),
        ("b", None, 5, False),
        ("c", None, 7, True),
        ("d", None, None, False),
    ]
    assert collect_sorted(maintenance.backfill_actuals(log, mart), *columns) == [
        (*row[:3], False) for row in first_run
    ]


def test_merge_ignores_late_arriving_stale_description(spark):
    def make_update_df(update_id: int, day: int, text: str):
        row = {
            "update_id": update_id,
            "product_id": "P1",
            "updated_at": datetime(2026, 9, day),
        }
        return make_df(
            spark, "description_updates", [{**row, "product_description": text}]
        )

    products_df = make_df(
        spark,
        "product_master",
        [product("P1", unit_price=5), product("P2", product_description=" old ")],
    )
    merged_df = descriptions.merge_updates(products_df, make_update_df(1, 9, " new\n "))
    merged_df = descriptions.merge_updates(merged_df, make_update_df(2, 8, "older"))
    assert collect_sorted(
        merged_df, "product_id", "unit_price", "product_description", "update_id"
    ) == [
        ("P1", 5, "new\n", 1),
        ("P2", None, " old ", None),
    ]


def test_describe_products_deduplicates_prompts_and_updates_only_descriptions(
    spark, tmp_path
):
    def stub_writer(prompts):
        return pd.Series(
            [f"  reply {index} to {prompt} " for index, prompt in enumerate(prompts)]
        )

    products = [
        product(product_id, product_name="茶", unit_price=1200, cost_price=7)
        for product_id in ("P1", "P2")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        product_master=[*products, product("P3", product_description="old")],
    )
    first, second, unpriced = collect_sorted(
        search.describe_products(spark, data_dir, writer=stub_writer, work_dir=tmp_path)
    )

    facts = "商品名: 茶 / ブランド: 不明 / メーカー: maker / カテゴリ: food>bread> / 定価: 1200円"
    assert first == ("P1", facts, f"reply 0 to {descriptions.INSTRUCTION}{facts}")
    assert second == ("P2", *first[1:])
    assert unpriced == ("P3", None, None)
    written_df = Workspace(spark, tmp_path).table("product_master").read()
    original_df = spark.read.parquet(f"{data_dir}/product_master.parquet")
    assert collect_sorted(written_df.drop("product_description")) == collect_sorted(
        original_df.drop("product_description")
    )


def test_offline_writer_describes_every_priced_product(spark, data_root):
    for _, facts, description in values(
        search.describe_products(spark, str(data_root / "sf0.001"))
    ):
        assert description is None if facts is None else 1 <= len(description) <= 2000


def corrupt_partition(root_dir, day: str) -> None:
    """Overwrite a date partition's Parquet files with invalid bytes so that reading them fails."""
    files = list(root_dir.rglob(f"transaction_date={day}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_subsequent_replay_reads_only_replay_date_and_new_rows(spark, tmp_path, caplog):
    sales = stored(
        spark,
        tmp_path,
        LINES,
        [
            make_sale_line(1, 100),
            make_sale_line(2, 7000),
            make_sale_line(50, 0, date(2020, 1, 1)),
        ],
    )
    maintenance.replay_prior_year(sales, datetime(2025, 3, 1, 5))
    corrupt_partition(tmp_path, "2020-01-01")
    assert values(
        maintenance.replay_prior_year(sales, datetime(2025, 3, 1, 1)), "transaction_id"
    ) == ["T000000051"]
    sales.append(make_df(spark, LINES.name, [make_sale_line(70, 0, TODAY)]))
    assert values(
        maintenance.replay_prior_year(sales, datetime(2025, 3, 1, 2)), "transaction_id"
    ) == ["T000000071"]
    maintenance.replay_prior_year(sales, datetime(2025, 3, 1, 2))
    assert "already holds" in caplog.text


def test_category_reach_reads_only_partitions_written_since_last_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, pos_transactions=[line()])
    (tmp_path / "pos_transactions.parquet").unlink()
    sales = stored(
        spark, tmp_path, LINES, [line(transaction_date=date(2026, 9, 1)), line()]
    )
    assert ("food", "all", 200, 1, 2) in values(
        approx_category_reach(spark, data_dir, work_dir=data_dir)
    )
    corrupt_partition(tmp_path, "2026-09-01")
    sales.append(make_df(spark, LINES.name, [line(customer_id="C2")]))
    assert ("food", "all", 300, 2, 3) in values(
        approx_category_reach(spark, data_dir, work_dir=data_dir)
    )
    corrupt_partition(tmp_path, str(TODAY))
    assert values(
        approx_category_reach(spark, data_dir, start=TODAY, work_dir=data_dir)
    ) == [("food", 200, 2, 2)]


def test_published_views_reflect_table_updates(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path, pos_transactions=[line()])
    for layout, rows in (
        (LINES, [line()]),
        (INVENTORY, [stock(inventory_date=TODAY - timedelta(1))]),
    ):
        (tmp_path / f"{layout.name}.parquet").unlink()
        stored(spark, tmp_path, layout, rows)
    catalog.publish_analytic_views(session, data_dir)
    warehouse.roll_inventory_snapshot(spark, data_dir, work_dir=data_dir)
    Workspace(spark, data_dir).table(LINES.name).append(
        make_df(spark, LINES.name, [line(sales_amount=5)])
    )
    assert values(session.sql("SELECT last_30d_sales FROM inventory_status")) == [
        (2,),
        (2,),
    ]
    assert values(session.sql("SELECT total_spend FROM customer_profile")) == [(105,)]


def test_repeated_merge_restores_latest_update_and_invalid_responses_are_rejected(
    spark, tmp_path
):
    update = {
        "update_id": 1,
        "product_id": "P1",
        "updated_at": datetime(2026, 9, 1),
        "product_description": "a text",
    }
    data_dir = write_tables(
        tmp_path,
        product_master=[product("P1", unit_price=1)],
        description_updates=[update],
    )
    for job in (
        search.merge_description_updates,
        search.describe_products,
        search.merge_description_updates,
    ):
        job(spark, data_dir, work_dir=tmp_path)
    for response in ("  ", "x" * 2001):
        with pytest.raises(Exception, match="must have 1 to 2000 characters"):
            search.describe_products(
                spark,
                data_dir,
                writer=lambda prompts: prompts.str[:0] + response,
                work_dir=tmp_path,
            )
    products_df = Workspace(spark, tmp_path).table("product_master").read()
    assert values(products_df, "product_description", "update_id") == [("a text", 1)]
