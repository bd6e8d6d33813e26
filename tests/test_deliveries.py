"""End-to-end tests from landing files to forecasts and search. The text generators used here are test stubs."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import isnan

from tests.compare import assert_same_table, run_sql
from tests.rows import (
    TODAY,
    make_df,
    line,
    product,
    make_staged_lines,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Workspace
from tillroll.operators import replies
from tillroll.operators.forecaster import BoostingParams, ModelStore
from tillroll.operators.replies import ResponseCache, GenerationError
from tillroll.plans import sql, warehouse
from tillroll.plans.deliveries import delivery_to_forecast, delivery_to_search
from tillroll.plans.models import STANDARD_MODEL
from tillroll.plans.search import search_maintained_index
from tillroll.sources import landing
from tillroll.sources.landing import Landing

TINY_BOOSTING = BoostingParams(2, 2, 0.3)


def write_landing_file(landing_dir: Path, file_name: str, *records: str) -> None:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(
        "\r\n".join(["\ufeffheader", *records]), encoding="utf-8"
    )


def make_pos_record(transaction_id: str, days_ago: int, amount: int) -> str:
    return (
        f"{transaction_id},B1,{TODAY - timedelta(days_ago)},,C1,S1,P1,1,1,0,{amount},"
    )


def make_product_record(product_id: str, name: str, price: int | str) -> str:
    return f"{product_id},,{name},,maker,food,bread,,{price},,,,,as delivered,"


def make_recording_generator(state_dir: Path):
    """Return a stub generator and a function counting its answered prompts, which are tracked in ``state_dir``.

    Batches with a "poison" prompt raise while the ``fail`` marker file exists.
    """
    state_dir.mkdir()

    def generate(prompts):
        if (state_dir / "fail").exists() and prompts.str.contains("poison").any():
            raise TimeoutError("the writer is down")
        with open(state_dir / "answered", "a") as counter_file:
            counter_file.write("x" * len(prompts))
        return " about " + prompts.str.rpartition("\n")[2] + " "

    return generate, lambda: len((state_dir / "answered").read_text())


def test_landing_files_preserve_staged_line_numbers(
    spark, tmp_path, monkeypatch, session_settings
):
    monkeypatch.setattr(landing, "LINES_PER_PART", 40)
    session_settings({"spark.sql.files.maxPartitionBytes": "200"})
    texts = [f"line {i}" if i % 9 else "" for i in range(1, 131)]
    rows = make_staged_lines("a b%.csv", *texts) + make_staged_lines(
        "short.csv", "header"
    )
    staged_files = Landing(spark, tmp_path).stage(make_df(spark, "staged_lines", rows))
    write_landing_file(tmp_path, "plain+.csv", *texts)
    expected_df = make_df(
        spark,
        "staged_lines",
        rows + make_staged_lines("plain+.csv", "\ufeffheader", *texts),
    ).filter("line_number > 1")
    assert collect_sorted(
        staged_files.numbered_lines().filter("line_number > 1")
    ) == collect_sorted(expected_df)


def test_merge_delivery_reads_from_landing_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", pos_transactions=[line(transaction_id="T1")]
    )
    write_landing_file(
        tmp_path / "landing",
        "pos_transactions_1.csv",
        make_pos_record("T1", 0, 5),
        "",
        "bad",
        make_pos_record("T2", 0, 5),
    )
    report_df = warehouse.merge_delivery(
        spark, data_dir, landing_dir=str(tmp_path / "landing")
    )
    assert collect_sorted(report_df, "line_number", "record_key", "action") == [
        (2, "T1", "updated"),
        (5, "T2", "inserted"),
    ]


def test_nightly_run_recovers_from_failures_and_ingests_late_files(
    spark, tmp_path, stop_before_publishing
):
    history = [
        line(transaction_date=TODAY - timedelta(day), sales_amount=100 + day)
        for day in range(1, 20)
    ]
    data_dir = write_tables(tmp_path / "data", pos_transactions=history)
    landing_dir = tmp_path / "landing"
    workspace = Workspace(spark, tmp_path / "work")

    def run_pipeline(day: int):
        options = {
            "landing_dir": str(landing_dir),
            "settings": TINY_BOOSTING,
            "work_dir": workspace.root,
        }
        return delivery_to_forecast(
            spark, data_dir, now=datetime(2026, 10, day, 6), **options
        )

    records = [
        make_pos_record("T1", 0, 1),
        make_pos_record("T1", 0, 7),
        make_pos_record("T2", 1, 10),
        "not a record",
    ]
    write_landing_file(landing_dir, "pos_transactions_2.csv", *records)
    for table_name in ("merged_files", "forecast_results"):
        stop_before_publishing(table_name, after=1)
        with pytest.raises(OSError, match="on purpose"):
            run_pipeline(1)
    first_run_df = run_pipeline(1)
    assert (
        values(first_run_df, "sales_date", "daily_sales", "lag_1")
        == [(TODAY, 7, 111)] * 7
    )
    assert collect_sorted(run_pipeline(1)) == collect_sorted(first_run_df)
    model_card = ModelStore(workspace, STANDARD_MODEL).card("v1")

    write_landing_file(
        landing_dir,
        "pos_transactions_1.csv",
        make_pos_record("T1", 0, 999),
        make_pos_record("T3", 0, 20),
    )
    write_landing_file(
        landing_dir,
        "product_master_1.csv",
        make_product_record("P1", "loaf", 1).replace("bread", "cake"),
    )
    assert (
        values(run_pipeline(2), "category_medium", "daily_sales", "txn_count")
        == [("cake", 27, 2)] * 7
    )
    row_counts = [
        workspace.table(name).read().count()
        for name in ("forecast_results", "drift_status", "load_rejects")
    ]
    assert (
        row_counts == [14, 2, 1]
        and ModelStore(workspace, STANDARD_MODEL).card("v1") == model_card
    )


def test_nightly_run_forecasts_from_merged_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    forecast_df = delivery_to_forecast(spark, str(data_dir), settings=TINY_BOOSTING)
    expected = run_sql(sql.load_statement("_merged_features"), data_dir)
    assert_same_table(
        forecast_df.select(expected.column_names).distinct().toArrow(), expected
    )
    assert (
        forecast_df.filter(~isnan("predicted_sales")).count()
        == 7 * expected.num_rows
        > 0
    )


def test_nightly_run_without_history_returns_empty_forecast(spark, tmp_path):
    assert delivery_to_forecast(spark, write_tables(tmp_path)).count() == 0


def test_retry_after_generator_failure_skips_cached_prompts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replies, "PROMPTS_PER_WAVE", 25)
    monkeypatch.setattr(replies, "PROMPTS_PER_CALL", 2)
    generator, count_responses = make_recording_generator(tmp_path / "writer")
    texts = [None, "poison", *(f"prompt {i % 59}" for i in range(100))]
    prompts_df = spark.createDataFrame([(text,) for text in texts], "prompt string")
    workspace = Workspace(spark, tmp_path)

    (tmp_path / "writer" / "fail").touch()
    with pytest.raises(GenerationError, match="the writer is down"):
        ResponseCache(workspace, generator).to(prompts_df)
    assert (
        0
        < ResponseCache(workspace, generator).stored().count()
        == count_responses()
        < 60
    )
    (tmp_path / "writer" / "fail").unlink()
    for _ in range(2):
        responses = dict(
            values(
                ResponseCache(workspace, generator).to(prompts_df), "prompt", "reply"
            )
        )
        assert (
            responses == {text: f"about {text}" for text in texts[1:]}
            and count_responses() == 60
        )
    assert (
        ResponseCache(workspace, generator, "another model")
        .to(prompts_df.limit(3))
        .count()
        == count_responses() - 60
        == 2
    )


def test_ingested_products_are_described_once_and_searchable(
    spark, tmp_path, stop_before_publishing
):
    existing_products = [
        product("P1", product_name="rye", unit_price=1),
        product("P2", product_name="oat", unit_price=2),
    ]
    data_dir = write_tables(tmp_path / "data", product_master=existing_products)
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    generator, count_responses = make_recording_generator(tmp_path / "writer")

    def run_pipeline() -> list:
        rows = delivery_to_search(
            spark,
            data_dir,
            landing_dir=str(landing_dir),
            writer=generator,
            work_dir=work_dir,
        ).collect()
        assert all(row.product_description == row.indexed_description for row in rows)
        return sorted((row.product_id, row.reply_source) for row in rows)

    records = [
        ("P2", "oat", 5),
        ("P3", "rye", 1),
        ("P4", "spelt", ""),
        ("P5", "spelt", 3),
        ("P6", "bad", "x"),
    ]
    write_landing_file(
        landing_dir,
        "product_master_1.csv",
        *(make_product_record(*record) for record in records),
    )
    stop_before_publishing("search_index_products", after=1)
    with pytest.raises(OSError, match="on purpose"):
        run_pipeline()
    expected = [
        ("P1", "stored"),
        ("P2", "new"),
        ("P3", "stored"),
        ("P4", "none"),
        ("P5", "new"),
    ]
    assert run_pipeline() == expected and count_responses() == 4
    tables = [
        Workspace(spark, work_dir).table(name)
        for name in ("product_master", "search_index", "load_rejects")
    ]
    revisions = [table.revision() for table in tables]
    assert (
        run_pipeline() == expected
        and count_responses() == 4
        and [table.revision() for table in tables] == revisions
    )

    results_df = search_maintained_index(
        spark,
        str(work_dir),
        text="spelt oat",
        filters={"max_price": 4},
        catch_up=False,
        work_dir=work_dir,
    )
    assert values(results_df, "product_id") == ["P5"] and tables[2].read().count() == 1
