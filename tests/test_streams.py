"""Test that each streaming job matches its batch equivalent regardless of batching, arrival order and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.rows import (
    make_df,
    line,
    make_prediction_row,
    make_mart,
    product,
    make_staged_lines,
    collect_sorted,
    values,
    write_table,
    write_tables,
)
from tillroll import Table, Workspace
from tillroll.operators import accuracy, features
from tillroll.plans import monitoring, streams
from tillroll.plans.features import refresh_feature_table
from tillroll.sources.schemas import LINES
from tillroll.streaming import appends, daily_sales
from tillroll.streaming.inbox import Inbox

JANUARY = date(2026, 1, 5)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a new Parquet file to the test's inbox."""

    def write(table: str, rows: list[dict]) -> None:
        write_table(
            tmp_path / "inbox" / f"{len(list(tmp_path.glob('inbox/*')))}.parquet",
            table,
            rows,
        )

    return write


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    return {"inbox_dir": str(tmp_path / "inbox"), "work_dir": str(tmp_path / "work")}


@pytest.mark.parametrize(
    "stopped_table", ["work/daily_category_sales", "ledgers/daily_category_sales"]
)
def test_late_and_duplicate_lines_are_preserved_after_restart(
    spark, tmp_path, deliver, folders, stop_before_publishing, stopped_table
):
    first_batch = [
        line(transaction_date=JANUARY),
        line(sales_amount=None),
        line(transaction_date=date(2026, 5, 1)),
    ]
    second_batch = [
        first_batch[0],
        first_batch[1],
        line(transaction_date=JANUARY, quantity=None),
    ]
    data_dir = write_tables(tmp_path / "data", pos_transactions=first_batch)
    deliver(LINES.name, first_batch)
    daily_df = streams.stream_daily_category_sales(spark, data_dir, **folders)
    may_files = {path for path in daily_df.inputFiles() if "2026-05-01" in path}

    deliver(LINES.name, second_batch)
    stop_before_publishing(stopped_table)
    with pytest.raises(Exception, match="stopped on purpose"):
        streams.stream_daily_category_sales(spark, data_dir, **folders)
    daily_df = streams.stream_daily_category_sales(spark, data_dir, **folders)

    assert collect_sorted(daily_df) == collect_sorted(
        features.daily_category_sales(make_mart(spark, first_batch + second_batch))
    )
    assert (JANUARY, "bread", 300, 2, 2) in values(daily_df)
    assert may_files and may_files <= set(daily_df.inputFiles())


def test_running_query_updates_daily_table(spark, tmp_path, deliver):
    workspace = Workspace(spark, tmp_path / "work")
    sales_line = line()
    totals = daily_sales.DailyTotals(
        workspace.table("daily", daily_sales.DAILY_PARTITION),
        workspace.table("ledger", daily_sales.LEDGER_PARTITION),
        make_df(spark, "product_master", [product("P1")]),
    )
    deliver(LINES.name, [sales_line])
    stream_df = Inbox(spark, tmp_path / "inbox", LINES).stream()
    query = daily_sales.stream_daily_sales(
        stream_df, totals, workspace.path("checkpoint"), "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "next.parquet", LINES.name, [sales_line])
        Path(tmp_path / "next.parquet").rename(tmp_path / "inbox" / "next.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(totals.daily.read(), "daily_sales", "txn_count") == [(200, 1)]


def test_backfill_resumes_after_failure(spark, tmp_path, stop_before_publishing):
    lines = [line(transaction_date=JANUARY), line(), line()] * 2
    data_dir = write_tables(tmp_path / "data", pos_transactions=lines)
    stop_before_publishing("ledgers/category_calendar/v1", after=1)
    with pytest.raises(Exception, match="stopped on purpose"):
        streams.stream_calendar_features(spark, data_dir, work_dir=tmp_path)
    expected_df = features.calendar_features(
        features.daily_category_sales(make_mart(spark, lines))
    )
    assert collect_sorted(
        streams.stream_calendar_features(spark, data_dir, work_dir=tmp_path)
    ) == collect_sorted(expected_df)


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    mart = make_mart(
        spark,
        [line(transaction_date=date(2026, month, 1)) for month in (1, 2, 3, 4)] * 2,
    )
    mart.lines.write.partitionBy("transaction_date").parquet(
        str(tmp_path / "pos_transactions.parquet")
    )
    mart.products.write.parquet(str(tmp_path / "product_master.parquet"))
    daily_df = streams.stream_daily_category_sales(
        spark, str(tmp_path), work_dir=tmp_path / "work"
    )
    assert collect_sorted(daily_df) == collect_sorted(
        features.daily_category_sales(mart)
    )
    assert (
        streams.stream_calendar_features(
            spark, str(tmp_path), work_dir=tmp_path / "work"
        ).count()
        == 4
    )
    assert not (tmp_path / "work" / "inbox").exists()


def test_ledger_is_compacted_and_late_data_scans_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(appends, "MAX_FOLDERS", 2)
    workspace = Workspace(spark, tmp_path)
    january_line = line(transaction_date=JANUARY)
    ledger_table = workspace.table("ledger", daily_sales.LEDGER_PARTITION)
    daily_table = workspace.table("daily", daily_sales.DAILY_PARTITION)
    totals = daily_sales.DailyTotals(
        daily_table, ledger_table, make_df(spark, "product_master", [product("P1")])
    )
    for batch_id, batch in enumerate(
        [
            [january_line, line(transaction_date=date(2026, 1, 6))],
            *([line()] for _ in range(5)),
        ]
    ):
        totals.absorb(make_df(spark, LINES.name, batch), f"stream/{batch_id}")
        assert (
            len({Path(path).parent for path in ledger_table.read().inputFiles()})
            <= 2 + 2
        )

    scanned_dirs, original_scan = [], Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda *args: scanned_dirs.extend(args[2]) or original_scan(*args),
    )
    totals.absorb(make_df(spark, LINES.name, [january_line]), "stream/6")
    assert {Path(directory).name for directory in scanned_dirs} == {
        f"transaction_date={JANUARY}",
        "part=2026-01-01",
    }
    assert collect_sorted(daily_table.read(), "daily_sales", "txn_count") == [
        (100, 1),
        (200, 1),
        (500, 5),
    ]


def test_features_can_be_refreshed_from_streamed_table_only(
    spark, tmp_path, deliver, folders
):
    lines = [
        line(transaction_date=date(2026, 1, day), sales_amount=day)
        for day in range(1, 20)
    ]
    data_dir = write_tables(tmp_path / "data", pos_transactions=lines)
    deliver(LINES.name, lines)
    streams.stream_daily_category_sales(spark, data_dir, **folders)
    options = {"daily_table": "daily_category_sales", "work_dir": folders["work_dir"]}
    feature_rows = collect_sorted(
        refresh_feature_table(spark, "no lines are read", **options)
    )
    assert len(feature_rows) == 5
    assert feature_rows == collect_sorted(refresh_feature_table(spark, data_dir))


def test_staged_pos_files_update_history_exactly_once(
    spark, tmp_path, stop_before_publishing
):
    # Synthetic POS records: a duplicate of a stored line, the same ID on another date, and a malformed record.
    duplicate_record, reused_id_record = (
        f"T1,B1,{day},,C1,S1,P1,1,,,100," for day in (JANUARY, "2026-10-01")
    )
    staged_rows = make_staged_lines(
        "pos_transactions_1.csv", "header", duplicate_record, "broken"
    )
    staged_rows += make_staged_lines(
        "pos_transactions_2.csv", "header", reused_id_record
    )
    history = [line(transaction_id="T1", transaction_date=JANUARY)]
    data_dir = write_tables(
        tmp_path / "data", pos_transactions=history, staged_lines=staged_rows
    )
    stop_before_publishing("work/pos_transactions", after=2)
    with pytest.raises(Exception, match="stopped on purpose"):
        streams.stream_staged_sales(
            spark, data_dir, files_per_batch=1, work_dir=tmp_path / "work"
        )

    daily_df = streams.stream_staged_sales(
        spark, data_dir, files_per_batch=1, work_dir=tmp_path / "work"
    )
    assert sorted(values(daily_df)) == [
        (JANUARY, "bread", 200, 1, 2),
        (date(2026, 10, 1), "bread", 100, 1, 1),
    ]
    workspace = Workspace(spark, tmp_path / "work")
    assert workspace.table(LINES.name).read().count() == 3
    assert values(workspace.table("load_rejects").read(), "line_text") == ["broken"]


def test_monitors_process_late_rows_after_restart(
    spark, tmp_path, deliver, folders, stop_before_publishing
):
    def make_predictions(timestamp: datetime, *actuals: float) -> list[dict]:
        common_fields = {
            "prediction_timestamp": timestamp,
            "category_medium": None,
            "predicted_sales": 2.0,
        }
        return [
            make_prediction_row(
                actual_sales=actual, sales_lag_1=actual, **common_fields
            )
            for actual in actuals
        ]

    first_batch = (
        make_predictions(datetime(2026, 8, 1), 1, 2, 4)
        + make_predictions(datetime(2026, 9, 2), 1)
        + make_predictions(datetime(2026, 9, 30), None)
    )
    late_batch = make_predictions(datetime(2026, 9, 2), 8, 0)
    data_dir = write_tables(tmp_path / "data", prediction_log=first_batch + late_batch)
    jobs = {
        "performance_monitor": streams.stream_monitor_performance,
        "drift_monitor": streams.stream_monitor_drift,
    }
    deliver("prediction_log", first_batch)
    for table, job in jobs.items():
        stop_before_publishing(table)
        with pytest.raises(Exception, match="stopped on purpose"):
            job(spark, data_dir, **folders)
    deliver("prediction_log", late_batch)

    performance_df, drift_df = (
        job(spark, data_dir, **folders) for job in jobs.values()
    )
    assert collect_sorted(performance_df) == collect_sorted(
        accuracy.error_windows(
            make_df(spark, "prediction_log", first_batch + late_batch)
        )
    )
    batch_drift_df = monitoring.monitor_drift(spark, data_dir, columns=["sales_lag_1"])
    assert collect_sorted(drift_df) == collect_sorted(batch_drift_df, *drift_df.columns)


def test_search_index_keeps_only_latest_description(spark, tmp_path, deliver, folders):
    def make_update(
        update_id: int, product_id: str, day: int, description: str | None
    ) -> dict:
        row = {
            "update_id": update_id,
            "product_id": product_id,
            "updated_at": datetime(2026, 9, day),
        }
        return {**row, "product_description": description}

    def refresh_and_collect_index() -> list:
        return collect_sorted(
            streams.stream_search_index(spark, data_dir, **folders),
            "product_id",
            "token",
            "term_count",
        )

    products = [product(key, product_description="old") for key in ("P1", "P2", "P3")]
    data_dir = write_tables(tmp_path / "data", product_master=products)
    deliver(
        "description_updates",
        [
            make_update(1, "P1", 9, "new NEW"),
            make_update(2, "P2", 9, None),
            make_update(3, "P9", 9, "x"),
        ],
    )
    assert refresh_and_collect_index() == [("P1", "new", 2), ("P3", "old", 1)]
    deliver(
        "description_updates",
        [
            make_update(4, "P1", 8, "stale"),
            make_update(0, "P2", 9, "stale"),
            make_update(5, "P3", 1, "茶"),
        ],
    )
    assert refresh_and_collect_index() == [("P1", "new", 2), ("P3", "茶", 1)]
