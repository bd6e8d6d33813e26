"""Tests that incrementally maintained results match a full recompute when their sources change between runs."""

import random
import threading
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.rows import (
    make_df,
    line,
    make_prediction_row,
    product,
    collect_sorted,
    values,
    write_table,
    write_tables,
)
from tillroll import Mart, Workspace
from tillroll.operators import accuracy, drift, features, sketches
from tillroll.plans import monitoring, sales, streams
from tillroll.sources.changes import Source
from tillroll.sources.schemas import LINES, PREDICTION_LOG, PRODUCTS
from tillroll.streaming import daily_sales, inbox
from tillroll.streaming.inbox import SourceChangedError

DAYS = [date(2026, 1, 30), date(2026, 1, 31), date(2026, 2, 1), date(2026, 3, 5)]
METRIC_COLUMNS = [features.TARGET, *features.VOLUMES]
CATALOGUE = [
    product("P1"),
    product("P2", category_large="drink", category_medium="tea "),
]


def sold(*day_indices: int, **columns) -> list[dict]:
    return [line(transaction_date=DAYS[i], **columns) for i in day_indices]


def recompute_daily_sales(spark, data_dir) -> list:
    return collect_sorted(features.daily_category_sales(Mart(spark, str(data_dir))))


def refresh_daily_sales(spark, work_dir) -> list:
    return collect_sorted(
        streams.follow_sales_table(spark, str(work_dir), work_dir=work_dir)
    )


@pytest.fixture
def stored(spark, tmp_path):
    """Create sales and product working copies in ``tmp_path``; the initial sales rows stay in the source file."""
    data_dir = write_tables(
        tmp_path / "data",
        pos_transactions=sold(0, 1) + sold(2, product_id="P2"),
        product_master=CATALOGUE,
    )
    return [
        Workspace(spark, tmp_path).working_copy(data_dir, layout)
        for layout in (LINES, PRODUCTS)
    ]


def test_refresh_rewrites_only_affected_date_partitions(spark, tmp_path, stored):
    lines, products = stored
    daily_table = Workspace(spark, tmp_path).table(streams.STREAMING_DAILY_TABLE)

    def refresh_and_diff_partitions() -> set[int]:
        before = set(daily_table.contents()[0])
        assert refresh_daily_sales(spark, tmp_path) == recompute_daily_sales(
            spark, tmp_path
        )
        return {
            DAYS.index(date.fromisoformat(path[-10:]))
            for path in before ^ set(daily_table.contents()[0])
        }

    assert refresh_and_diff_partitions() == {0, 1, 2}
    assert refresh_and_diff_partitions() == set() and daily_table.revision() == 1
    lines.append(make_df(spark, "pos_transactions", sold(1, 3) * 2))
    assert refresh_and_diff_partitions() == {1, 3}
    lines.replace_partitions(lines.read(()), [str(DAYS[0])])
    assert refresh_and_diff_partitions() == {0}
    products.replace(products.read().replace("tea ", "tea"))
    assert refresh_and_diff_partitions() == {2}
    lines.replace(lines.read().filter(f"transaction_date < '{DAYS[3]}'"))
    assert refresh_and_diff_partitions() == {3}
    products.replace(products.read().filter("product_id = 'P2'"))
    assert refresh_and_diff_partitions() == {1}


@pytest.mark.parametrize(
    ("table", "after"),
    [("daily_sales", 0), ("follows/products", 0), ("follows/sales", 1)],
)
def test_interrupted_refresh_recovers_even_if_source_change_is_reverted(
    spark, tmp_path, stored, stop_before_publishing, table, after
):
    _, products = stored
    refresh_daily_sales(spark, tmp_path)
    products.replace(products.read().replace("tea ", "coffee"))
    stop_before_publishing(table, after)
    with pytest.raises(OSError, match="on purpose"):
        refresh_daily_sales(spark, tmp_path)
    products.replace(products.read().replace("coffee", "tea "))
    assert refresh_daily_sales(spark, tmp_path) == recompute_daily_sales(
        spark, tmp_path
    )


def test_continuous_refresh_tracks_added_modified_and_deleted_files(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "pos_transactions.parquet"
    daily_table = Workspace(spark, tmp_path).table(streams.STREAMING_DAILY_TABLE)
    write_table(tmp_path / "product_master.parquet", "product_master", CATALOGUE)
    write_table(source_dir / "a b.parquet", "pos_transactions", sold(0, 1))
    changes = [
        lambda: write_table(source_dir / "c.parquet", "pos_transactions", sold(1, 2)),
        lambda: write_table(source_dir / "a b.parquet", "pos_transactions", sold(3)),
        (source_dir / "c.parquet").unlink,
    ]

    def verify_and_apply_next_change(seconds: float) -> None:
        assert seconds <= 600 and collect_sorted(
            daily_table.read()
        ) == recompute_daily_sales(spark, tmp_path)
        changes.pop(0)()

    monkeypatch.setattr(streams, "sleep", verify_and_apply_next_change)
    with pytest.raises(IndexError):
        streams.follow_sales_table(
            spark, str(tmp_path), continuous=True, work_dir=tmp_path
        )
    assert values(daily_table.read(), "sales_date") == [DAYS[3]]


@pytest.mark.parametrize(
    "job", [sales.approx_category_reach, sales.exact_category_reach]
)
def test_reach_excludes_dates_removed_by_merge_or_reload(spark, tmp_path, stored, job):
    lines, _ = stored

    def compute_reach() -> list:
        return collect_sorted(
            job(spark, str(tmp_path), start=DAYS[0], work_dir=tmp_path)
        )

    assert compute_reach() == [("drink", 100, 1, 1), ("food", 200, 1, 2)]
    lines.replace_partitions(
        make_df(spark, "pos_transactions", sold(3, sales_amount=7)), [str(DAYS[0])]
    )
    assert compute_reach() == [("drink", 100, 1, 1), ("food", 107, 1, 2)]
    lines.replace(lines.read().filter(f"transaction_date = '{DAYS[3]}'"))
    assert compute_reach() == [("food", 7, 1, 1)]


def streamed(
    spark, data_dir, job=streams.stream_daily_category_sales, **options
) -> list:
    return collect_sorted(
        job(spark, str(data_dir), work_dir=data_dir / "work", **options),
        *features.SERIES_KEY,
        *METRIC_COLUMNS,
    )


@pytest.mark.parametrize(
    "job", [streams.stream_daily_category_sales, streams.stream_calendar_features]
)
def test_stream_ingests_all_files_added_between_runs(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(daily_sales, "BULK_DAYS", 2)
    write_table(tmp_path / "product_master.parquet", "product_master", CATALOGUE)
    first_batch, second_batch = sold(0, 1, 2), sold(3)
    for i, rows in enumerate(
        [first_batch, second_batch + first_batch[:1], first_batch + second_batch]
    ):
        write_table(
            tmp_path / "pos_transactions.parquet" / f"{i}.parquet",
            "pos_transactions",
            rows,
        )
        assert streamed(spark, tmp_path, job) == recompute_daily_sales(spark, tmp_path)
    with pytest.raises(SourceChangedError, match="has so far read"):
        streamed(spark, tmp_path, job, inbox_dir=str(tmp_path))
    (tmp_path / "pos_transactions.parquet" / "0.parquet").unlink()
    with pytest.raises(SourceChangedError, match="changed or gone"):
        streamed(spark, tmp_path, job)


def test_stream_handles_appends_and_compaction_but_fails_on_deletes(
    spark, tmp_path, stored
):
    lines, _ = stored
    for change in (
        lines.exists,
        lambda: lines.append(make_df(spark, "pos_transactions", sold(1, 3))),
        lines.compact,
    ):
        change()
        assert streamed(spark, tmp_path) == recompute_daily_sales(spark, tmp_path)
    lines.replace_partitions(lines.read(()), [str(DAYS[0])])
    with pytest.raises(SourceChangedError, match="changed or gone"):
        streamed(spark, tmp_path)


def test_monitor_ingests_rows_added_to_single_file(spark, tmp_path):
    log = [
        make_prediction_row(predicted_sales=1.0, actual_sales=float(i))
        for i in range(3)
    ]
    for rows in (log[:1], log + log[:1]):
        data_dir = write_tables(tmp_path, prediction_log=rows)
        windows = streams.stream_monitor_performance(
            spark, data_dir, work_dir=tmp_path / "work"
        )
        assert collect_sorted(windows) == collect_sorted(
            accuracy.error_windows(make_df(spark, "prediction_log", rows))
        )


def test_running_stream_ingests_table_appends(spark, tmp_path, stored, monkeypatch):
    monkeypatch.setattr(inbox, "POLL_SECONDS", 1)
    monkeypatch.setattr(daily_sales, "FRESHNESS", "1 second")
    stream_thread = threading.Thread(
        target=streamed, args=(spark, tmp_path), kwargs={"continuous": True}
    )
    sink = Workspace(spark, tmp_path / "work").table("daily_category_sales")

    def wait_until_caught_up() -> bool:
        expected = recompute_daily_sales(spark, tmp_path)
        wait = threading.Event().wait
        return any(
            not wait(0.5) and sink.exists() and collect_sorted(sink.read()) == expected
            for _ in range(120)
        )

    stream_thread.start()
    try:
        assert wait_until_caught_up()
        stored[0].append(make_df(spark, "pos_transactions", sold(3)))
        assert wait_until_caught_up()
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()


def test_period_edges_and_bins_are_within_sketch_error_bounds(spark, tmp_path):
    log_df = spark.range(300_000).selectExpr(
        "timestampadd(DAY, id % 30, TIMESTAMP_NTZ '2026-01-01 12:00') AS prediction_timestamp",
        "string(id % 7) AS category_medium",
        "if(id % 11 = 0, NULL, if(id % 3 = 0, 5, exp(randn(1)) * (1 + id % 30))) AS sales_lag_1",
    )
    sketches_df = Workspace(spark, tmp_path).store(
        "sketches", sketches.daily_sketches(log_df, ["sales_lag_1"])
    )
    for period in [
        (None, None),
        (date(2026, 1, 10), date(2026, 1, 19)),
        (date(2026, 1, 30), None),
    ]:
        column = accuracy.logged_between(log_df, *period).toArrow()["sales_lag_1"]
        exact = np.sort(column.drop_null().to_numpy())
        tolerance = 0.002 * len(exact) + 1
        edges = sketches.period_edges(sketches_df, period).collect()
        assert [(row.decile, row.value_count, row.null_count) for row in edges] == [
            (decile, len(exact), column.null_count) for decile in range(1, 10)
        ]
        for row in edges:
            below, at_or_below = (
                exact.searchsorted(row.edge, side) for side in ("left", "right")
            )
            assert (
                below - tolerance
                <= row.decile * len(exact) / 10
                <= at_or_below + tolerance
                and below < at_or_below
            )
        [bins] = sketches.period_bins(sketches_df, period).collect()
        assert bins.at_or_below == pytest.approx(
            exact.searchsorted(bins.edges, "right"), abs=tolerance
        )


def test_sketches_update_incrementally_and_match_exact_bins_on_small_log(
    spark, tmp_path
):
    rng = random.Random(0)
    start_time = datetime(2026, 7, 30, 23)

    def make_predictions(days: int, count: int) -> list[dict]:
        lags = rng.choices([None, 1.0, 2.0, *map(float, range(50))], k=count)
        return [
            make_prediction_row(
                prediction_timestamp=start_time + timedelta(days), sales_lag_1=lag
            )
            for lag in lags
        ]

    data_dir = write_tables(
        tmp_path / "data",
        prediction_log=make_predictions(0, 40) + make_predictions(5, 33),
    )
    log = Workspace(spark, tmp_path).working_copy(data_dir, PREDICTION_LOG)
    sketch_dir = tmp_path / "log_sketches"
    assert (
        monitoring.period_drift_edges(spark, str(tmp_path), work_dir=tmp_path).count()
        == 9
    )
    july_partitions = list(sketch_dir.glob("*/part=2026-07-01"))
    log.append(
        make_df(
            spark, "prediction_log", make_predictions(5, 9) + make_predictions(40, 20)
        )
    )
    assert (
        monitoring.period_drift(spark, str(tmp_path), work_dir=tmp_path)
        .dropna(subset="psi")
        .count()
        == 1
    )
    assert list(sketch_dir.glob("*/part=2026-07-01")) == july_partitions

    sketch_table = Workspace(spark, tmp_path).table("log_sketches")
    exact = drift.baseline_bins(
        accuracy.logged_between(log.read(), date(2026, 8, 1)), ["sales_lag_1"]
    )
    assert collect_sorted(
        sketches.period_bins(sketch_table.read(), (date(2026, 8, 1), None))
    ) == collect_sorted(exact)


def test_source_days_match_row_dates_for_each_part(spark, tmp_path, stored):
    stored[0].append(make_df(spark, LINES.name, sold(1, 3, 3)))
    source = Source(spark, str(tmp_path), LINES)
    part_days = source.days(source.parts, col("transaction_date")).collect()
    rows = source.read(source.parts).collect()
    assert {(part, day) for part, days in part_days for day in days} == {
        (row.part, row.transaction_date) for row in rows
    }
    assert {part for part, _ in part_days} <= source.parts
    assert {day for _, days in part_days for day in days} == set(DAYS)
