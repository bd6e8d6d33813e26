"""Jobs that incrementally update stored tables.

Each stream reads files arriving in ``inbox_dir``, or defaults to the input table in ``data_dir`` and backfills its
history in several batches. It processes the available data, stops, and returns the stored table. Rerunning with the
same ``work_dir`` resumes from the checkpoint, and fails if rows were removed from the source. Where supported,
``continuous`` keeps the job running at its freshness target instead.
"""

from __future__ import annotations

from datetime import date
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Workspace
from tillroll.operators import drift, features, following
from tillroll.operators.accuracy import WATCHED_COLUMNS, logged_before, logged_between
from tillroll.operators.feature_tables import feature_table
from tillroll.operators.search_index import SearchIndex
from tillroll.plans.calendar import MONITORING_START
from tillroll.sources.landing import open_landing
from tillroll.sources.schemas import DESCRIPTION_UPDATES, LINES, PREDICTION_LOG
from tillroll.streaming import daily_sales, monitors, search_index
from tillroll.streaming.daily_sales import DAILY_PARTITION, DailyTotals
from tillroll.streaming.inbox import StreamInput
from tillroll.streaming.ingest import ingest_files

STREAMING_DAILY_TABLE = "followed_daily_sales"
REFRESH_INTERVAL_SECONDS = 300  # Start to start; leaves each refresh 5 minutes to meet the 10-minute freshness target


def follow_sales_table(
    spark: SparkSession,
    data_dir: str,
    *,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Keep daily sales per medium category in sync with any changes to the sales and product tables.

    Detects appends, merges, full reloads and recategorised products, and rewrites only the affected dates.
    """
    daily_table = Workspace(spark, work_dir).table(
        STREAMING_DAILY_TABLE, following.DAY_PARTITION
    )
    while True:
        next_start = monotonic() + REFRESH_INTERVAL_SECONDS
        daily_df = following.refresh_daily_sales(daily_table, Mart(spark, data_dir))
        if not continuous:
            return daily_df
        sleep(max(next_start - monotonic(), 0))


def stream_daily_category_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update daily sales per medium category, handling late and duplicate sales lines."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    name = "daily_category_sales"
    daily_table = workspace.table(name, DAILY_PARTITION)
    totals = DailyTotals.with_ledgers(daily_table, workspace, name, mart.products)
    freshness = daily_sales.FRESHNESS if continuous else None
    StreamInput(workspace, name, data_dir, LINES, inbox_dir).run(
        lambda lines, checkpoint_dir: daily_sales.stream_daily_sales(
            lines, totals, checkpoint_dir, freshness
        )
    )
    return daily_table.read()


def stream_calendar_features(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = "v1",
    inbox_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Refresh the calendar feature table from the sales lines that arrived since its last refresh."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    name = "category_calendar"
    table = feature_table(workspace, name, version, DAILY_PARTITION)
    totals = DailyTotals.with_ledgers(
        table, workspace, f"{name}/{version}", mart.products, features.calendar_features
    )
    stream_input = StreamInput(
        workspace, f"{name}/{version}", data_dir, LINES, inbox_dir
    )
    for _batch in stream_input.deliveries():
        daily_sales.stream_daily_sales(
            stream_input.stream(), totals, stream_input.checkpoint_dir
        )
    return table.read()


def stream_staged_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    files_per_batch: int = 1000,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest POS files as they land and update a daily sales table that is backfilled once from history.

    After the backfill, this must be the only job that appends to the workspace's sales table.
    """
    workspace = Workspace(spark, work_dir)
    products = Mart(spark, data_dir).products
    sales = workspace.working_copy(data_dir, LINES)
    daily_table = workspace.table("loaded_daily_sales", DAILY_PARTITION)
    if not daily_table.exists():
        history = Mart(spark, pos_transactions=sales.read(), product_master=products)
        daily_table.replace(features.daily_category_sales(history))
    ingest_files(
        open_landing(workspace, data_dir, landing_dir, [LINES]),
        workspace,
        LINES,
        DailyTotals(daily_table, sales, products).absorb,
        files_per_batch,
        daily_sales.FRESHNESS if continuous else None,
    ).awaitTermination()
    return daily_table.read()


def stream_monitor_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Update forecast error metrics per day and category as predictions are logged."""
    workspace = Workspace(spark, work_dir)
    freshness = monitors.FRESHNESS if continuous else None
    table = workspace.table("performance_monitor", monitors.MONITOR_PARTITION)
    StreamInput(
        workspace, "performance_monitor", data_dir, PREDICTION_LOG, inbox_dir
    ).run(
        lambda log_df, checkpoint_dir: monitors.stream_performance(
            log_df, table, checkpoint_dir, freshness
        )
    )
    return table.read()


def stream_monitor_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = MONITORING_START,
    inbox_dir: str | None = None,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Update daily drift metrics for the one-day lag feature against a fixed baseline logged before ``start``."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    bins = workspace.table("drift_bins")
    if not bins.exists():
        bins.replace(
            drift.baseline_bins(
                logged_before(mart.table(PREDICTION_LOG), start), [drift.ALERT_COLUMN]
            )
        )
    table = workspace.table("drift_monitor", monitors.MONITOR_PARTITION)
    freshness = monitors.FRESHNESS if continuous else None
    StreamInput(workspace, "drift_monitor", data_dir, PREDICTION_LOG, inbox_dir).run(
        lambda log_df, checkpoint_dir: monitors.stream_drift(
            logged_between(log_df, start), bins.read(), table, checkpoint_dir, freshness
        )
    )
    return table.read().select("metric_date", "row_count", "psi", "drift_level")


def stream_category_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = MONITORING_START,
    inbox_dir: str | None = None,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Update each category's daily column statistics and drift against its baseline logged before ``start``."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    bins = workspace.table("category_bins")
    if not bins.exists():
        bins.replace(
            drift.category_bins(
                logged_before(mart.table(PREDICTION_LOG), start), WATCHED_COLUMNS
            )
        )
    table = workspace.table("category_monitor", monitors.MONITOR_PARTITION)
    freshness = monitors.FRESHNESS if continuous else None
    StreamInput(workspace, "category_monitor", data_dir, PREDICTION_LOG, inbox_dir).run(
        lambda log_df, checkpoint_dir: monitors.stream_categories(
            logged_between(log_df, start), bins.read(), table, checkpoint_dir, freshness
        )
    )
    return table.read()


def stream_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    continuous: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply description updates to the search index as they arrive."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    index = SearchIndex(workspace, mart.products)
    freshness = search_index.FRESHNESS if continuous else None
    StreamInput(
        workspace, "search_index", data_dir, DESCRIPTION_UPDATES, inbox_dir
    ).run(
        lambda updates, checkpoint_dir: search_index.stream_search_index(
            updates, index, checkpoint_dir, freshness
        )
    )
    return index.entries.read()
