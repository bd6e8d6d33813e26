"""Streaming model monitors over the prediction log.

Each monitor keeps one small state row per daily window and uses no watermark, so late rows are always counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.accuracy import WATCHED_COLUMNS, error_windows, metric_date
from tillroll.operators.drift import category_drift, drift_by_day
from tillroll.sources.table import Table
from tillroll.streaming import runner

FRESHNESS = "24 hours"
MONITOR_PARTITION = "trunc(metric_date, 'month')"


def stream_performance(
    log_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert forecast error metrics per log date and category into ``table``."""
    upsert = partial(table.upsert, keys=["metric_date", "category_medium"])
    return runner.stream_aggregate_updates(
        error_windows(log_df), upsert, checkpoint_dir, trigger_interval
    )


def stream_drift(
    log_df: DataFrame,
    bins_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily drift into ``table``. The baseline ``bins_df`` must stay fixed for the checkpoint's lifetime."""
    upsert = partial(table.upsert, keys=["metric_date", "column_name"])
    return runner.stream_aggregate_updates(
        drift_by_day(log_df, bins_df, metric_date()),
        upsert,
        checkpoint_dir,
        trigger_interval,
    )


def stream_categories(
    log_df: DataFrame,
    bins_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each category's daily column statistics and drift against its own fixed bins into ``table``."""
    metrics_df = category_drift(
        log_df.withColumn("metric_date", metric_date()),
        bins_df,
        WATCHED_COLUMNS,
        ["metric_date"],
    )
    upsert = partial(
        table.upsert, keys=["metric_date", "category_medium", "column_name"]
    )
    return runner.stream_aggregate_updates(
        metrics_df, upsert, checkpoint_dir, trigger_interval
    )
