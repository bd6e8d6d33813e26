"""Accuracy and drift monitoring for the sales models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import Mart, Workspace
from tillroll.functions import errors
from tillroll.functions.errors import ACTUAL, PREDICTED
from tillroll.operators import (
    accuracy,
    drift,
    features,
    forecasts,
    maintenance,
    sketches,
)
from tillroll.operators.accuracy import logged_before, logged_between
from tillroll.operators.forecaster import BoostingParams, ModelStore, TrainingSet
from tillroll.operators.training import QUICK_PARAMS
from tillroll.plans.calendar import CLOSING_DAY, MONITORING_START, NEXT_DAY
from tillroll.plans.features import get_or_build_lag_features
from tillroll.plans.models import STANDARD_MODEL
from tillroll.sources.changes import Source
from tillroll.sources.mart import read_table
from tillroll.sources.schemas import PREDICTION_LOG
from tillroll.sources.watchers import register_watcher
from tillroll.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

DRIFT_COLUMNS = ("sales_lag_1", "sales_lag_7", "sales_ma_7", PREDICTED)
BASELINE_END = MONITORING_START - timedelta(1)
EDGE_COLUMNS = (
    "avg_unit_price",
    "sales_lag_1",
    "sales_lag_7",
    "sales_ma_7",
    "sales_ma_28",
    PREDICTED,
)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTION_LOG)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level errors for all logged predictions, for investigating days with poor accuracy."""
    log_df = _read_prediction_log(spark, data_dir).select(
        "prediction_id", "sales_date", "category_medium", ACTUAL, PREDICTED
    )
    return accuracy.with_errors(log_df)


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category, overall and macro-averaged error metrics for the logged predictions."""
    return accuracy.metrics_by_category(_read_prediction_log(spark, data_dir))


def daily_accuracy(
    spark: SparkSession, data_dir: str, *, view: str = "daily_accuracy"
) -> DataFrame:
    """Register and return a temp view of accuracy per log date and category."""

    def register_view(session: SparkSession) -> None:
        accuracy.daily_accuracy(
            _read_prediction_log(session, data_dir)
        ).createOrReplaceTempView(view)

    register_view(spark)
    register_watcher(spark, view, [f"{data_dir}/{PREDICTION_LOG.name}"], register_view)
    return spark.table(view)


def worst_categories(
    spark: SparkSession, data_dir: str, *, limit: int = 15
) -> DataFrame:
    """Return the categories with the highest prediction error."""
    return accuracy.worst_categories(
        accuracy.daily_accuracy(_read_prediction_log(spark, data_dir)), limit
    )


def monitor_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = MONITORING_START,
    end: date = CLOSING_DAY,
    category: str | None = None,
) -> DataFrame:
    """Compute the model's daily error metrics, overall or for one category."""
    return accuracy.daily_performance(
        logged_between(_read_prediction_log(spark, data_dir), start, end, category)
    )


def monitor_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = accuracy.WATCHED_COLUMNS,
    start: date | None = None,
    end: date | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compute daily counts, null counts and summary statistics of logged columns per category."""
    return accuracy.column_stats(
        logged_between(_read_prediction_log(spark, data_dir), start, end, category),
        columns,
    )


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = DRIFT_COLUMNS,
    start: date = MONITORING_START,
    end: date | None = None,
    category: str | None = None,
    exact_edges: bool = True,
) -> DataFrame:
    """Compute daily drift from ``start`` onward against a baseline of earlier log rows, overall or for one category."""
    log_df = logged_between(_read_prediction_log(spark, data_dir), category=category)
    baseline_df = logged_before(log_df, start)
    if exact_edges:
        bins = drift.baseline_bins(baseline_df, columns)
    else:
        bins = drift.bins_at_edges(
            baseline_df, drift.approx_edges(baseline_df, columns)
        )
    return drift.drift_by_day(
        logged_between(log_df, start, end), bins, accuracy.metric_date()
    )


def drift_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_DAY,
    baseline_before: date = MONITORING_START,
) -> DataFrame:
    """Alert on critical drift in the one-day lag during the week before ``today``. Does not trigger retraining."""
    log_df = _read_prediction_log(spark, data_dir)
    return drift.drift_alert(
        log_df,
        drift.baseline_bins(
            logged_before(log_df, baseline_before), [drift.ALERT_COLUMN]
        ),
        today,
    )


def approx_drift_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = EDGE_COLUMNS,
    baseline_before: date = MONITORING_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the baseline's approximate decile bin edges, for logs too large for exact quantiles."""
    edges_df = drift.approx_edges(
        logged_before(_read_prediction_log(spark, data_dir), baseline_before), columns
    )
    return Workspace(spark, work_dir).store("drift_edges", edges_df)


def _refresh_log_sketches(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    table = Workspace(spark, work_dir).table("log_sketches", sketches.SKETCH_PARTITION)
    return sketches.refresh_sketches(
        table, Source(spark, data_dir, PREDICTION_LOG), EDGE_COLUMNS
    )


def period_drift_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = BASELINE_END,
    work_dir: str | None = None,
) -> DataFrame:
    """Compute decile bin edges for a date range from daily sketches kept in sync with the prediction log."""
    return sketches.period_edges(
        _refresh_log_sketches(spark, data_dir, work_dir), (start, end)
    )


def period_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_start: date | None = None,
    baseline_end: date | None = BASELINE_END,
    start: date | None = MONITORING_START,
    end: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Compute per-category drift between two date ranges of the prediction log, using only the stored sketches."""
    return sketches.period_drift(
        _refresh_log_sketches(spark, data_dir, work_dir),
        (baseline_start, baseline_end),
        (start, end),
    )


def _build_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(features.daily_category_sales(Mart(spark, data_dir)))


def drift_baseline(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the training period's feature rows as the drift baseline for the inference log."""
    baseline_df = forecasts.drift_baseline(
        checkpoint(_build_lag_features(spark, data_dir))
    )
    return Workspace(spark, work_dir).store("drift_baseline", baseline_df)


def sales_feature_drift(
    spark: SparkSession, data_dir: str, *, column: str = "lag_1"
) -> DataFrame:
    """Compute a feature's drift on each test day against the training period, directly from sales lines."""
    train_df, test_df = features.time_split(
        checkpoint(_build_lag_features(spark, data_dir).select("sales_date", column))
    )
    daily_drift_df = drift.drift_by_day(
        test_df, drift.baseline_bins(train_df, [column]), col("sales_date")
    )
    return daily_drift_df.select("sales_date", "row_count", "psi", "drift_level")


def monitor_trained_model(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    settings: BoostingParams = QUICK_PARAMS,
    column: str = "lag_1",
    today: date = NEXT_DAY,
    new_baseline: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Return a saved standard model's per-category error and drift against its baseline over the last 30 days.

    The model is trained first if it is missing. The inference log, per-category and daily metrics, and weekly drift
    status are written to its monitor directory. An existing baseline and its bins are reused unless ``new_baseline`` is set.
    """
    workspace = Workspace(spark, work_dir)
    train_df, recent_df = features.time_split(
        get_or_build_lag_features(Mart(spark, data_dir), workspace, refresh=True)
    )
    store = ModelStore(workspace, STANDARD_MODEL)
    forecaster = store.load_or_train(
        version, lambda: TrainingSet(train_df, features.STANDARD_INPUTS).fit(settings)
    )
    forecaster.warn_if_trained_on(recent_df)
    monitor = Workspace(
        spark,
        workspace.path("monitors", STANDARD_MODEL, version or store.default_version()),
    )

    overall_bins = monitor.table("overall_bins")
    category_bins = monitor.table("category_bins")
    if new_baseline or not category_bins.exists():
        baseline_df = monitor.store(
            "drift_baseline", forecasts.inference_log(forecaster.predict(train_df))
        )
        overall_bins.replace(drift.baseline_bins(baseline_df, [column]))
        category_bins.replace(drift.category_bins(baseline_df, [column]))
    log_df = monitor.store(
        "inference_log", forecasts.inference_log(forecaster.predict(recent_df))
    )
    log_df = log_df.withColumnRenamed("inference_timestamp", accuracy.LOGGED_AT)

    error_metrics = [errors.rmse().alias("rmse"), errors.mape().alias("mape")]
    metric_date = accuracy.metric_date()
    daily_drift_df = drift.drift_by_day(
        log_df, overall_bins.read(), metric_date
    ).select("metric_date", "psi", "drift_level")
    monitor.table("by_day").replace(
        log_df.groupBy(metric_date)
        .agg(*error_metrics)
        .join(daily_drift_df, "metric_date", "left")
    )
    status_row = monitor.store(
        "drift_status", drift.drift_alert(log_df, overall_bins.read(), today)
    ).first()
    logger.log(
        logging.WARNING if status_row.drift_days else logging.INFO, status_row.message
    )

    category_drift_df = drift.category_drift(log_df, category_bins.read(), [column])
    category_metrics_df = category_drift_df.join(
        log_df.groupBy("category_medium").agg(*error_metrics), "category_medium"
    )
    return monitor.store(
        "by_category",
        category_metrics_df.select(
            "category_medium", "row_count", "rmse", "mape", "psi"
        ),
    )


def backfill_log_actuals(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Backfill the working prediction log with actuals that were unavailable at logging time."""
    log_table = Workspace(spark, work_dir).working_copy(data_dir, PREDICTION_LOG)
    backfilled_df = maintenance.backfill_actuals(log_table, Mart(spark, data_dir))
    return backfilled_df.select(
        "prediction_id",
        "sales_date",
        "category_medium",
        PREDICTED,
        ACTUAL,
        "was_filled",
    )
