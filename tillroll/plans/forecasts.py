"""Scheduled forecast jobs and reports on their results.

Jobs that need a model load ``version`` (or the default version) from the workspace. If the model does not exist, it is
trained with ``settings``.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import Mart, Scope, Table, Workspace
from tillroll.operators import drift, features, forecasts, maintenance
from tillroll.operators.accuracy import logged_before
from tillroll.operators.features import EXTENDED_INPUTS, STANDARD_INPUTS
from tillroll.operators.forecaster import (
    BoostingParams,
    Forecaster,
    ModelStore,
    TrainingSet,
)
from tillroll.operators.training import QUICK_PARAMS
from tillroll.plans.calendar import (
    EVENING_RUN,
    MONITORING_START,
    MORNING_RUN,
    WEEKLY_RUN,
)
from tillroll.plans.features import get_or_build_lag_features
from tillroll.plans.models import EXTENDED_MODEL, STANDARD_MODEL
from tillroll.sources.schemas import FORECASTS, PREDICTION_LOG
from tillroll.sources.workspace import checkpoint

logger = logging.getLogger(__name__)


def daily_forecast_from_features(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = MORNING_RUN,
    version: str | None = None,
    settings: BoostingParams = QUICK_PARAMS,
    every_category: bool = False,
    baseline_before: date = MONITORING_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast the next week from the stored feature table, append it to the results, then check drift.

    Only categories with a row on the latest feature date are forecast, unless ``every_category`` is set.
    """
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    features_df = get_or_build_lag_features(mart, workspace)
    forecaster = ModelStore(workspace, STANDARD_MODEL).load_or_train(
        version, lambda: TrainingSet(features_df, STANDARD_INPUTS).fit(settings)
    )
    forecast_df = forecasts.forecast_horizon(
        features.latest_feature_rows(features_df, every_category), forecaster, now
    )
    return publish_forecast(forecast_df, mart, workspace, now, baseline_before)


def daily_forecast_from_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = MORNING_RUN,
    version: str | None = None,
    settings: BoostingParams = QUICK_PARAMS,
    baseline_before: date = MONITORING_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast the next week from the last three weeks of sales lines, append it to the results, then check drift."""
    mart = Mart(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def train_model() -> Forecaster:
        history_df = checkpoint(
            features.lag_features(
                features.daily_category_sales(mart, Scope(end=now.date()))
            )
        )
        return TrainingSet(history_df, STANDARD_INPUTS).fit(settings)

    forecaster = ModelStore(workspace, STANDARD_MODEL).load_or_train(
        version, train_model
    )
    forecast_df = forecasts.forecast_horizon(
        features.serving_features(mart, now.date()), forecaster, now
    )
    return publish_forecast(forecast_df, mart, workspace, now, baseline_before)


def backtest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingParams = QUICK_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Backtest the morning forecast on a holdout of the last 30 days, and return the forecasts with actual sales.

    The forecasts and their errors per horizon are stored separately from the production results.
    """
    workspace = Workspace(spark, work_dir)
    daily_df = checkpoint(features.daily_category_sales(Mart(spark, data_dir)))
    train_df, test_df = features.time_split(checkpoint(features.lag_features(daily_df)))
    forecaster = TrainingSet(train_df, STANDARD_INPUTS).fit(settings)
    backtest_df = workspace.store(
        "backtest_forecasts",
        forecasts.backtest_forecasts(test_df, daily_df, forecaster),
    )
    workspace.table("backtest_accuracy").replace(
        forecasts.backtest_accuracy(backtest_df)
    )
    return backtest_df


def _append_idempotent(table: Table, df: DataFrame, run_id: str) -> DataFrame:
    """Append ``df`` once per run ID and return the appended rows. A repeated run ID returns no rows."""
    previous_revision = table.revision()
    if table.append_once(df, run_id).revision() == previous_revision:
        logger.warning(
            "%s already holds the run '%s'; pass another `now` for a new one",
            table.path,
            run_id,
        )
    return table.read(since=previous_revision)


def publish_forecast(
    forecast_df: DataFrame,
    mart: Mart,
    workspace: Workspace,
    now: datetime,
    baseline_before: date,
) -> DataFrame:
    """Idempotently append the run's forecasts, then its drift status, and return the appended forecasts."""
    run_id = f"forecast {now.isoformat()}"
    appended_df = _append_idempotent(
        workspace.working_copy(mart.data_dir, FORECASTS, missing_ok=True),
        forecast_df,
        run_id,
    )

    log_df = workspace.working_copy(
        mart.data_dir, PREDICTION_LOG, missing_ok=True
    ).read()
    bins = drift.baseline_bins(
        logged_before(log_df, baseline_before), [drift.ALERT_COLUMN]
    )
    status_df = drift.drift_alert(log_df, bins, now.date()).withColumn(
        "run", lit(run_id)
    )
    status_row = (
        workspace.table("drift_status")
        .append_once(status_df, run_id)
        .read()
        .filter(col("run") == run_id)
        .first()
    )
    logger.log(
        logging.WARNING if status_row.drift_days else logging.INFO, status_row.message
    )
    return appended_df


def log_recent_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EVENING_RUN,
    version: str | None = None,
    settings: BoostingParams = QUICK_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Score the last month with the extended model, append it to the working prediction log, and return those rows."""
    workspace = Workspace(spark, work_dir)
    detail_df = features.daily_category_detail(
        Mart(spark, data_dir), Scope(end=now.date())
    )
    features_df = checkpoint(features.extended_features(detail_df))
    train_df = features.prepare_training_rows(features_df).filter(
        col("sales_date") < now.date() - timedelta(forecasts.LOGGED_DAYS)
    )
    store = ModelStore(workspace, EXTENDED_MODEL)
    forecaster = store.load_or_train(
        version, lambda: TrainingSet(train_df, EXTENDED_INPUTS).fit(settings)
    )

    run_id = f"{EXTENDED_MODEL} {version or store.default_version()} {now.isoformat()}"
    log_table = workspace.working_copy(data_dir, PREDICTION_LOG, missing_ok=True)
    return _append_idempotent(
        log_table,
        forecasts.recent_predictions(features_df, forecaster, now, run_id),
        run_id,
    ).drop(
        "category_encoded",
        "avg_unit_price",
        "day_of_week",
        "day_of_month",
        "month",
        "is_weekend",
    )


def expire_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = WEEKLY_RUN,
    days: int = 30,
    work_dir: str | None = None,
) -> DataFrame:
    """Delete expired forecasts from the working results table, and return the remaining rows."""
    forecast_table = Workspace(spark, work_dir).working_copy(data_dir, FORECASTS)
    maintenance.expire_forecasts(forecast_table, now, days)
    return forecast_table.read()


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts from the latest run, with per-category totals."""
    return forecasts.latest_forecast(Mart(spark, data_dir).table(FORECASTS))


def forecast_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's weekly forecast total per category, in ascending order."""
    totals_df = forecasts.category_totals(Mart(spark, data_dir).table(FORECASTS))
    return totals_df.orderBy("category_total", "category_medium")


def forecast_batch_summary(
    spark: SparkSession, data_dir: str, *, limit: int = 7
) -> DataFrame:
    """Summarize the output of recent forecast runs."""
    return forecasts.batch_summary(Mart(spark, data_dir).table(FORECASTS), limit)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past forecasts with actual sales, by category and forecast horizon."""
    mart = Mart(spark, data_dir)
    return forecasts.accuracy_by_horizon(mart.table(FORECASTS), mart)
