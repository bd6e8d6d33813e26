"""Forecast generation, logging and evaluation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    md5,
    regexp_replace,
    sequence,
    struct,
    to_json,
)

from tillroll.functions import errors
from tillroll.functions import measures as M
from tillroll.functions.calendar import calendar_columns, day_of, local_timestamp
from tillroll.functions.errors import ACTUAL, PREDICTED
from tillroll.operators.features import SERIES_KEY, TARGET, time_split
from tillroll.operators.forecaster import Forecaster
from tillroll.operators.ranking import highest, filter_to_max
from tillroll.operators.scope import product_lines
from tillroll.sources.mart import Mart
from tillroll.sources.schemas import FORECASTS, PREDICTION_LOG

HORIZON_DAYS = 7
LOGGED_DAYS = 30


def forecast_horizon(
    latest: DataFrame, forecaster: Forecaster, now: datetime, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecasts_with_inputs` conformed to the results table schema."""
    return FORECASTS.conform(forecasts_with_inputs(latest, forecaster, now, days))


def forecasts_with_inputs(
    latest: DataFrame, forecaster: Forecaster, now: datetime, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the ``days`` after ``now`` from one feature row per category, keeping the feature columns.

    The forecast is direct, not recursive: every date uses the same lags and differs only in its calendar features.
    """
    dates = sequence(lit(now.date() + timedelta(1)), lit(now.date() + timedelta(days)))
    horizon_rows = latest.withColumn("forecast_date", explode(dates)).withColumns(
        calendar_columns("forecast_date")
    )
    return forecaster.predict(horizon_rows).withColumn(
        "created_at", local_timestamp(now)
    )


def backtest_forecasts(
    holdout: DataFrame, daily: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Simulate a forecast run on the day after each ``holdout`` feature row and join the predictions to actuals.

    Dates after the latest holdout row are excluded. Days missing from ``daily`` count as zero sales.
    """
    horizon_rows = (
        holdout.withColumn("run_date", date_add("sales_date", 1))
        .withColumn("horizon_days", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("forecast_date", date_add("run_date", "horizon_days"))
        .filter(col("forecast_date") <= highest(holdout, "sales_date"))
        .withColumns(calendar_columns("forecast_date"))
    )
    actuals = daily.select(
        col("sales_date").alias("forecast_date"),
        "category_medium",
        col(TARGET).alias(ACTUAL),
    )
    joined = (
        forecaster.predict(horizon_rows)
        .join(actuals, ["forecast_date", "category_medium"], "left")
        .fillna({ACTUAL: 0})
    )
    return joined.select(
        "run_date",
        "category_medium",
        "horizon_days",
        "forecast_date",
        "ma_7",
        ACTUAL,
        PREDICTED,
    )


def backtest_accuracy(backtest: DataFrame) -> DataFrame:
    """Compute RMSE and MAPE of `backtest_forecasts` per horizon, for the ``model`` and the ``ma_7`` baseline."""
    methods = backtest.withColumnRenamed(PREDICTED, "model")
    predictions = methods.unpivot(
        ["horizon_days", ACTUAL], ["model", "ma_7"], "method", PREDICTED
    )
    return predictions.groupBy("horizon_days", "method").agg(
        errors.rmse().alias("rmse"), errors.mape().alias("mape")
    )


def inference_log(scored: DataFrame) -> DataFrame:
    """Add the actual and an inference timestamp (the start of the sales date) to scored feature rows."""
    log_cols = {
        ACTUAL: col(TARGET),
        "inference_timestamp": col("sales_date").cast("timestamp_ntz"),
    }
    return scored.drop("category_encoded").withColumns(log_cols)


def drift_baseline(
    features: DataFrame, forecaster: Forecaster | None = None
) -> DataFrame:
    """Return the training split in `inference_log` format. Without a ``forecaster``, all predictions are 0."""
    train, _ = time_split(features)
    return inference_log(
        train.withColumn(PREDICTED, lit(0.0))
        if forecaster is None
        else forecaster.predict(train)
    )


def _deterministic_id(*columns: Column | str) -> Column:
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def recent_predictions(
    features: DataFrame,
    forecaster: Forecaster,
    now: datetime,
    run_id: str,
    days: int = LOGGED_DAYS,
) -> DataFrame:
    """Build prediction log rows from the last ``days`` of extended features, skipping rows with incomplete history.

    Each id is a hash of ``run_id``, date and category, so retrying a run produces the same ids.
    """
    recent = features.dropna(subset="sales_lag_28").filter(
        col("sales_date").between(now.date() - timedelta(days), now.date())
    )
    predictions = forecaster.predict(recent).withColumns(
        {
            "prediction_id": _deterministic_id(lit(run_id).alias("run"), *SERIES_KEY),
            "prediction_timestamp": local_timestamp(now),
            ACTUAL: col(TARGET),
        }
    )
    return PREDICTION_LOG.conform(predictions)


def category_totals(results: DataFrame) -> DataFrame:
    """Sum predicted sales per category for the latest run."""
    return (
        filter_to_max(results, "created_at")
        .groupBy("category_medium")
        .agg(F.sum(PREDICTED).alias("category_total"))
    )


def latest_forecast(results: DataFrame) -> DataFrame:
    """Return the rows of the latest run, each with its category total."""
    latest = filter_to_max(results, "created_at").join(
        category_totals(results), "category_medium"
    )
    return latest.select(*results.columns, "category_total").orderBy(
        "category_medium", "forecast_date"
    )


def batch_summary(results: DataFrame, limit: int = 7) -> DataFrame:
    """Summarize the forecast output for each of the latest ``limit`` batch dates."""
    return (
        results.groupBy(day_of("created_at").alias("batch_date"))
        .agg(
            M.rows().alias("total_records"),
            count_distinct("category_medium").alias("categories"),
            F.min("forecast_date").alias("forecast_from"),
            F.max("forecast_date").alias("forecast_to"),
            F.round(F.sum(PREDICTED)).alias("total_predicted_sales"),
        )
        .orderBy(desc("batch_date"))
        .limit(limit)
    )


def accuracy_by_horizon(results: DataFrame, mart: Mart) -> DataFrame:
    """Compute error metrics for stored forecasts per category and horizon, over dates with actuals available.

    Past days without lines count as zero sales. Lines before the earliest forecast date are not read.
    """
    min_forecast_date = results.agg(F.min("forecast_date")).scalar()
    actuals = (
        product_lines(mart)
        .filter(col("transaction_date") >= min_forecast_date)
        .groupBy(col("transaction_date").alias("forecast_date"), "category_medium")
        .agg(M.sales().alias(ACTUAL))
    )
    return (
        results.filter(col("forecast_date") <= highest(mart.lines, "transaction_date"))
        .join(actuals, ["forecast_date", "category_medium"], "left")
        .fillna({ACTUAL: 0})
        .groupBy(
            "category_medium",
            datediff("forecast_date", day_of("created_at")).alias("horizon_days"),
        )
        .agg(M.rows().alias("forecast_count"), *errors.error_metrics())
    )
