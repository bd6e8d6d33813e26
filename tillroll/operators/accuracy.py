"""Accuracy and data quality metrics for logged predictions. Rows are not deduplicated, so retried calls count too."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    covar_pop,
    desc,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillroll.functions import errors
from tillroll.functions import measures as M
from tillroll.functions.calendar import day_of, local_timestamp
from tillroll.functions.errors import ACTUAL, PREDICTED

LOGGED_AT = "prediction_timestamp"
WATCHED_COLUMNS = ("sales_lag_1", PREDICTED, ACTUAL)


def metric_date() -> Column:
    return day_of(LOGGED_AT).alias("metric_date")


def logged_between(
    log: DataFrame,
    start: date | None = None,
    end: date | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter to rows logged from ``start`` to ``end`` inclusive, optionally for one category."""
    if start is not None:
        log = log.filter(col(LOGGED_AT) >= local_timestamp(start))
    if end is not None:
        log = log.filter(col(LOGGED_AT) < local_timestamp(end + timedelta(1)))
    return log if category is None else log.filter(col("category_medium") == category)


def logged_before(log: DataFrame, cutoff_date: date) -> DataFrame:
    return logged_between(log, end=cutoff_date - timedelta(1))


def with_errors(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    """Add ``error`` (actual minus predicted) and ``abs_pct_error`` columns."""
    return scored.withColumns(
        {
            "error": errors.error(actual),
            "abs_pct_error": errors.absolute_percentage_error(actual),
        }
    )


def _accuracy_aggregates(actual: str) -> list[Column]:
    return [
        M.rows().alias("sample_count"),
        avg(actual).alias("avg_sales"),
        errors.rmse(actual).alias("rmse"),
        errors.mape(actual).alias("mape"),
    ]


def category_accuracy(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    """Compute the scored row count, mean actual value, RMSE and MAPE per category."""
    return (
        scored.dropna(subset=[actual, PREDICTED])
        .groupBy("category_medium")
        .agg(*_accuracy_aggregates(actual))
    )


def metrics_by_category(scored: DataFrame, actual: str = ACTUAL) -> DataFrame:
    """Compute accuracy metrics in three scopes: per ``category``, ``overall``, and the unweighted ``category_mean``."""
    category_metrics = category_accuracy(scored, actual)
    overall = scored.dropna(subset=[actual, PREDICTED]).agg(
        lit("overall").alias("scope"), *_accuracy_aggregates(actual)
    )
    macro_avg = category_metrics.agg(
        lit("category_mean").alias("scope"),
        M.rows().alias("sample_count"),
        *(avg(name).alias(name) for name in ("avg_sales", "rmse", "mape")),
    )
    per_category = category_metrics.select(lit("category").alias("scope"), "*")
    return per_category.unionByName(overall.union(macro_avg), allowMissingColumns=True)


def _has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Variance is unreliable here because of rounding error."""
    return F.min(column) < F.max(column)


def daily_accuracy(log: DataFrame) -> DataFrame:
    """Compute counts, means, error metrics and correlation per log date and category, for rows with a known actual."""
    actual = when(col(PREDICTED).isNotNull(), col(ACTUAL))
    correlation = try_divide(
        covar_pop(actual, PREDICTED), stddev_pop(actual) * stddev_pop(PREDICTED)
    )
    return (
        log.dropna(subset=ACTUAL)
        .groupBy(metric_date(), "category_medium")
        .agg(
            M.rows().alias("prediction_count"),
            avg(ACTUAL).alias("avg_actual_sales"),
            avg(PREDICTED).alias("avg_predicted_sales"),
            errors.rmse().alias("rmse"),
            errors.mape(signed_base=True).alias("mape"),
            when(
                _has_multiple_values(actual) & _has_multiple_values(PREDICTED),
                correlation,
            ).alias("correlation"),
        )
    )


def worst_categories(daily_metrics: DataFrame, limit: int = 15) -> DataFrame:
    """Return the categories with the highest mean daily RMSE, given the output of `daily_accuracy`."""
    return (
        daily_metrics.dropna(subset="rmse")
        .groupBy("category_medium")
        .agg(avg("rmse").alias("avg_rmse"), avg("mape").alias("avg_mape"))
        .orderBy(desc("avg_rmse"), asc_nulls_last("category_medium"))
        .limit(limit)
    )


def daily_performance(log: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and MAPE for each log date that has scored rows."""
    by_date = log.dropna(subset=[ACTUAL, PREDICTED]).groupBy(metric_date())
    return by_date.agg(M.rows().alias("scored_count"), *errors.error_metrics()).orderBy(
        "metric_date"
    )


def error_windows(log: DataFrame) -> DataFrame:
    """Compute counts and error metrics per log date and category. Supports streaming, with one state row per window."""
    return log.groupBy(metric_date(), "category_medium").agg(
        M.rows().alias("prediction_count"),
        errors.count_scored().alias("scored_count"),
        *errors.error_metrics(),
    )


def value_stats(name: str) -> list[Column]:
    """Return named aggregates for a column's row count, null count, mean and sample standard deviation."""
    return [
        M.rows().alias("row_count"),
        (M.rows() - count(name)).alias("null_count"),
        avg(name).alias("mean_value"),
        when(_has_multiple_values(name), stddev_samp(name))
        .when(count(name) > 1, 0.0)
        .alias("stddev_value"),
    ]


def column_stats(log: DataFrame, columns: Sequence[str] = WATCHED_COLUMNS) -> DataFrame:
    """Compute `value_stats` for each column per log date and category, to detect a broken upstream feed."""
    stats = array(
        *(
            struct(lit(name).alias("column_name"), *value_stats(name))
            for name in columns
        )
    )
    grouped_stats = log.groupBy(metric_date(), "category_medium").agg(
        stats.alias("stats")
    )
    return grouped_stats.select("metric_date", "category_medium", inline("stats"))
