import math
from datetime import date, datetime, timedelta

import pytest

from tests.rows import TODAY, make_df, make_prediction_row, collect_sorted, values
from tillroll.operators import accuracy, drift


def make_prediction_log(spark, *rows):
    return make_df(spark, "prediction_log", list(rows))


def make_lag_feature_log(spark, lag_values, **columns):
    return make_prediction_log(
        spark,
        *(make_prediction_row(sales_lag_1=value, **columns) for value in lag_values),
    )


def test_mape_excludes_zero_actuals(spark):
    log_df = make_prediction_log(
        spark,
        *(
            make_prediction_row(actual_sales=a, predicted_sales=p)
            for a, p in [(100, 110), (200, 180), (0, 10)]
        ),
    )
    overall_df = accuracy.metrics_by_category(log_df).filter("scope = 'overall'")
    assert values(overall_df, "sample_count", "rmse", "mape") == [
        pytest.approx((3, math.sqrt(200), 10))
    ]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    log_df = make_prediction_log(
        spark,
        *(make_prediction_row(actual_sales=0.1, predicted_sales=n) for n in range(30)),
    ).repartition(7)
    assert values(accuracy.daily_accuracy(log_df), "correlation") == [None]
    assert values(accuracy.column_stats(log_df, ["actual_sales"]), "stddev_value") == [
        0
    ]


def test_logged_between_filters_by_inclusive_date_range_and_category(spark):
    midnight = datetime(2026, 9, 30)
    timestamps = [
        midnight + timedelta(days=days, microseconds=micros)
        for days in (0, 1)
        for micros in (-1, 0)
    ]
    log_df = make_prediction_log(
        spark,
        *(
            make_prediction_row(prediction_timestamp=timestamp)
            for timestamp in timestamps
        ),
        make_prediction_row(category_medium="tea"),
    )
    filtered_df = accuracy.logged_between(log_df, TODAY, TODAY, "bread")
    assert sorted(values(filtered_df, "prediction_timestamp")) == timestamps[1:3]


def test_baseline_bins_deduplicate_edges_and_bin_nulls_separately(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bins_df = drift.baseline_bins(
        make_lag_feature_log(spark, [0] * 13 + [*range(1, 9), None]),
        ["sales_lag_1", "sales_lag_7"],
    )
    assert values(bins_df) == [("sales_lag_1", [0, 2, 4, 6], [13, 15, 17, 19], 21, 22)]


def test_psi_matches_manual_calculation(spark):
    bins_df = drift.baseline_bins(make_lag_feature_log(spark, [1, 2]), ["sales_lag_1"])
    stable_df = make_lag_feature_log(
        spark, [1, 2, 0.5, 1.5], prediction_timestamp=datetime(2026, 9, 29)
    )
    daily_drift_df = drift.drift_by_day(
        stable_df.union(make_lag_feature_log(spark, [1, 1, 1, 2])),
        bins_df,
        accuracy.metric_date(),
    )
    assert collect_sorted(daily_drift_df, "metric_date", "psi", "drift_level") == [
        (date(2026, 9, 29), 0, "stable"),
        (TODAY, pytest.approx(0.25 * math.log(3)), "critical"),
    ]


@pytest.mark.parametrize(
    ("days_later", "status"), [(0, "OK"), (1, "ALERT"), (7, "ALERT"), (8, "OK")]
)
def test_drift_alert_covers_seven_days_before_run_date(spark, days_later, status):
    bins_df = drift.baseline_bins(make_lag_feature_log(spark, [1, 2]), ["sales_lag_1"])
    [alert] = drift.drift_alert(
        make_lag_feature_log(spark, [None]), bins_df, TODAY + timedelta(days_later)
    ).collect()
    assert alert.status == status
    assert alert.message.startswith(f"{status}:")
    assert (alert.max_psi > 0) == (alert.drift_days == 1) == (status == "ALERT")
