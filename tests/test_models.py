"""Evaluate models on held-out dates from synthetic retail sales with a known pattern.

The jobs train only a few trees here; the hyperparameter presets are checked without training on them.
"""

import math
import random
import statistics
from collections import Counter
from dataclasses import astuple
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col

from tests.rows import (
    TODAY,
    line,
    make_prediction_row,
    product,
    collect_sorted,
    values,
    write_table,
    write_tables,
)
from tillroll import Mart, Workspace
from tillroll.operators import features, training
from tillroll.operators.forecaster import BoostingParams, ModelStore, TrainingSet
from tillroll.plans import forecasts, models, monitoring
from tillroll.plans.features import get_or_build_lag_features
from tillroll.sources.files import Folder
from tillroll.sources.schemas import PREDICTION_LOG

SMALL_BOOSTING = BoostingParams(3, 4, 0.15)
BASE_SALES = {"bread": 1000, "fish": 5000, "tea": 20_000}


def make_synthetic_sales() -> list[dict]:
    """Generate sales around each category's base level, doubled on weekends. "late" starts after the training period."""
    rng, lines = random.Random(11), []
    for days_back in range(200):
        day = TODAY - timedelta(days_back)
        for category, base_amount in BASE_SALES.items():
            for _ in range(2 if day.weekday() >= 5 else 1):
                amount = round(base_amount * rng.uniform(0.95, 1.05))
                lines.append(
                    line(product_id=category, transaction_date=day, sales_amount=amount)
                )
        if 0 < days_back < 20:
            amount = {2: None, 3: 0}.get(days_back, 900)
            lines.append(
                line(
                    product_id="late",
                    transaction_date=day,
                    quantity=None,
                    sales_amount=amount,
                )
            )
    return lines


PRODUCTS = [product(name, category_medium=name) for name in [*BASE_SALES, "late"]]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    baseline_rows = [
        make_prediction_row(
            prediction_timestamp=datetime(2026, 8, 1), sales_lag_1=float(n)
        )
        for n in range(20)
    ]
    prior_forecast = {
        "forecast_date": TODAY,
        "category_medium": "tea",
        "predicted_sales": 1.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        pos_transactions=make_synthetic_sales(),
        product_master=PRODUCTS,
        prediction_log=[*baseline_rows, make_prediction_row(sales_lag_1=999.0)],
        forecast_results=[{**prior_forecast, "created_at": datetime(2026, 9, 1)}],
    )


def rmse(pairs) -> float:
    return math.sqrt(
        statistics.mean((actual - predicted) ** 2 for actual, predicted in pairs)
    )


def test_presets_set_estimator_params(spark):
    param_names = "maxIter maxDepth stepSize minInstancesPerNode subsamplingRate featureSubsetStrategy seed".split()
    assert [
        training.STANDARD_PARAMS.estimator().getOrDefault(name) for name in param_names
    ] == [200, 4, 0.15, 1, 0.8, "0.8", 42]
    assert [
        training.EXTENDED_PARAMS.estimator().getOrDefault(name) for name in param_names
    ] == [500, 8, 0.05, 20, 0.8, "0.8", 42]
    assert [
        training.TUNED_PARAMS.estimator().getOrDefault(name) for name in param_names
    ] == [200, 6, 0.1, 1, 0.8, "0.8", 42]
    assert len(features.STANDARD_INPUTS) == 13
    assert list(zip(*map(astuple, training.SEARCH_GRID))) == [
        (100, 200, 100, 200, 100, 200, 300, 200),
        (4, 4, 6, 6, 8, 8, 6, 6),
        (0.1, 0.1, 0.1, 0.1, 0.05, 0.05, 0.05, 0.1),
        (0.8, 0.8, 0.8, 0.8, 0.8, 0.8, 0.9, 0.7),
        (0.8, 0.8, 0.8, 0.8, 0.8, 0.8, 0.8, 0.7),
        (1,) * 8,
        (42,) * 8,
    ]


def test_training_set_encodes_category_of_each_row(spark, data_dir):
    daily_df = features.daily_category_sales(Mart(spark, data_dir)).filter(
        col("category_medium") != "late"
    )
    encoded_rows = values(TrainingSet(daily_df, ["category_encoded"]).vectors)
    source_rows = values(daily_df, "category_medium", "daily_sales")
    assert Counter(
        (list(BASE_SALES)[int(vector[0])], sales) for vector, sales in encoded_rows
    ) == Counter(source_rows)


def test_forecasts_beat_mean_baseline_on_largest_sample(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scored_df = models.train_forecaster(
        spark, data_dir, settings=training.QUICK_PARAMS, work_dir=tmp_path
    )
    train_df, _ = features.time_split(
        Workspace(spark, tmp_path).table("features/category_lags/v1").read()
    )
    train_mean = train_df.agg(avg("daily_sales")).first()[0]
    holdout_pairs = values(
        scored_df.dropna(subset="daily_sales"), "daily_sales", "predicted_sales"
    )
    assert rmse(holdout_pairs) < 0.7 * rmse(
        (actual, train_mean) for actual, _ in holdout_pairs
    )
    backtest_pairs = values(
        forecasts.backtest_forecast(spark, data_dir), "actual_sales", "predicted_sales"
    )
    assert rmse(backtest_pairs) < 0.9 * rmse(
        (actual, train_mean) for actual, _ in backtest_pairs
    )


def test_best_version_is_promoted_to_default_and_used_for_forecasts(
    spark, data_dir, tmp_path
):
    candidates = [BoostingParams(1, 1, 0.1), SMALL_BOOSTING, SMALL_BOOSTING]
    rows = models.promote_model_version(
        spark, data_dir, candidates=candidates, work_dir=tmp_path
    ).collect()
    assert len(rows) == 94 and {row.default_version for row in rows} == {"v2"}
    assert all(
        row.predicted_sales == row.predicted_v2 != row.predicted_v1 for row in rows
    )
    forecast_df = forecasts.daily_forecast_from_features(
        spark, data_dir, work_dir=tmp_path
    )
    assert len(set(values(forecast_df, "predicted_sales"))) > 2

    store = ModelStore(Workspace(spark, tmp_path), models.STANDARD_MODEL)
    with pytest.raises(FileNotFoundError, match="no version v9"):
        store.make_default("v9")
    assert store.load().settings == SMALL_BOOSTING
    models.promote_model_version(
        spark, data_dir, candidates=[], default_version="v1", work_dir=tmp_path
    )
    assert store.load().settings == candidates[0]


def test_backtest_covers_every_run_date_and_horizon_through_last_day(
    spark, data_dir, tmp_path
):
    rows = forecasts.backtest_forecast(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    ).collect()
    assert sorted(
        ((TODAY - row.run_date).days, row.horizon_days)
        for row in rows
        if row.category_medium == "tea"
    ) == [
        (days_back, horizon)
        for days_back in range(29)
        for horizon in range(1, 8)
        if horizon <= days_back
    ]
    daily_totals = Counter()
    for sale in make_synthetic_sales():
        daily_totals[sale["product_id"], sale["transaction_date"]] += (
            sale["sales_amount"] or 0
        )
    assert all(
        row.forecast_date == row.run_date + timedelta(row.horizon_days) for row in rows
    )
    assert all(
        row.actual_sales == daily_totals[row.category_medium, row.forecast_date]
        for row in rows
    )
    assert (
        Workspace(spark, tmp_path).table("backtest_accuracy").read().dropna().count()
        == 2 * 7
    )


def test_model_monitor_reuses_baseline_and_detects_single_category_drift(
    spark, data_dir, tmp_path
):
    initial_metrics = monitoring.monitor_trained_model(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    ).collect()
    initial_metrics = {row.category_medium: row for row in initial_metrics}
    monitor_workspace = Workspace(
        spark, tmp_path / "monitors" / models.STANDARD_MODEL / "v1"
    )
    is_tea = col("category_medium") == "tea"
    baseline_df, log_df = (
        monitor_workspace.table(name).read().filter(is_tea)
        for name in ("drift_baseline", "inference_log")
    )
    baseline_lags = sorted(values(baseline_df, "lag_1"))
    current_lags = values(log_df, "lag_1")
    edges = [
        baseline_lags[math.ceil(k * len(baseline_lags) / 10) - 1] for k in range(1, 10)
    ]
    bin_counts = [
        Counter(sum(edge < value for edge in edges) for value in lags)
        for lags in (baseline_lags, current_lags)
    ]
    proportions = [
        [max(counts[bin_index] / counts.total(), 0.0001) for counts in bin_counts]
        for bin_index in range(10)
    ]
    assert initial_metrics["tea"].psi == pytest.approx(
        sum((a - e) * math.log(a / e) for e, a in proportions)
    )
    assert initial_metrics["tea"].rmse == pytest.approx(
        rmse(values(log_df, "actual_sales", "predicted_sales"))
    )
    assert (
        initial_metrics["tea"].row_count,
        initial_metrics["late"].row_count,
        initial_metrics["late"].psi,
    ) == (30, 5, None)

    drift_lines = [
        line(
            product_id="tea",
            transaction_date=TODAY - timedelta(days_back),
            sales_amount=10**6,
        )
        for days_back in range(200)
    ]
    drifted_dir = write_tables(
        tmp_path / "changed",
        pos_transactions=make_synthetic_sales() + drift_lines,
        product_master=PRODUCTS,
    )
    psi = dict(
        values(
            monitoring.monitor_trained_model(spark, drifted_dir, work_dir=tmp_path),
            "category_medium",
            "psi",
        )
    )
    assert psi["tea"] > 5 and psi["fish"] == pytest.approx(initial_metrics["fish"].psi)
    assert monitor_workspace.table("by_day").read().dropna().count() == 30
    assert values(monitor_workspace.table("drift_status").read(), "status") == ["ALERT"]


def test_standard_model_beats_constant_baseline_and_scores_every_test_row(
    spark, data_dir, tmp_path
):
    scored_rows = models.train_forecaster(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    ).collect()
    assert len(scored_rows) == 3 * 30 + 5
    assert all(math.isfinite(row.predicted_sales) for row in scored_rows)
    assert {row.daily_sales for row in scored_rows if row.abs_pct_error is None} == {
        None,
        0,
    }
    labeled_pairs = [
        (row.daily_sales, row.predicted_sales)
        for row in scored_rows
        if row.daily_sales is not None
    ]
    seen_category_pairs = [
        (row.daily_sales, row.predicted_sales)
        for row in scored_rows
        if row.category_medium in BASE_SALES
    ]
    assert rmse(seen_category_pairs) < 0.3 * statistics.pstdev(
        actual for actual, _ in seen_category_pairs
    )

    workspace = Workspace(spark, tmp_path)
    saved_model = ModelStore(workspace, models.STANDARD_MODEL).load("v1")
    assert (saved_model.categories, saved_model.settings) == (
        list(BASE_SALES),
        SMALL_BOOSTING,
    )
    assert saved_model.metrics["train_rows"] == 3 * (200 - 14 - 30)
    assert saved_model.metrics["rmse"] == pytest.approx(rmse(labeled_pairs))
    assert (
        workspace.table(f"evaluations/{models.STANDARD_MODEL}/v1").read().count() == 4
    )
    assert workspace.table("inference_log").read().filter(
        "inference_timestamp = sales_date"
    ).count() == len(scored_rows)

    all_scored_df = models.score_feature_table(spark, data_dir, work_dir=tmp_path)
    predictions = values(
        all_scored_df, "sales_date", "category_medium", "predicted_sales"
    )
    assert len(predictions) == saved_model.metrics["train_rows"] + len(scored_rows)
    assert {
        (row.sales_date, row.category_medium, row.predicted_sales)
        for row in scored_rows
    } <= set(predictions)


def test_extended_model_overwrites_version_and_reports_feature_importance(
    spark, data_dir, tmp_path
):
    models.feature_importance(
        spark, data_dir, settings=BoostingParams(1, 1, 0.1), work_dir=tmp_path
    )
    accuracy = models.train_extended_forecaster(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    ).collect()
    assert {row.category_medium: row.sample_count for row in accuracy} == dict.fromkeys(
        BASE_SALES, 30
    )
    assert all(row.mape < 25 for row in accuracy)

    ranking = values(
        models.feature_importance(
            spark, "no data is read when the model exists", work_dir=tmp_path
        )
    )
    assert sorted(name for name, _, _ in ranking) == sorted(features.EXTENDED_INPUTS)
    assert [
        rank for _, _, rank in sorted(ranking, key=lambda row: (-row[1], row[0]))
    ] == list(range(1, 22))
    assert sum(importance for _, importance, _ in ranking) == pytest.approx(1)
    assert sum(importance > 0 for _, importance, _ in ranking) > 1


def test_tuning_saves_first_best_run_as_new_version(spark, data_dir, tmp_path):
    grid = [BoostingParams(1, 1, 0.1), SMALL_BOOSTING, SMALL_BOOSTING]
    runs = sorted(
        models.tune_forecaster(spark, data_dir, grid=grid, work_dir=tmp_path).collect()
    )
    assert [(run.run_number, run.is_best) for run in runs] == [
        (1, False),
        (2, True),
        (3, False),
    ]
    assert runs[1].rmse == runs[2].rmse < runs[0].rmse
    assert {(run.train_rows, run.test_rows) for run in runs} == {(468, 94)}
    store = ModelStore(Workspace(spark, tmp_path), models.STANDARD_MODEL)
    assert (store.versions(), store.next_version()) == (["v1"], "v2")
    assert store.load("v1").metrics["rmse"] == runs[1].rmse


def test_next_day_model_beats_naive_baseline_without_target_leakage(
    spark, data_dir, tmp_path
):
    scored_df = models.leak_free_forecaster(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    )
    seen_category_df = scored_df.filter(col("category_medium").isin(list(BASE_SALES)))
    assert (
        rmse(values(seen_category_df, "daily_sales", "predicted_sales"))
        < rmse(values(seen_category_df, "daily_sales", "lag_1")) / 2
    )
    assert all(map(math.isfinite, values(scored_df, "predicted_sales")))

    perturbed_lines = [
        (
            {**row, "sales_amount": 1, "quantity": 50}
            if row["transaction_date"] == TODAY
            else row
        )
        for row in make_synthetic_sales()
    ]
    perturbed_mart = Mart(
        spark,
        write_tables(
            tmp_path / "changed",
            pos_transactions=perturbed_lines,
            product_master=PRODUCTS,
        ),
    )
    features_df = features.lag_features(
        features.with_previous_volumes(features.daily_category_sales(perturbed_mart))
    )
    rescored_df = (
        ModelStore(Workspace(spark, tmp_path), models.NEXT_DAY_MODEL)
        .load("v1")
        .predict(features_df)
    )
    is_today = col("sales_date") == TODAY
    assert collect_sorted(
        rescored_df.filter(is_today), "predicted_sales"
    ) == collect_sorted(scored_df.filter(is_today), "predicted_sales")


@pytest.mark.parametrize(
    "job", [forecasts.daily_forecast_from_features, forecasts.daily_forecast_from_sales]
)
def test_daily_forecast_appends_one_week_idempotently_and_reports_drift(
    spark, data_dir, tmp_path, job
):
    forecast_rows = job(
        spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
    ).collect()
    forecast_dates = [TODAY + timedelta(days_ahead) for days_ahead in range(2, 9)]
    assert sorted(
        (row.forecast_date, row.category_medium) for row in forecast_rows
    ) == [(d, c) for d in forecast_dates for c in BASE_SALES]
    assert {row.created_at for row in forecast_rows} == {datetime(2026, 10, 1, 6)}
    assert all(
        0.7 < row.predicted_sales / BASE_SALES[row.category_medium] < 2.5
        for row in forecast_rows
    )

    assert job(spark, data_dir, work_dir=tmp_path).isEmpty()
    workspace = Workspace(spark, tmp_path)
    assert workspace.table("forecast_results").read().count() == len(forecast_rows) + 1
    assert values(workspace.table("drift_status").read(), "status", "drift_days") == [
        ("ALERT", 1)
    ]


def test_recent_predictions_are_logged_once_with_deterministic_ids(
    spark, data_dir, tmp_path, stop_before_publishing
):
    stop_before_publishing(PREDICTION_LOG.name, after=1)
    with pytest.raises(OSError, match="stopped on purpose"):
        forecasts.log_recent_predictions(
            spark, data_dir, settings=SMALL_BOOSTING, work_dir=tmp_path
        )
    log = Workspace(spark, tmp_path).table(PREDICTION_LOG.name)
    unpublished_ids = collect_sorted(spark.read.parquet(log.path), "prediction_id")

    appended_df = forecasts.log_recent_predictions(spark, data_dir, work_dir=tmp_path)
    assert collect_sorted(appended_df, "prediction_id") == unpublished_ids
    assert len(set(unpublished_ids)) == 3 * 31 and {
        len(prediction_id) for prediction_id in unpublished_ids
    } == {36}
    assert rmse(values(appended_df, "actual_sales", "predicted_sales")) < 2000
    assert forecasts.log_recent_predictions(
        spark, data_dir, work_dir=tmp_path
    ).isEmpty()
    assert (log.read().columns, log.read().count()) == (
        PREDICTION_LOG.columns,
        21 + 3 * 31,
    )


def test_first_forecast_runs_without_results_or_log_tables(spark, tmp_path):
    write_table(
        tmp_path / "pos_transactions.parquet",
        "pos_transactions",
        make_synthetic_sales(),
    )
    write_table(tmp_path / "product_master.parquet", "product_master", PRODUCTS)
    forecast_df = forecasts.daily_forecast_from_features(
        spark, str(tmp_path), settings=SMALL_BOOSTING, every_category=True
    )
    assert forecast_df.count() == 7 * len(PRODUCTS)


def test_training_raises_on_insufficient_history(spark, tmp_path):
    with pytest.raises(ValueError, match="not enough sales history"):
        models.leak_free_forecaster(
            spark, write_tables(tmp_path, pos_transactions=[line()])
        )


def test_params_differing_only_in_tree_count_share_one_fit(
    spark, data_dir, tmp_path, monkeypatch
):
    features_df = get_or_build_lag_features(
        Mart(spark, data_dir), Workspace(spark, tmp_path)
    ).dropna(subset="daily_sales")
    train_df, test_df = features.time_split(features_df)
    training_set = TrainingSet(train_df, features.STANDARD_INPUTS)
    grid = [BoostingParams(n, 2, 0.3) for n in (2, 5, 1)] + [SMALL_BOOSTING]
    separate_fits = [
        training.with_test_metrics(training_set.fit(settings), test_df)
        for settings in grid
    ]

    fitted_tree_counts = []
    original_fit = training_set.fit
    monkeypatch.setattr(
        training_set,
        "fit",
        lambda settings: fitted_tree_counts.append(settings.n_estimators)
        or original_fit(settings),
    )
    shared_fits = training.fit_and_evaluate_all(training_set, test_df, grid)
    assert sorted(fitted_tree_counts) == sorted([5, SMALL_BOOSTING.n_estimators])
    for expected, actual in zip(separate_fits, shared_fits, strict=True):
        assert (
            expected.settings == actual.settings
            and expected.model.getNumTrees == actual.model.getNumTrees
        )
        assert [actual.metrics[name] for name in expected.metrics] == pytest.approx(
            list(expected.metrics.values()), rel=1e-12
        )

    store = ModelStore(Workspace(spark, tmp_path), models.STANDARD_MODEL)
    store.save("short", shared_fits[0])
    store.save("v1", shared_fits[1])
    assert collect_sorted(store.load("short").predict(test_df)) == collect_sorted(
        separate_fits[0].predict(test_df)
    )
    curve = values(
        models.forecaster_learning_curve(spark, data_dir, work_dir=tmp_path),
        "test_rmse",
    )
    assert [curve[1], curve[4], curve[0]] == pytest.approx(
        [forecaster.metrics["rmse"] for forecaster in separate_fits[:3]]
    )
    assert store.load("short").rmse_by_trees(test_df) == pytest.approx(curve[:2])


def test_promotion_reuses_saved_versions_and_rejected_calls_write_nothing(
    spark, data_dir, tmp_path, caplog
):
    def list_files() -> set:
        return set(tmp_path.rglob("*"))

    def promote(**options):
        return models.promote_model_version(
            spark,
            data_dir,
            candidates=[SMALL_BOOSTING, SMALL_BOOSTING],
            work_dir=tmp_path,
            **options,
        )

    forecasts.daily_forecast_from_features(
        spark, data_dir, settings=BoostingParams(1, 1, 0.1), work_dir=tmp_path
    )
    store = ModelStore(Workspace(spark, tmp_path), models.STANDARD_MODEL)
    v1_card = store.card("v1")
    files_before = list_files()
    with pytest.raises(FileNotFoundError, match="no version v2"):
        promote(default_version="v2")
    with pytest.raises(FileExistsError, match="already has a version v1"):
        models.train_forecaster(spark, data_dir, version="v1", work_dir=tmp_path)
    assert list_files() == files_before

    assert promote().first().default_version == "v2" and "flatter" in caplog.text
    v2_card = store.card("v2")
    assert promote(default_version="v1").first().default_version == "v1"
    assert (store.card("v1"), store.card("v2")) == (v1_card, v2_card)


def test_retraining_adds_versions_without_modifying_existing_ones(
    spark, data_dir, tmp_path, monkeypatch
):
    def retrain(days_back: int, **options):
        cutoff_date = TODAY - timedelta(days_back)
        return models.retrain_forecaster(
            spark,
            data_dir,
            trained_through=cutoff_date,
            settings=SMALL_BOOSTING,
            work_dir=tmp_path,
            **options,
        )

    store = ModelStore(Workspace(spark, tmp_path), models.STANDARD_MODEL)
    assert retrain(9999).count() == 0
    retrain(5, version="live")
    store.make_default("live")
    live_card = store.card("live")
    with pytest.raises(FileExistsError, match="already has a version live"):
        retrain(3, version="live")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_publish = Folder.publish
        patch.setattr(
            Folder,
            "publish",
            lambda *args: 1 / 0 if "/card-" in args[-1] else original_publish(*args),
        )
        retrain(10)
    assert store.versions() == ["live"]

    for _ in range(2):
        comparison_rows = models.retrain_model_versions(
            spark,
            data_dir,
            days_back=[9999, 20, 10],
            settings=SMALL_BOOSTING,
            work_dir=tmp_path,
        ).collect()
        assert {(TODAY - row.trained_through).days for row in comparison_rows} == {
            20,
            10,
        } and len(store.versions()) == 3
        assert all(
            row.registered_prediction == row.predicted_sales for row in comparison_rows
        )
        assert all(row.sales_date > row.trained_through for row in comparison_rows)
    versions = retrain(10).collect()
    assert [row.is_default for row in versions] == [True, False, False] and store.card(
        "live"
    ) == live_card
    for version in versions[1:]:
        pairs = [
            (row.daily_sales, row.predicted_sales)
            for row in comparison_rows
            if row.model_version == version[0]
        ]
        assert (version.test_rows, version.rmse) == (
            len(pairs),
            pytest.approx(rmse(pairs)),
        )
