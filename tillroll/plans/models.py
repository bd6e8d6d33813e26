"""Training, comparison and explainability for the sales models.

Saved versions of the standard and next-day models are immutable: training saves the next sequential version
(v1, v2, ...), or the given ``version`` if it is unused. Only the extended model is retrained in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll import Mart, Workspace
from tillroll.functions.errors import PREDICTED
from tillroll.operators import features, forecasts, training
from tillroll.operators.accuracy import category_accuracy, with_errors
from tillroll.operators.features import (
    EXTENDED_INPUTS,
    SERIES_KEY,
    STANDARD_INPUTS,
    TARGET,
)
from tillroll.operators.forecaster import (
    BoostingParams,
    Forecaster,
    ModelStore,
    TrainingSet,
)
from tillroll.plans.calendar import CLOSING_DAY
from tillroll.plans.features import rebuild_extended_features, get_or_build_lag_features
from tillroll.session import run_in_parallel, create_small_df
from tillroll.sources.workspace import checkpoint

STANDARD_MODEL = "category_sales"
EXTENDED_MODEL = "category_sales_extended"
NEXT_DAY_MODEL = "category_sales_next_day"

_REGISTERED_PREDICTIONS_PATH = f"registered_predictions/{STANDARD_MODEL}"
_VERSION_SCHEMA = (
    "model_version string, trained_through date, n_estimators int, max_depth int, learning_rate double, "
    "train_rows bigint, test_rows bigint, rmse double, mape double, is_default boolean"
)
_COMPARISON_SCHEMA = (
    "trained_through date, sales_date date, category_medium string, model_version string, train_rows bigint, "
    "daily_sales bigint, registered_prediction double, predicted_sales double"
)


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingParams = training.STANDARD_PARAMS,
    version: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Train and save the standard 13-feature model, and return its predictions and errors on the last 30 days."""
    workspace = Workspace(spark, work_dir)
    store = ModelStore(workspace, STANDARD_MODEL)
    version = store.unused_version(version)
    train_df, test_df = features.time_split(
        get_or_build_lag_features(Mart(spark, data_dir), workspace, refresh=True)
    )
    store.save(
        version,
        training.fit_and_evaluate(
            TrainingSet(train_df, STANDARD_INPUTS), test_df, settings
        ),
    )

    log_df = workspace.store(
        "inference_log", forecasts.inference_log(store.load(version).predict(test_df))
    )
    workspace.table(f"evaluations/{STANDARD_MODEL}/{version}").replace(
        category_accuracy(log_df)
    )
    return with_errors(log_df.select(*SERIES_KEY, TARGET, PREDICTED), TARGET)


def train_extended_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingParams = training.EXTENDED_PARAMS,
    version: str = "v1",
    work_dir: str | None = None,
) -> DataFrame:
    """Train the extended 21-feature model, overwriting ``version``, and return its accuracy per category.

    Accuracy is evaluated on the last 30 days.
    """
    workspace = Workspace(spark, work_dir)
    train_df, test_df = features.time_split(
        features.prepare_training_rows(
            rebuild_extended_features(Mart(spark, data_dir), workspace)
        )
    )
    forecaster = training.fit_and_evaluate(
        TrainingSet(train_df, EXTENDED_INPUTS), test_df, settings
    )
    ModelStore(workspace, EXTENDED_MODEL).save(version, forecaster, overwrite=True)
    predictions_df = workspace.store(
        "test_predictions",
        forecaster.predict(test_df).select(*SERIES_KEY, TARGET, PREDICTED),
    )
    return category_accuracy(predictions_df, TARGET)


def tune_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Sequence[BoostingParams] = training.SEARCH_GRID,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a grid search for the standard model, save the best as its next version, and return the leaderboard."""
    workspace = Workspace(spark, work_dir)
    labeled_df = get_or_build_lag_features(
        Mart(spark, data_dir), workspace, refresh=True
    ).dropna(subset=TARGET)
    train_df, test_df = features.time_split(labeled_df)
    leaderboard_df, best_model = training.tune(
        TrainingSet(train_df, STANDARD_INPUTS), test_df, grid
    )
    store = ModelStore(workspace, STANDARD_MODEL)
    version = store.next_version()
    store.save(version, best_model)
    return workspace.store(f"leaderboards/{STANDARD_MODEL}/{version}", leaderboard_df)


def promote_model_version(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[BoostingParams] = (
        training.STANDARD_PARAMS,
        training.TUNED_PARAMS,
    ),
    default_version: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Evaluate v1, v2, ... on the last 30 days, promote the lowest-RMSE version to default, and score with it.

    Ties go to the earliest version. Missing versions are trained with their hyperparameters from ``candidates``; saved
    versions are reused. Pass ``default_version`` to promote or roll back to any saved version without training.
    The result includes the predictions of each compared version and of the default.
    """
    workspace = Workspace(spark, work_dir)
    store = ModelStore(workspace, STANDARD_MODEL)
    if default_version is not None:
        store.card(default_version)
    labeled_df = get_or_build_lag_features(
        Mart(spark, data_dir), workspace, refresh=not default_version
    ).dropna(subset=TARGET)
    train_df, test_df = features.time_split(labeled_df)
    params_by_version = {
        f"v{number}": params for number, params in enumerate(candidates, start=1)
    }
    if not default_version and (
        missing_versions := [
            version for version in params_by_version if version not in store.versions()
        ]
    ):
        grid = [params_by_version[version] for version in missing_versions]
        models = training.fit_and_evaluate_all(
            TrainingSet(train_df, STANDARD_INPUTS), test_df, grid
        )
        for version, model in zip(missing_versions, models):
            store.save(version, model)

    rmse_by_version = {}
    for version in (
        version for version in params_by_version if version in store.versions()
    ):
        forecaster = store.load(version)
        forecaster.warn_if_trained_on(test_df)
        rmse_by_version[version] = training.with_test_metrics(
            forecaster, test_df
        ).metrics["rmse"]
        test_df = forecaster.predict(test_df).withColumnRenamed(
            PREDICTED, f"predicted_{version}"
        )
    store.make_default(
        default_version
        or min(
            rmse_by_version, key=rmse_by_version.get, default=store.default_version()
        )
    )
    default_version_column = lit(store.default_version()).alias("default_version")
    prediction_columns = [f"predicted_{version}" for version in rmse_by_version]
    return (
        store.load()
        .predict(test_df)
        .select(
            *SERIES_KEY, TARGET, *prediction_columns, default_version_column, PREDICTED
        )
    )


def _retrain_version(
    workspace: Workspace,
    df: DataFrame,
    cutoff: date,
    settings: BoostingParams,
    version: str | None = None,
) -> str | None:
    """Train and save a model on rows up to and including ``cutoff``. Return its version, or None if no rows qualify.

    Predictions for later rows are written before the model is saved. If ``version`` is omitted, it is derived from the
    cutoff date, and a rerun with the same settings reuses the saved version.
    """
    store = ModelStore(workspace, STANDARD_MODEL)
    dated_version = f"through-{cutoff}"
    if (
        version is None
        and dated_version in store.versions()
        and BoostingParams(**store.card(dated_version)["settings"]) == settings
    ):
        return dated_version
    version = store.unused_version(version or dated_version)
    is_train = col("sales_date") <= cutoff
    if df.filter(is_train).isEmpty():
        return None
    test_df = df.filter(~is_train)
    forecaster = training.fit_and_evaluate(
        TrainingSet(df.filter(is_train), STANDARD_INPUTS), test_df, settings
    )
    workspace.store(
        f"{_REGISTERED_PREDICTIONS_PATH}/{version}",
        forecaster.predict(test_df).select(*SERIES_KEY, PREDICTED),
    )
    store.save(version, replace(forecaster, trained_through=cutoff))
    return version


def _labeled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        features.lag_features(
            features.daily_category_sales(Mart(spark, data_dir))
        ).dropna(subset=TARGET)
    )


def retrain_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_through: date = CLOSING_DAY - timedelta(features.TEST_DAYS),
    version: str | None = None,
    settings: BoostingParams = training.STANDARD_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Save a new standard model version, trained through a cutoff date and tested on later days, and list all versions.

    Existing versions and the default are unchanged. Fails before doing any work if ``version`` already exists.
    """
    workspace = Workspace(spark, work_dir)
    store = ModelStore(workspace, STANDARD_MODEL)
    if version is not None:
        store.unused_version(version)
    _retrain_version(
        workspace,
        _labeled_feature_rows(spark, data_dir),
        trained_through,
        settings,
        version,
    )
    return create_small_df(spark, store.listing(), _VERSION_SCHEMA)


def retrain_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: Sequence[int] = (90, 60, 30),
    settings: BoostingParams = training.STANDARD_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill monthly retraining with one version per ``days_back`` entry, and compare the versions on holdout data.

    Each row pairs a version's prediction from before it was saved with its prediction when reloaded after all runs.
    """
    workspace = Workspace(spark, work_dir)
    labeled_df = _labeled_feature_rows(spark, data_dir)
    latest_date = labeled_df.agg(F.max("sales_date")).first()[0]
    store = ModelStore(workspace, STANDARD_MODEL)
    cutoffs = (
        sorted({latest_date - timedelta(days) for days in days_back})
        if latest_date
        else []
    )
    comparison_dfs = [create_small_df(spark, [], _COMPARISON_SCHEMA)]
    for version in filter(
        None,
        run_in_parallel(
            spark,
            lambda cutoff: _retrain_version(workspace, labeled_df, cutoff, settings),
            cutoffs,
        ),
    ):
        forecaster = store.load(version)
        registered_df = workspace.table(
            f"{_REGISTERED_PREDICTIONS_PATH}/{version}"
        ).read()
        registered_df = registered_df.withColumnRenamed(
            PREDICTED, "registered_prediction"
        )
        test_df = labeled_df.filter(
            col("sales_date") > forecaster.trained_through
        ).join(registered_df, SERIES_KEY, "left")
        metadata_columns = {
            "trained_through": lit(forecaster.trained_through),
            "model_version": lit(version),
            "train_rows": lit(forecaster.metrics["train_rows"]),
        }
        comparison_dfs.append(
            forecaster.predict(test_df)
            .withColumns(metadata_columns)
            .select(comparison_dfs[0].columns)
        )
    return reduce(DataFrame.union, comparison_dfs)


def forecaster_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    settings: BoostingParams = training.QUICK_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return a saved standard model's train and test RMSE per boosting iteration, to choose an early stopping point.

    The test set is the last 30 days. The model is first trained with ``settings`` if it is missing.
    """
    workspace = Workspace(spark, work_dir)
    train_df, test_df = features.time_split(
        get_or_build_lag_features(Mart(spark, data_dir), workspace).dropna(
            subset=TARGET
        )
    )
    store = ModelStore(workspace, STANDARD_MODEL)
    forecaster = store.load_or_train(
        version, lambda: TrainingSet(train_df, STANDARD_INPUTS).fit(settings)
    )
    forecaster.warn_if_trained_on(test_df)
    train_rmses = forecaster.rmse_by_trees(train_df)
    test_rmses = forecaster.rmse_by_trees(test_df)
    best_num_trees = test_rmses.index(min(test_rmses)) + 1
    curve = [
        {
            "n_estimators": num_trees,
            "train_rmse": train_rmse,
            "test_rmse": test_rmse,
            "is_best": num_trees == best_num_trees,
        }
        for num_trees, (train_rmse, test_rmse) in enumerate(
            zip(train_rmses, test_rmses), start=1
        )
    ]
    return create_small_df(
        spark,
        curve,
        "n_estimators int, train_rmse double, test_rmse double, is_best boolean",
    )


def leak_free_forecaster(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingParams = training.QUICK_PARAMS,
    version: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Train and save a model with no data leakage from the target day, and return its test predictions."""
    store = ModelStore(Workspace(spark, work_dir), NEXT_DAY_MODEL)
    version = store.unused_version(version)
    daily_df = features.with_previous_volumes(
        features.daily_category_sales(Mart(spark, data_dir))
    )
    train_df, test_df = features.time_split(
        checkpoint(features.lag_features(daily_df).dropna(subset=[TARGET, "lag_1"]))
    )
    forecaster = training.fit_and_evaluate(
        TrainingSet(train_df, STANDARD_INPUTS), test_df, settings
    )
    store.save(version, forecaster)
    return forecaster.predict(test_df).select(*SERIES_KEY, TARGET, "lag_1", PREDICTED)


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    settings: BoostingParams = training.QUICK_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Score all stored feature rows with a saved standard model, which is first trained if it is missing."""
    workspace = Workspace(spark, work_dir)
    features_df = get_or_build_lag_features(Mart(spark, data_dir), workspace)
    forecaster = ModelStore(workspace, STANDARD_MODEL).load_or_train(
        version,
        lambda: TrainingSet(features.time_split(features_df)[0], STANDARD_INPUTS).fit(
            settings
        ),
    )
    return forecasts.inference_log(forecaster.predict(features_df))


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    settings: BoostingParams = training.QUICK_PARAMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Rank a saved extended model's features by importance, first training it with ``settings`` if it is missing."""
    workspace = Workspace(spark, work_dir)

    def train_model() -> Forecaster:
        features_df = features.extended_features(
            features.daily_category_detail(Mart(spark, data_dir))
        )
        train_df, _ = features.time_split(
            checkpoint(features.prepare_training_rows(features_df))
        )
        return TrainingSet(train_df, EXTENDED_INPUTS).fit(settings)

    forecaster = ModelStore(workspace, EXTENDED_MODEL).load_or_train(
        version, train_model
    )
    ranking = [
        {"feature": name, "importance": importance, "importance_rank": rank}
        for rank, (name, importance) in enumerate(forecaster.importances(), start=1)
    ]
    return create_small_df(
        spark, ranking, "feature string, importance double, importance_rank int"
    )
