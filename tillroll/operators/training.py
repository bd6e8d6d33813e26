"""Model training: fit on historical data, evaluate on the most recent days, and tune hyperparameters."""

from __future__ import annotations

import time
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tillroll.functions import errors
from tillroll.functions import measures as M
from tillroll.operators.features import TARGET
from tillroll.operators.forecaster import BoostingParams, Forecaster, TrainingSet
from tillroll.session import run_in_parallel, create_small_df

STANDARD_PARAMS = BoostingParams(200, 4, 0.15)
TUNED_PARAMS = BoostingParams(200, 6, 0.1)
EXTENDED_PARAMS = BoostingParams(500, 8, 0.05, min_leaf_rows=20)

# Fallback for jobs that must run before a trained model has been saved.
QUICK_PARAMS = BoostingParams(15, 5, 0.15, min_leaf_rows=10)

# Default hyperparameter grid: number of trees, max depth, learning rate, row subsampling and column subsampling.
SEARCH_GRID = (
    BoostingParams(100, 4, 0.1, 0.8, 0.8),
    BoostingParams(200, 4, 0.1, 0.8, 0.8),
    BoostingParams(100, 6, 0.1, 0.8, 0.8),
    BoostingParams(200, 6, 0.1, 0.8, 0.8),
    BoostingParams(100, 8, 0.05, 0.8, 0.8),
    BoostingParams(200, 8, 0.05, 0.8, 0.8),
    BoostingParams(300, 6, 0.05, 0.9, 0.8),
    BoostingParams(200, 6, 0.1, 0.7, 0.7),
)

_LEADERBOARD_SCHEMA = (
    "run_number int, n_estimators int, max_depth int, learning_rate double, subsample double, colsample double, "
    "train_rows bigint, test_rows bigint, rmse double, mape double, training_seconds double, is_best boolean"
)


def with_test_metrics(
    forecaster: Forecaster, test_df: DataFrame, **extra_metrics: float
) -> Forecaster:
    """Return a copy of the model with the test row count, RMSE, MAPE and any ``extra_metrics`` added to its metrics."""
    metrics_df = forecaster.predict(test_df).agg(
        M.rows().alias("test_rows"),
        errors.rmse(TARGET).alias("rmse"),
        errors.mape(TARGET).alias("mape"),
    )
    return replace(
        forecaster,
        metrics={**forecaster.metrics, **metrics_df.first().asDict(), **extra_metrics},
    )


def fit_and_evaluate(
    training_set: TrainingSet, test_df: DataFrame, params: BoostingParams
) -> Forecaster:
    """Fit a model and record the dataset sizes, test errors and training time in its metrics."""
    return fit_and_evaluate_all(training_set, test_df, [params])[0]


def fit_and_evaluate_all(
    training_set: TrainingSet, test_df: DataFrame, grid: Sequence[BoostingParams]
) -> list[Forecaster]:
    """Fit and evaluate every configuration in ``grid`` in parallel; see `fit_and_evaluate`.

    Each boosted tree depends only on earlier trees, so among configurations that differ only in ``n_estimators``, only
    the largest is trained. The others are truncated copies of that model, with prorated training times.
    """
    largest_by_group = {
        replace(params, n_estimators=0): params
        for params in sorted(grid, key=lambda params: params.n_estimators)
    }

    def fit_group(largest_params: BoostingParams) -> dict[BoostingParams, Forecaster]:
        start_time = time.perf_counter()
        model = training_set.fit(largest_params)
        seconds_per_tree = (
            time.perf_counter() - start_time
        ) / largest_params.n_estimators
        return {
            params: with_test_metrics(
                model.first_trees(params.n_estimators),
                test_df,
                training_seconds=seconds_per_tree * params.n_estimators,
            )
            for params in grid
            if replace(params, n_estimators=largest_params.n_estimators)
            == largest_params
        }

    models_by_params = ChainMap(
        *run_in_parallel(
            test_df.sparkSession, fit_group, list(largest_by_group.values())
        )
    )
    return [replace(models_by_params[params]) for params in grid]


def tune(
    training_set: TrainingSet,
    test_df: DataFrame,
    grid: Sequence[BoostingParams] = SEARCH_GRID,
) -> tuple[DataFrame, Forecaster]:
    """Run a grid search and return the leaderboard and the first model with the lowest RMSE.

    The best model's test error is slightly optimistic because ``test_df`` is also used for model selection.
    """
    if test_df.dropna(subset=TARGET).isEmpty():
        raise ValueError("there are no test rows to compare the settings on")
    models = fit_and_evaluate_all(training_set, test_df, grid)
    best_model = min(models, key=lambda model: model.metrics["rmse"])
    leaderboard_rows = [
        {
            "run_number": run_number,
            **vars(model.settings),
            **model.metrics,
            "is_best": model is best_model,
        }
        for run_number, model in enumerate(models, start=1)
    ]
    return (
        create_small_df(test_df.sparkSession, leaderboard_rows, _LEADERBOARD_SCHEMA),
        best_model,
    )
