"""Daily time series and feature tables for the sales models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tillroll import Mart, Workspace
from tillroll.operators import features
from tillroll.operators.feature_tables import feature_table, publish_features
from tillroll.operators.features import EXTENDED_INPUTS, SERIES_KEY, TARGET
from tillroll.plans.calendar import NEXT_DAY
from tillroll.session import create_small_df
from tillroll.sources.workspace import checkpoint

DETAIL_TABLE = "daily_category_detail"


def get_or_build_lag_features(
    mart: Mart,
    workspace: Workspace,
    version: str = "v1",
    refresh: bool = False,
    daily_table: str | None = None,
) -> DataFrame:
    """Return the standard feature table, building it if it is missing or ``refresh`` is set."""
    daily_df = (
        workspace.table(daily_table).read()
        if daily_table
        else features.daily_category_sales(mart)
    )
    return publish_features(
        feature_table(workspace, "category_lags", version),
        features.lag_features(daily_df),
        refresh,
    )


def rebuild_extended_features(
    mart: Mart, workspace: Workspace, version: str = "v1"
) -> DataFrame:
    """Rebuild the extended feature table and its upstream daily table, and return the features."""
    detail_df = workspace.store(DETAIL_TABLE, features.daily_category_detail(mart))
    table = feature_table(workspace, "category_history", version)
    return publish_features(
        table,
        features.extended_features(detail_df),
        True,
        features.EXTENDED_DESCRIPTIONS,
    )


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series to forecast: sales, line count and units per day and medium category."""
    return features.daily_category_sales(Mart(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar features to the daily time series in a single batch."""
    return features.calendar_features(daily_category_sales(spark, data_dir))


def daily_category_detail(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Create or replace the daily detail table used by the extended model."""
    return Workspace(spark, work_dir).store(
        DETAIL_TABLE, features.daily_category_detail(Mart(spark, data_dir))
    )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = "v1",
    refresh: bool = True,
    daily_table: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build or refresh a version of the standard feature table, reusing an existing one if ``refresh`` is false.

    ``daily_table`` names a daily workspace table maintained by a streaming job. If set, no sales lines are read.
    """
    return get_or_build_lag_features(
        Mart(spark, data_dir), Workspace(spark, work_dir), version, refresh, daily_table
    )


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = "v1",
    work_dir: str | None = None,
) -> DataFrame:
    """Summarize the size, date range and categories of the standard feature table."""
    return features.feature_profile(
        get_or_build_lag_features(
            Mart(spark, data_dir), Workspace(spark, work_dir), version
        )
    )


def extended_features(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str = "v1",
    work_dir: str | None = None,
) -> DataFrame:
    """Overwrite a version of the extended feature table, and return its lags and rolling statistics."""
    features_df = rebuild_extended_features(
        Mart(spark, data_dir), Workspace(spark, work_dir), version
    )
    return features_df.select(*SERIES_KEY, TARGET, *features.HISTORY_DESCRIPTIONS)


def gap_filled_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates before computing lags, so a lag of 7 is one week even for categories with gaps."""
    return features.with_lags(features.fill_gaps(daily_category_sales(spark, data_dir)))


def serving_features(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_DAY,
    days: int = features.SERVING_DAYS,
) -> DataFrame:
    """Compute the latest features for each category directly from recent sales lines."""
    return features.serving_features(Mart(spark, data_dir), today, days)


def encoded_training_split(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the extended model's train/test split and the category encoding fitted on the training set."""
    workspace = Workspace(spark, work_dir)
    detail_df = features.daily_category_detail(Mart(spark, data_dir))
    prepared_df = checkpoint(
        features.prepare_training_rows(features.extended_features(detail_df))
    )
    is_test = features.in_test_period(prepared_df)
    categories = features.fit_categories(prepared_df.filter(~is_test))

    codes = [
        {"category_medium": name, "category_encoded": code}
        for code, name in enumerate([*categories, None])
    ]
    workspace.table("category_codes").replace(
        create_small_df(spark, codes, "category_medium string, category_encoded int")
    )
    encoded_df = prepared_df.withColumns(
        {
            "split": when(is_test, "test").otherwise("train"),
            "category_encoded": features.category_code(categories),
        }
    )
    split_table = workspace.table("training_sets", partition_by="split")
    split_table.replace(
        encoded_df.select(*SERIES_KEY, "split", TARGET, *EXTENDED_INPUTS)
    )
    output_columns = [
        "category_encoded",
        TARGET,
        "sales_lag_1",
        "sales_lag_7",
        "sales_lag_28",
        "same_dow_avg_4w",
    ]
    return split_table.read().select(*SERIES_KEY, "split", *output_columns)
