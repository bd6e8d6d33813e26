"""End-to-end pipelines from a landing directory to business-facing tables.

Each pipeline ingests the CSV files in ``landing_dir``; if it is omitted, the staged records are first exported as
files. Invalid records are quarantined. Runs can be safely interrupted and rerun, and ingest only new files.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll import Mart, Workspace
from tillroll.operators import descriptions, features, following, forecasts
from tillroll.operators.features import STANDARD_INPUTS
from tillroll.operators.forecaster import BoostingParams, ModelStore, TrainingSet
from tillroll.operators.merging import merge_landed
from tillroll.operators.replies import ResponseCache, TextGenerator
from tillroll.operators.search_index import SearchIndex
from tillroll.operators.training import QUICK_PARAMS
from tillroll.plans.calendar import MONITORING_START, NIGHTLY_RUN
from tillroll.plans.features import get_or_build_lag_features
from tillroll.plans.forecasts import publish_forecast
from tillroll.plans.models import STANDARD_MODEL
from tillroll.plans.streams import STREAMING_DAILY_TABLE
from tillroll.session import create_small_df
from tillroll.sources.landing import open_landing
from tillroll.sources.schemas import BASE_TABLES, FORECASTS, PRODUCTS
from tillroll.sources.workspace import checkpoint

_FORECAST_SCHEMA = (
    "forecast_date date, category_medium string, sales_date date, daily_sales bigint, txn_count bigint, lag_1 bigint, "
    "lag_7 bigint, lag_14 bigint, ma_7 double, predicted_sales double, created_at timestamp_ntz"
)


def delivery_to_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    now: datetime = NIGHTLY_RUN,
    version: str | None = None,
    settings: BoostingParams = QUICK_PARAMS,
    baseline_before: date = MONITORING_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline: merge new files, refresh the daily and feature tables, forecast a week and check for drift.

    Returns the run's forecasts with their input features. Forecasts are generated once per ``now``, using the default
    model or the given ``version``. If that model does not exist, it is trained with ``settings``.
    """
    workspace = Workspace(spark, work_dir)
    for table_spec in BASE_TABLES:
        workspace.working_copy(data_dir, table_spec)
    merge_landed(open_landing(workspace, data_dir, landing_dir), workspace, data_dir)
    merged_mart = Mart(spark, workspace.root)
    following.refresh_daily_sales(
        workspace.table(STREAMING_DAILY_TABLE, following.DAY_PARTITION), merged_mart
    )
    features_df = get_or_build_lag_features(
        merged_mart, workspace, refresh=True, daily_table=STREAMING_DAILY_TABLE
    )

    run_table = workspace.table(f"nightly_forecasts/{now:%Y%m%dT%H%M%S.%f}")
    if not run_table.exists():
        forecast_df = create_small_df(spark, [], _FORECAST_SCHEMA)
        if not features_df.isEmpty():
            model_store = ModelStore(workspace, STANDARD_MODEL)
            forecaster = model_store.load_or_train(
                version, lambda: TrainingSet(features_df, STANDARD_INPUTS).fit(settings)
            )
            forecast_df = forecasts.forecasts_with_inputs(
                features.latest_feature_rows(features_df), forecaster, now
            ).select(forecast_df.columns)
        run_table.replace(forecast_df)
    publish_forecast(
        FORECASTS.conform(run_table.read()),
        Mart(spark, data_dir),
        workspace,
        now,
        baseline_before,
    )
    return run_table.read()


def delivery_to_search(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    writer: TextGenerator | None = None,
    writer_name: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge incoming products, generate descriptions for uncached prompts, and update the search index.

    The first run backfills descriptions and the index for the full catalogue before merging. ``reply_source`` is
    ``new`` for a response generated for the latest delivery, ``stored`` for a previously cached response, and ``none``
    for a product without a price.
    """
    workspace = Workspace(spark, work_dir)
    products_table = workspace.working_copy(data_dir, PRODUCTS)
    response_cache = ResponseCache(
        workspace, writer or descriptions.template_generator(), writer_name
    )

    def describe_and_index(run_id: str) -> tuple[DataFrame, SearchIndex]:
        current_df = products_table.read()
        enriched_df = checkpoint(
            descriptions.with_generated_descriptions(current_df, response_cache, run_id)
        )
        if not enriched_df.select(current_df.columns).exceptAll(current_df).isEmpty():
            products_table.replace(enriched_df.select(current_df.columns))
        index = SearchIndex(workspace, products_table.read())
        index.follow(products_table.read())
        return enriched_df, index

    backfill_marker = workspace.table("catalogue_described")
    if not backfill_marker.exists():
        describe_and_index("catalogue")
        backfill_marker.replace(
            create_small_df(spark, [{"writer": response_cache.name}], "writer string")
        )
    file_count = merge_landed(
        open_landing(workspace, data_dir, landing_dir, [PRODUCTS]),
        workspace,
        data_dir,
        [PRODUCTS],
    )
    run_id = f"delivery of {file_count} files"
    enriched_df, index = describe_and_index(run_id)
    index.terms()

    response_source = (
        when(col("asked_by").isNull(), "none")
        .when(col("asked_by") == run_id, "new")
        .otherwise("stored")
    )
    indexed_df = index.indexed.read().select(
        "product_id", col("product_description").alias("indexed_description")
    )
    return enriched_df.join(indexed_df, "product_id", "left").select(
        "product_id",
        "product_name",
        response_source.alias("reply_source"),
        "product_description",
        "indexed_description",
    )
