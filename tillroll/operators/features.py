"""Daily sales series per medium category, and the model features derived from them.

The series are sparse: days without sales have no row, so lags are offsets in rows, not days, unless `fill_gaps` is
applied. All windows run over daily aggregates, so a window partition has one row per day regardless of category size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_sub,
    dayofmonth,
    explode,
    lag,
    lead,
    lit,
    month,
    sequence,
    stddev_samp,
    struct,
    when,
    year,
)

from tillroll.functions import measures as M
from tillroll.functions.calendar import calendar_columns, weekday_number, weekend_flag
from tillroll.operators.portions import aggregate_in_partitions
from tillroll.operators.ranking import highest, filter_to_max
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, product_lines
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

SERIES_KEY = ["sales_date", "category_medium"]
TARGET = "daily_sales"
VOLUMES = ["txn_count", "total_qty"]
TEST_DAYS = 30
SERVING_DAYS = 21

LAGS = (1, 2, 3, 7, 14)
EXTENDED_LAGS = (1, 2, 3, 7, 14, 28)
EXTENDED_MEANS = (7, 14, 28)

LAG_COLUMNS = [*(f"lag_{n}" for n in LAGS), "ma_7"]
STANDARD_INPUTS = (
    *LAG_COLUMNS,
    "day_of_week",
    "is_weekend",
    "month_num",
    "quarter_num",
    *VOLUMES,
    "category_encoded",
)

HISTORY_DESCRIPTIONS = {
    **{f"sales_lag_{n}": f"Sales {n} selling day(s) earlier" for n in EXTENDED_LAGS},
    **{
        f"sales_ma_{n}": f"Mean sales of the previous {n} selling days"
        for n in EXTENDED_MEANS
    },
    "sales_std_7": "Sample standard deviation of the sales of the previous 7 selling days",
    "sales_diff_7": "The day's sales minus those 7 selling days earlier",
    "same_dow_avg_4w": "Mean sales of the previous 4 selling days that fell on the same weekday",
}
DETAIL_DESCRIPTIONS = {
    "transaction_count": "Receipt lines on the day",
    "unique_customers": "Different customer ids on the day",
    "total_quantity": "Units sold on the day",
    "avg_unit_price": "Unweighted mean selling price of the day's lines",
    "day_of_week": "0 for Sunday to 6 for Saturday",
    "day_of_month": "Day of the month, from 1",
    "month": "Month of the year, from 1",
    "is_weekend": "1 on Saturday and Sunday, else 0",
}
EXTENDED_DESCRIPTIONS = {
    "sales_date": "Day of the sales",
    "category_medium": "Medium category of the products",
    TARGET: "Sales of the category on the day, in yen",
    **DETAIL_DESCRIPTIONS,
    **HISTORY_DESCRIPTIONS,
}
EXTENDED_INPUTS = ("category_encoded", *DETAIL_DESCRIPTIONS, *HISTORY_DESCRIPTIONS)


def _series_window(*extra_keys: Column) -> WindowSpec:
    return Window.partitionBy("category_medium", *extra_keys).orderBy("sales_date")


def _sales_lag(offset: int) -> Column:
    return lag(TARGET, offset).over(_series_window())


def _trailing_window(num_rows: int, *extra_keys: Column) -> WindowSpec:
    return _series_window(*extra_keys).rowsBetween(-num_rows, -1)


def _lines_with_sales_date(mart: Mart, scope: Scope) -> DataFrame:
    return product_lines(mart, scope).withColumnRenamed(
        "transaction_date", "sales_date"
    )


def _aggregate_daily(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    return aggregate_in_partitions(
        lines, SERIES_KEY, lambda df: df.groupBy(SERIES_KEY).agg(*agg_exprs)
    )


def daily_category_sales(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate sales, distinct line count and units per day and non-null medium category."""
    lines = _lines_with_sales_date(mart, scope).dropna(subset="category_medium")
    return _aggregate_daily(
        lines,
        M.sales().alias(TARGET),
        M.count_distinct_lines().alias("txn_count"),
        M.units().alias("total_qty"),
    )


def daily_category_detail(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build the daily aggregates for the extended model. A null medium category is kept as its own series."""
    return _aggregate_daily(
        _lines_with_sales_date(mart, scope),
        M.sales().alias(TARGET),
        M.rows().alias("transaction_count"),
        M.buyers().alias("unique_customers"),
        M.units().alias("total_quantity"),
        avg("unit_selling_price").alias("avg_unit_price"),
    ).withColumns(
        {
            "day_of_week": weekday_number("sales_date"),
            "day_of_month": dayofmonth("sales_date"),
            "month": month("sales_date"),
            "is_weekend": weekend_flag("sales_date"),
        }
    )


def calendar_features(daily: DataFrame) -> DataFrame:
    """Add the calendar columns. Rows are independent, so the result can be maintained incrementally."""
    return daily.withColumns(
        {**calendar_columns("sales_date"), "year_num": year("sales_date")}
    )


def with_lags(daily: DataFrame) -> DataFrame:
    """Add the sales lags and the moving average of the previous 7 rows, dropping rows whose longest lag is null."""
    lags = {f"lag_{n}": _sales_lag(n) for n in LAGS}
    return daily.withColumns(
        {**lags, "ma_7": avg(TARGET).over(_trailing_window(7))}
    ).dropna(subset=f"lag_{max(LAGS)}")


def lag_features(daily: DataFrame) -> DataFrame:
    """Build the lag and calendar features for the standard model."""
    return with_lags(daily).withColumns(calendar_columns("sales_date"))


def with_previous_volumes(daily: DataFrame) -> DataFrame:
    """Lag the line count and units by one row, since their same-day values leak the target."""
    return daily.withColumns(
        {name: lag(name).over(_series_window()) for name in VOLUMES}
    )


def fill_gaps(daily: DataFrame) -> DataFrame:
    """Zero-fill each category's missing dates, from its first sale to the latest date across all categories."""
    daily = checkpoint(daily)
    fill_end = coalesce(
        date_sub(lead("sales_date").over(_series_window()), 1), "newest"
    )
    expanded = (
        daily.withColumn("newest", highest(daily, "sales_date"))
        .withColumn("until", fill_end)
        .withColumn("day", explode(sequence("sales_date", "until")))
    )
    has_sales = col("day") == col("sales_date")
    measures = [
        M.zero_if_null(when(has_sales, col(name))).alias(name)
        for name in (TARGET, *VOLUMES)
    ]
    return expanded.select(col("day").alias("sales_date"), "category_medium", *measures)


def serving_features(mart: Mart, today: date, days: int = SERVING_DAYS) -> DataFrame:
    """Compute features for the latest sales date from the last ``days`` of lines, bypassing the feature table."""
    daily = checkpoint(
        daily_category_sales(mart, Scope(start=today - timedelta(days), end=today))
    )
    latest = with_lags(with_previous_volumes(daily)).filter(
        col("sales_date") == highest(daily, "sales_date")
    )
    return latest.select("category_medium", "sales_date", *LAG_COLUMNS, *VOLUMES)


def latest_feature_rows(features: DataFrame, per_category: bool = False) -> DataFrame:
    """Return the feature rows for the latest date, or each category's latest row if ``per_category`` is set."""
    if not per_category:
        return filter_to_max(features, "sales_date")
    is_last = lead("sales_date").over(_series_window()).isNull()
    return features.withColumn("is_last", is_last).filter("is_last").drop("is_last")


def extended_features(detail: DataFrame) -> DataFrame:
    """Add the extended model's lag and rolling-window features to the output of `daily_category_detail`.

    ``sales_diff_7`` and ``sales_lag_7`` sum to same-day sales, so using both leaks the target: such a model is
    explanatory rather than predictive.
    """
    return detail.withColumns(
        {
            **{f"sales_lag_{n}": _sales_lag(n) for n in EXTENDED_LAGS},
            **{
                f"sales_ma_{n}": avg(TARGET).over(_trailing_window(n))
                for n in EXTENDED_MEANS
            },
            "sales_std_7": stddev_samp(TARGET).over(_trailing_window(7)),
            "sales_diff_7": col(TARGET) - _sales_lag(7),
            "same_dow_avg_4w": avg(TARGET).over(
                _trailing_window(4, col("day_of_week"))
            ),
        }
    )


def prepare_training_rows(features: DataFrame) -> DataFrame:
    """Drop `extended_features` rows with a null target or insufficient history, and fill remaining nulls with 0."""
    return features.dropna(subset=[TARGET, "sales_lag_28", "same_dow_avg_4w"]).fillna(0)


def in_test_period(features: DataFrame, test_days: int = TEST_DAYS) -> Column:
    """Return a predicate for the last ``test_days`` days of ``features``, which should already be materialized."""
    max_date = features.agg(F.max("sales_date")).first()[0]
    return col("sales_date") > date_sub(lit(max_date).cast("date"), test_days)


def time_split(
    features: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split chronologically into ``(train, test)``, holding out the last ``test_days`` days."""
    is_test = in_test_period(features, test_days)
    return features.filter(~is_test), features.filter(is_test)


def fit_categories(train: DataFrame) -> list[str]:
    """Return the distinct training categories in code point order. Each category is encoded as its list index."""
    return sorted(train.agg(collect_set("category_medium")).first()[0])


def category_code(categories: Sequence[str]) -> Column:
    """Label-encode the medium category. Null and unseen categories map to ``len(categories)``."""
    position = array_position(
        lit(list(categories)).cast("array<string>"), col("category_medium")
    )
    return when(position > 0, position - 1).otherwise(len(categories)).cast("int")


def feature_profile(features: DataFrame) -> DataFrame:
    """Return a one-row profile of a feature table: row count, distinct key count, date range and category count."""
    return features.agg(
        M.rows().alias("row_count"),
        count_distinct(struct(*SERIES_KEY)).alias("key_count"),
        F.min("sales_date").alias("min_date"),
        F.max("sales_date").alias("max_date"),
        count_distinct("category_medium").alias("category_count"),
    )
