from datetime import date, timedelta

import pytest

from tests.rows import (
    TODAY,
    line,
    make_mart,
    product,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Workspace
from tillroll.operators import features
from tillroll.operators.feature_tables import feature_table, publish_features
from tillroll.plans import features as feature_jobs


def make_daily_lines(num_days: int, **columns) -> list[dict]:
    return [
        line(transaction_date=TODAY - timedelta(i), sales_amount=i, **columns)
        for i in range(num_days)
    ]


def test_lags_are_row_based_until_date_gaps_are_filled(spark):
    lines = [
        line(transaction_date=date(2026, 1, day), sales_amount=n)
        for day, n in [(1, 10), (2, 20), (5, 30)]
    ]
    mart = make_mart(spark, lines)
    sparse_df = features.extended_features(features.daily_category_detail(mart))
    assert values(sparse_df.orderBy("sales_date"), "sales_lag_1", "sales_ma_7") == [
        (None, None),
        (10, 10),
        (20, 15),
    ]
    filled_df = features.fill_gaps(features.daily_category_sales(mart))
    assert values(filled_df.orderBy("sales_date"), "daily_sales") == [10, 20, 0, 0, 30]


def test_category_encoding_uses_code_point_order_and_reserves_unknown_code(spark):
    df = spark.createDataFrame(
        [("🌱",), ("ｱ",), ("a",), (None,), ("unseen",)], "category_medium string"
    )
    categories = features.fit_categories(df.limit(4))
    assert categories == ["a", "ｱ", "🌱"]
    assert values(
        df.select(features.category_code(categories).alias("code")), "code"
    ) == [2, 1, 0, 3, 3]
    assert set(values(df.select(features.category_code([]).alias("code")), "code")) == {
        0
    }


def test_latest_feature_rows_overall_and_per_category(spark):
    lines = [line(), line(product_id="P2", transaction_date=TODAY - timedelta(3))]
    mart = make_mart(
        spark,
        lines,
        product_master=[product("P1"), product("P2", category_medium="tea")],
    )
    daily_df = features.daily_category_sales(mart)
    assert values(features.latest_feature_rows(daily_df), "category_medium") == [
        "bread"
    ]
    assert collect_sorted(
        features.latest_feature_rows(daily_df, per_category=True), "category_medium"
    ) == ["bread", "tea"]


def test_feature_version_is_reused_until_refresh_succeeds(
    spark, tmp_path, stop_before_publishing, caplog
):
    history = make_daily_lines(15)
    before_dir = write_tables(tmp_path / "before", pos_transactions=history)
    after_dir = write_tables(
        tmp_path / "after",
        pos_transactions=[*history, line(transaction_date=TODAY - timedelta(1))],
    )

    def get_lag_1(data_dir: str, **options) -> list[int]:
        return values(
            feature_jobs.refresh_feature_table(
                spark, data_dir, work_dir=tmp_path, **options
            ),
            "lag_1",
        )

    with caplog.at_level("INFO", "tillroll"):
        assert get_lag_1(before_dir) == [1]
    assert "row_count 1" in caplog.text and "max_date 2026-09-30" in caplog.text
    stop_before_publishing("v1")
    with pytest.raises(OSError, match="stopped on purpose"):
        get_lag_1(after_dir)
    assert get_lag_1(after_dir, refresh=False) == [1]
    assert get_lag_1(after_dir) == [101]


def test_publish_rejects_duplicate_keys(spark, tmp_path):
    daily_df = features.daily_category_sales(make_mart(spark, [line()]))
    table = feature_table(Workspace(spark, tmp_path), "daily", "v1")
    publish_features(table, daily_df)
    with pytest.raises(ValueError, match="repeat a key"):
        publish_features(table, daily_df.union(daily_df), refresh=True)
    assert table.read().count() == 1


def test_stored_features_have_column_comments(spark, tmp_path):
    feature_jobs.extended_features(
        spark,
        write_tables(tmp_path / "data", pos_transactions=[line()]),
        work_dir=tmp_path,
    )
    stored_df = feature_table(
        Workspace(spark, tmp_path), "category_history", "v1"
    ).read()
    assert all(field.metadata["comment"] for field in stored_df.schema)


def test_train_and_test_sets_are_stored_with_all_features_and_category_codes(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", pos_transactions=make_daily_lines(60, quantity=None)
    )
    feature_jobs.encoded_training_split(spark, data_dir, work_dir=tmp_path)
    workspace = Workspace(spark, tmp_path)
    splits_df = (
        workspace.table("training_sets").read().dropna(subset=features.EXTENDED_INPUTS)
    )
    assert len(features.EXTENDED_INPUTS) == 21
    assert collect_sorted(splits_df.groupBy("split").count()) == [
        ("test", 30),
        ("train", 2),
    ]
    assert values(workspace.table("category_codes").read()) == [("bread", 0), (None, 1)]
