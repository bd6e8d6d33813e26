import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    ntile,
    row_number,
    spark_partition_id,
    sqrt,
    when,
)

from tests.rows import collect_sorted, values
from tillroll.operators import joins
from tillroll.operators.ranking import tile, with_position

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_positions_and_tiles_match_row_number_and_ntile(spark, session_settings):
    session_settings(NO_COALESCING)
    group_col = when(
        col("id") < 78, floor((sqrt(8 * col("id") + 1) - 1) / 2)
    ).otherwise(
        99
    )  # Groups of 1 to 12 rows, plus one large group
    value_with_ties = when(col("id") % 3 == 0, 5).when(
        col("id") % 7 != 0, F.hash("id") % 20
    )
    df = spark.range(1001).select(
        "id", group_col.alias("group"), value_with_ties.alias("value")
    )
    window = Window.partitionBy("group").orderBy("value", "id")

    expected_df = df.select(
        "id",
        row_number().over(window).alias("position"),
        ntile(5).over(window).alias("tile"),
    )
    ranked_df = with_position(df, ["value", "id"], by=["group"]).select(
        "id", "position", tile(5).alias("tile")
    )
    assert collect_sorted(ranked_df) == collect_sorted(expected_df)


def test_weighted_positions_are_running_totals(spark, session_settings):
    session_settings(NO_COALESCING)
    ranked_df = with_position(
        spark.range(1, 101).withColumn("copies", col("id")), ["id"], weight="copies"
    )
    expected = [(n, n * (n + 1) // 2, 5050) for n in range(1, 101)]
    assert sorted(values(ranked_df, "id", "position", "group_size")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_when_dimension_is_too_large_to_broadcast(
    spark, session_settings, monkeypatch, how
):
    session_settings({**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 5, col("id") % 1000)
    fact_df = spark.range(60_000, numPartitions=16).withColumn("key", join_key)
    dim_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("label")
    )

    joined_df = joins.lookup(fact_df, dim_df, "key", how)
    checksum_aggs = [count("*"), F.sum(F.hash("id", "key", "label"))]
    assert (
        joined_df.agg(*checksum_aggs).first()
        == fact_df.join(dim_df, "key", how).agg(*checksum_aggs).first()
    )
    hot_rows_per_task = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("label") == 0).alias("rows")
    )
    assert max(values(hot_rows_per_task, "rows")) < 20_000 / 2
