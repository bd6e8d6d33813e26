import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.plans import measure_shuffle_bytes
from tests.rows import collect_sorted
from tillroll import Mart
from tillroll.operators.distinct_counts import (
    BitmapAggregator,
    merge_bitmap_counts,
    build_bitmaps,
)

# IDs that would collide under a naive encoding, plus values at bitmap word and page boundaries.
EDGE_CASE_IDS = [
    None,
    "",
    "B",
    "5",
    "B5",
    "b5",
    "C5",
    "B05",
    "B+5",
    "B 5",
    "B5 ",
    "B5\n",
    "B-5",
    "B5.0",
    "BB5",
]
EDGE_CASE_IDS += [
    "Ｂ5",
    "B５",
    "B0",
    "B00",
    "z" + "9" * 15,
    "z" + "9" * 16,
    "z" + "9" * 30,
]
EDGE_CASE_IDS += [
    f"B{number:09d}" for number in (0, 1, 63, 64, 65, 32767, 32768, 32769, 65536)
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    choices = [["x", "y", None], range(4), EDGE_CASE_IDS, EDGE_CASE_IDS, [None, 3]]
    records = [tuple(map(rng.choice, choices)) for _ in range(600)]
    records.append(("nothing known", 0, None, None, None))
    return records, spark.createDataFrame(
        records, "shelf string, day int, one string, other string, amount bigint"
    )


def reference_counts(records) -> list[tuple]:
    groups = defaultdict(list)
    for group_key, _, *measure_values in records:
        groups[group_key].append(measure_values)
    results = []
    for group_key, group_rows in groups.items():
        one_ids, other_ids, amounts = (
            [value for value in column if value is not None]
            for column in zip(*group_rows)
        )
        results.append(
            (
                group_key,
                sum(amounts) if amounts else None,
                len(set(one_ids)),
                len(set(other_ids)),
            )
        )
    return sorted(results, key=repr)


MEASURES = {
    "amount": lambda agg: agg.sum("amount"),
    "ones": lambda agg: agg.distinct("one"),
    "others": lambda agg: agg.distinct("other"),
}


def test_distinct_counts_are_exact_for_arbitrary_strings(rows):
    records, df = rows
    assert collect_sorted(
        BitmapAggregator.by(df, [col("shelf")], MEASURES)
    ) == reference_counts(records)
    assert BitmapAggregator.by(df, [], MEASURES).first().ones == len(EDGE_CASE_IDS) - 1


def test_merged_bitmaps_match_reference_counts(rows):
    records, df = rows
    daily_bitmaps_df = build_bitmaps(df, ["shelf", "day"], ["one", "other"], ["amount"])
    assert collect_sorted(
        merge_bitmap_counts(daily_bitmaps_df, ["shelf"], ["ones", "others"], ["amount"])
    ) == reference_counts(records)


def test_empty_input_returns_zero_counts(rows):
    measures = {
        **MEASURES,
        "rows": BitmapAggregator.count,
        "mean": lambda agg: agg.mean("amount"),
    }
    assert BitmapAggregator.by(rows[1].limit(0), [], measures).collect() == [
        (None, 0, 0, 0, None)
    ]


def test_bitmap_aggregation_shuffles_fewer_bytes_than_count_distinct(spark, data_root):
    mart = Mart(spark, str(data_root / "sf0.01"))
    id_cols = ["basket_id", "customer_id", "product_id", "store_id"]
    lines_df = mart.lines.join(mart.products, "product_id")
    group_cols = [col("category_large"), col("day_of_week")]
    baseline_df = lines_df.groupBy(group_cols).agg(
        F.sum("sales_amount"), *map(count_distinct, id_cols)
    )
    distinct_measures = {
        name: lambda agg, name=name: agg.distinct(name) for name in id_cols
    }
    bitmap_df = BitmapAggregator.by(
        lines_df,
        group_cols,
        {"sales": lambda agg: agg.sum("sales_amount"), **distinct_measures},
    )
    assert collect_sorted(bitmap_df) == collect_sorted(baseline_df)
    assert measure_shuffle_bytes(bitmap_df) < 0.6 * measure_shuffle_bytes(baseline_df)
