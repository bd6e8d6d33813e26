import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count, expr, least, lit, mode, spark_partition_id

from tests.rows import make_df, product, collect_sorted, values, write_tables
from tillroll import Mart, Workspace
from tillroll.operators import joins, search, semantic
from tillroll.plans.search import search_maintained_index


def make_search_requests(spark, *queries, **filters):
    rows = [
        {"request_id": request_id, "query_text": query, **filters}
        for request_id, query in enumerate(queries)
    ]
    return make_df(spark, "search_requests", rows)


@pytest.fixture(scope="module")
def products(spark):
    def make_product(
        product_id: str, name: str, category: str, description: str | None, **columns
    ) -> dict:
        text_fields = {"product_name": name, "product_description": description}
        return product(
            product_id,
            category_large=category,
            category_medium=None,
            **text_fields,
            **columns,
        )

    rows = [
        make_product(
            "P1",
            "ラガービール",
            "酒",
            "麦芽100% crisp lager",
            brand_name="North",
            unit_price=200,
        ),
        make_product(
            "P2",
            "琥珀エール",
            "酒",
            "麦芽 amber ale ale",
            brand_name="South",
            unit_price=400,
        ),
        make_product("P3", "純米吟醸", "酒", "米麹", unit_price=900),
        make_product("P4", "洗剤", "雑貨", "x" * 1990 + " lemon"),
        make_product("P5", "スポンジ", "雑貨", None),
    ]
    return make_df(spark, "product_master", rows)


def test_keyword_search_does_not_match_across_fields(spark, products):
    hits_df = search.keyword_search(
        make_search_requests(spark, "NORTH", "ビール%north", "LEMON", "0%_crisp"),
        products,
    )
    assert collect_sorted(hits_df, "request_id", "product_id") == [
        (0, "P1"),
        (2, "P4"),
        (3, "P1"),
    ]


def test_requests_can_filter_on_additional_attributes(spark, products):
    requests = make_search_requests(spark, "麦芽").select(
        "request_id", "query_text", lit("South").alias("brand_name")
    )
    assert values(search.keyword_search(requests, products), "product_id") == ["P2"]
    assert values(search.ranked_search(requests, products), "product_id") == ["P2"]


def test_bm25_on_prebuilt_index_matches_manual_calculation(spark, products):
    # The four non-empty descriptions have 4, 4, 1 and 2 tokens. "ale" occurs twice in one 4-token description.
    expected = math.log(1 + 3.5 / 1.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 4 / 2.75))
    hits_df = search.ranked_search(
        make_search_requests(spark, "ALE ale"),
        products,
        index=search.build_description_index(products),
    )
    assert values(hits_df) == [(0, 1, "P2", pytest.approx(expected))]


def test_search_results_are_unchanged_without_auto_broadcast(
    spark, products, session_settings
):
    def run_searches() -> list:
        requests = make_search_requests(
            spark, "麦芽", "麦芽", None, "le%n", max_price=500
        )
        search_fns = (search.keyword_search, search.ranked_search)
        return [
            collect_sorted(search_fn(requests, products), "request_id", "product_id")
            for search_fn in search_fns
        ]

    broadcast_results = run_searches()
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert run_searches() == broadcast_results


def test_semantic_search_finds_products_without_shared_terms(spark, products):
    hits_df = semantic.semantic_search(
        make_search_requests(spark, "ＬＡＧＥＲ", "ｽﾎﾟﾝｼﾞ", "すぽんじ", "qqq", None),
        products,
    )
    assert sorted(
        values(hits_df, "request_id", "hit_rank", "product_id", "shares_word")
    ) == [
        (0, 1, "P1", True),
        (0, 2, "P2", False),
        (0, 3, "P3", False),
        (1, 1, "P5", True),
        (1, 2, "P4", False),
        (2, 1, "P5", True),
        (2, 2, "P4", False),
    ]


def test_semantic_search_returns_related_products_when_exact_match_is_filtered_out(
    spark, products
):
    hits_df = semantic.semantic_search(
        make_search_requests(spark, "amber", max_price=300), products
    )
    assert values(hits_df, "product_id", "shares_word") == [("P1", False)]


def test_semantic_search_prioritizes_category_over_context_terms(spark, data_root):
    products = Mart(spark, str(data_root / "sf0.001")).products
    subcategories = values(
        products.groupBy("category_small").count().dropna().filter("count >= 20"),
        "category_small",
    )
    requests = make_search_requests(
        spark,
        *(
            f"健康を気づかう方の週末のまとめ買いに合う{subcategory}"
            for subcategory in subcategories
        ),
    )
    hits = values(
        semantic.semantic_search(requests, products), "request_id", "category_small"
    )
    assert len(hits) == 10 * len(subcategories)
    assert (
        sum(
            subcategory == subcategories[request_id] for request_id, subcategory in hits
        )
        / len(hits)
        > 0.9
    )


def test_held_out_subcategory_queries_match_parent_category(spark, data_root):
    """Query each held-out subcategory by name, filtering to products in other subcategories, which never mention it."""
    products = Mart(spark, str(data_root / "sf0.001")).products.dropna(
        subset=["category_small", "category_medium"]
    )
    top_subcategory = mode("category_small", deterministic=True)
    categories_df = products.groupBy("category_medium").agg(
        top_subcategory.alias("kind"), count("*").alias("n")
    )
    held_out = values(categories_df.filter("n >= 50"), "kind", "category_medium")
    flagged_df = products.withColumn(
        "is_new_product",
        ~col("category_small").isin([subcategory for subcategory, _ in held_out]),
    )

    requests = make_search_requests(
        spark,
        *(f"{subcategory}を探しています" for subcategory, _ in held_out),
        is_new_product=True,
    )
    hits_df = semantic.semantic_search(requests, flagged_df).join(
        products, "product_id"
    )
    hits = values(hits_df, "request_id", "category_medium")
    assert len(hits) == 10 * len(held_out) > 300
    assert (
        sum(category == held_out[request_id][1] for request_id, category in hits)
        / len(hits)
        > 0.7
    )


def test_semantic_search_has_higher_precision_than_bm25_on_intent_queries(
    spark, data_root
):
    relevant_categories = {
        "甘いもの": {"甘酒", "木の実", "ようかん", "団子", "かりんとう", "氷菓"},
        "何か飲みたい": {"果実酒", "ハーブティー", "植物ミルク", "スムージー", "甘酒"},
        "肉が食べたい": {"ぶた肉", "うし肉", "とり肉", "ひき肉", "加工肉", "煮もの"},
        "服を洗いたい": {"洗濯用品", "台所用品", "掃除用品"},
        "魚が好き": {"魚卵", "切り身", "干物"},
        "お酒がほしい": {"果実酒", "甘酒"},
    }
    products = Mart(spark, str(data_root / "sf0.001")).products
    requests = make_search_requests(spark, *relevant_categories)

    def precision_at_10(search_fn) -> float:
        hits = values(
            search_fn(requests, products).join(products, "product_id"),
            "request_id",
            "category_medium",
        )
        return sum(
            category in list(relevant_categories.values())[request_id]
            for request_id, category in hits
        ) / (10 * len(relevant_categories))

    assert (
        precision_at_10(semantic.semantic_search)
        > 0.8
        > 0.3
        > precision_at_10(search.ranked_search)
    )


def test_semantic_search_ignores_spurious_matches_and_flags_low_confidence(
    spark, products
):
    requests = make_search_requests(
        spark, "すぽっと抜けた", "酒", "酒にあうおつまみ", "something to DRINK"
    )
    hits_df = semantic.semantic_search(
        requests, products, k=1, synonyms={"something to drink": "酒"}
    )
    assert collect_sorted(hits_df, "request_id", "is_confident") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_skewed_query_is_spread_across_partitions_with_same_hit_count(
    spark, products, session_settings, monkeypatch
):
    query_text = lit(["麦芽", "lemon", "米麹"])[
        least(col("id") % 30, lit(3)).cast("int") % 3
    ].alias("query_text")
    requests = spark.range(0, 9000, 1, 1).select(
        col("id").alias("request_id"), query_text, expr("950 AS max_price")
    )
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2000)
    lines = make_df(spark, "pos_transactions", [])
    for hits_df, expected_count in [
        (search.keyword_search(requests, products), 2 * 8400 + 300),
        (search.ranked_search(requests, products), 2 * 8400 + 300),
        (semantic.semantic_search(requests, products), 3 * 8700),
        (search.hits_with_sales(requests, products, lines), 9000),
    ]:
        partition_sizes = values(
            hits_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < 0.4 * expected_count
        )


def test_single_query_uses_stored_index_without_rebuilding(spark, tmp_path):
    product_rows = [
        product(f"P{n}", product_description="green tea", unit_price=4 * n)
        for n in (1, 2)
    ]
    update = {
        "update_id": 7,
        "product_id": "P1",
        "updated_at": datetime(2026, 9, 1),
        "product_description": "red tea",
    }
    data_dir = write_tables(
        tmp_path / "data",
        product_master=product_rows,
        description_updates=[update, update],
    )

    def run_search(query: str, **filters) -> list:
        hits_df = search_maintained_index(
            spark, data_dir, text=query, filters=filters, work_dir=tmp_path
        )
        return collect_sorted(hits_df, "product_id", "update_id")

    assert run_search("green") == [("P2", None)]
    assert run_search("tea", max_price=5) == [("P1", 7)]
    assert Workspace(spark, tmp_path).table("search_index").revision() == 2
    with pytest.raises(ValueError, match="cannot filter on"):
        run_search("tea", colour="green")
