import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.rows import (
    basket,
    customer,
    make_df,
    make_mart,
    product,
    collect_sorted,
    values,
    write_tables,
)
from tillroll import Scope, Workspace
from tillroll.operators import baskets, trees
from tillroll.operators.cooccurrence import Baskets, basket_sets, detect_hot_baskets
from tillroll.plans.baskets import pair_network_nodes


def make_basket_mart(spark, *basket_items: str, **tables):
    lines = [
        row for i, items in enumerate(basket_items) for row in basket(f"B{i}", items)
    ]
    return make_mart(spark, lines, **tables)


def make_random_lines(seed: int) -> list[dict]:
    """Generate small baskets plus several wide, overlapping ones. Lines with quantity 1 are co-purchase candidates."""
    rng = random.Random(seed)
    items = [f"P{i:02d}" for i in range(60)]
    sizes = [rng.randint(1, 4) for _ in range(70)] + [6, 7, 12, 30, 45, 200]
    return [
        {
            "basket_id": f"B{i}",
            "product_id": item,
            "quantity": rng.choice([1, 1, 1, 2, None]),
        }
        for i, size in enumerate(sizes)
        for item in rng.choices(items, k=size)
    ]


def count_pairs(lines: list[dict], candidate_lines: list[dict]) -> Counter:
    cooccurrences = {
        (a["product_id"], b["product_id"], a["basket_id"])
        for a in lines
        for b in candidate_lines
        if a["basket_id"] == b["basket_id"] and a["product_id"] != b["product_id"]
    }
    return Counter(cooccurrence[:2] for cooccurrence in cooccurrences)


def rank_co_purchases(counts: Counter, item: str) -> list[str]:
    return sorted(
        (b for a, b in counts if a == item), key=lambda b: (-counts[item, b], b)
    )


@pytest.mark.parametrize("wide_above", [0, 5, 35, 500])
def test_frequent_pairs_are_exact_for_any_wide_basket_threshold(spark, wide_above):
    lines = make_random_lines(1)
    grouped_baskets = Baskets.of(
        make_df(spark, "pos_transactions", lines), "product_id", wide_above=wide_above
    )
    expected = [
        (a, b, count)
        for (a, b), count in count_pairs(lines, lines).items()
        if a < b and count >= 2
    ]
    assert sorted(values(grouped_baskets.frequent_pairs(2))) == sorted(expected)


@pytest.mark.parametrize(
    ("limit", "max_contenders"), [(1, 1000), (20, 1000), (20, 10), (5000, 1000)]
)
def test_strongest_pairs_are_not_limited_to_most_frequent_items(
    spark, monkeypatch, limit, max_contenders
):
    monkeypatch.setattr(
        "tillroll.operators.cooccurrence.MAX_CONTENDERS", max_contenders
    )
    lines = make_random_lines(4)
    lines += [
        row for i in range(300) for row in basket(f"alone{i}", [f"P{i % 30:02d}"])
    ]
    lines += [row for i in range(8) for row in basket(f"together{i}", ["gin", "tonic"])]
    counts = [
        (a, b, count)
        for (a, b), count in count_pairs(lines, lines).items()
        if a < b and count >= 2
    ]
    grouped_baskets = Baskets.of(
        make_df(spark, "pos_transactions", lines), "product_id", wide_above=35
    ).stored()
    pairs = values(grouped_baskets.strongest_pairs(limit, 2))
    assert pairs[0] == ("gin", "tonic", 8)
    assert pairs == sorted(counts, key=lambda pair: (-pair[2], pair))[:limit]


@pytest.mark.parametrize("some_companions", [False, True])
@pytest.mark.parametrize("wide_above", [0, 5, 35, 500])
def test_top_co_purchases_are_exact_for_any_wide_basket_threshold(
    spark, wide_above, some_companions
):
    lines = make_random_lines(2)
    counts = count_pairs(
        lines, [row for row in lines if row["quantity"] == 1 or not some_companions]
    )
    expected = [
        (item, related_item, counts[item, related_item], rank)
        for item in {row["product_id"] for row in lines}
        for rank, related_item in enumerate(
            rank_co_purchases(counts, item)[:4], start=1
        )
    ]
    candidate_filter = col("quantity") == 1 if some_companions else None
    grouped_baskets = Baskets.of(
        make_df(spark, "pos_transactions", lines),
        "product_id",
        candidate_filter,
        wide_above,
    ).stored()
    assert sorted(
        values(grouped_baskets.top_companions(4), "item", "companion", "shared", "rank")
    ) == sorted(expected)


def test_hot_basket_is_detected_and_skew_handling_preserves_results(spark):
    basket_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    lines_df = spark.range(600_000).select(
        basket_id.alias("basket_id"), (col("id") % 2000).alias("item")
    )
    set_exprs = {"items": col("item"), "kinds": when(col("item") > 9, col("item") % 7)}
    assert values(
        lines_df.filter(detect_hot_baskets(lines_df)).select("basket_id").distinct(),
        "basket_id",
    ) == [-1]
    assert collect_sorted(
        basket_sets(lines_df, set_exprs, detect_hot_baskets(lines_df))
    ) == collect_sorted(basket_sets(lines_df, set_exprs))
    assert detect_hot_baskets(lines_df.filter("basket_id >= 0")) is None


def test_null_key_skew_does_not_drop_baskets(spark):
    basket_id = when(col("id") % 3 > 0, col("id") % 500)
    lines_df = spark.range(600_000).select(
        basket_id.alias("basket_id"), (col("id") % 2000).alias("item")
    )
    assert (
        basket_sets(
            lines_df, {"items": col("item")}, detect_hot_baskets(lines_df)
        ).count()
        == 500
    )


def test_very_wide_basket_avoids_pair_explosion(spark):
    """A self-join on a basket of 200,000 items would produce 40 billion pairs."""
    wide_basket_df = spark.range(200_000).select(
        lit("default").alias("basket_id"), col("id").alias("item")
    )
    small_basket_df = spark.range(7, 9).select(
        lit("B1").alias("basket_id"), col("id").alias("item")
    )
    grouped_baskets = Baskets.of(wide_basket_df.union(small_basket_df), "item").stored()
    assert values(grouped_baskets.frequent_pairs(2)) == [(7, 8, 2)]
    top_counts_df = (
        grouped_baskets.top_companions(1).groupBy("companion", "shared").count()
    )
    assert sorted(values(top_counts_df)) == [
        (0, 1, 199_997),
        (1, 1, 1),
        (7, 2, 1),
        (8, 2, 1),
    ]


def test_confidence_and_lift(spark):
    pairs_df = baskets.pair_lift(
        make_basket_mart(spark, "AB", "ABC", "AC", "B", "AAB"), min_count=1
    )
    columns = [
        "product_a_id",
        "product_b_id",
        "co_purchase_count",
        "confidence_a_to_b",
        "confidence_b_to_a",
        "lift",
    ]
    assert values(pairs_df, *columns) == [
        ("A", "B", 3, 75, 75, 0.94),
        ("A", "C", 2, 50, 100, 1.25),
        ("B", "C", 1, 25, 50, 0.63),
    ]
    assert values(baskets.pair_summary(pairs_df)) == [(3, 3, pytest.approx(0.94), 3)]


def test_pair_network_writes_edges_and_summary(spark, tmp_path):
    same_name_products = [
        product(product_id, product_name="tea") for product_id in "ABC"
    ]
    lines = basket("B1", "AB") + basket("B2", "AB") + basket("B3", "AC")
    data_dir = write_tables(
        tmp_path / "data", pos_transactions=lines, product_master=same_name_products
    )
    nodes_df = pair_network_nodes(spark, data_dir, min_count=1, work_dir=tmp_path)
    assert collect_sorted(nodes_df, "product_id", "connections", "weight") == [
        ("A", 2, 3),
        ("B", 1, 2),
        ("C", 1, 1),
    ]
    workspace = Workspace(spark, tmp_path)
    assert values(
        workspace.table("pair_network_edges").read(), "product_b_id", "lift"
    ) == [("B", 1), ("C", 1)]
    assert values(workspace.table("pair_network_summary").read()) == [(2, 2, 1, 3)]


def test_scope_filters_related_products_but_not_target_baskets(spark):
    products = [
        product("beer", category_large="drinks"),
        product("nuts"),
        product("cola", category_large="drinks"),
    ]
    lines = (
        basket("B1", ["beer"], customer_id="unknown")
        + basket("B1", ["nuts", "cola"])
        + basket("B2", ["nuts"])
    )
    mart = make_mart(
        spark, lines, product_master=products, customer_master=[customer("C1")]
    )
    related_df = baskets.related_products(
        mart, Scope(categories=["food"], days_back=30), product_ids=["beer"]
    )
    assert values(related_df, "target_id", "product_id", "co_purchase_count") == [
        ("beer", "nuts", 1)
    ]


def test_category_attach_counts_each_basket_once_for_selected_category(spark):
    products = [
        product("A", category_small="beer"),
        product("B", category_small="beer"),
        product("C"),
    ]
    mart = make_basket_mart(spark, "ABC", "AC", "C", product_master=products)
    attach_df = baskets.category_attach(mart, "category_small", category="beer")
    assert values(attach_df, "category_small", "product_id", "shared_baskets") == [
        ("beer", "C", 2)
    ]


def test_child_with_two_parents_yields_two_edges_and_one_node(spark):
    mart = make_basket_mart(spark, "RA", "RB", "RB", "AX", "BX", "BX")
    roots_df = mart.products.filter("product_id = 'R'")
    edges_df = trees.tree_edges(mart, roots_df)
    assert values(trees.tree_summary(edges_df)) == [("R", 2, 2, 0, 6)]
    assert collect_sorted(
        trees.tree_nodes(edges_df, roots_df),
        "product_id",
        "level",
        "parent_id",
        "co_purchase_count",
    ) == [
        ("A", 1, "R", 1),
        ("B", 1, "R", 2),
        ("R", 0, None, 0),
        ("X", 2, "A", 1),
    ]


@pytest.mark.parametrize(("depth", "children"), [(1, 3), (2, 4), (3, 1), (3, 6)])
def test_tree_edges_match_breadth_first_reference(spark, depth, children):
    lines = make_random_lines(3)
    counts, expected = count_pairs(lines, lines), []
    for root in {row["product_id"] for row in lines}:
        visited, parents = {root}, [root]
        for level in range(1, depth + 1):
            fanout = children if level < 3 else max(2, children // 2)
            edges = []
            for parent in parents:
                unvisited = [
                    child
                    for child in rank_co_purchases(counts, parent)
                    if child not in visited
                ]
                edges += [(parent, child) for child in unvisited[:fanout]]
            expected += [
                (root, level, parent, child, counts[parent, child])
                for parent, child in edges
            ]
            visited |= {child for _, child in edges}
            parents = list(dict.fromkeys(child for _, child in edges))[: 2 * children]
    mart = make_mart(spark, lines)
    assert sorted(
        values(trees.tree_edges(mart, mart.products, depth=depth, children=children))
    ) == sorted(expected)
    single_tree_df = trees.tree_edges(mart, "P07", depth=depth, children=children)
    assert (
        sorted(values(single_tree_df))
        == sorted(edge for edge in expected if edge[0] == "P07")
        != []
    )


def test_unknown_root_returns_empty_tree(spark):
    assert trees.co_purchase_tree(make_basket_mart(spark, "AB"), "nothing").isEmpty()
