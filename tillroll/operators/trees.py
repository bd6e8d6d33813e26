"""Co-purchase trees: breadth-first expansion of a product's top co-purchased products, up to three levels deep.

Trees are built from a short, ranked adjacency list per product. When building many trees, the lists for all products
are computed once. For a single tree, they are computed only for the products being expanded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from tillroll.operators.cooccurrence import Baskets, detect_hot_baskets
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, product_lines
from tillroll.session import create_small_df
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

MAX_DEPTH = 3


def tree_edges(
    mart: Mart,
    roots: DataFrame | str,
    scope: Scope = DEFAULT_SCOPE,
    depth: int = MAX_DEPTH,
    children: int = 5,
) -> DataFrame:
    """Return ``(root_id, level, parent_id, child_id, co_purchase_count)`` for a product ID or a DataFrame of products.

    Each parent links to its top ``children`` co-purchased products not visited at an earlier level; two parents can
    share a child. Fan-out is limited at level 3: only the first ``2 * children`` distinct level-2 products are
    expanded, each with up to ``max(2, children // 2)`` children.
    """
    if not 1 <= depth <= MAX_DEPTH or children < 1:
        raise ValueError(f"depth must be 1 to {MAX_DEPTH} and children at least 1")
    fanouts = [children, children, max(2, children // 2)][:depth]
    # Keep enough candidates to fill a parent's fan-out even after skipping every product from earlier levels.
    max_candidates = sum(children**level for level in range(1, depth)) + fanouts[-1]
    baskets = Baskets.of(
        product_lines(mart, scope),
        "product_id",
        is_hot=detect_hot_baskets(scope.lines(mart)),
    ).stored()
    is_single_tree = isinstance(roots, str)
    if is_single_tree:
        roots = create_small_df(
            mart.spark, [{"product_id": roots}], "product_id string"
        )
    else:
        adjacency_df = _build_adjacency_lists(baskets.top_companions(max_candidates))

    root_array = array("product_id")
    trees_df = roots.select(
        col("product_id").alias("root_id"),
        root_array.alias("placed"),
        root_array.alias("frontier"),
    )
    edges_by_level = []
    for level, fanout in enumerate(fanouts, start=1):
        if is_single_tree:
            frontier = [
                product_id
                for tree in trees_df.collect()
                for product_id in tree["frontier"]
            ]
            adjacency_df = _build_adjacency_lists(
                baskets.top_companions_of(frontier, max_candidates)
            )
        unvisited = F.filter(
            "ranked", lambda entry: ~array_contains("placed", entry["child_id"])
        )
        parents_df = (
            trees_df.select(
                "root_id",
                "placed",
                posexplode("frontier").alias("parent_rank", "parent_id"),
            )
            .join(adjacency_df, "parent_id")
            .withColumn("chosen", F.slice(unvisited, 1, fanout))
        )
        edges_by_level.append(
            parents_df.select(
                "root_id", lit(level).alias("level"), "parent_id", inline("chosen")
            )
        )
        trees_df = _advance_frontier(parents_df, 2 * children)
    return reduce(DataFrame.union, edges_by_level).drop("rank")


def _build_adjacency_lists(ranked_df: DataFrame) -> DataFrame:
    entry = struct(
        "rank",
        col("companion").alias("child_id"),
        col("shared").alias("co_purchase_count"),
    )
    adjacency_df = ranked_df.groupBy(col("item").alias("parent_id")).agg(
        sort_array(collect_list(entry)).alias("ranked")
    )
    return checkpoint(adjacency_df)


def _advance_frontier(parents_df: DataFrame, frontier_size: int) -> DataFrame:
    """Return each tree's visited products and its next frontier, ordered by parent rank and then child rank."""
    children_by_parent = sort_array(
        collect_list(struct("parent_rank", col("chosen.child_id").alias("ids")))
    )
    trees_df = parents_df.groupBy("root_id", "placed").agg(
        array_distinct(flatten(children_by_parent["ids"])).alias("added")
    )
    return trees_df.select(
        "root_id",
        concat("placed", "added").alias("placed"),
        F.slice("added", 1, frontier_size).alias("frontier"),
    )


def co_purchase_tree(
    mart: Mart,
    root: str,
    scope: Scope = DEFAULT_SCOPE,
    depth: int = MAX_DEPTH,
    children: int = 5,
) -> DataFrame:
    """Return the edges of one product's tree with each child's name, category and brand, ordered by level."""
    edges = tree_edges(mart, root, scope, depth, children)
    return (
        edges.join(mart.products, col("child_id") == col("product_id"))
        .select(
            "parent_id",
            "child_id",
            col("product_name").alias("child_name"),
            col("category_large").alias("child_category"),
            col("brand_name").alias("child_brand"),
            "co_purchase_count",
            "level",
        )
        .orderBy("level", "parent_id", desc("co_purchase_count"), "child_id")
    )


def tree_nodes(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return one node per product in each tree, keeping the smallest parent ID. Roots are included at level 0."""
    child_nodes = edges.groupBy(
        "root_id", col("child_id").alias("product_id"), "level"
    ).agg(
        F.min("parent_id").alias("parent_id"),
        min_by("co_purchase_count", "parent_id").alias("co_purchase_count"),
    )
    root_nodes = roots.select(
        col("product_id").alias("root_id"),
        "product_id",
        lit(0).alias("level"),
        lit(0).alias("co_purchase_count"),
    )
    return child_nodes.unionByName(root_nodes, allowMissingColumns=True)


def tree_summary(edges: DataFrame) -> DataFrame:
    """Return each tree's edge count per level and total co-purchase count. A child with two parents counts twice."""
    edge_counts = [
        count_if(col("level") == level).alias(f"level{level}_edges")
        for level in range(1, MAX_DEPTH + 1)
    ]
    return edges.groupBy("root_id").agg(
        *edge_counts, F.sum("co_purchase_count").alias("total_co_purchase")
    )
