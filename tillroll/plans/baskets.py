"""Market basket analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope, Workspace
from tillroll.operators import baskets, trees
from tillroll.operators.launches import new_products
from tillroll.operators.scope import DEFAULT_SCOPE, LAST_30_DAYS


def basket_pairs(
    spark: SparkSession, data_dir: str, *, min_count: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_count`` baskets, with confidence in both directions."""
    return baskets.basket_pairs(Mart(spark, data_dir), min_count)


def pair_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_count: int = 50,
    limit: int = 50,
) -> DataFrame:
    """Return the most frequent product pairs, with confidence and lift."""
    return baskets.pair_lift(Mart(spark, data_dir), scope, min_count, limit)


def pair_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_count: int = 50,
    limit: int = 50,
) -> DataFrame:
    """Return summary metrics for the most frequent product pairs."""
    return baskets.pair_summary(
        baskets.pair_lift(Mart(spark, data_dir), scope, min_count, limit)
    )


def pair_network_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_count: int = 50,
    limit: int = 50,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the co-purchase network's edge and summary tables, and return its nodes."""
    workspace = Workspace(spark, work_dir)
    edges = workspace.store(
        "pair_network_edges",
        baskets.pair_lift(Mart(spark, data_dir), scope, min_count, limit),
    )
    workspace.table("pair_network_summary").replace(baskets.pair_summary(edges))
    return baskets.pair_network_nodes(edges)


def category_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_count: int = 10,
    limit: int = 20,
) -> DataFrame:
    """Return the pairs of top-level categories most often bought together."""
    return baskets.category_pairs(Mart(spark, data_dir), scope, min_count, limit)


def related_products(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 15,
    product_ids: Sequence[str] = (),
) -> DataFrame:
    """Return each product's top co-purchased products. ``scope`` filters only the co-purchased products."""
    return baskets.related_products(Mart(spark, data_dir), scope, limit, product_ids)


def category_attach(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str = "category_medium",
    limit: int = 10,
    category: str | None = None,
) -> DataFrame:
    """Return each category's co-purchased products from other categories, to guide product placement."""
    return baskets.category_attach(Mart(spark, data_dir), level, limit, category)


def co_purchase_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str = "P00001",
    scope: Scope = LAST_30_DAYS,
    depth: int = 3,
    children: int = 5,
) -> DataFrame:
    """Build the co-purchase tree for one product."""
    return trees.co_purchase_tree(Mart(spark, data_dir), root, scope, depth, children)


def new_product_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    depth: int = 3,
    children: int = 5,
) -> DataFrame:
    """Return the deduplicated nodes of each new product's co-purchase tree, for visualisation."""
    mart = Mart(spark, data_dir)
    roots = new_products(mart)
    return trees.tree_nodes(
        trees.tree_edges(mart, roots, scope, depth, children), roots
    )


def co_purchase_tree_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    depth: int = 3,
    children: int = 5,
) -> DataFrame:
    """Return the edge counts and total co-purchase count of every product's tree."""
    mart = Mart(spark, data_dir)
    return trees.tree_summary(
        trees.tree_edges(mart, mart.products, scope, depth, children)
    )
