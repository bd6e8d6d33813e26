"""Market-basket analysis: which products and categories are bought together.

A basket is identified by ``basket_id``, even if it spans several dates. Products are deduplicated within a basket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, lit, stack, when

from tillroll.functions import measures as M
from tillroll.functions.ratios import rounded_percent, rounded_ratio, to_wide_decimal
from tillroll.operators.cooccurrence import (
    Baskets,
    basket_sets,
    detect_hot_baskets,
    top_pairs,
)
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sales import check_category_level
from tillroll.operators.scope import (
    DEFAULT_SCOPE,
    Scope,
    customer_lines,
    flag_lines_in_scope,
    product_lines,
)
from tillroll.sources.mart import Mart


def _with_product_details(
    pairs: DataFrame, baskets: Baskets, products: DataFrame
) -> DataFrame:
    """Add the name, category and basket count of both products in a pair, with the suffixes ``_a`` and ``_b``."""
    labels = products.select(
        col("product_id").alias("item"), "product_name", "category_large"
    )
    details = labels.join(baskets.item_counts(), "item")
    details_a = details.toDF("item", "name_a", "category_a", "baskets_a")
    details_b = details.toDF("companion", "name_b", "category_b", "baskets_b")
    return pairs.join(details_a, "item").join(details_b, "companion")


def basket_pairs(mart: Mart, min_count: int = 5, lazy: bool = False) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_count`` baskets, with confidence in both directions.

    Views require ``lazy``, which skips hot key detection and checkpointing and treats every basket as a hot key.
    """
    if lazy:
        baskets = Baskets.of(product_lines(mart), "product_id", is_hot=lit(True))
    else:
        baskets = Baskets.of(
            product_lines(mart), "product_id", is_hot=detect_hot_baskets(mart.lines)
        ).stored()
    return _with_product_details(
        baskets.frequent_pairs(min_count), baskets, mart.products
    ).select(
        col("item").alias("product_a_id"),
        col("name_a").alias("product_a_name"),
        col("category_a").alias("product_a_category"),
        col("companion").alias("product_b_id"),
        col("name_b").alias("product_b_name"),
        col("category_b").alias("product_b_category"),
        col("shared").alias("co_occurrence_count"),
        rounded_percent("shared", "baskets_a", 2).alias("confidence_a_to_b_pct"),
        rounded_percent("shared", "baskets_b", 2).alias("confidence_b_to_a_pct"),
    )


def pair_lift(
    mart: Mart, scope: Scope = DEFAULT_SCOPE, min_count: int = 50, limit: int = 50
) -> DataFrame:
    """Return the most frequent product pairs with confidence and lift. The scope also filters the baskets counted."""
    baskets = Baskets.of(
        customer_lines(mart, scope),
        "product_id",
        is_hot=detect_hot_baskets(scope.lines(mart)),
    ).stored()
    pairs = _with_product_details(
        baskets.strongest_pairs(limit, min_count), baskets, mart.products
    )
    lift = rounded_ratio(
        to_wide_decimal("shared") * col("all_baskets"),
        to_wide_decimal("baskets_a") * col("baskets_b"),
        2,
    )
    return top_pairs(pairs.withColumn("all_baskets", baskets.total()), limit).select(
        col("item").alias("product_a_id"),
        col("name_a").alias("product_a"),
        "category_a",
        col("companion").alias("product_b_id"),
        col("name_b").alias("product_b"),
        "category_b",
        col("shared").alias("co_purchase_count"),
        rounded_percent("shared", "baskets_a", 1).alias("confidence_a_to_b"),
        rounded_percent("shared", "baskets_b", 1).alias("confidence_b_to_a"),
        lift.alias("lift"),
    )


def _unpivot_pairs(pairs: DataFrame) -> DataFrame:
    pair_cols = [
        col(name)
        for side in "ab"
        for name in (f"product_{side}_id", f"product_{side}", f"category_{side}")
    ]
    return pairs.select(
        stack(lit(2), *pair_cols).alias("product_id", "product_name", "category_large"),
        "co_purchase_count",
        "lift",
    )


def pair_network_nodes(pairs: DataFrame) -> DataFrame:
    """Return the products from `pair_lift` as graph nodes, with their degree and total co-purchase count."""
    nodes = _unpivot_pairs(pairs).groupBy(
        "product_id", "product_name", "category_large"
    )
    return nodes.agg(
        M.rows().alias("connections"), F.sum("co_purchase_count").alias("weight")
    )


def pair_summary(pairs: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the output of `pair_lift`."""
    return _unpivot_pairs(pairs).agg(
        (M.rows() / 2).cast("long").alias("pair_count"),
        F.max("co_purchase_count").alias("max_co_purchase_count"),
        avg("lift").alias("avg_lift"),
        M.products().alias("product_count"),
    )


def category_pairs(
    mart: Mart, scope: Scope = DEFAULT_SCOPE, min_count: int = 10, limit: int = 20
) -> DataFrame:
    """Return the pairs of top-level categories that co-occur in the most baskets."""
    category_count = mart.products.select("category_large").distinct().count()
    baskets = Baskets.of(customer_lines(mart, scope), "category_large").at_most(
        category_count
    )
    return top_pairs(baskets.frequent_pairs(min_count), limit).toDF(
        "category_a", "category_b", "co_purchase_count"
    )


def related_products(
    mart: Mart,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 15,
    product_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the top co-purchased products for each product, or only for ``product_ids`` if given.

    A target's baskets are taken from all of its lines. The scope and the known-customer filter apply only to the
    co-purchased lines, so a category filter can find, for example, which snacks are bought with a beer.
    """
    lines = flag_lines_in_scope(mart, scope)
    if product_ids:
        target_baskets = (
            mart.lines.filter(col("product_id").isin(list(product_ids)))
            .select("basket_id")
            .distinct()
        )
        lines = lines.join(target_baskets, "basket_id", "left_semi")
    baskets = Baskets.of(
        lines,
        "product_id",
        companion=col("in_scope"),
        is_hot=detect_hot_baskets(mart.lines),
    )
    ranked = (
        baskets.top_companions_of(product_ids, limit)
        if product_ids
        else baskets.stored().top_companions(limit)
    )
    return ranked.join(mart.products, col("companion") == col("product_id")).select(
        col("item").alias("target_id"),
        col("rank").alias("related_rank"),
        "product_id",
        "product_name",
        "category_large",
        "brand_name",
        col("shared").alias("co_purchase_count"),
    )


def category_attach(
    mart: Mart,
    level: str = "category_medium",
    limit: int = 10,
    category: str | None = None,
) -> DataFrame:
    """For each category at ``level``, or only ``category``, return the top co-purchased products from outside it.

    A product is counted once per category in its basket, so the work per line is bounded by the number of categories.
    """
    check_category_level(level)
    anchor = (
        col(level) if category is None else when(col(level) == category, col(level))
    )
    set_exprs = {"anchors": anchor, "items": col("product_id")}
    pair_counts = (
        basket_sets(product_lines(mart), set_exprs, detect_hot_baskets(mart.lines))
        .select("anchors", explode("items").alias("product_id"))
        .select(explode("anchors").alias("anchor"), "product_id")
        .groupBy("anchor", "product_id")
        .agg(M.rows().alias("shared_baskets"))
    )
    cross_category = pair_counts.join(mart.products, "product_id").filter(
        ~col(level).eqNullSafe(col("anchor"))
    )
    ranked = top_per_group(
        cross_category,
        ["anchor"],
        [desc("shared_baskets"), "product_id"],
        limit,
        "attach_rank",
    )
    return ranked.select(
        col("anchor").alias(level),
        "attach_rank",
        "product_id",
        "product_name",
        "shared_baskets",
    )
