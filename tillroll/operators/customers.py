"""Customer purchase analysis. Only customers in the customer master who bought a known product are counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    desc,
    expr,
    grouping,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.calendar import WEEKDAY_LABELS, time_slot
from tillroll.functions.ratios import percent, rounded_percent, rounded_ratio
from tillroll.operators.joins import lookup
from tillroll.operators.ranking import custom_sort_key
from tillroll.operators.reports import validate_names
from tillroll.operators.scope import DEFAULT_SCOPE, Scope, customer_lines, product_lines
from tillroll.sources.mart import Mart

PROFILE_ATTRIBUTES = (
    "gender",
    "age_group",
    "prefecture",
    "membership_tier",
    "family_size",
    "has_children",
    "occupation",
)
BUYER_ATTRIBUTES = ("gender", "age_group", "membership_tier", "has_children")

# Maps each segmentation name to its segment column and optional subsegment column.
SEGMENTATIONS = {
    "tier": ("membership_tier",),
    "age": ("age_group",),
    "gender_age": ("gender", "age_group"),
    "prefecture": ("prefecture",),
    "occupation": ("occupation",),
}


def customer_totals(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the last purchase date, visit count and spend of each known customer in scope.

    Lines are aggregated per customer before joining the customer master, so the house card does not skew the join.
    """
    totals = (
        scope.lines(mart)
        .join(scope.products(mart), "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase"),
            M.baskets().alias("visits"),
            M.sales().alias("spend"),
        )
    )
    return totals.join(scope.customers(mart), "customer_id", "left_semi")


def customer_profile(mart: Mart) -> DataFrame:
    """Return each customer's visits, spend, active period and top category by line count (ties broken by name).

    Grouping sets produce each customer's visit and category rows in one scan; totals are summed from the category rows.
    """
    by_visit = ["customer_id", "basket_id"]
    by_category = ["customer_id", "category_large"]
    subtotals = (
        product_lines(mart)
        .groupingSets(
            [by_visit, by_category], "customer_id", "basket_id", "category_large"
        )
        .agg(
            (grouping("basket_id") == 1).alias("is_category"),
            M.rows().alias("lines"),
            M.sales().alias("spend"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )

    def when_category_row(value: Column) -> Column:
        return when(col("is_category"), value)

    visits = count("basket_id")
    spend = F.sum(when_category_row(col("spend")))
    top_category = min_by(
        "category_large", when_category_row(struct(-col("lines"), "category_large"))
    )
    profiles = subtotals.groupBy("customer_id").agg(
        visits.alias("visit_count"),
        F.sum(when_category_row(col("lines"))).alias("total_items_purchased"),
        spend.alias("total_spend"),
        rounded_ratio(spend, visits).alias("avg_basket_value"),
        F.min("first_date").alias("first_purchase_date"),
        F.max("last_date").alias("last_purchase_date"),
        datediff(F.max("last_date"), F.min("first_date")).alias("active_days"),
        count_if("is_category").alias("category_breadth"),
        top_category.alias("most_purchased_category"),
    )
    return mart.customers.select("customer_id", *PROFILE_ATTRIBUTES).join(
        profiles, "customer_id"
    )


def customer_segments(
    mart: Mart,
    scope: Scope = DEFAULT_SCOPE,
    segmentations: Sequence[str] = tuple(SEGMENTATIONS),
) -> DataFrame:
    """Aggregate buyers, visits and spend per segment, for several segmentations at once.

    Lines are read once and not duplicated per segmentation. Buyers and spend come from one row per customer. A basket
    can span customers, so visits come from one row per basket that lists its customers' segments.
    """
    validate_names("segmentations", segmentations, SEGMENTATIONS)
    attributes = list(
        dict.fromkeys(
            column for name in segmentations for column in SEGMENTATIONS[name]
        )
    )
    customers = scope.customers(mart).select("customer_id", *attributes)
    lines = scope.lines(mart).join(scope.products(mart), "product_id", "left_semi")
    group_keys = ["segmentation", "segment", "subsegment"]

    def build_segment_struct(name: str) -> Column:
        segment, subsegment, *_ = *map(col, SEGMENTATIONS[name]), lit(None).cast(
            "string"
        )
        return struct(
            lit(name).alias("segmentation"),
            segment.alias("segment"),
            subsegment.alias("subsegment"),
        )

    def when_buyer_row(column: str) -> Column:
        return when(col("is_buyer"), col(column))

    segment_structs = [build_segment_struct(name) for name in segmentations]
    sum_cols = ("sales_amount", "quantity")
    subtotals = lines.groupingSets(
        [["customer_id", "basket_id"], ["customer_id"]], "customer_id", "basket_id"
    ).agg(
        (grouping("basket_id") == 1).alias("is_buyer"),
        *(F.sum(column).alias(column) for column in sum_cols),
    )
    return (
        lookup(subtotals, customers, "customer_id", probe=lines)
        .groupBy("basket_id", when_buyer_row("customer_id").alias("customer_id"))
        .agg(
            concat(*map(collect_set, segment_structs)).alias("touched"),
            *(F.sum(when_buyer_row(column)).alias(column) for column in sum_cols),
        )
        .select(inline("touched"), "customer_id", "basket_id", *sum_cols)
        .groupBy(group_keys)
        .agg(
            count("customer_id").alias("customer_count"),
            count("basket_id").alias("purchase_count"),
            M.sales().alias("total_sales"),
            M.units().alias("units"),
        )
        .withColumns(
            {
                "avg_basket_value": rounded_ratio("total_sales", "purchase_count"),
                "sales_per_customer": rounded_ratio("total_sales", "customer_count"),
                "avg_frequency": rounded_ratio("purchase_count", "customer_count", 2),
                "avg_items": rounded_ratio("units", "purchase_count", 1),
            }
        )
        .drop("units")
        .orderBy("segmentation", desc("total_sales"), "segment", "subsegment")
    )


def _aggregate_behavior(lines: DataFrame, group_key: Column | str) -> DataFrame:
    return lines.groupBy(group_key).agg(
        M.buyers().alias("customer_count"),
        M.baskets().alias("basket_count"),
        M.sales().alias("total_sales"),
    )


def weekday_behavior(
    mart: Mart, scope: Scope = DEFAULT_SCOPE, weekdays: Sequence[str] = WEEKDAY_LABELS
) -> DataFrame:
    """Aggregate buyers, baskets and spend by the POS weekday label, in the order of ``weekdays``."""
    return (
        _aggregate_behavior(customer_lines(mart, scope), "day_of_week")
        .withColumn("avg_basket_value", rounded_ratio("total_sales", "basket_count"))
        .orderBy(custom_sort_key("day_of_week", weekdays), "day_of_week")
    )


def daypart_behavior(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Aggregate buyers, baskets and spend by time slot, in descending order of sales."""
    lines = customer_lines(mart, scope).withColumn("time_slot", time_slot())
    return _aggregate_behavior(lines, "time_slot").orderBy(
        desc("total_sales"), "time_slot"
    )


def category_buyers(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the buyer count, total sales and sales per customer for each top-level category."""
    return (
        customer_lines(mart, scope)
        .groupBy("category_large")
        .agg(M.buyers().alias("buyer_count"), M.sales().alias("total_sales"))
        .withColumn("sales_per_customer", rounded_ratio("total_sales", "buyer_count"))
        .orderBy(desc("buyer_count"), "category_large")
    )


def repeat_distribution(mart: Mart, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the number and percentage of customers in each visit count bucket."""
    visits = col("visits")
    bucket = (
        when(visits == 1, "1_Once")
        .when(visits <= 3, "2_2to3")
        .when(visits <= 5, "3_4to5")
        .when(visits <= 10, "4_6to10")
        .otherwise("5_11plus")
    )
    counts = (
        customer_totals(mart, scope)
        .groupBy(bucket.alias("purchase_segment"))
        .agg(M.rows().alias("customer_count"))
    )
    # Collect the five buckets and their total into one row to avoid a second scan of the lines.
    collected = counts.agg(
        collect_list(struct("*")).alias("bands"),
        F.sum("customer_count").alias("customers"),
    )
    return (
        collected.select(inline(sort_array("bands")), "customers")
        .withColumn("percentage", rounded_percent("customer_count", "customers", 1))
        .drop("customers")
    )


def buyer_profile_compare(
    mart: Mart,
    product_ids: Sequence[str] = (),
    attributes: Sequence[str] = BUYER_ATTRIBUTES,
) -> DataFrame:
    """Return the distribution of each product's buyers by customer attribute, limited to ``product_ids`` if given."""
    lines = product_lines(mart)
    if product_ids:
        lines = lines.filter(col("product_id").isin(list(product_ids)))
    customers = mart.customers.select(
        "customer_id", *(col(name).cast("string") for name in attributes)
    )
    # Deduplication leaves at most one row per customer and product, so the join has no hot key.
    buyers = (
        lines.select("product_id", "customer_id")
        .distinct()
        .join(customers, "customer_id")
    )
    total_buyers = F.sum("buyer_count").over(
        Window.partitionBy("product_id", "attribute")
    )
    return (
        buyers.unpivot("product_id", list(attributes), "attribute", "value")
        .groupBy("product_id", "attribute", "value")
        .agg(M.rows().alias("buyer_count"))
        .withColumn("buyer_pct", percent("buyer_count", total_buyers))
    )


def segment_exclusive_products(
    mart: Mart,
    segment: Column | str,
    other_segment: Column | str,
    scope: Scope = DEFAULT_SCOPE,
    per_store: bool = True,
) -> DataFrame:
    """Return products bought by customers in ``segment`` but by none in ``other_segment``, per store or chain-wide.

    Both segments are predicates on the customer master. Buyer counts and sales refer to ``segment``.
    """
    segment, other_segment = (
        expr(cond) if isinstance(cond, str) else cond
        for cond in (segment, other_segment)
    )
    members = (
        scope.customers(mart)
        .filter(segment | other_segment)
        .select("customer_id", other_segment.alias("in_other"))
    )
    group_keys = ["store_id", "product_id"] if per_store else ["product_id"]
    exclusive = (
        lookup(scope.lines(mart), members, "customer_id")
        .groupBy(group_keys)
        .agg(
            M.buyers().alias("buyer_count"),
            M.sales().alias("total_sales"),
            count_if("in_other").alias("others"),
        )
        .filter(col("others") == 0)
    )
    return exclusive.join(scope.products(mart), "product_id").select(
        *group_keys, "product_name", "category_large", "buyer_count", "total_sales"
    )
