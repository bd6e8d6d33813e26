"""Customer analytics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope
from tillroll.operators import customers, rfm
from tillroll.operators.scope import DEFAULT_SCOPE
from tillroll.plans.calendar import CLOSING_DAY


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, spend, active period and favourite category for each customer with a purchase."""
    return customers.customer_profile(Mart(spark, data_dir))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    segmentations: Sequence[str] = tuple(customers.SEGMENTATIONS),
) -> DataFrame:
    """Aggregate buyers, visits and spend by tier, age, gender and age, prefecture and occupation."""
    return customers.customer_segments(Mart(spark, data_dir), scope, segmentations)


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM) using exact quintiles."""
    return rfm.rfm_scores(rfm.rfm_values(Mart(spark, data_dir), as_of, scope))


def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Compute RFM scores using approximate quintiles, which avoids a sort and gives tied customers the same score."""
    return rfm.approx_rfm_scores(rfm.rfm_values(Mart(spark, data_dir), as_of, scope))


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Summarise the size and behaviour of each RFM segment, from VIP to churned."""
    return rfm.rfm_segments(rfm_scores(spark, data_dir, scope=scope, as_of=as_of))


def weekday_behavior(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate buyers, baskets and spend by day of week, from Monday to Sunday."""
    return customers.weekday_behavior(Mart(spark, data_dir), scope)


def daypart_behavior(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate buyers, baskets and spend by daypart."""
    return customers.daypart_behavior(Mart(spark, data_dir), scope)


def category_buyers(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return customer reach and spend per buyer for each top-level category."""
    return customers.category_buyers(Mart(spark, data_dir), scope)


def repeat_distribution(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count customers by visit frequency bucket."""
    return customers.repeat_distribution(Mart(spark, data_dir), scope)


def buyer_profile_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    product_ids: Sequence[str] = (),
    attributes: Sequence[str] = customers.BUYER_ATTRIBUTES,
) -> DataFrame:
    """Break down each product's buyers by customer attribute, for comparison across products."""
    return customers.buyer_profile_compare(
        Mart(spark, data_dir), product_ids, attributes
    )


def segment_exclusive_products(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "membership_tier = 'royal'",
    other: str = "membership_tier = 'basic'",
    scope: Scope = DEFAULT_SCOPE,
    per_store: bool = True,
) -> DataFrame:
    """Return the products bought by customers in ``segment`` but not by those in ``other``."""
    return customers.segment_exclusive_products(
        Mart(spark, data_dir), segment, other, scope, per_store
    )
