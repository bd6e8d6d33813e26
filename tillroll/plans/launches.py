"""Pre-launch and post-launch analysis of new products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import Mart, Scope
from tillroll.operators import launches, potential
from tillroll.operators.launches import LAUNCH_DAYS, Pairs
from tillroll.operators.scope import LAST_30_DAYS
from tillroll.plans.calendar import CLOSING_DAY


def new_product_summary(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_30_DAYS
) -> DataFrame:
    """Summarize sales, buyers and stores for each new product."""
    return launches.new_product_summary(Mart(spark, data_dir), scope)


def new_product_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return daily metrics for each new product."""
    return launches.new_product_daily(Mart(spark, data_dir), as_of)


def launch_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each new product acquires first-time buyers."""
    return launches.launch_penetration(Mart(spark, data_dir))


def cannibalization(
    spark: SparkSession, data_dir: str, *, pairs: Pairs = None, days: int = LAUNCH_DAYS
) -> DataFrame:
    """Compare pre-launch and post-launch sales for a brand's existing products, or for the given ``pairs``."""
    mart = Mart(spark, data_dir)
    return launches.cannibalization(mart, launches.normalize_pairs(mart, pairs), days)


def buyer_overlap(
    spark: SparkSession, data_dir: str, *, pairs: Pairs = None
) -> DataFrame:
    """Measure buyer overlap between a new product and its brand's existing products, or for the given ``pairs``."""
    mart = Mart(spark, data_dir)
    return launches.buyer_overlap(mart, launches.normalize_pairs(mart, pairs))


def compare_product_pairs(
    spark: SparkSession, data_dir: str, *, pairs: Pairs = None, days: int = LAUNCH_DAYS
) -> DataFrame:
    """Compare products with their competitors on buyer overlap, sales around the launch, and buyer switching.

    ``pairs`` is a ``[product, competitor]`` pair, a list of pairs or a table. Defaults to all pairs within a small category.
    """
    mart = Mart(spark, data_dir)
    return launches.compare_pairs(mart, launches.normalize_pairs(mart, pairs), days)


def launch_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DAY,
    days: int = LAUNCH_DAYS,
) -> DataFrame:
    """Recommend which new products to keep and which to review."""
    return launches.launch_scorecard(Mart(spark, data_dir), as_of, days)


def new_product_potential(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Estimate each new product's launch sales from comparable products, with a stocking recommendation."""
    return potential.new_product_potential(Mart(spark, data_dir), as_of)
