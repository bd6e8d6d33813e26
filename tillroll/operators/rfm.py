"""Recency, frequency and monetary (RFM) scoring and segmentation. Scores range from 1 (worst) to 5 (best)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.ratios import rounded_ratio
from tillroll.operators.customers import customer_totals
from tillroll.operators.ranking import tile, with_position
from tillroll.operators.scope import DEFAULT_SCOPE, Scope
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

TILES = 5
QUANTILE_ACCURACY = 2_000  # approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY


def rfm_values(mart: Mart, as_of: date, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return days since last purchase, visit count and total spend for each customer with a purchase."""
    return customer_totals(mart, scope).select(
        "customer_id",
        datediff(lit(as_of), "last_purchase").alias("recency"),
        col("visits").alias("frequency"),
        col("spend").alias("monetary"),
    )


def _rfm_metrics() -> dict[str, Column]:
    """Map each score column to its ranking metric, where higher is better."""
    return {
        "r_score": -col("recency").cast("long"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Score `rfm_values` by exact quintile. Ties are broken by customer id, and null spend ranks lowest.

    All three rankings share one distributed sort.
    """
    metrics = _rfm_metrics()
    metric_structs = [
        struct(lit(score).alias("score"), metric.alias("merit"))
        for score, metric in metrics.items()
    ]
    ranked_df = with_position(
        rfm_df.select("*", inline(array(*metric_structs))),
        ["merit", "customer_id"],
        by=["score"],
    )
    score_exprs = [
        F.max(when(col("score") == score, col("tile"))).alias(score)
        for score in metrics
    ]
    return (
        ranked_df.withColumn("tile", tile(TILES))
        .groupBy(rfm_df.columns)
        .agg(*score_exprs)
    )


def approx_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Score `rfm_values` against approximate quintile cutoffs. This avoids a sort and gives ties the same score."""
    rfm_df, metrics = checkpoint(rfm_df), _rfm_metrics()
    metrics = {
        score: coalesce(metric.cast("double"), lit(float("-inf")))
        for score, metric in metrics.items()
    }
    quantiles = [i / TILES for i in range(1, TILES)]
    cutoffs = rfm_df.agg(
        *(
            percentile_approx(metric, quantiles, QUANTILE_ACCURACY)
            for metric in metrics.values()
        )
    ).first()
    return rfm_df.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in score_cutoffs or ()),
                lit(1),
            )
            for (score, metric), score_cutoffs in zip(
                metrics.items(), cutoffs, strict=True
            )
        }
    )


def rfm_segment() -> Column:
    """Assign a segment from a customer's RFM scores, using the first matching rule."""
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    return (
        when(least(r, f, m) >= 4, "VIP")
        .when((r >= 4) & (greatest(f, m) >= 3), "Loyal")
        .when(r >= 3, "Active")
        .when(r >= 2, "At_Risk")
        .otherwise("Churned")
    )


def rfm_segments(scores_df: DataFrame) -> DataFrame:
    """Return the customer count and average RFM values per segment, largest segment first."""

    def rounded_avg(column: str, decimals: int) -> Column:
        return rounded_ratio(F.sum(column), count(column), decimals).alias(
            f"avg_{column}"
        )

    return (
        scores_df.groupBy(rfm_segment().alias("rfm_segment"))
        .agg(
            M.rows().alias("customer_count"),
            rounded_avg("recency", 1),
            rounded_avg("frequency", 1),
            rounded_avg("monetary", 0),
        )
        .orderBy(desc("customer_count"), "rfm_segment")
    )
