"""Forecast a new product's sales in its first four weeks, using only data available before its launch.

The baseline (``base``) is the recent unit sales of an established product in the same large category, valued at the new
product's price. The peer adjustment (``edge``) is the relative performance of narrower peer groups: the medium
category, the small category and the brand within it, each weighted by its product count. Past launches calibrate how
much of that adjustment applies to a new product, the launch uplift over the baseline, and the width of the prediction
interval. Sales per product are heavy-tailed, so the model works on a log scale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    element_at,
    exp,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sort_array,
    sqrt,
    stddev,
    struct,
    trunc,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.calendar import sales_month
from tillroll.operators.catalog import list_price_margin
from tillroll.operators.launches import (
    LAUNCH_DAYS,
    days_after_launch,
    established_products,
    new_products,
)
from tillroll.operators.scope import Scope, product_lines
from tillroll.sources.mart import Mart
from tillroll.sources.workspace import checkpoint

HISTORY_MONTHS = 3
PRIOR_WEIGHT = 5  # weight of the prior, as an equivalent number of comparable products or past launches
RANGE_Z = 1.2816  # z-score for an interval from the 10th to the 90th percentile of a normal distribution

# Peer groups of comparable products, from broadest to narrowest, and the columns that define each.
PEER_GROUPS = {
    "category_large": ("category_large",),
    "category_medium": ("category_medium",),
    "category_small": ("category_small",),
    "brand": ("category_small", "brand_name"),
}


def new_product_potential(
    mart: Mart, as_of: date, candidates: DataFrame | None = None
) -> DataFrame:
    """Forecast launch sales and profit, with a prediction interval and advice, for new products or ``candidates``.

    The advice is ``stock`` if the forecast at least matches a typical launch in the large category, ``trial`` if only
    the upper bound does or there are no comparables, and otherwise ``pass``. ``actual_sales`` is null until the launch
    period is complete.
    """
    launch_sales_amount = when(
        days_after_launch().between(0, LAUNCH_DAYS - 1), col("sales_amount")
    )
    monthly_sales = checkpoint(
        product_lines(mart, Scope(end=as_of))
        .groupBy("product_id", sales_month())
        .agg(M.sales().alias("sales"), F.sum(launch_sales_amount).alias("launch_sales"))
    )
    launches = checkpoint(
        _estimate_from_comparables(mart, new_products(mart), monthly_sales, as_of)
    )
    estimates = (
        launches
        if candidates is None
        else _estimate_from_comparables(mart, candidates, monthly_sales, as_of)
    )

    log_forecast = col("base") + col("carry_over") * col("edge") + col("uplift")
    log_typical = col("typical") + col("uplift")
    half_width = RANGE_Z * col("spread")
    advice = (
        when(log_forecast >= log_typical, "stock")
        .when(log_forecast + half_width < log_typical, "pass")
        .otherwise("trial")
    )
    return _calibrate_on_past_launches(estimates, launches).select(
        "product_id",
        "product_name",
        "launch_date",
        "basis",
        "comparable_count",
        "earlier_launches",
        _log_to_yen(log_forecast).alias("expected_sales"),
        _log_to_yen(log_forecast - half_width).alias("low_sales"),
        _log_to_yen(log_forecast + half_width).alias("high_sales"),
        F.round(_log_to_yen(log_forecast) * col("margin_pct") / 100)
        .try_cast("long")
        .alias("expected_profit"),
        _log_to_yen(log_typical).alias("category_typical_sales"),
        advice.alias("advice"),
        "actual_sales",
    )


def _log_scale(amount: Column | str) -> Column:
    """Apply ``log1p`` so that zero sales have a defined value. Null and negative amounts are treated as zero."""
    return log1p(greatest(amount, lit(0)))


def _log_to_yen(log_sales: Column) -> Column:
    return F.round(exp(log_sales)).try_cast("long")


def _with_peer_groups(products: DataFrame) -> DataFrame:
    memberships = [
        struct(
            lit(level).alias("closeness"),
            lit(name).alias("basis"),
            array(*group_cols).alias("circle"),
        )
        for level, (name, group_cols) in enumerate(PEER_GROUPS.items())
    ]
    exploded_df = products.select("*", inline(array(*memberships)))
    return exploded_df.filter(forall("circle", lambda label: label.isNotNull()))


def _peer_group_stats(
    mart: Mart, target_groups: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Compute log-scale four-week units and price of established products per peer group, before ``decision_month``.

    Units are sales divided by list price, which also works for goods sold by weight or at a discount.
    """
    months_ahead = explode(lit(list(range(1, HISTORY_MONTHS + 1))))
    trailing_sales = (
        monthly_sales.withColumn("ahead", months_ahead)
        .groupBy(
            "product_id", add_months("sales_month", "ahead").alias("decision_month")
        )
        .agg(F.sum("sales").alias("sales"))
    )
    first_month = monthly_sales.agg(F.min("sales_month")).scalar()
    window_start = greatest(add_months("decision_month", -HISTORY_MONTHS), first_month)
    window_days = datediff("decision_month", "window_start")
    return (
        _with_peer_groups(established_products(mart).filter(col("unit_price") > 0))
        .join(target_groups, ["closeness", "circle"])
        .withColumn("window_start", window_start)
        .filter(
            (window_days > 0)
            & (
                col("launch_date").isNull()
                | (col("launch_date") <= col("window_start"))
            )
        )
        .join(trailing_sales, ["product_id", "decision_month"], "left")
        .withColumn(
            "pace",
            _log_scale(col("sales") / col("unit_price"))
            + log(LAUNCH_DAYS / window_days),
        )
        .groupBy(target_groups.columns)
        .agg(
            M.rows().alias("comparables"),
            avg("pace").alias("pace"),
            M.zero_if_null(stddev("pace")).alias("spread"),
            avg(log("unit_price")).alias("price"),
        )
    )


def _estimate_from_comparables(
    mart: Mart, candidates: DataFrame, monthly_sales: DataFrame, as_of: date
) -> DataFrame:
    candidates = candidates.withColumn(
        "decision_date", least("launch_date", lit(as_of))
    )
    memberships = _with_peer_groups(
        candidates.withColumn("decision_month", trunc("decision_date", "month"))
    )
    join_keys = ["closeness", "circle", "decision_month"]
    stats_struct = struct(
        "closeness", "basis", "comparables", "pace", "spread", "price"
    )
    peer_stats = (
        memberships.join(
            _peer_group_stats(
                mart, memberships.select(join_keys).distinct(), monthly_sales
            ),
            join_keys,
        )
        .groupBy("product_id")
        .agg(sort_array(collect_list(stats_struct)).alias("circles"))
    )

    def blend_with_prior(prior: Column, peer_group: Column) -> Column:
        count = peer_group["comparables"]
        return (count * peer_group["pace"] + PRIOR_WEIGHT * prior) / (
            count + PRIOR_WEIGHT
        )

    broadest = element_at("circles", 1)
    narrowest = element_at("circles", -1)
    log_price = coalesce(log("unit_price"), narrowest["price"])
    launch_sales = monthly_sales.groupBy("product_id").agg(
        F.sum("launch_sales").alias("launch_sales")
    )
    is_launch_complete = datediff(lit(as_of), "launch_date") >= LAUNCH_DAYS - 1
    return (
        candidates.join(peer_stats, "product_id", "left")
        .join(launch_sales, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "launch_date",
            "decision_date",
            list_price_margin().alias("margin_pct"),
            narrowest["basis"].alias("basis"),
            M.zero_if_null(narrowest["comparables"]).alias("comparable_count"),
            (broadest["pace"] + log_price).alias("base"),
            (
                aggregate("circles", broadest["pace"], blend_with_prior)
                - broadest["pace"]
            ).alias("edge"),
            (broadest["pace"] + broadest["price"]).alias("typical"),
            broadest["spread"].alias("spread"),
            when(is_launch_complete, M.zero_if_null("launch_sales")).alias(
                "actual_sales"
            ),
        )
    )


def _calibrate_on_past_launches(estimates: DataFrame, launches: DataFrame) -> DataFrame:
    """Add ``carry_over`` and ``uplift`` and adjust ``spread``, using launches completed by each decision date.

    These are the slope, intercept and residual standard deviation from regressing log sales above the baseline on
    ``edge``. The fit is regularized, so with few launches it stays close to a slope of 1 and an intercept of 0.
    """
    x = col("edge")
    y = _log_scale("actual_sales") - col("base")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    daily_sums = (
        launches.dropna(subset=["actual_sales", "base"])
        .groupBy("launch_date")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    past_launches = F.filter(
        "record",
        lambda day: datediff("decision_date", day["launch_date"]) >= LAUNCH_DAYS,
    )
    sums = {
        name: aggregate(past_launches[name], lit(0.0), lambda acc, value: acc + value)
        for name in terms
    }

    n = col("n")
    sum_x = col("x")
    sum_y = col("y")
    slope = col("carry_over")
    sxx, sxy, syy = (
        col(a + b) - col(a) * col(b) / greatest(n, lit(1))
        for a, b in ("xx", "xy", "yy")
    )
    residual_ss = greatest(syy - 2 * slope * sxy + slope * slope * sxx, lit(0.0))
    return (
        estimates.withColumn(
            "record", daily_sums.agg(sort_array(collect_list(struct("*")))).scalar()
        )
        .withColumns(sums)
        .withColumn(
            "carry_over", greatest(least((sxy + 1) / (sxx + 1), lit(1.0)), lit(0.0))
        )
        .withColumns(
            {
                "uplift": (sum_y - slope * sum_x) / (n + 1),
                "spread": sqrt(
                    (residual_ss + PRIOR_WEIGHT * col("spread") ** 2)
                    / (n + PRIOR_WEIGHT)
                ),
                "earlier_launches": n.cast("long"),
            }
        )
    )
