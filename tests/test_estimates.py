"""Tests that approximate jobs stay within their stated error bounds."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import run_sql
from tests.rows import TODAY, make_df, line, make_mart, product, collect_sorted, values
from tillroll.operators import drift, potential, reach, rfm
from tillroll.plans import customers, launches, monitoring, sales, sql


def test_approx_reach_is_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact = run_sql(
        """SELECT category_large, period, sum(sales_amount), count(DISTINCT customer_id), count(DISTINCT basket_id)
           FROM pos_transactions JOIN product_master USING (product_id),
                unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS t(period)
           GROUP BY ALL""",
        data_dir,
    )
    exact_rows = sorted(tuple(row.values()) for row in exact.to_pylist())
    approx_rows = sorted(values(sales.approx_category_reach(spark, str(data_dir))))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_reach_counts_distinct_customers_across_days(spark):
    lines = [
        line(transaction_date=TODAY - timedelta(days_ago), sales_amount=None)
        for days_ago in range(4)
    ]
    summaries = reach.daily_summaries(make_mart(spark, lines))
    assert values(reach.reach_between(summaries, TODAY - timedelta(2), TODAY)) == [
        ("food", None, 1, 3)
    ]


def test_approx_rfm_scores_are_monotonic_equal_for_ties_and_within_tolerance(spark):
    spend = (
        when(col("id") % 3 == 0, 500)
        .when(col("id") % 11 != 0, F.hash("id") % 100_000)
        .cast("long")
    )
    metrics_df = spark.range(60_000, numPartitions=8).select(
        (col("id") % 7).cast("int").alias("recency"),
        lit(1).cast("long").alias("frequency"),
        spend.alias("monetary"),
    )
    scored = rfm.approx_rfm_scores(metrics_df).toArrow().to_pylist()
    for metric, score, sign in [
        ("recency", "r_score", -1),
        ("frequency", "f_score", 1),
        ("monetary", "m_score", 1),
    ]:
        pairs = sorted(
            (-math.inf if row[metric] is None else sign * row[metric], row[score])
            for row in scored
        )
        sort_keys, scores = zip(*pairs, strict=True)
        assert list(scores) == sorted(scores)
        assert len(set(pairs)) == len(set(sort_keys))
        for sort_key, actual in set(pairs):
            pct_rank = bisect_left(sort_keys, sort_key) / len(sort_keys)
            assert (
                1 + math.floor(5 * (pct_rank - 0.001))
                <= actual
                <= min(5, 1 + math.floor(5 * (pct_rank + 0.001)))
            )


def test_approx_rfm_scores_preserve_exact_metrics(spark, data_root):
    data_dir = data_root / "sf0.001"
    columns = ["customer_id", "recency", "frequency", "monetary"]
    exact_rows = (
        run_sql(sql.load_statement("rfm_scores"), data_dir).select(columns).to_pylist()
    )
    scored_df = customers.approx_rfm_scores(spark, str(data_dir))
    assert sorted(values(scored_df, *columns)) == sorted(
        tuple(row.values()) for row in exact_rows
    )


def test_approx_edges_are_observed_values_within_rank_tolerance(spark):
    skewed_col = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, F.hash("id"))
    baseline_df = spark.range(150_000, numPartitions=8).select(
        skewed_col.alias("x"), lit(None).alias("empty")
    )
    observed = sorted(baseline_df.dropna(subset="x").toArrow()["x"].to_pylist())
    edges = sorted(values(drift.approx_edges(baseline_df, ["x", "empty"])))
    assert [row[:2] for row in edges] == [("x", decile) for decile in range(1, 10)]
    for _, decile, edge, value_count, null_count in edges:
        assert (value_count, null_count) == (len(observed), 150_000 - len(observed))
        below = bisect_left(observed, edge)
        at_or_below = bisect_right(observed, edge)
        tolerance = 0.001 * len(observed)
        assert below < at_or_below
        assert (
            below - tolerance <= decile * len(observed) / 10 <= at_or_below + tolerance
        )


def test_approx_drift_matches_exact_drift_on_small_log(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert monitoring.approx_drift_edges(spark, data_dir).count() == 54
    exact_df = monitoring.monitor_drift(spark, data_dir)
    assert collect_sorted(
        monitoring.monitor_drift(spark, data_dir, exact_edges=False)
    ) == collect_sorted(exact_df)


@pytest.fixture(scope="module")
def launch_history():
    """Generate categories with very different sales rates; new products sell at about twice their category's rate."""
    rng, products, lines = random.Random(5), [], []
    weeks = [TODAY - timedelta(weeks=weeks_ago) for weeks_ago in range(60)]
    for category, weekly_sales in {
        "slow": 100,
        "middling": 2000,
        "fast": 40_000,
    }.items():
        for i in range(36):
            is_new, key = i >= 30, f"{category}{i}"
            launch = rng.choice(weeks[5:35]) if is_new else date(2020, 1, 1)
            attributes = {
                "category_medium": category,
                "category_small": category,
                "unit_price": 100,
                "cost_price": 75,
            }
            products.append(
                product(key, is_new_product=is_new, launch_date=launch, **attributes)
            )
            amount = round(
                weekly_sales * rng.lognormvariate(0, 0.2) * (2 if is_new else 1)
            )
            lines += [
                line(product_id=key, transaction_date=day, sales_amount=amount)
                for day in weeks
                if day >= launch
            ]
    return products, lines


def test_potential_predicts_unseen_launches(spark, launch_history):
    products, lines = launch_history
    estimates = potential.new_product_potential(
        make_mart(spark, lines, product_master=products), TODAY
    ).collect()
    assert len(estimates) == 18

    def median_abs_log_error(column: str) -> float:
        return statistics.median(
            abs(math.log(row[column] / row.actual_sales)) for row in estimates
        )

    assert (
        median_abs_log_error("expected_sales")
        < math.log(1.4)
        < median_abs_log_error("category_typical_sales")
    )
    assert (
        statistics.mean(
            row.low_sales <= row.actual_sales <= row.high_sales for row in estimates
        )
        >= 0.8
    )
    assert {row.advice for row in estimates if row.product_id.startswith("fast")} == {
        "stock"
    }
    assert "stock" not in {
        row.advice for row in estimates if row.product_id.startswith("slow")
    }
    assert all(
        row.expected_profit == pytest.approx(row.expected_sales / 4, abs=1)
        for row in estimates
    )

    latest = max(estimates, key=lambda row: row.launch_date)
    prelaunch_lines = [
        row for row in lines if row["transaction_date"] < latest.launch_date
    ]
    backtest_df = potential.new_product_potential(
        make_mart(spark, prelaunch_lines, product_master=products), TODAY
    )
    assert (
        dict(values(backtest_df, "product_id", "expected_sales"))[latest.product_id]
        == latest.expected_sales
    )


def test_potential_outperforms_category_baseline_on_sample_data(spark, data_root):
    estimates_df = launches.new_product_potential(spark, str(data_root / "sf0.1"))
    eval_rows = estimates_df.filter(
        "actual_sales > 0 AND earlier_launches >= 5"
    ).collect()

    def mean_squared_log_error(column: str) -> float:
        return statistics.mean(
            math.log(row[column] / row.actual_sales) ** 2 for row in eval_rows
        )

    assert mean_squared_log_error("expected_sales") < mean_squared_log_error(
        "category_typical_sales"
    )
    assert (
        statistics.mean(
            row.low_sales <= row.actual_sales <= row.high_sales for row in eval_rows
        )
        >= 0.7
    )


def test_potential_supports_unlisted_products(spark, launch_history):
    products, lines = launch_history
    candidates = [
        product("offer", category_medium="fast"),
        product("stranger", category_large="toys"),
    ]
    estimates_df = potential.new_product_potential(
        make_mart(spark, lines, product_master=products),
        TODAY,
        make_df(spark, "product_master", candidates),
    )
    assert collect_sorted(
        estimates_df, "product_id", "basis", "comparable_count", "advice"
    ) == [
        ("offer", "category_medium", 30, "stock"),
        ("stranger", None, 0, "trial"),
    ]
