"""Drift detection against any baseline period, using stored quantile sketches instead of scanning the prediction log.

One KLL sketch (Karnin, Lang and Liberty, 2016) is stored per log date, category and column. Sketches merge without
losing accuracy, so the deciles of one period, and the fraction of another period's values below them, can be computed
from a table that grows with the number of days rather than the number of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    posexplode,
    size,
    transform,
    when,
)

from tillroll.functions import measures as M
from tillroll.functions.calendar import is_in_dates
from tillroll.operators import drift
from tillroll.operators.accuracy import logged_between, metric_date
from tillroll.operators.following import checkpoint_table, overwrite_days
from tillroll.sources.changes import Source, changed_days
from tillroll.sources.table import Table

SKETCH_SIZE = 2000  # Exact up to this many values; above that, rank error is under 0.15% with 99% confidence
QUANTILE_GRID_SIZE = (
    2000  # Number of evenly spaced quantiles used to approximate a sketch's CDF
)

SKETCH_PARTITION = "trunc(metric_date, 'month')"

Period = tuple[date | None, date | None]


def daily_sketches(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a KLL ``sketch`` with exact value and row counts for each log date, category and column."""
    keys = ["metric_date", "category_medium"]
    return (
        drift.unpivot_columns(
            log.withColumn("metric_date", metric_date()), columns, keys
        )
        .groupBy(*keys, "column_name")
        .agg(
            kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
            count("value").alias("value_count"),
            M.rows().alias("row_count"),
        )
    )


def refresh_sketches(table: Table, log: Source, columns: Sequence[str]) -> DataFrame:
    """Incrementally refresh and return the `daily_sketches` table, reading only dates changed since the last call."""
    with changed_days(checkpoint_table(table, "log"), log, metric_date()) as days:
        log_df = logged_between(
            log.rows, min(days, default=None), max(days, default=None)
        )
        log_df = log_df.withColumn("metric_date", metric_date()).filter(
            is_in_dates("metric_date", days)
        )
        overwrite_days(table, daily_sketches(log_df, columns), "metric_date", days)
    return table.read()


def _merge_sketches(
    sketches: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    day = col("metric_date")
    return (
        sketches.filter(day.between(period[0] or day, period[1] or day))
        .groupBy(*keys)
        .agg(
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
            *(F.sum(name).alias(name) for name in ("value_count", "row_count")),
        )
    )


def _quantiles(probabilities: Sequence[float]) -> Column:
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return when(
        col("value_count") > 0,
        kll_sketch_get_quantile_double("sketch", probability_array),
    )


def _deciles() -> Column:
    return _quantiles([decile / drift.BINS for decile in range(1, drift.BINS)])


def _with_counts_at_edges(merged_df: DataFrame) -> DataFrame:
    """Add ``at_or_below``, the estimated cumulative value count at each of the bin ``edges``."""

    def count_at_or_below(edge: Column) -> Column:
        fraction = (
            size(F.filter("grid", lambda value: value <= edge)) / QUANTILE_GRID_SIZE
        )
        return M.zero_if_null(F.round(fraction * col("value_count")).cast("bigint"))

    grid_df = merged_df.withColumn(
        "grid",
        _quantiles([(i + 0.5) / QUANTILE_GRID_SIZE for i in range(QUANTILE_GRID_SIZE)]),
    )
    return grid_df.withColumn(
        "at_or_below", transform("edges", count_at_or_below)
    ).drop("grid", "sketch")


def period_edges(sketches: DataFrame, period: Period) -> DataFrame:
    """Compute `drift.approx_edges` for ``period`` from sketches. Bounds are inclusive; ``None`` means unbounded."""
    null_count = (col("row_count") - col("value_count")).alias("null_count")
    merged_df = _merge_sketches(sketches, period, ["column_name"])
    edges_df = merged_df.select(
        "column_name",
        posexplode(_deciles()).alias("decile", "edge"),
        "value_count",
        null_count,
    )
    return edges_df.withColumn("decile", col("decile") + 1)


def period_bins(
    sketches: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate `drift.baseline_bins` for the rows logged in ``period``, within the sketches' error bounds."""
    keys = [*by, "column_name"]
    edges_df = (
        _merge_sketches(sketches, period, keys)
        .filter("value_count > 0")
        .withColumn("edges", array_distinct(_deciles()))
    )
    return _with_counts_at_edges(edges_df).select(
        *keys, "edges", "at_or_below", "value_count", "row_count"
    )


def period_drift(
    sketches: DataFrame, baseline: Period, comparison: Period
) -> DataFrame:
    """Compute the PSI of each category and column in the ``comparison`` period against that category's ``baseline``.

    PSI and drift level are null where the baseline has no values.
    """
    keys = ["segment", "column_name"]
    sketches = drift.with_segment(sketches)
    expected = drift.bin_shares("at_or_below").alias("expected")
    bins_df = period_bins(sketches, baseline, ["segment"]).select(
        *keys, "edges", expected
    )
    actual_df = _with_counts_at_edges(
        _merge_sketches(sketches, comparison, [*keys, "category_medium"]).join(
            bins_df, keys, "left"
        )
    )
    psi_df = actual_df.withColumn(
        "psi", drift.stability_index(drift.bin_shares("at_or_below"), "expected")
    )
    return psi_df.select(
        "category_medium",
        "column_name",
        "row_count",
        "psi",
        drift.level().alias("drift_level"),
    )
