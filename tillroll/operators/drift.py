"""Drift of a numeric column against a baseline, by population stability index (PSI) and KL divergence.

The baseline is binned by decile. Each edge is an inclusive upper bound, with two extra bins for values above the last
edge and for nulls. The few edges are then inlined as literals, so new data of any size is binned in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.functions import measures as M
from tillroll.functions.ratios import integer_divide
from tillroll.operators.accuracy import logged_between, metric_date, value_stats
from tillroll.operators.ranking import with_position

ALERT_COLUMN = "sales_lag_1"

BINS = 10
MIN_SHARE = 0.0001  # avoids log(0) for empty bins
MILD_PSI = 0.1
CRITICAL_PSI = 0.25
EDGE_ACCURACY = (
    2_000  # approximate edges have a relative rank error of at most 1 / EDGE_ACCURACY
)

_DRIFT_SCHEMA = (
    "struct<column_name string, row_count bigint, psi double, kl_divergence double>"
)


@dataclass(frozen=True)
class Bins:
    """One row of `baseline_bins`: a column's bin edges, cumulative count per edge, non-null count and row count."""

    column_name: str
    edges: list[float]
    at_or_below: list[int]
    value_count: int
    row_count: int

    def expected_shares(self) -> list[float]:
        totals = [0, *self.at_or_below, self.value_count, self.row_count]
        return [
            max((curr - prev) / self.row_count, MIN_SHARE)
            for prev, curr in pairwise(totals)
        ]

    def running_counts(self) -> Column:
        """Return an aggregate expression for the cumulative counts of new data in these bins."""
        value = col(self.column_name)
        return array(
            lit(0),
            *(count_if(value <= edge) for edge in self.edges),
            F.count(value),
            M.rows(),
        )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    doubles = df.select(*by, *(col(name).cast("double") for name in columns))
    return doubles.unpivot(list(by), list(columns), "column_name", "value")


def baseline_bins(
    baseline: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one `Bins` row per column with non-null values, using its deduplicated exact deciles as edges.

    If ``by`` is given, each group is binned separately. The ``by`` columns must not contain nulls.
    """
    keys = [*by, "column_name"]
    counts = unpivot_columns(baseline, columns, by).groupBy(*keys, "value").count()
    is_not_null = col("is_known")
    ranked = with_position(
        counts.withColumn("is_known", col("value").isNotNull()),
        ["value"],
        [*keys, "is_known"],
        "count",
    )

    def decile_index(position: Column) -> Column:
        return least(integer_divide(position * BINS, "group_size"), lit(BINS - 1))

    is_decile_edge = decile_index(col("position")) > decile_index(
        col("position") - col("count")
    )
    value_count = F.max(when(is_not_null, col("group_size")))
    return (
        ranked.filter(is_decile_edge)
        .groupBy(keys)
        .agg(
            sort_array(collect_list("value")).alias("edges"),
            sort_array(collect_list(when(is_not_null, col("position")))).alias(
                "at_or_below"
            ),
            value_count.alias("value_count"),
            (value_count + F.sum(when(is_not_null, 0).otherwise(col("count")))).alias(
                "row_count"
            ),
        )
        .dropna(subset="value_count")
    )


def approx_edges(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate the decile edges with a quantile sketch, in a single pass and without sorting.

    Returns ``(column_name, decile, edge, value_count, null_count)``.
    """
    quantiles = [decile / BINS for decile in range(1, BINS)]
    column_stats = (
        unpivot_columns(baseline, columns)
        .groupBy("column_name")
        .agg(
            percentile_approx("value", quantiles, EDGE_ACCURACY).alias("edges"),
            F.count("value").alias("value_count"),
            (M.rows() - F.count("value")).alias("null_count"),
        )
    )
    edges = column_stats.select(
        "column_name",
        posexplode("edges").alias("decile", "edge"),
        "value_count",
        "null_count",
    )
    return edges.withColumn("decile", col("decile") + 1)


def bins_at_edges(baseline: DataFrame, edges: DataFrame) -> DataFrame:
    """Like `baseline_bins`, but use the given bin edges, such as stored `approx_edges` output."""
    edges_by_column = (
        edges.groupBy("column_name").agg(sort_array(collect_set("edge"))).collect()
    )
    bin_structs = [
        struct(
            lit(name),
            lit(column_edges),
            array(*(count_if(col(name) <= edge) for edge in column_edges)),
            F.count(name),
            M.rows(),
        )
        for name, column_edges in edges_by_column
    ]
    schema = "column_name string, edges array<double>, at_or_below array<bigint>, value_count bigint, row_count bigint"
    return baseline.agg(
        array(*bin_structs).cast(f"array<struct<{schema}>>").alias("bins")
    ).select(inline("bins"))


def drift_by_day(df: DataFrame, bins: DataFrame, day: Column) -> DataFrame:
    """Compute PSI, KL divergence and drift level per ``day`` and binned column. Supports streaming input."""
    bin_specs = [Bins(**row.asDict()) for row in sorted(bins.collect())]
    counts = [spec.running_counts().alias(spec.column_name) for spec in bin_specs]
    daily = df.groupBy(day).agg(M.rows().alias("row_count"), *counts)
    drift = daily.select(
        daily.columns[0],
        inline(array(*map(_drift_metrics, bin_specs)).cast(f"array<{_DRIFT_SCHEMA}>")),
    )
    return drift.withColumn("drift_level", level())


def level() -> Column:
    psi = col("psi")
    return (
        when(psi < MILD_PSI, "stable")
        .when(psi < CRITICAL_PSI, "mild")
        .when(psi.isNotNull(), "critical")
    )


def _drift_metrics(bins: Bins) -> Column:
    cumulative = col(bins.column_name)
    expected = lit(bins.expected_shares())

    def observed_share(index: Column) -> Column:
        return greatest(
            (cumulative[index + 1] - cumulative[index]) / col("row_count"),
            lit(MIN_SHARE),
        )

    def sum_over_bins(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = transform(
            expected, lambda share, index: term_fn(observed_share(index), share)
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    psi = sum_over_bins(lambda a, e: (a - e) * F.log(a / e))
    kl_divergence = sum_over_bins(lambda a, e: a * F.log(a / e))
    return struct(lit(bins.column_name), "row_count", psi, kl_divergence)


def with_segment(df: DataFrame) -> DataFrame:
    """Add ``segment``, a null-safe join key derived from the medium category."""
    return df.withColumn(
        "segment", coalesce(concat(lit("="), "category_medium"), lit(""))
    )


def bin_shares(at_or_below: Column | str) -> Column:
    """Compute each bin's share of ``row_count`` from the cumulative counts at the edges and ``value_count``."""
    cumulative = concat(at_or_below, array("value_count", "row_count"))
    counts = transform(
        cumulative,
        lambda total, index: total - M.zero_if_null(get(cumulative, index - 1)),
    )
    return transform(
        counts, lambda count: greatest(count / col("row_count"), lit(MIN_SHARE))
    )


def stability_index(observed: Column, expected: Column | str) -> Column:
    terms = zip_with(observed, expected, lambda a, e: (a - e) * F.log(a / e))
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def category_bins(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `baseline_bins` per medium category, including the null category."""
    return baseline_bins(with_segment(baseline), columns, ["segment"])


def category_drift(
    df: DataFrame, bins: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics, PSI and drift level per medium category, column and ``by``, using per-category ``bins``.

    PSI and level are null where the baseline has no values. Supports streaming input, with one state row per group.
    """
    keys = ["segment", "column_name"]
    value = col("value")
    unpivoted = unpivot_columns(
        with_segment(df), columns, [*by, "category_medium", "segment"]
    )
    cumulative = array(
        *(count_if(value <= get("edges", index)) for index in range(BINS - 1))
    )
    group_stats = (
        unpivoted.join(bins.select(*keys, "edges"), keys, "left")
        .groupBy(*by, "category_medium", *keys)
        .agg(
            *value_stats("value"),
            F.count(value).alias("value_count"),
            cumulative.alias("reached"),
        )
    )
    expected = bins.select(
        *keys, size("edges").alias("cuts"), bin_shares("at_or_below").alias("expected")
    )
    return (
        group_stats.join(expected, keys, "left")
        .withColumn(
            "psi",
            stability_index(bin_shares(F.slice("reached", 1, "cuts")), "expected"),
        )
        .select(
            *group_stats.drop("segment", "value_count", "reached").columns,
            "psi",
            level().alias("drift_level"),
        )
    )


def drift_alert(
    log: DataFrame, bins: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Return one row: ``ALERT`` if the log shows critical drift on any of the ``days`` before ``today``, else ``OK``.

    The message includes the number of days measured, so that an empty log is not mistaken for a stable one.
    """
    recent_log = logged_between(log, today - timedelta(days), today - timedelta(1))
    daily_psi = (
        drift_by_day(recent_log, bins, metric_date())
        .groupBy("metric_date")
        .agg(F.max("psi").alias("psi"))
    )
    summary = daily_psi.agg(
        M.rows().alias("measured_days"),
        count_if(col("psi") >= CRITICAL_PSI).alias("drift_days"),
        M.zero_if_null(F.max("psi")).alias("max_psi"),
    )
    status = when(col("drift_days") > 0, "ALERT").otherwise("OK")
    template = (
        f"%s: critical drift on %d of %d measured days before {today}; highest PSI %.4f"
    )
    message = format_string(template, status, "drift_days", "measured_days", "max_psi")
    return summary.select(
        status.alias("status"), "drift_days", "max_psi", message.alias("message")
    )
