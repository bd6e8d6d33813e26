"""Scheduled table maintenance. Each operation is atomic and idempotent."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    weekday,
)

from tillroll.functions import measures as M
from tillroll.functions.calendar import (
    SECONDS_PER_HOUR,
    WEEKDAY_LABELS,
    hour_of_day,
    local_timestamp,
    is_in_dates,
)
from tillroll.operators.ranking import filter_to_max, with_position
from tillroll.operators.scope import Scope, product_lines
from tillroll.session import create_small_df
from tillroll.sources.mart import Mart
from tillroll.sources.table import Table
from tillroll.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

ID_DIGITS = 9

_MAX_ID_KEY = "highest id number"  # Prefix of the run IDs that record the ID high-water mark as of a revision


def _year_before(day: date) -> date:
    return day.replace(
        year=day.year - 1, day=min(day.day, 28) if day.month == 2 else day.day
    )


def _hours_covered(run_time: datetime) -> list[dict]:
    """Return the two prior-year hourly buckets that a run's replay window can overlap."""
    run_fields = {
        "run_date": run_time.date(),
        "run_second": run_time.hour * SECONDS_PER_HOUR
        + run_time.minute * 60
        + run_time.second,
    }
    return [
        {
            **run_fields,
            "transaction_date": _year_before(run_time.date()),
            "hour": run_time.hour - offset,
        }
        for offset in (0, 1)
    ]


def _max_id_number(lines: DataFrame) -> int:
    valid_id_lines = lines.filter(col("transaction_id").rlike(r"^T[0-9]+\z"))
    return int(
        valid_id_lines.agg(
            F.max(substr("transaction_id", lit(2)).cast("decimal(38,0)"))
        ).first()[0]
        or 0
    )


def build_replay_lines(
    lines: DataFrame, run_times: Iterable[datetime], max_id: int | None = None
) -> DataFrame:
    """For each run, copy the sales lines from the hour ending at the same time a year earlier to the run date.

    The window includes both endpoints and never extends back past midnight. Copies keep their basket ID and get
    sequential transaction IDs after ``max_id``, ordered by run, transaction time and original ID. ``max_id`` defaults
    to the highest numeric ``T``-prefixed ID in ``lines``.
    """
    run_times = sorted(set(run_times))
    if _year_before(run_times[-1].date()) >= run_times[0].date():
        raise ValueError(
            "catch up on less than a year at a time: later runs would replay the earlier ones"
        )
    hour_buckets = [
        bucket for run_time in run_times for bucket in _hours_covered(run_time)
    ]
    schedule = create_small_df(
        lines.sparkSession,
        hour_buckets,
        "transaction_date date, hour int, run_date date, run_second int",
    )
    copied_lines = checkpoint(
        lines.filter(
            is_in_dates(
                "transaction_date",
                {bucket["transaction_date"] for bucket in hour_buckets},
            )
        )
        .withColumn("hour", hour_of_day())
        .join(schedule, ["transaction_date", "hour"])
        .filter(
            (col("run_second") - col("transaction_time")).between(0, SECONDS_PER_HOUR)
        )
        .withColumn(
            "copy_id", monotonically_increasing_id()
        )  # Tiebreaker so the sort can partition duplicate rows
    )

    max_id = _max_id_number(lines) if max_id is None else max_id
    row_count = copied_lines.count()
    if row_count and max_id + row_count >= 10**ID_DIGITS:
        raise OverflowError(
            f"{row_count} more lines after number {max_id} do not fit ids of {ID_DIGITS} digits"
        )

    numbered_lines = with_position(
        copied_lines,
        ["run_date", "run_second", "transaction_time", "transaction_id", "copy_id"],
    )
    return numbered_lines.withColumns(
        {
            "transaction_id": format_string(
                f"T%0{ID_DIGITS}d", col("position") + (max_id if row_count else 0)
            ),
            "transaction_date": col("run_date"),
            "day_of_week": lit(list(WEEKDAY_LABELS))[weekday("run_date")],
        }
    ).select(lines.columns)


def replay_prior_year(
    sales: Table, run_times: datetime | Iterable[datetime]
) -> DataFrame:
    """Append the output of `build_replay_lines` for unprocessed run times, and return the appended rows.

    Each run records the maximum ID as a high-water mark, so later runs only scan newer revisions to update it.
    """
    run_times = [run_times] if isinstance(run_times, datetime) else run_times
    start_revision = sales.revision()
    completed_runs = sales.runs()
    pending_runs = {
        run_id: run_time
        for run_time in run_times
        if (run_id := f"replay {run_time.isoformat()}") not in completed_runs
    }
    if pending_runs:
        high_water_mark = next(
            (run_id for run_id in completed_runs if run_id.startswith(_MAX_ID_KEY)),
            f"{_MAX_ID_KEY}/0/0",
        )
        revision, max_id = map(int, high_water_mark.split("/")[1:])
        max_id = max(max_id, _max_id_number(sales.read(since=revision)))
        source_lines = sales.read(
            {str(_year_before(run_time.date())) for run_time in pending_runs.values()}
        )
        sales.append(
            build_replay_lines(source_lines, pending_runs.values(), max_id),
            [*pending_runs, f"{_MAX_ID_KEY}/{start_revision}/{max_id}"],
        )
    else:
        logger.warning(
            "%s already holds these replays; pass other `run_times` for new ones",
            sales.path,
        )
    return sales.read(since=start_revision)


def roll_inventory_snapshot(inventory: Table, today: date) -> None:
    """Replace today's snapshot with a copy of the latest earlier one. The table is partitioned by snapshot date."""
    previous_snapshot = filter_to_max(
        inventory.read().filter(col("inventory_date") < today), "inventory_date"
    )
    inventory.replace_partitions(
        previous_snapshot.withColumn("inventory_date", lit(today)), {today.isoformat()}
    )


def expire_forecasts(forecasts: Table, now: datetime, retention_days: int = 30) -> None:
    """Delete forecasts older than ``retention_days``. Only the partition containing the cutoff has rows to rewrite."""
    is_expired = col("created_at") < local_timestamp(now - timedelta(retention_days))
    if affected_partitions := forecasts.partitions_of(
        forecasts.read().filter(is_expired)
    ):
        forecasts.replace_partitions(
            forecasts.read(affected_partitions).filter(~is_expired), affected_partitions
        )


def backfill_actuals(prediction_log: Table, mart: Mart) -> DataFrame:
    """Backfill missing ``actual_sales`` from sales lines, and return the prediction log with a ``was_filled`` flag.

    Only dates with missing actuals are aggregated, and only partitions with backfilled rows are rewritten.
    """
    pending_predictions = prediction_log.read().filter(col("actual_sales").isNull())
    pending_dates = pending_predictions.agg(collect_set("sales_date")).first()[0]
    join_key = struct("sales_date", "category_medium")
    actuals = checkpoint(
        product_lines(
            mart,
            Scope(
                start=min(pending_dates, default=None),
                end=max(pending_dates, default=None),
            ),
        )
        .withColumnRenamed("transaction_date", "sales_date")
        .filter(
            is_in_dates("sales_date", pending_dates) & col("sales_amount").isNotNull()
        )
        .groupBy("sales_date", "category_medium")
        .agg(M.sales().alias("known_sales"))
        .select(join_key.alias("series"), "known_sales")
    )
    matched_predictions = pending_predictions.join(
        actuals, join_key == col("series"), "left_semi"
    )
    if affected_partitions := prediction_log.partitions_of(matched_predictions):
        log_with_actuals = prediction_log.read(affected_partitions).join(
            actuals, join_key == col("series"), "left"
        )
        prediction_log.replace_partitions(
            log_with_actuals.withColumn(
                "actual_sales", coalesce("actual_sales", "known_sales")
            ),
            affected_partitions,
        )
    backfill_flags = matched_predictions.select(
        "prediction_id", lit(True).alias("was_filled")
    )
    return (
        prediction_log.read()
        .join(backfill_flags, "prediction_id", "left")
        .fillna({"was_filled": False})
    )
