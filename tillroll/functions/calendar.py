"""Date and time expressions. Times of day are seconds since midnight; timestamps have no time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    quarter,
    trunc,
    when,
)

SECONDS_PER_HOUR = 3600

# Weekday labels as printed by the POS terminals, Monday first.
WEEKDAY_LABELS = ("月", "火", "水", "木", "金", "土", "日")


def local_timestamp(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by session or system time zones. Dates map to midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Build the equivalent of ``isin`` in one JVM call instead of several per date."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({date_literals})") if dates else lit(False)


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def sales_month() -> Column:
    """Truncate the transaction date to the first day of its month."""
    return trunc("transaction_date", "month").alias("sales_month")


def hour_of_day() -> Column:
    return floor(col("transaction_time") / SECONDS_PER_HOUR).cast("int")


def time_slot() -> Column:
    """Bucket the transaction time into dayparts. Morning starts at midnight; a null time maps to evening."""
    seconds = col("transaction_time")
    return (
        when(seconds < 10 * SECONDS_PER_HOUR, "Morning")
        .when(seconds < 14 * SECONDS_PER_HOUR, "Noon")
        .when(seconds < 18 * SECONDS_PER_HOUR, "Afternoon")
        .otherwise("Evening")
    )


def weekday_number(date_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def weekend_flag(date_col: str) -> Column:
    return weekday_number(date_col).isin(0, 6).cast("int")


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the sales model's calendar features, derived from ``date_col``."""
    return {
        "day_of_week": weekday_number(date_col),
        "is_weekend": weekend_flag(date_col),
        "month_num": month(date_col),
        "quarter_num": quarter(date_col),
    }
