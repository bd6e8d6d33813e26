"""Ratios of integers. Division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_wide_decimal(value: Column | str) -> Column:
    """Cast to ``decimal(38,0)`` so that products of counts and sums cannot overflow."""
    return _to_column(value).cast("decimal(38,0)")


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    divisor = _to_column(divisor)
    return when(divisor != 0, call_function("div", _to_column(dividend), divisor))


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, places: int = 0
) -> Column:
    """Round the ratio to ``places`` decimals, half away from zero. Returns a bigint for 0 places, else a double.

    Rounding uses integer arithmetic to avoid floating-point error on ties: as a double, 201 / 200 is below 1.005.
    """
    scale = 10**places
    dividend = to_wide_decimal(dividend)
    divisor = to_wide_decimal(divisor)
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    scaled_ratio = integer_divide(dividend * (2 * scale) + rounding_offset, divisor * 2)
    return scaled_ratio / scale if places else scaled_ratio


def rounded_percent(part: Column | str, total: Column | str, places: int) -> Column:
    return rounded_ratio(to_wide_decimal(part) * 100, total, places)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return try_divide(_to_column(part) * 100.0, _to_column(total))
