"""Forecast error metrics. Rows with a null actual or prediction are skipped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide

ACTUAL = "actual_sales"
PREDICTED = "predicted_sales"


def error(actual_col: str = ACTUAL) -> Column:
    return col(actual_col) - col(PREDICTED)


def absolute_percentage_error(
    actual_col: str = ACTUAL, signed_base: bool = False
) -> Column:
    """Return the absolute error as a percentage of the actual, or null if the actual is zero.

    With ``signed_base``, a negative actual (a day of net returns) gives a negative percentage.
    """
    return (
        try_divide(
            F.abs(error(actual_col)),
            col(actual_col) if signed_base else F.abs(actual_col),
        )
        * 100
    )


def count_scored(actual_col: str = ACTUAL) -> Column:
    return count(error(actual_col))


def rmse(actual_col: str = ACTUAL) -> Column:
    return sqrt(avg(error(actual_col) * error(actual_col)))


def mae(actual_col: str = ACTUAL) -> Column:
    return avg(F.abs(error(actual_col)))


def mape(actual_col: str = ACTUAL, signed_base: bool = False) -> Column:
    return avg(absolute_percentage_error(actual_col, signed_base))


def error_metrics() -> list[Column]:
    """Return ``rmse``, ``mae`` and ``mape`` as aliased aggregates."""
    return [rmse().alias("rmse"), mae().alias("mae"), mape().alias("mape")]
