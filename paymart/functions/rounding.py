"""Exact half-up rounding of money, averages and shares.

Amounts are decimals, so sums are exact. Averages and percentages are
quotients of exact integers (cents or row counts) rounded half away from zero
in integer arithmetic, which stays exact however many rows a group holds;
only the final rounded value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INT = "decimal(38,0)"


def _cents(amount: Column) -> Column:
    """A decimal amount with at most two decimals as an integral count of cents."""
    return (amount * F.lit(100)).cast(_WIDE_INT)


def _divide_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals.

    Both inputs are exact integers. NULL when the denominator is 0 or NULL.
    """
    x = (numerator * F.lit(10**scale)).cast(_WIDE_INT)
    d = F.when(denominator != 0, denominator).cast(_WIDE_INT)
    q = F.call_function("div", x, d)
    r = x - q * d
    step = F.when(F.abs(r) * 2 >= F.abs(d), F.signum(x) * F.signum(d)).otherwise(F.lit(0))
    return ((q + step.cast("bigint")) / F.lit(10**scale)).cast("double")


def round_amount(amount: Column, scale: int = 1) -> Column:
    """A decimal amount rounded half up, returned as double."""
    return F.round(amount, scale).cast("double")


def average_half_up(total: Column, count: Column, scale: int = 1) -> Column:
    """Exact average of a cents-precise decimal ``total`` over ``count`` values."""
    return _divide_half_up(_cents(total), count.cast(_WIDE_INT) * F.lit(100), scale)


def count_share_half_up(part: Column, whole: Column, scale: int = 1) -> Column:
    """100 x part / whole for row counts, rounded half up; NULL when whole is 0."""
    return _divide_half_up(part.cast(_WIDE_INT) * F.lit(100), whole.cast(_WIDE_INT), scale)


def amount_share_half_up(part: Column, whole: Column, scale: int = 1) -> Column:
    """100 x part / whole for decimal amounts, rounded half up; NULL when whole is 0."""
    return _divide_half_up(_cents(part) * F.lit(100), _cents(whole), scale)
