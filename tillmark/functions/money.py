"""Exact monetary arithmetic. Amounts stay decimal and are cast to double only for ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a decimal type wide enough to sum without overflow."""
    return _to_column(amount).cast(MONEY)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(to_money(amount))


def sum_money_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return zero_if_null(sum_money(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact numbers as doubles, returning null when the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0.

    The result is rounded half away from zero to two decimal places. Dividing high-precision decimals
    keeps only six places, so dividing and then rounding would cause double rounding. Subtracting the
    remainder first makes the division exact.
    """
    part, total = to_money(part), to_money(total)
    dividend = F.abs(part) * 20_000 + F.abs(total)
    divisor = F.abs(total) * 2
    basis_points = (dividend - dividend % divisor) / divisor
    sign = when((part < 0) == (total < 0), 1).otherwise(-1)
    return when(total != 0, (basis_points * (sign * Decimal("0.01"))).cast("double"))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the change from `previous` to `current` as a rounded percentage of `previous`."""
    return percent(to_money(current) - to_money(previous), previous)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Like `floor_div`, but rounding up."""
    return floor_div(dividend + divisor - 1, divisor)
