"""Exact arithmetic on money. Amounts stay decimal; only ratios and means become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, try_divide

from countinghouse.schema import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``MONEY_TOTAL``."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact floor division by a positive divisor.

    ``floor(a / b)`` can be wrong because decimal division rounds to a limited scale.
    """
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
