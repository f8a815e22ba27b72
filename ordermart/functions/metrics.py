"""Aggregate and ratio expressions shared by the gold tables and reports.

Money is summed as an exact decimal and only then turned into a double, so a
total does not depend on how rows happen to be partitioned. Rates divide with
``try_divide`` (a zero divisor gives NULL) and round halves up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.parsing import EXACT_DECIMAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a numeric column, as a double (NULL if all NULL).

    If a value or the total is too large for an exact decimal, the sum is that of doubles.
    """
    return F.coalesce(exact_sum_decimal(c).cast("double"), F.sum(_col(c).cast("double")))


def exact_sum_decimal(c: Column | str) -> Column:
    """Exact decimal sum, for totals that are combined further; NULL if a value does not fit."""
    exact = _col(c).try_cast(EXACT_DECIMAL)
    return F.when(F.count(exact) == F.count(_col(c)), F.try_sum(exact))


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL values computed as exact sum divided by count."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded quotient; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rounded_rate(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """Quotient rounded to ``digits`` places, halves up."""
    return F.round(ratio(numerator, denominator), digits)


def rounded_percent(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """Percentage: divide first, then multiply by 100, then round halves up."""
    return F.round(ratio(numerator, denominator) * F.lit(100.0), digits)


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
