"""Monetary aggregates that are deterministic regardless of row order or partitioning.

Each amount is split into whole cents and a remainder, which is zero for typical monetary values.
Integers sum exactly in a double until the total is too large to represent cents at all. This
matches the accuracy of a decimal sum for realistic amounts, is as fast as a plain sum, and cannot
overflow or fail on extreme inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, as_column

_MAX_SPLITTABLE_AMOUNT = 1e13
_MEAN_TOLERANCE = 1e-13


def split_cents(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into whole cents and a remainder. A null amount has a null remainder."""
    amount = as_column(amount)
    cents = F.when(
        F.abs(amount) < _MAX_SPLITTABLE_AMOUNT, F.rint(amount * 100)
    ).otherwise(0.0)
    return cents, amount - cents / 100


def combine_cents(cents: Column, remainder: Column) -> Column:
    """Reconstruct an amount from the output of ``split_cents``."""
    return cents / 100 + remainder


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    cents, remainder = split_cents(amount)
    return combine_cents(F.sum(cents), F.sum(remainder))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return F.coalesce(total(amount), F.lit(0.0))


def mean_threshold(value: ColumnOrName) -> Column:
    """Return the mean plus a floating-point tolerance, for strict above-average comparisons."""
    mean = F.try_divide(total(value), F.count(value))
    return mean + F.abs(mean) * _MEAN_TOLERANCE


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is zero."""
    return F.try_divide(as_column(numerator) * 100.0, as_column(denominator))
