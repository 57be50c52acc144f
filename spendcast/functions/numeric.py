"""Numeric helpers: NaN-aware values and checks, and sums of money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_or_null(c: Column | str) -> Column:
    """A double unchanged, with NaN as null, so that sums leave it out."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


# Amounts below this are added as decimals with ten places.
_DECIMAL_LIMIT = 1e17


def total(amount: Column | str) -> Column:
    """Sum of doubles that is the same in whatever order rows are added; null when all are.

    Amounts from 1e17 on do not fit the decimals and are added as doubles.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    fits = F.abs(c) < _DECIMAL_LIMIT
    exact, huge = F.sum(F.when(fits, c).cast("decimal(28,10)")).cast("double"), F.sum(F.when(~fits, c))
    return F.coalesce(exact + huge, exact, huge)


def quotient(amount: Column | str, count: Column | str) -> Column:
    """``amount`` / ``count`` as the double nearest to the decimal result."""
    c, n = (F.col(x) if isinstance(x, str) else x for x in (amount, count))
    return F.when(F.abs(c) < _DECIMAL_LIMIT, (c.cast("decimal(28,10)") / n.cast("decimal(12,0)")).cast("double")).otherwise(c / n)


def is_number(c: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
