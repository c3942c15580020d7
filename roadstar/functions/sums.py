"""Sums of whole numbers that stay within 64 bits instead of failing.

A result beyond 64 bits becomes the nearest number that fits.  Each function
returns a Column of Spark's built-in expressions; NULLs count as in the plain
operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
LOW_BITS = 2**32 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _limit(sign: Column) -> Column:
    return F.when(sign > 0, F.lit(LARGEST)).when(sign < 0, F.lit(SMALLEST))


def total(c: str | Column) -> Column:
    """``sum(c)`` over a group.

    The upper and lower halves are summed apart, so no order of rows or partial
    sums can overflow on the way to a result that fits.
    """
    value = _col(c).cast("bigint")
    upper, lower = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit(LOW_BITS)))
    top = upper + F.shiftright(lower, 32)
    exact = F.shiftleft(top, 32).bitwiseOR(lower.bitwiseAND(F.lit(LOW_BITS)))
    return F.when(top >= 2**31, F.lit(LARGEST)).when(top < -(2**31), F.lit(SMALLEST)).otherwise(exact)


def plus(a: str | Column, b: str | Column) -> Column:
    """``a + b``, NULL if either is."""
    a, b = _col(a), _col(b)
    return F.coalesce(F.try_add(a, b), F.when(b.isNotNull(), _limit(a)))


def times(c: str | Column, copies: str | Column) -> Column:
    """``c`` repeated ``copies`` times, a number above 0."""
    c = _col(c)
    return F.coalesce(F.try_multiply(c, _col(copies)), _limit(c))
