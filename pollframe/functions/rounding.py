"""Rounding used by every reported statistic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """x * 10^d as a double, to the nearest integer with halves to even, divided by 10^d."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent(part: Column, base: Column) -> Column:
    """part / base * 100, NULL when base is zero."""
    return F.try_divide(part.cast("double"), base.cast("double")) * F.lit(100.0)


# Values are summed exactly as decimals below this bound on max(|x|) * n, else as doubles.
EXACT_SUM_LIMIT = 1e24


def weighted_mean(value: Column, weight: Column, window=None) -> Column:
    """Mean of ``value`` weighted by ``weight``, reproducible to the last bit.

    A double sum depends on the order rows arrive in, so a mean that is exactly halfway between
    two rounded values could round either way. The sum is taken exactly as a decimal, converted
    once to a double and divided by the count, which any engine does identically. Beyond
    ``EXACT_SUM_LIMIT`` the double sum is used.
    """

    def agg(col):
        return col.over(window) if window is not None else col

    n = agg(F.sum(F.when(value.isNotNull(), weight)))
    exact = agg(F.try_sum(value.try_cast("decimal(38,12)") * weight))
    rough = agg(F.sum(value * weight))
    bound = agg(F.max(F.abs(value))) * n
    return F.when(bound < F.lit(EXACT_SUM_LIMIT), exact.cast("double") / n.cast("double")).otherwise(rough / n)
