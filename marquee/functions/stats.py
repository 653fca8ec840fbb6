"""Aggregate expressions for ratings that do not depend on partitioning.

Ratings carry one decimal. Summing them as integers in tenths makes sums,
means and deviations exact up to a single final rounding, so a result is the
same bit for bit however Spark splits and merges the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.common import as_col

RATING_SCALE = 10


def _tenths(c: Column | str, scale: int) -> Column:
    return F.round(as_col(c) * scale).cast("long")


def exact_mean(c: Column | str, scale: int = RATING_SCALE) -> Column:
    """Mean of a column of values with a fixed number of decimals (``scale`` per unit)."""
    total = F.sum(_tenths(c, scale)).cast("double")
    n = F.count(as_col(c)) * scale
    return F.when(n > 0, total / n.cast("double"))


def exact_stddev(c: Column | str, scale: int = RATING_SCALE) -> Column:
    """Sample standard deviation computed from exact integer sums; null below two values."""
    x = _tenths(c, scale)
    # Decimals, as the products outgrow 64 bits from some 40 million rows on.
    n, s1, s2 = (v.cast("decimal(19,0)") for v in (F.count(as_col(c)), F.sum(x), F.sum(x * x)))
    # n * sum(x^2) - sum(x)^2 is an exact integer, never negative.
    num = (n * s2 - s1 * s1).cast("double")
    den = n.cast("double") * (n - 1).cast("double") * float(scale * scale)
    return F.when(n > 1, F.sqrt(num / den))


def mean_of_ints(c: Column | str) -> Column:
    """Mean of an integer column from its exact 64-bit sum."""
    n = F.count(as_col(c))
    return F.when(n > 0, F.sum(as_col(c).cast("long")).cast("double") / n.cast("double"))


def rating_mean(c: Column | str, scale: int | None = RATING_SCALE) -> Column:
    """Mean of ratings: exact in units of 1/``scale``, or a plain ``avg`` when scale is None."""
    return F.avg(as_col(c)) if scale is None else exact_mean(c, scale)


def rating_stddev(c: Column | str, scale: int | None = RATING_SCALE) -> Column:
    """Sample deviation of ratings: exact in units of 1/``scale``, or ``stddev_samp``."""
    return F.stddev_samp(as_col(c)) if scale is None else exact_stddev(c, scale)
