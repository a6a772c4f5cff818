"""Aggregate expressions whose results do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings carry a few decimals; summing them as decimals is exact, so a mean
# is the same on every run whatever the partitioning.
EXACT_TYPE = "decimal(28,10)"
# A value and its number of rows, whose product still has all ten decimals.
FACTOR_TYPE, TIMES_TYPE = "decimal(18,10)", "decimal(19,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_if(fits: Column, exact: Column, plain: Column) -> Column:
    """The exact value where every value of the group fits the decimal type, else the double one."""
    return F.when(fits, exact).otherwise(plain)


def exact_sum(c) -> Column:
    """Sum of a decimal-valued double column, added exactly, as a double."""
    col = _col(c)
    exact = col.try_cast(EXACT_TYPE)
    return _exact_if(F.count(exact) == F.count(col), F.sum(exact).cast("double"), F.sum(col))


def exact_mean(c) -> Column:
    """Plain mean of non-null values: an exact decimal sum divided once in double."""
    col = _col(c)
    exact = col.try_cast(EXACT_TYPE)
    return _exact_if(F.count(exact) == F.count(col), F.sum(exact).cast("double") / F.count(col), F.avg(col))


def exact_mean_of_counted(c, n: str) -> Column:
    """``exact_mean`` where each row stands for ``n`` rows with the same value."""
    col, times = _col(c), F.when(_col(c).isNotNull(), F.col(n))
    exact = col.try_cast(FACTOR_TYPE)
    return _exact_if(F.count(exact) == F.count(col),
                     F.sum(exact * times.cast(TIMES_TYPE)).cast("double") / F.sum(times), F.sum(col * times) / F.sum(times))


def exact_weighted_mean(value, weight) -> Column:
    """sum(value * weight) / sum(weight), with the numerator summed exactly."""
    v, w = _col(value), _col(weight)
    exact = v.try_cast(EXACT_TYPE)
    total = F.sum(w).cast("double")
    return _exact_if(F.count(exact) == F.count(v), F.sum(exact * w.cast("decimal(20,0)")).cast("double") / total,
                     F.sum(v * w) / total)


__all__ = ["exact_sum", "exact_mean", "exact_mean_of_counted", "exact_weighted_mean"]
