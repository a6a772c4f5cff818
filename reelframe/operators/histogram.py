"""Equal-width histograms with a round bin width and exact decimal edges.

The input is first reduced to counts per (group, value), a partial
aggregation that shrinks the data before any shuffle; widths and bins are
then computed on that small table.  A width is a whole number times a power of
ten, so each edge is one division of whole numbers: the double nearest to the
exact decimal.  Values are compared with those edges, so 0.3 falls in the bin
that starts at 0.3, and 7.4999999 stays below 7.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _power_of_ten(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), exponent)


def _edge(k: Column, width: Column, origin: Decimal) -> Column:
    """``origin + k * width`` for a width struct of ``digits`` and ``exponent``."""
    places = max(0, -origin.as_tuple().exponent)
    scale = F.greatest(-width["exponent"], F.lit(places))
    whole = (F.lit(float(origin.scaleb(places))) * _power_of_ten(scale - places)
             + k * width["digits"] * _power_of_ten(scale + width["exponent"]))
    return whole / _power_of_ten(scale)


def _bin(value: Column, width: Column, origin: Decimal) -> Column:
    """The number of the bin that holds ``value``: a first guess, moved by one where an edge says so."""
    guess = F.rint((value - float(origin)) / _edge(F.lit(1.0), width, Decimal(0)))
    return (F.when(value < _edge(guess, width, origin), guess - 1)
            .when(value >= _edge(guess + 1, width, origin), guess + 1).otherwise(guess))


def _round_width(lo: Column, hi: Column, origin: Decimal, max_bins: int) -> Column:
    """The smallest of 1, 2 or 5 times a power of ten giving at most ``max_bins`` bins over [lo, hi]."""
    power = F.floor(F.log10((hi - lo) / max_bins)).cast("int")
    widths = F.array(*[F.struct(F.lit(digits).alias("digits"), (power + step).alias("exponent"))
                       for step in range(-1, 4) for digits in (1.0, 2.0, 5.0)])
    fitting = F.filter(widths, lambda w: _bin(hi, w, origin) - _bin(lo, w, origin) + 1 <= max_bins)
    one = F.struct(F.lit(1.0).alias("digits"), F.lit(0).alias("exponent"))
    return F.when(lo == hi, one).otherwise(F.get(fitting, F.lit(0)))


def histogram(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), max_bins: int = 20,
              origin: float | str = 0, width: float | str | None = None) -> DataFrame:
    """Counts per non-empty half-open bin ``[bin_start, bin_end)``, per group.

    With ``width=None`` each group's width is the smallest of 1, 2 or 5 times
    a power of ten giving at most ``max_bins`` bins between its smallest and
    largest value (1 when all values are equal).  Bin ``k`` of value ``v`` is
    ``floor((v - origin) / width)``.  Returns ``group_cols``, ``width``,
    ``bin_start``, ``bin_end``, ``n`` (the rows in the bin).  Null values are
    ignored.
    """
    start = Decimal(str(origin))
    groups = list(group_cols)
    # A constant group stands in when no group columns are given, so the
    # one-row width table joins on a key instead of as a cross product.
    keys = groups or ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    counted = (base.where(F.col(value_col).isNotNull())
               .groupBy(*keys, F.col(value_col).cast("double").alias("_v"))
               .agg(F.count(F.lit(1)).alias("_n")))
    if width is None:
        ranges = counted.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        widths = ranges.select(*keys, _round_width(F.col("_lo"), F.col("_hi"), start, max_bins).alias("_w"))
        sized = counted.join(widths, keys)
    else:
        given = Decimal(str(width))
        if given <= 0:
            raise ValueError("width must be positive")
        exponent = given.as_tuple().exponent
        sized = counted.withColumn("_w", F.struct(F.lit(float(given.scaleb(-exponent))).alias("digits"),
                                                  F.lit(exponent).alias("exponent")))
    w, k = F.col("_w"), F.col("_k")
    return (sized.groupBy(*keys, "_w", _bin(F.col("_v"), w, start).alias("_k"))
            .agg(F.sum("_n").cast("bigint").alias("n"))
            .select(*groups, _edge(F.lit(1.0), w, Decimal(0)).alias("width"), _edge(k, w, start).alias("bin_start"),
                    _edge(k + 1, w, start).alias("bin_end"), "n"))


__all__ = ["histogram"]
