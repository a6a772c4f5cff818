"""Top-k selections, first rows per key and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.stats import exact_sum


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` plans as a top-k (each task keeps its own best ``k``,
    then one merge), so no full sort or shuffle of the input happens; the rank
    is numbered over the at most ``k`` rows that remain.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group with a rank restarting at 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group and a
    group holding a third of all rows does not land on one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (a sort-based dedupe)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rn", F.row_number().over(w))
            .where(F.col("_first_rn") == 1).drop("_first_rn"))


def best_by_key(df: DataFrame, keys: Sequence[str], rank_struct: Column,
                value_cols: Sequence[str]) -> DataFrame:
    """One row per key holding the values of its row with the largest ``rank_struct``.

    Rows tied on the rank keep the one with the largest values (nulls
    lowest), so the choice is the same on every run.  An aggregate rather
    than a window: it combines partially in each task before the shuffle, so
    hot keys stay cheap.
    """
    picked = F.max(F.struct(rank_struct.alias("_rank"),
                            *[F.col(c) for c in value_cols])).alias("_best")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                         for c in value_cols])


def share_of_total(df: DataFrame, count_col: str, within: Sequence[str] = (),
                   share_col: str = "share") -> DataFrame:
    """``count / sum(count)`` within ``within`` groups, on already aggregated rows."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def order_by_total(df: DataFrame, label: str, value: str, total_col: str = "total",
                   position_col: str = "position", count_col: str = "n") -> DataFrame:
    """Labels ordered by the sum of ``value`` over their ``n`` rows, smallest total first.

    This is the stacked view of a bar chart: rows sharing a label (titles
    with the same name) add up into one bar.  The aggregate combines inside
    each task; the ordering runs over one row per label.
    """
    totals = df.groupBy(label).agg(exact_sum(value).alias(total_col), F.count(F.lit(1)).alias(count_col))
    w = Window.orderBy(F.col(total_col).asc(), F.col(label).asc())
    return totals.withColumn(position_col, F.row_number().over(w) - 1)


def first_n_flag(df: DataFrame, col: str, n: int, flag_col: str = "is_default") -> DataFrame:
    """Flag the first ``n`` distinct values of ``col`` in code-point order.

    The first ``n`` are taken with a top-k (each task keeps its own ``n``), and
    that table of at most ``n`` rows is broadcast back, so no task ever holds
    all the values.
    """
    firsts = (df.select(col).where(F.col(col).isNotNull()).distinct()
              .orderBy(F.col(col).asc()).limit(n).withColumn(flag_col, F.lit(True)))
    return (df.join(F.broadcast(firsts), col, "left")
            .withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False))))


__all__ = ["top_k", "top_k_per_group", "first_by_key", "best_by_key", "share_of_total",
           "order_by_total", "first_n_flag"]
