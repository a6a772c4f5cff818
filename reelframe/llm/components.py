"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (integer columns ``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node it is linked to,
    directly or through others.  Smallest nodes have no row of their own.
    Links are rewired in turn to each node's smallest neighbour and to the
    smallest smaller neighbour (alternating star contraction), which takes a
    number of passes that grows with the logarithm of the graph's size.  Every
    pass is a grouped minimum and a join, so no component meets in one task.
    """
    a, b = F.col("a"), F.col("b")
    stars = settle(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(a.alias("node"), b.alias("component"))
        seen = state
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        wide = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").select(F.explode(F.array(
            F.struct(a.alias("a"), F.col("least").alias("b")),
            F.struct(b.alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        stars = settle(near.where(a != b).distinct())
