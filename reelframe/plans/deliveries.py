"""Loading a whole delivery of text files into the clean tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.inputs import Catalog
from reelframe.sources.sinks import path_exists


def load_text_delivery(spark: SparkSession, titles: Sequence[str], links: Sequence[str],
                       ratings: Sequence[str], missing_ok: bool = False,
                       line_breaks: bool = True) -> DataFrame:
    """Load CSV and tab-separated files into the three clean tables and report on them.

    Files are told apart by their suffix and their columns matched by name.
    Returns one row per table: its name, the shards read, the rows delivered,
    and of those the rows loaded and the rows set aside.  The clean tables and
    the rows set aside are written, and later jobs over the same files read
    them.  A missing shard stops the load; with ``missing_ok`` it counts as empty.
    Without ``line_breaks`` in the cells, large files are split over tasks.
    """
    cat = Catalog(spark, titles=titles, links=links, ratings=ratings, missing_ok=missing_ok, line_breaks=line_breaks)
    tables = [("titles", cat.raw_titles, cat.titles, cat.title_quarantine),
              ("episode_links", cat.raw_links, cat.links, cat.link_quarantine),
              ("episode_ratings", cat.raw_ratings, cat.ratings, None)]
    report = [(name, sum(path_exists(spark, path) for path in cat.paths[name]), raw().count(), clean().count(),
               set_aside().count() if set_aside else 0) for name, raw, clean, set_aside in tables]
    return spark.createDataFrame(
        report, "table_name string, n_files bigint, n_rows bigint, n_clean bigint, n_set_aside bigint")


def season_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows and distinct episode numbers per season of loaded tables; no season is one of its own."""
    counts = [table.groupBy(F.lit(name).alias("table_name"), F.col("seasonNumber").alias("season")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("episodeNumber").alias("n_episodes")) for name, table in tables]
    return reduce(DataFrame.unionByName, counts)
