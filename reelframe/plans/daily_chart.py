"""The chart of top titles of every day, from the rating feed.

A title's rating and votes hold from the day they were reported until the next
day that changes them.  Repeating them for every day between would take titles
times days in rows.  Instead, each such period is cut into blocks of 1, 2, 4, 8...
days, at most two of each length, and every block keeps its own best titles.  A
day's chart is the best of the few blocks that hold the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.operators.ranking import top_k_per_group
from reelframe.plans.feed import last_non_null
from reelframe.plans.inputs import Catalog
from reelframe.plans.quality import deduped_titles_table

CHART_SCHEMA = ("day date, rank int, tconst string, title string, rating double, votes bigint, "
                "previous_rank int, days_in_chart int")


def rating_periods(titles: DataFrame, reports: DataFrame, first: int, last: int) -> DataFrame:
    """From which day to which (exclusive) each title had which rating and votes.

    Days count from 1970-01-01.  Each title starts with its own values.
    """
    day = F.unix_date(F.to_date("observed_at"))
    daily = (reports.join(titles.select("tconst"), "tconst", "left_semi").groupBy("tconst", day.alias("day"))
             .agg(last_non_null("averageRating").alias("rating"), last_non_null("numVotes").alias("votes")))
    own = titles.select("tconst", F.lit(first - 1).alias("day"), F.col("averageRating").alias("rating"),
                        F.col("numVotes").alias("votes"))
    # A title has at most one row for each day here, however many reports it got.
    w = Window.partitionBy("tconst").orderBy("day")
    return (own.unionByName(daily)
            .select("tconst", F.greatest("day", F.lit(first)).alias("start"),
                    F.coalesce(F.lead("day").over(w), F.lit(last + 1)).alias("stop"),
                    F.last("rating", ignorenulls=True).over(w).alias("rating"),
                    F.last("votes", ignorenulls=True).over(w).alias("votes"))
            .where(F.col("start") < F.col("stop")))


def day_blocks(start: Column, stop: Column, levels: int) -> Column:
    """The days from ``start`` to ``stop`` (exclusive, from 0) as blocks: structs of ``size`` and ``block``.

    Block b of size n holds the n days from b * n on.
    """
    blocks = []
    for level in range(levels):
        size = 1 << level
        # The whole blocks of this length inside the period; larger ones take all but the odd ones at its ends.
        a, b = F.ceil(start / size).cast("int"), F.floor(stop / size).cast("int")
        blocks += [F.when((a < b) & (a % 2 == 1), F.struct(F.lit(size).alias("size"), a.alias("block"))),
                   F.when((a + a % 2 < b) & (b % 2 == 1), F.struct(F.lit(size).alias("size"), (b - 1).alias("block")))]
    return F.array_compact(F.array(*blocks))


def daily_top_titles(titles: DataFrame, reports: DataFrame, title_type: str = "movie", min_votes: int = 5000,
                     k: int = 30) -> DataFrame:
    """The ``k`` best titles of one type on every UTC day of the feed, breaks in reporting included.

    ``titles`` holds each id once and ``reports`` each report once.  A title
    counts with the last rating and votes reported by the end of the day, or
    else with its own.  ``previous_rank`` is its place the day before, and
    ``days_in_chart`` counts its days in the chart so far.
    """
    spark = titles.sparkSession
    days = reports.select(F.unix_date(F.to_date("observed_at")).alias("day")).agg(F.min("day"), F.max("day")).first()
    if days[0] is None:
        return spark.createDataFrame([], CHART_SCHEMA)
    first, last = days
    levels = (last - first + 1).bit_length()
    best = [F.col("rating").desc(), F.col("votes").desc(), F.col("tconst").asc()]
    periods = rating_periods(titles.where(F.col("titleType") == title_type), reports, first, last)
    blocks = (periods.where(F.col("votes") >= min_votes)
              .select("tconst", "rating", "votes", F.inline(
                  day_blocks(F.col("start") - first, F.col("stop") - first, levels))))
    block_days = F.sequence(F.col("block") * F.col("size"), (F.col("block") + 1) * F.col("size") - 1)
    charts = top_k_per_group(
        top_k_per_group(blocks, ["size", "block"], best, k)
        .select("tconst", "rating", "votes", F.explode(block_days).alias("n")), ["n"], best, k)
    # From here on there are at most k rows a day.
    w = Window.partitionBy("tconst").orderBy("n")
    placed = charts.select(
        F.date_from_unix_date(F.col("n") + first).alias("day"), "rank", "tconst", "rating", "votes",
        F.when(F.lag("n").over(w) == F.col("n") - 1, F.lag("rank").over(w)).alias("previous_rank"),
        F.row_number().over(w).alias("days_in_chart"))
    names = titles.select("tconst", F.col("primaryTitle").alias("title"))
    return placed.join(names, "tconst").select(
        "day", "rank", "tconst", "title", "rating", "votes", "previous_rank", "days_in_chart")


def run_daily_top_titles(spark: SparkSession, data_dir: str, title_type: str = "movie", min_votes: int = 5000,
                         k: int = 30) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return daily_top_titles(deduped_titles_table(cat), cat.feed(), title_type, min_votes, k)
