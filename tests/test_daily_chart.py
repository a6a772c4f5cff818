"""Charts of single days, and the cutting of periods into blocks of days."""

import datetime as dt

from pyspark.sql import functions as F

from reelframe.plans.daily_chart import daily_top_titles, day_blocks
from reelframe.sources.readers import FEED_SCHEMA

TITLES = ("tconst string, titleType string, primaryTitle string, startYear int, runtimeMinutes double, "
          "genres string, averageRating double, numVotes bigint")


def at(day, hour=12):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_blocks_hold_each_day_of_a_period_once(spark):
    periods = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    size = F.col("size")
    got = (spark.createDataFrame(periods, "a int, b int")
           .select("a", "b", F.inline(day_blocks(F.col("a"), F.col("b"), 6)))
           .groupBy("a", "b").agg(F.sort_array(F.flatten(F.collect_list(
               F.sequence(F.col("block") * size, (F.col("block") + 1) * size - 1)))).alias("days"), F.count("*").alias("n")))
    rows = got.collect()
    assert len(rows) == len(periods)
    assert all(r.days == list(range(r.a, r.b)) and r.n <= 12 for r in rows)


def test_titles_keep_their_values_until_a_report_changes_them(spark):
    titles = spark.createDataFrame([("a", "movie", "A", 2000, None, "Drama", 8.0, 9000),
                                    ("b", "movie", "B", 2000, None, "Drama", 7.0, None),
                                    ("c", "short", "C", 2000, None, "Drama", 9.9, 9000)], TITLES)
    reports = spark.createDataFrame([(1, "b", 9.0, None, at(1), at(1)), (2, "b", None, 6000, at(3), at(3)),
                                     (3, "a", 5.0, 10, at(4), at(4)), (4, "a", 9.5, 9000, at(6), at(6)),
                                     (5, "x", 9.5, 9000, at(7), at(7))], FEED_SCHEMA)
    got = daily_top_titles(titles, reports).orderBy("day", "rank").collect()
    assert [(r.day.day, r.rank, r.title, r.rating, r.votes, r.previous_rank, r.days_in_chart) for r in got] == [
        (1, 1, "A", 8.0, 9000, None, 1), (2, 1, "A", 8.0, 9000, 1, 2),
        (3, 1, "B", 9.0, 6000, None, 1), (3, 2, "A", 8.0, 9000, 1, 3),
        (4, 1, "B", 9.0, 6000, 1, 2), (5, 1, "B", 9.0, 6000, 1, 3),
        (6, 1, "A", 9.5, 9000, None, 4), (6, 2, "B", 9.0, 6000, 1, 4),
        (7, 1, "A", 9.5, 9000, 1, 5), (7, 2, "B", 9.0, 6000, 2, 5)]
    assert daily_top_titles(titles, reports.limit(0)).count() == 0
