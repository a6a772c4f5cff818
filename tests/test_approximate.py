"""Approximate queries stay within their stated error against exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from reelframe.jobs import JOBS
from reelframe.plans.inputs import Catalog


def _rank_ok(values, answer, p, tol=0.01):
    """``answer`` is a value whose 1-based rank is within tol*n of ceil(p*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo, hi = target - tol * n, target + tol * n
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(lo <= r <= hi for r in ranks)


def test_rating_quantiles_within_rank_bound(spark, sf001):
    titles = Catalog(spark, sf001).titles().where(F.col("titleType").isNotNull())
    by_type = defaultdict(list)
    for r in titles.select("titleType", "averageRating").collect():
        by_type[r[0]].append(r[1])
    got = JOBS["approx_rating_quantiles"](spark, sf001).collect()
    assert len(got) == 5 * len(by_type)
    for r in got:
        assert r["n_titles"] == len(by_type[r["title_type"]])
        assert _rank_ok(by_type[r["title_type"]], r["rating"], r["p"]), r


def test_episode_median_within_rank_bound(spark, sf001):
    ratings = Catalog(spark, sf001).ratings().where(F.col("episode_averageRating").isNotNull())
    by_name = defaultdict(list)
    for r in ratings.select("series_primaryTitle", "episode_averageRating").collect():
        by_name[r[0]].append(r[1])
    got = JOBS["approx_episode_rating_median"](spark, sf001).collect()
    assert len(got) == len(by_name)
    for r in got:
        assert r["n_episodes"] == len(by_name[r["series"]])
        assert _rank_ok(by_name[r["series"]], r["median_rating"], 0.5), r


def test_distinct_titles_per_genre(spark, sf001):
    titles = Catalog(spark, sf001).titles()
    exact = {r["genre"]: r["n"] for r in
             titles.select(F.explode(F.split("genres", ",")).alias("genre"), "tconst")
             .groupBy("genre").agg(F.countDistinct("tconst").alias("n")).collect()}
    got = {r["genre"]: r["n_titles"] for r in
           JOBS["approx_distinct_titles_per_genre"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        if n < 1000:
            assert got[genre] == n, genre
        else:
            assert abs(got[genre] - n) <= 0.05 * n, genre
