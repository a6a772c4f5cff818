"""Laws that hold for any input: sums, pair counts, and invariance to row order and sharding.

Inputs are generated for the tests (hypothesis or random rows); none of them is real data.
"""

import os
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelframe.functions.labels import type_label, type_of_label
from reelframe.operators.ranking import order_by_total
from reelframe.plans import episodes_page as E
from reelframe.plans import ratings_page as R
from reelframe.plans.inputs import Catalog
from tests.compare import assert_same_rows

GENRES = ["Action", "Drama", "Comedy", "Music", "Musical", "drama", "Sci-Fi"]

title_rows = st.lists(
    st.tuples(st.sampled_from(["movie", "tvSeries", "short", None]),
              st.integers(1990, 1995),
              st.lists(st.sampled_from(GENRES), min_size=1, max_size=3).map(",".join),
              st.sampled_from([1.0, 2.0, 5.5, 7.05, 7.1, 8.0, 9.9, 10.0, 11.2])),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=title_rows)
def test_histogram_and_share_laws(spark, rows):
    df = spark.createDataFrame(
        [(f"t{i}", t, y, g, r) for i, (t, y, g, r) in enumerate(rows)],
        "tconst string, titleType string, startYear int, genres string, averageRating double")
    hist = R.rating_histogram(df).collect()
    assert sum(r["n_titles"] for r in hist) == len(rows)
    assert all(r["bin_start"] < r["bin_end"] for r in hist)
    assert len(hist) <= 20
    shares = R.genre_share(df, band="1.0 - 2.0", genres=["Action", "Drama", "Comedy"]).collect()
    if shares:
        assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    counts = R.rating_band_counts(df).collect()
    assert sum(r["n_titles"] for r in counts) == len(rows)


def test_segments_are_one_fewer_than_episodes(spark, sf001):
    cat = Catalog(spark, sf001)
    catalog = cat.series_catalog()
    per = (E.rated_episodes(cat.ratings(), catalog).groupBy("series", "season")
           .agg(F.count(F.lit(1)).alias("n")))
    seg = (E.episode_segments(cat.ratings(), catalog).groupBy("series", "season")
           .agg(F.count(F.lit(1)).alias("s")))
    joined = per.join(seg, ["series", "season"], "left").fillna(0, ["s"])
    assert joined.where(F.col("s") != F.col("n") - 1).count() == 0


def test_results_do_not_depend_on_row_order_or_sharding(spark, sf0001, scratch_dir):
    rows = pq.read_table(os.path.join(sf0001, "episode_ratings.parquet")).to_pylist()
    random.Random(5).shuffle(rows)
    import pyarrow as pa
    shards = []
    for i in range(3):
        part = pa.Table.from_pylist(rows[i::3])
        path = os.path.join(scratch_dir, f"ratings-{i}.parquet")
        pq.write_table(part, path)
        shards.append(path)
    base = Catalog(spark, sf0001)
    resharded = Catalog(spark, sf0001, ratings=shards)
    for build in (lambda c: E.rated_episodes(c.ratings(), c.series_catalog()),
                  lambda c: E.episode_segments(c.ratings(), c.series_catalog()),
                  lambda c: E.season_rating_summary(c.ratings())):
        a = build(base).toPandas()
        b = build(resharded).repartition(7).toPandas()
        assert_same_rows(b[a.columns], a, "resharded")


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("movie",), ("tvSeries",), ("short",), (None,)], "t string")
    out = df.select("t", type_of_label(type_label("t")).alias("back")).collect()
    assert all(r["t"] == r["back"] for r in out)


def test_order_by_total_stacks_shared_labels(spark):
    df = spark.createDataFrame([("Twin", 5), ("Twin", 7), ("Solo", 10), ("Other", 1)],
                               "title string, votes int")
    out = order_by_total(df, "title", "votes").orderBy("position").collect()
    assert [(r["title"], r["total"]) for r in out] == [("Other", 1), ("Solo", 10), ("Twin", 12)]
