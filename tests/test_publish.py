"""Publishing jobs write tables that read back equal to their queries."""

import os

from pyspark.sql import functions as F

from reelframe.plans import episodes_page, publish, ratings_page, trends_page
from reelframe.plans.inputs import Catalog
from reelframe.sources.sinks import read_table
from tests.compare import assert_same_rows


def _check(spark, out_dir, name, query_df):
    written = read_table(spark, os.path.join(out_dir, name), query_df.columns)
    assert_same_rows(written.toPandas(), query_df.toPandas(), name)


def test_ratings_and_trends_pages(spark, sf0001, scratch_dir):
    cat = Catalog(spark, sf0001)
    titles = cat.titles()
    out = os.path.join(scratch_dir, "ratings")
    counts = {r["output"]: r["n_rows"] for r in publish.publish_ratings_page(cat, out).collect()}
    assert set(counts) == {"rating_histogram", "genre_share", "top_titles"}
    _check(spark, out, "rating_histogram", ratings_page.rating_histogram(titles))
    _check(spark, out, "genre_share", ratings_page.genre_share(titles))
    _check(spark, out, "top_titles", ratings_page.top_titles(titles))
    assert counts["top_titles"] == ratings_page.top_titles(titles).count()

    out = os.path.join(scratch_dir, "trends")
    counts = {r["output"]: r["n_rows"] for r in publish.publish_trends_page(cat, out).collect()}
    assert counts["year_options"] == trends_page.year_options(titles).count()
    _check(spark, out, "genre_trend", trends_page.genre_trend(titles))


def test_episodes_page(spark, sf0001, scratch_dir):
    cat = Catalog(spark, sf0001)
    titles, links, ratings = cat.titles(), cat.links(), cat.ratings()
    out = os.path.join(scratch_dir, "episodes")
    counts = {r["output"]: r["n_rows"] for r in publish.publish_episodes_page(cat, out).collect()}
    assert len(counts) == 5
    catalog = episodes_page.series_catalog(titles, links, ratings)
    _check(spark, out, "series_catalog", catalog)
    _check(spark, out, "rated_episodes", episodes_page.rated_episodes(ratings, catalog))
    _check(spark, out, "episode_segments", episodes_page.episode_segments(ratings, catalog))
    read = publish.read_published(spark, out, "series_catalog")
    assert read.columns == catalog.columns
    assert_same_rows(read.toPandas(), catalog.toPandas(), "series_catalog")
    name = catalog.first()["series"]
    assert [r["series"] for r in publish.read_published(spark, out, "series_catalog", name).collect()] == [name]
    assert os.path.isdir(os.path.join(out, "rated_episodes"))
    folders = os.listdir(os.path.join(out, "rated_episodes"))
    assert any(d.startswith("series_bucket=") for d in folders)
    assert all(len(d) < 30 for d in folders)


def test_ordered_episodes_lie_in_runs_of_buckets(spark):
    # Made-up series, two episodes each.
    ratings = spark.range(4000).selectExpr(
        "concat('Series ', id % 2000) series_primaryTitle", "1 seasonNumber", "int(id div 2000) episodeNumber",
        "7.0D episode_averageRating", "id episode_numVotes")
    catalog = ratings.selectExpr("series_primaryTitle series").distinct()
    rows = episodes_page.episode_sequence(ratings, catalog, num_partitions=4)
    places = rows.select(publish.series_bucket(), F.spark_partition_id()).distinct().count()
    assert rows.count() == 4000 and places < episodes_page.SERIES_BUCKETS + 4
