"""Plan shape: pushdown, top-k plans, no Python in the hot path, bounded broadcasts."""

import pytest
from pyspark.sql import functions as F

from reelframe.plans import episodes_page, ratings_page, trends_page
from reelframe.plans.inputs import Catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def cat(spark, sf0001):
    return Catalog(spark, sf0001)


def test_type_filter_prunes_partitions_and_columns(cat):
    df = ratings_page.top_titles(cat.titles(), title_type="tvSeries")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(titleType" in plan and "tvSeries" in plan
    assert "runtimeMinutes" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_query_plans(cat):
    titles, links, ratings = cat.titles(), cat.links(), cat.ratings()
    catalog = episodes_page.series_catalog(titles, links, ratings)
    for df in (trends_page.genre_trend(titles), ratings_page.genre_share(titles),
               ratings_page.rating_histogram_by_type(titles),
               episodes_page.episode_segments(ratings, catalog)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_explicit_genres_trend_has_no_join(cat):
    df = trends_page.genre_trend(cat.titles(), genres=["Drama", "Comedy"])
    assert "Join" not in _optimized(df)


def test_top_k_per_group_limits_before_the_shuffle(cat):
    df = ratings_page.top_titles_by_type(cat.titles())
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_sequence_broadcast_is_bounded_by_partitions(cat):
    titles, links, ratings = cat.titles(), cat.links(), cat.ratings()
    catalog = episodes_page.series_catalog(titles, links, ratings)
    df = episodes_page.rated_episodes(ratings, catalog)
    plan = _plan(df)
    # The range-partitioned rows are read back from their checkpoint, and the
    # per-partition boundary table is the only broadcast built from them.
    assert "_seq_part" in plan and "BroadcastHashJoin" in plan
    assert df.where(F.col("position") < 0).count() == 0
