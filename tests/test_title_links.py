"""Episode ratings linked to ids, similar titles, rating history and year checks, worked out by hand."""

import datetime as dt

import pytest

from reelframe.plans.feed import title_rating_history
from reelframe.plans.title_links import link_episode_ratings, similar_titles
from reelframe.plans.trends_page import format_comparison


def test_ratings_find_their_episode_by_name_and_number(spark):
    titles = spark.createDataFrame([("s1", "Éva "), ("s1", "Éva "), ("s2", "Twins"), ("s3", "TWINS"), ("s4", None)],
                                   "tconst string, primaryTitle string")
    links = spark.createDataFrame([("e1", "s1", 1, 1), ("e1", "s1", 1, 1), (None, "s1", 1, 2), ("e2", "s2", 1, 1),
                                   ("e3", "s3", 1, 1), ("e4", "s4", 1, 1)],
                                  "episodeTconst string, parentTconst string, seasonNumber int, episodeNumber int")
    ratings = spark.createDataFrame([("éva", 1, 1), ("éva", 1, 1), ("Éva", 1, 2), ("twins", 1, 1), ("Éva", None, 1)],
                                    "series_primaryTitle string, seasonNumber int, episodeNumber int")
    got = sorted((tuple(r) for r in link_episode_ratings(ratings, titles, links).collect()), key=str)
    assert got == sorted([("éva", 1, 1, "matched", 1, "s1", "e1")] * 2 + [
        ("Éva", 1, 2, "unmatched", 0, None, None), ("twins", 1, 1, "ambiguous", 2, None, None),
        ("Éva", None, 1, "unmatched", 0, None, None)], key=str)


def test_similar_titles_leave_out_the_title_itself(spark):
    rows = [("a", "movie", "Drama,War", 7.0, 9000), ("b", "movie", "War,Drama", 8.0, 9000),
            ("c", "movie", "Drama", 9.0, 9000), ("d", "movie", "Drama", 9.5, 10), ("e", "short", "Drama", 9.0, 9000)]
    titles = spark.createDataFrame(
        rows, "tconst string, titleType string, genres string, averageRating double, numVotes long")
    got = {(r.tconst, r["rank"]): (r.similar_tconst, r.similarity) for r in similar_titles(titles, k=2).collect()}
    assert got == {("a", 1): ("b", 1.0), ("a", 2): ("c", 0.5), ("b", 1): ("a", 1.0), ("b", 2): ("c", 0.5),
                   ("c", 1): ("b", 0.5), ("c", 2): ("a", 0.5), ("d", 1): ("c", 1.0), ("d", 2): ("b", 0.5)}


def test_history_keeps_a_state_until_it_changes(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    reports = [(1, "t", None, 5, at(1)), (2, "t", 7.0, None, at(1, 2)), (3, "t", 7.0, 5, at(3)), (4, "t", 7.5, 5, at(4)),
               (5, "t", None, None, at(5)), (6, "t", 7.0, 5, at(9)), (7, "u", None, None, at(2))]
    df = spark.createDataFrame([(*r, r[4]) for r in reports], "update_id long, tconst string, averageRating double, "
                               "numVotes long, observed_at timestamp, arrived_at timestamp")
    got = sorted(tuple(r) for r in title_rating_history(df).collect())
    assert got == [("t", at(1), at(1, 2), None, 5), ("t", at(1, 2), at(4), 7.0, 5), ("t", at(4), at(9), 7.5, 5),
                   ("t", at(9), None, 7.0, 5), ("u", at(2), None, None, None)]


def test_a_year_range_that_misses_the_data_is_an_error(spark):
    titles = spark.createDataFrame([("movie", 1990, 7.0)], "titleType string, startYear int, averageRating double")
    assert format_comparison(titles, start=1990, min_count=1).count() == 1
    for years in ({"start": 1991}, {"end": 1989}, {"start": 3, "end": 2}):
        with pytest.raises(ValueError):
            format_comparison(titles, **years)
