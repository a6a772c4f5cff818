"""Feeds merged one after another equal one merge of all reports."""

import pytest
from pyspark.sql import functions as F

from reelframe.plans import feed, publish, title_store
from reelframe.plans.inputs import Catalog
from reelframe.plans.quality import deduped_titles_table
from reelframe.sources.sinks import data_files
from tests.compare import assert_same_rows


def test_every_month_equals_a_merge_of_all_reports_so_far(spark, sf0001, scratch_dir):
    cat = Catalog(spark, sf0001)
    store = title_store.TitleStore(spark, scratch_dir)
    store.create(deduped_titles_table(cat))
    report = title_store.merge_monthly_feeds(store, cat.feed().where("arrived_at < '2026-04-01'")).collect()
    states = store.states()
    assert states == ["start", "2026-01", "2026-02", "2026-03"] and len(report) == 21
    before = {"titles": deduped_titles_table(cat).withColumn("updated_at", F.lit(None).cast("timestamp"))}
    before |= {name: df for name, df, _ in [*publish.ratings_tables(before["titles"]), *publish.trends_tables(before["titles"])]}
    old = {name: set(map(tuple, df.collect())) for name, df in before.items()}
    for state in states[1:]:
        reports = cat.feed().where(F.date_format("arrived_at", "yyyy-MM") <= state)
        titles = feed.upsert_title_ratings(deduped_titles_table(cat), feed.latest_title_ratings(reports))
        assert_same_rows(store.titles(state).toPandas(), titles.toPandas(), state)
        charts = [*publish.ratings_tables(titles), *publish.trends_tables(titles)]
        new = {name: set(map(tuple, df.collect())) for name, df in [("titles", titles), *[c[:2] for c in charts]]}
        got = {r.output: (r.n_rows, r.n_changed) for r in report if f"{r.month:%Y-%m}" == state}
        assert got == {name: (len(rows), len(rows - old[name])) for name, rows in new.items()}
        old = new
    unknown = feed.unknown_feed_titles(deduped_titles_table(cat), feed.latest_title_ratings(
        cat.feed().where(F.date_format("arrived_at", "yyyy-MM") == states[2])))
    assert_same_rows(store.rejects(states[2]).toPandas(), unknown.drop("n_reports").toPandas(), "rejects")


# Made-up titles and reports.
@pytest.fixture()
def store(spark, scratch_dir):
    store = title_store.TitleStore(spark, f"{scratch_dir}/store")
    store.create(spark.createDataFrame(
        [(f"t{i}", "movie", f"Film {i}", 2000, 90.0, "Drama", 5.0, 6000) for i in range(40)],
        "tconst string, titleType string, primaryTitle string, startYear int, runtimeMinutes double, genres string, "
        "averageRating double, numVotes bigint"), buckets=8)
    return store


def _reports(spark, *rows):
    return spark.createDataFrame(
        [(i, t, r, v, f"2026-01-{seen:02d}", f"2026-01-{came:02d}") for i, t, r, v, seen, came in rows],
        "update_id bigint, tconst string, averageRating double, numVotes bigint, seen string, came string").select(
        "update_id", "tconst", "averageRating", "numVotes", F.to_timestamp("seen").alias("observed_at"),
        F.to_timestamp("came").alias("arrived_at"))


def _values(store, title, state=None):
    return tuple(store.titles(state).where(F.col("tconst") == title).select("averageRating", "numVotes").first())


def test_values_stay_where_a_later_feed_is_silent_or_late(spark, store):
    store.merge(_reports(spark, (1, "t1", 7.0, 7000, 10, 10), (2, "t2", 8.0, None, 10, 10)), "first")
    store.merge(_reports(spark, (3, "t1", None, 7100, 12, 12), (4, "t2", 3.0, 1, 5, 13), (5, "gone", 1.0, 1, 5, 13)), "second")
    assert _values(store, "t1") == (7.0, 7100) and _values(store, "t2") == (8.0, 1)
    assert _values(store, "t1", "first") == (7.0, 7000) and _values(store, "t1", "start") == (5.0, 6000)
    assert [r.tconst for r in store.rejects().collect()] == ["gone"]


def test_only_changed_parts_are_written(spark, store):
    one = _reports(spark, (1, "t1", 7.0, 7000, 10, 10))
    assert {r.output: r.n_changed for r in store.merge(one, "first").collect()}["titles"] == 1
    start, first = store._manifest("start"), store._manifest("first")
    assert sum(start["titles"][b] != first["titles"][b] for b in start["titles"]) == 1
    assert first["charts"]["year_options"] == start["charts"]["year_options"]
    assert first["charts"]["top_titles"] != start["charts"]["top_titles"]
    assert {r.n_changed for r in store.merge(one, "again").collect()} == {0}
    again = store._manifest("again")
    assert (again["titles"], again["charts"]) == (first["titles"], first["charts"])


def test_merged_rows_are_written_once(spark, store, monkeypatch):
    monkeypatch.setattr(type(store.titles()), "checkpoint", lambda *_: 1 / 0)
    store.merge(_reports(spark, *[(i, f"t{i}", 7.0, 7000, 10, 10) for i in range(45)]), "first")
    folders = set(store._manifest()["titles"].values())
    assert all(len(data_files(spark, [folder])) == 1 for folder in folders)
    assert store.titles().where("averageRating = 7").count() == 40 and store.rejects().count() == 5


def test_a_failed_merge_leaves_the_state_before_it(spark, store, monkeypatch):
    monkeypatch.setattr(title_store, "changed_rows", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge(_reports(spark, (1, "t1", 7.0, 7000, 10, 10)), "first")
    assert store.states() == ["start"] and _values(store, "t1") == (5.0, 6000)
