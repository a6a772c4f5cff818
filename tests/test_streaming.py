"""Streaming jobs: restarts neither lose nor repeat data; results equal batch answers."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelframe.plans import feed as feed_plans
from reelframe.plans.inputs import Catalog
from reelframe.streaming import feed_stream, ingest
from tests.compare import assert_same_rows


def _split_parquet(src, dest_dir, n_parts, prefix, sort_by=None):
    """Cut one Parquet file into ``n_parts`` files, optionally in ``sort_by`` order."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // n_parts)
    paths = []
    for i in range(n_parts):
        part = table.slice(i * step, step)
        path = os.path.join(dest_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_ingest_survives_restart_without_loss_or_repeats(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    parts = _split_parquet(os.path.join(sf0001, "episode_ratings.parquet"), staged, 3, "shard")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    # Two shards land, the job runs and stops; the third lands and the job restarts.
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    first = ingest.ingest_episode_ratings(spark, landing, table, ckpt, max_files_per_trigger=1)
    n_first = first.count()
    os.link(parts[2], os.path.join(landing, os.path.basename(parts[2])))
    ingest.ingest_episode_ratings(spark, landing, table, ckpt)
    again = ingest.ingest_episode_ratings(spark, landing, table, ckpt)
    batch = Catalog(spark, sf0001).ratings()
    assert n_first < batch.count()
    assert_same_rows(again.toPandas(), batch.toPandas(), "ingest")


def test_latest_ratings_stream_equals_batch(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "feed")
    os.makedirs(landing)
    src = os.path.join(sf0001, "rating_updates.parquet")
    parts = _split_parquet(src, landing, 4, "feed", sort_by=[("arrived_at", "ascending")])
    # Redeliver a slice of already-sent reports as exact copies in a later file.
    pq.write_table(pq.read_table(parts[0]).slice(0, 25), os.path.join(landing, "feed-999.parquet"))
    table, ckpt = os.path.join(scratch_dir, "latest"), os.path.join(scratch_dir, "ckpt")
    late = os.path.join(scratch_dir, "late.parquet")
    os.rename(parts[1], late)
    feed_stream.stream_latest_ratings(spark, landing, table, ckpt, max_files_per_trigger=2)
    # The job stopped after writing its last batch but before noting it: that batch comes again.
    commits = os.path.join(ckpt, "state", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    os.rename(late, parts[1])
    streamed = feed_stream.stream_latest_ratings(spark, landing, table, ckpt)
    batch = feed_plans.latest_title_ratings(Catalog(spark, sf0001).feed())
    assert_same_rows(streamed.select(*batch.columns).toPandas(), batch.toPandas(), "latest")


def test_hourly_counts_stream_emits_closed_hours_once(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "feed")
    os.makedirs(landing)
    src = os.path.join(sf0001, "rating_updates.parquet")
    _split_parquet(src, landing, 3, "feed", sort_by=[("arrived_at", "ascending")])
    table, ckpt = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ckpt")
    emitted = feed_stream.hourly_update_counts(spark, landing, table, ckpt, max_files_per_trigger=1)
    rerun = feed_stream.hourly_update_counts(spark, landing, table, ckpt)
    assert emitted.count() == rerun.count()
    assert rerun.count() == rerun.select("window_start").distinct().count()
    reports = spark.read.parquet(src)
    batch = feed_stream.hourly_counts_batch(reports)
    closed = batch.join(rerun.select("window_start"), "window_start", "left_semi")
    assert_same_rows(rerun.select(*batch.columns).orderBy("window_start").toPandas(),
                     closed.orderBy("window_start").toPandas(), "hours")
    last_open = batch.agg(F.max("window_start")).first()[0]
    assert rerun.where(F.col("window_start") == last_open).count() == 0


def test_hours_are_whole_when_files_land_out_of_order(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "rating_updates.parquet")
    os.makedirs(folder)
    parts = _split_parquet(os.path.join(sf0001, "rating_updates.parquet"), folder, 4, "part",
                           sort_by=[("arrived_at", "ascending")])
    for age, part in enumerate(parts):
        os.utime(part, (1.7e9 - age * 1000,) * 2)
    got = feed_stream.run_hourly_update_counts_stream(spark, scratch_dir)
    expected = feed_stream.hourly_counts_batch(spark.read.parquet(folder))
    assert_same_rows(got.toPandas(), expected.toPandas(), "hours")


def test_ingest_reads_csv_landing_files(spark, scratch_dir):
    # Made-up rating rows in a CSV landing file: a quoted name, a season written 2.0,
    # a missing episode number, empty rating and votes.
    landing = os.path.join(scratch_dir, "csv_landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("series_primaryTitle,seasonNumber,episodeNumber,episode_averageRating,episode_numVotes\n"
                 "Twin,1,1,7.0,1234\nTwin,2.0,\\N,,10\n\"Say \"\"Hi\"\"\",1,2,6.95,\n")
    with open(os.path.join(landing, "part-2.csv"), "w", encoding="utf-8") as fh:
        fh.write("seasonNumber,episode_numVotes,episode_averageRating,episodeNumber,series_primaryTitle\n3,20,8.0,4,Twin\n")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    out = ingest.ingest_episode_ratings(spark, landing, table, ckpt, fmt="csv")
    rows = sorted(out.collect(), key=lambda r: (r[0], r[1] or 0, r[2] or 0))
    assert [tuple(r) for r in rows] == [
        ('Say "Hi"', 1, 2, 6.95, None), ("Twin", 1, 1, 7.0, 1234), ("Twin", 2, None, None, 10), ("Twin", 3, 4, 8.0, 20)]
