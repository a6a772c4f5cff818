"""Folder deliveries, odd numbers and jobs that start together."""

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from reelframe.functions.stats import exact_mean, exact_mean_of_counted
from reelframe.plans.trends_page import year_options
from reelframe.sources.sinks import fingerprint, materialize
from reelframe.streaming.feed_stream import run_stream_latest_ratings
from reelframe.streaming.ingest import run_ingest_episode_ratings_stream


def test_streams_read_folders_whatever_the_file_times(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/rating_updates.parquet")
    for name in ("episode_ratings", "rating_updates"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartitionByRange(
            3, "arrived_at" if name == "rating_updates" else "seasonNumber").write.parquet(f"{scratch_dir}/{name}.parquet")
        parts = sorted(f for f in os.listdir(f"{scratch_dir}/{name}.parquet") if f.startswith("part-"))
        for age, part in enumerate(parts):
            os.utime(f"{scratch_dir}/{name}.parquet/{part}", (1.7e9 - age * 9e5,) * 2)
    assert (run_ingest_episode_ratings_stream(spark, scratch_dir).count()
            == spark.read.parquet(f"{sf0001}/episode_ratings.parquet").count())
    latest = run_stream_latest_ratings(spark, scratch_dir)
    assert latest.count() == feed.select("tconst").distinct().count()
    assert latest.agg(F.sum("n_reports")).first()[0] == feed.select("update_id").distinct().count()


def test_jobs_that_start_together_read_whole_tables(spark, scratch_dir):
    def build(_):
        return materialize(spark.range(5000).repartition(4), f"{scratch_dir}/table").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(build, range(8))) == [5000] * 8


def test_a_replaced_part_file_changes_the_fingerprint(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    os.makedirs(f"{path}/sub")
    open(f"{path}/sub/a", "w").write("one")
    before = fingerprint(spark, [path])
    open(f"{path}/sub/a", "w").write("two")
    os.utime(f"{path}/sub/a", (1e9, 1e9))
    assert fingerprint(spark, [path]) != before


def test_ratings_out_of_range_do_not_stop_a_mean(spark):
    rows = spark.createDataFrame([("a", 7.1), ("a", 7.2), ("b", 1e20), ("b", 3.0), ("c", None)], "k string, v double")
    got = {r.k: r.m for r in rows.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert got == {"a": 7.15, "b": 5e19, "c": None}
    counted = rows.withColumn("n", F.lit(2)).groupBy("k").agg(exact_mean_of_counted("v", "n").alias("m"))
    assert {r.k: r.m for r in counted.collect()} == got


def test_a_stray_year_does_not_make_one_array(spark):
    years = year_options(spark.createDataFrame([(1990,), (30_001_990,)], "startYear int"))
    assert years.agg(F.count("*"), F.min("year"), F.max("year")).first()[:] == (30_000_001, 1990, 30_001_990)
