"""Rating outliers found while the feed lands, in several runs, as in the whole feed."""

import datetime as dt
import os
import random

from reelframe.sources.readers import FEED_SCHEMA
from reelframe.streaming.feed_stream import feed_stream
from reelframe.streaming.rating_alerts import rating_outliers, settled_outliers, stream_rating_outliers

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def feed(rng, n):
    """Made-up reports of few titles, in order of arrival; some come late or twice."""
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=rng.randrange(24 * 150))
        late = dt.timedelta(hours=rng.choice([0, 0, 0, 1, 30, 240, 241]))
        rating = rng.choice([7.0, 7.1, 7.2, 7.4, 6.7, 9.0, None])
        rows += [(i, rng.choice("aaaabc"), rating, 10, at, at + late)] * rng.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda r: r[5])


def test_stream_emits_each_outlier_once_over_several_runs(spark, scratch_dir):
    rows = feed(random.Random(5), 900)
    landing, table, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "table", "checkpoint"))
    whole = {tuple(r) for r in rating_outliers(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    counts = []
    for i in range(0, len(rows), 400):
        part = rows[i:i + 400] + rows[max(0, i - 5):i]      # the last reports come again
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = [tuple(r) for r in stream_rating_outliers(spark, landing, table, checkpoint).collect()]
        assert len(got) == len(set(got)) and set(got) <= whole
        counts.append(len(got))
    assert 0 < counts[0] < counts[-1]
    last = (rows[-1][5] - dt.timedelta(days=10, seconds=2)).replace(tzinfo=None)
    assert {r for r in whole if r[2] <= last} <= set(got)


def test_state_does_not_grow_with_the_number_of_titles(spark, scratch_dir):
    # Made-up reports: 2,000 titles with one report each, all within one block of 30 days.
    rows = [(i, f"t{i}", 7.0, 10, START, START) for i in range(2000)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    found = settled_outliers(feed_stream(spark, f"{scratch_dir}/landing"), buckets=4)
    query = (found.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    # Four buckets in the reports' own block and in the next one.
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 8
