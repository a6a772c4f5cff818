"""Warn of reports whose rating is far from a title's usual one, from the feed as a stream.

A report is compared with the median of the same title's reports of the 30 days
before it.  Reports may come up to ten days late, so each is judged once, when ten
days have passed since it was observed and nothing can change its median any more.

Reports are kept in the state store by blocks of 30 days.  A report goes to its own
block, where it is judged, and to the next one, where others look back on it.  So a
title with very many reports is spread over tasks, and a block's state goes when its
last report is judged.  Most titles have a few reports only, so a block is split by a
hash of the title into a fixed number of buckets, and a bucket's titles are judged in
one call.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelframe.session import work_dir
from reelframe.sources.readers import FEED_SCHEMA
from reelframe.streaming.feed_stream import _feed_path, feed_stream
from reelframe.streaming.ingest import landing_place

MIN_GAP = 0.3
MIN_REPORTS = 3
DAYS = 30
LATE_DAYS = 10
DAY = 86_400_000_000  # microseconds
# Ratings are compared as whole numbers of this unit, which is exact for ten decimals.
UNITS = 10**10
# Parts of a block.  A stream keeps their number as long as its checkpoint.
BUCKETS = 64

OUTLIER_SCHEMA = "update_id bigint, tconst string, observed_at timestamp, rating double, usual_rating double, n_recent bigint"
_FOUND_SCHEMA = "update_id bigint, tconst string, at bigint, rating double, usual_rating double, n_recent bigint"
_STATE_SCHEMA = "judged bigint, reports binary"
_REPORT = ["tconst", "update_id", "at", "units"]


def _counted(reports: DataFrame) -> DataFrame:
    """The reports that count: those with a rating that are not too late."""
    return reports.where(F.col("averageRating").try_cast("decimal(20,10)").isNotNull()
                         & (F.unix_micros("arrived_at") - F.unix_micros("observed_at") <= LATE_DAYS * DAY))


def _by_block(reports: DataFrame, days: int, buckets: int) -> DataFrame:
    """The reports that count, each in its own block and in the next one."""
    at = F.unix_micros("observed_at")
    units = (F.col("averageRating").try_cast("decimal(20,10)") * UNITS).cast("bigint")
    block = F.floor(at / (days * DAY)).cast("bigint")
    return _counted(reports).select("tconst", "update_id", "arrived_at", at.alias("at"), units.alias("units"),
                                    F.pmod(F.xxhash64("tconst"), F.lit(buckets)).alias("bucket"),
                                    F.explode(F.array(block, block + 1)).alias("block"))


def _judge(reports: pd.DataFrame, after: int, until: int, min_gap: float, min_reports: int, days: int) -> pd.DataFrame:
    """The outliers among the reports observed later than ``after`` and not later than ``until``."""
    gap, least = round(min_gap * UNITS), max(min_reports, 1)
    # Titles with too few reports have no outliers.
    reports = reports[reports.groupby("tconst", dropna=False)["at"].transform("size") > least].sort_values(["tconst", "at"])
    titles, ids = reports["tconst"].to_numpy(), reports["update_id"].tolist()
    at, ratings = reports["at"].tolist(), reports["units"].tolist()
    begins = np.flatnonzero(np.append(True, titles[1:] != titles[:-1])).tolist() if len(titles) else []
    found = []
    for begin, end in zip(begins, [*begins[1:], len(titles)]):
        recent: list[int] = []      # sorted ratings of the reports first to last
        first = last = begin
        for i in range(begin, end):
            if not after < at[i] <= until:
                continue
            while at[last] < at[i]:
                insort(recent, ratings[last])
                last += 1
            while first < last and at[first] < at[i] - days * DAY:
                del recent[bisect_left(recent, ratings[first])]
                first += 1
            n = len(recent)
            if n >= least:
                twice = recent[(n - 1) // 2] + recent[n // 2]
                if abs(2 * ratings[i] - twice) >= 2 * gap:
                    found.append((ids[i], titles[i], at[i], ratings[i] / UNITS, twice / (2 * UNITS), n))
    return pd.DataFrame(found, columns=["update_id", "tconst", "at", "rating", "usual_rating", "n_recent"])


def _packed(reports: pd.DataFrame) -> bytes:
    out = io.BytesIO()
    reports.reset_index(drop=True).to_feather(out, compression="zstd")
    return out.getvalue()


def _finished(found: DataFrame) -> DataFrame:
    return found.select("update_id", "tconst", F.timestamp_micros("at").alias("observed_at"), "rating", "usual_rating",
                        "n_recent")


def rating_outliers(reports: DataFrame, min_gap: float = MIN_GAP, min_reports: int = MIN_REPORTS,
                    days: int = DAYS, buckets: int = BUCKETS) -> DataFrame:
    """The outliers of a finished feed; redelivered copies count once."""
    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        begin, end = (int(key[1]) + i for i in (0, 1))
        return _judge(rows[_REPORT].drop_duplicates("update_id"), begin * days * DAY - 1, end * days * DAY - 1,
                      min_gap, min_reports, days)

    return _finished(_by_block(reports, days, buckets).groupBy("bucket", "block").applyInPandas(judge, _FOUND_SCHEMA))


def settled_outliers(stream: DataFrame, min_gap: float = MIN_GAP, min_reports: int = MIN_REPORTS,
                     days: int = DAYS, buckets: int = BUCKETS) -> DataFrame:
    """The outliers of a running feed, each once it is final.  Files must land in order of arrival."""
    def judge(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        begin, end = (int(key[1]) * days * DAY, (int(key[1]) + 1) * days * DAY)
        judged, known = state.get if state.exists else (begin - 1, None)
        reports = pd.concat([*([pd.read_feather(io.BytesIO(known))] if known else []),
                             *(rows[_REPORT] for rows in batches if len(rows))]).drop_duplicates("update_id")
        until = max(judged, state.getCurrentWatermarkMs() * 1000 - LATE_DAYS * DAY)
        # An empty table for each bucket would take time for nothing.
        if until > judged and len(found := _judge(reports, judged, until, min_gap, min_reports, days)):
            yield found
        if until >= end - 1:
            if state.exists:
                state.remove()
            return
        # Reports still to be judged look back so far and no further.
        reports = reports[reports["at"] > until - days * DAY]
        state.update((until, _packed(reports)))
        waiting = reports["at"][reports["at"] > max(until, begin - 1)]
        first = int(waiting.min()) if len(waiting) else end
        state.setTimeoutTimestamp(-(-(first + LATE_DAYS * DAY) // 1000))

    # Reports that arrived in the same moment may be in two files.
    rows = _by_block(stream.withWatermark("arrived_at", "1 second"), days, buckets)
    return _finished(rows.groupBy("bucket", "block").applyInPandasWithState(
        judge, _FOUND_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def stream_rating_outliers(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           **options) -> DataFrame:
    """Add the outliers that have become final to ``table_dir``; return the table.

    All waiting files are taken in one batch, in whatever order they landed.  Set
    ``max_files_per_trigger`` only where files land in order of arrival.  ``options`` are
    those of ``settled_outliers``.
    """
    found = settled_outliers(feed_stream(spark, feed_dir, file_glob, max_files_per_trigger), **options)
    (found.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(table_dir).awaitTermination())
    return spark.read.schema(OUTLIER_SCHEMA).parquet(table_dir)


def run_rating_outliers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outliers of a delivered feed.

    The feed ends here, so the reports that the stream still holds open are final
    too.  They are judged from the last weeks' reports alone.
    """
    feed, key = _feed_path(spark, data_dir)
    folder, name = landing_place(spark, feed)
    base = work_dir(spark, "stream", f"rating_outliers-{key}")
    emitted = stream_rating_outliers(spark, folder, f"{base}/table", f"{base}/checkpoint", name)
    reports = spark.read.schema(FEED_SCHEMA).parquet(feed)
    # The stream's clock is the last arrival among the reports that count.
    last = _counted(reports).agg(F.unix_micros(F.max("arrived_at"))).first()[0]
    if last is None:
        return emitted
    opened = last - (LATE_DAYS + 1) * DAY
    at = F.unix_micros("observed_at")
    rest = rating_outliers(reports.where(at >= opened - DAYS * DAY)).where(at >= opened)
    return emitted.unionByName(rest.join(emitted.select("update_id"), "update_id", "left_anti"))
