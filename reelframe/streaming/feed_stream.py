"""Structured Streaming jobs over the rating refresh feed.

``stream_latest_ratings`` keeps every title's current rating and votes.
Redelivered copies are dropped by a streaming deduplication on update_id.  Its
state keeps every id: files can be read in any order, so no watermark could
tell a copy from a report that comes late.  A streaming aggregation per title then keeps, in the
checkpointed state store, the last non-null rating and votes by report order
(observed_at, arrived_at, update_id), the latest observation time and the
report count.  A late report observed earlier than one already seen sorts
below it and cannot replace it.  Each micro-batch adds the titles it changed to
the output table under its number, and a reader takes each title's row of the
highest number.  Nothing is ever replaced, so a job may stop at any point, and a
repeated batch adds the same rows again.

``hourly_update_counts`` counts reports per UTC hour of observation.  A
report counts only if it arrived before its hour's end plus one hour; the
event-time watermark on observed_at (one hour) closes each hour once, and the
append-mode sink emits it exactly then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import work_dir
from reelframe.sources.readers import FEED_SCHEMA
from reelframe.sources.sinks import fingerprint, path_exists
from reelframe.streaming.ingest import MAX_FILE_AGE, landing_place

# Files taken per micro-batch, so a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000
ALLOWED_LATENESS = "1 hour"
LATEST_SCHEMA = ("tconst string, rating double, votes bigint, last_observed_at timestamp, "
                 "n_reports bigint, batch bigint")


def feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``feed_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet").option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(feed_dir)


def _last(value: str) -> Column:
    key = F.struct(F.col("observed_at"), F.col("arrived_at"), F.col("update_id"))
    return F.max(F.when(F.col(value).isNotNull(), F.struct(key.alias("k"), F.col(value).alias("v"))))


def latest_state(stream: DataFrame) -> DataFrame:
    """Per-title running state of the deduplicated feed (update output mode)."""
    deduped = stream.dropDuplicates(["update_id"])
    return (deduped.groupBy("tconst")
            .agg(_last("averageRating").alias("_r"), _last("numVotes").alias("_v"),
                 F.max("observed_at").alias("last_observed_at"),
                 F.count(F.lit(1)).alias("n_reports"))
            .select("tconst", F.col("_r.v").alias("rating"), F.col("_v.v").alias("votes"),
                    "last_observed_at", "n_reports"))


def stream_latest_ratings(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str,
                          file_glob: str | None = None,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Run the latest-ratings stream over all landed feed files; return the table."""
    state = latest_state(feed_stream(spark, feed_dir, file_glob, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(table_dir)

    query = (state.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{checkpoint}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest_table(spark, table_dir)


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every title's newest row of the table that ``stream_latest_ratings`` writes."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], LATEST_SCHEMA).drop("batch")
    rows = spark.read.schema(LATEST_SCHEMA).parquet(table_dir)
    values = ["rating", "votes", "last_observed_at", "n_reports"]
    return (rows.groupBy("tconst").agg(F.max_by(F.struct(*values), "batch").alias("newest"))
            .select("tconst", *[f"newest.{c}" for c in values]))


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Closed hourly windows of counted reports (append output mode)."""
    window_end = F.date_trunc("hour", F.col("observed_at")) + F.expr("INTERVAL 1 HOUR")
    counted = (stream.where(F.col("arrived_at") < window_end + F.expr("INTERVAL 1 HOUR"))
               .withWatermark("observed_at", ALLOWED_LATENESS)
               .dropDuplicates(["update_id", "observed_at"]))
    per_title = (counted.groupBy(F.window("observed_at", "1 hour"), "tconst")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_title.groupBy("window")
            .agg(F.sum("_n").cast("bigint").alias("n_reports"),
                 F.count(F.lit(1)).alias("n_titles"))
            .select(F.col("window.start").alias("window_start"), "n_reports", "n_titles"))


def hourly_counts_batch(reports: DataFrame) -> DataFrame:
    """The same counts computed over a bounded set of reports."""
    window_end = F.date_trunc("hour", F.col("observed_at")) + F.expr("INTERVAL 1 HOUR")
    counted = (reports.where(F.col("arrived_at") < window_end + F.expr("INTERVAL 1 HOUR"))
               .dropDuplicates(["update_id"]))
    return (counted.groupBy(F.date_trunc("hour", F.col("observed_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.countDistinct("tconst").alias("n_titles")))


def hourly_update_counts(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly counts stream over all landed files; return the closed windows.

    All files waiting are taken in one batch, in whatever order they landed, since
    hours close between batches.  Set ``max_files_per_trigger`` only where files
    land in arrival order.
    """
    counts = hourly_counts(feed_stream(spark, feed_dir, file_glob, max_files_per_trigger))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .start(table_dir))
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, n_reports bigint, n_titles bigint") \
        .parquet(table_dir)


def _feed_path(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The feed, one file or a folder of part files, and its fingerprint."""
    source = f"{data_dir.rstrip('/')}/rating_updates.parquet"
    return source, fingerprint(spark, [source], "feed_stream")


def run_stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per title, maintained by the feed stream."""
    feed, key = _feed_path(spark, data_dir)
    folder, name = landing_place(spark, feed)
    base = work_dir(spark, "stream", f"latest_ratings-{key}")
    return stream_latest_ratings(spark, folder, f"{base}/table", f"{base}/checkpoint", name)


def run_hourly_update_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report counts from the feed stream.

    Hours close in order, so those after the last closed one are still open when
    the delivered feed ends.  Their counts can no longer change then, and they
    are added by the same rule, reading only the reports of those hours.
    """
    feed, key = _feed_path(spark, data_dir)
    folder, name = landing_place(spark, feed)
    base = work_dir(spark, "stream", f"hourly_counts-{key}")
    emitted = hourly_update_counts(spark, folder, f"{base}/table", f"{base}/checkpoint", name)
    reports = spark.read.schema(FEED_SCHEMA).parquet(feed)
    last = emitted.agg(F.unix_seconds(F.max("window_start"))).first()[0]
    if last is not None:
        reports = reports.where(F.col("observed_at") >= F.timestamp_seconds(F.lit(last + 3600)))
    return emitted.unionByName(hourly_counts_batch(reports))
