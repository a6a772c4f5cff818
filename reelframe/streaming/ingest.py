"""Streaming ingestion of episode-rating shard files as they land.

New files in a landing folder are read with a fixed all-text schema, typed
exactly as the batch load types them, and appended to the typed ratings
table.  The file source records which files it has taken and the Parquet
sink commits each micro-batch atomically in its own log, both under the
checkpoint folder, so a job stopped at any point and started again neither
loses nor repeats a file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans.cleaning import type_episode_ratings
from reelframe.session import work_dir
from reelframe.sources.readers import RATING_COLUMNS, text_schema
from reelframe.sources.sinks import _jvm_fs, fingerprint

# Files taken per micro-batch: a backlog of landed files is worked off in
# bounded batches instead of one batch of everything.
MAX_FILES_PER_TRIGGER = 1000
MAX_FILE_AGE = "36500d"

TYPED_RATINGS_SCHEMA = ("series_primaryTitle string, seasonNumber int, episodeNumber int, "
                        "episode_averageRating double, episode_numVotes bigint")


def ratings_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A typed stream over Parquet shards of ratings landing in ``landing_dir``."""
    # Files count as new however old they are when they land.
    reader = spark.readStream.schema(text_schema(RATING_COLUMNS)).format("parquet").option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return type_episode_ratings(reader.load(landing_dir))


def landing_place(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """The folder to watch for ``table``, and the file's name where it is a single file."""
    fs, path = _jvm_fs(spark, table)
    if fs.getFileStatus(path).isFile():
        folder, _, name = table.rpartition("/")
        return folder, name
    return table, None


def ingest_episode_ratings(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint: str, fmt: str = "parquet", file_glob: str | None = None,
                           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Append every landed file not yet taken to ``table_dir``; return the table.

    Runs with an available-now trigger: it takes all files present, commits
    them and stops.  Scheduling the call repeatedly (or using a
    processing-time trigger) keeps the table current.  With ``fmt`` "csv" or
    "tsv", each file's columns are matched by its own header.
    """
    if fmt != "parquet":
        from reelframe.streaming.text_shards import load_text_shards
        return load_text_shards(spark, landing_dir, table_dir, checkpoint, RATING_COLUMNS, type_episode_ratings, fmt,
                                file_glob, max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    stream = ratings_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(table_dir))
    query.awaitTermination()
    return spark.read.schema(TYPED_RATINGS_SCHEMA).parquet(table_dir)


def run_ingest_episode_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating shards delivered in ``data_dir`` into a typed table."""
    source = f"{data_dir.rstrip('/')}/episode_ratings.parquet"
    key = fingerprint(spark, [source], "ingest_ratings")
    base = work_dir(spark, "stream", f"episode_ratings-{key}")
    folder, name = landing_place(spark, source)
    return ingest_episode_ratings(spark, folder, f"{base}/table", f"{base}/checkpoint", file_glob=name)
