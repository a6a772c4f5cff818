"""Loading CSV and tab-separated shards as they land, by the names in their headers.

The stream is one of file names.  Each batch of new files is read like a delivery of
shards: every file's columns are matched by its own header, and a file without a
required column stops the job before anything of its batch is added.  A batch has a
folder of its own that is published whole, so a batch that comes again after a stop
adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelframe.sources.readers import read_text_shards, text_schema
from reelframe.sources.sinks import CURRENT, _jvm_fs, _published, materialize
from reelframe.streaming.ingest import MAX_FILE_AGE, MAX_FILES_PER_TRIGGER

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_text_shards(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, columns: Sequence[str],
                     clean: Callable[[DataFrame], DataFrame], fmt: str = "csv", file_glob: str | None = None,
                     max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, line_breaks: bool = True) -> DataFrame:
    """Add every landed file not yet taken to the table; return the table.

    ``clean`` turns the text ``columns`` into the table's rows.  Files may lie in
    folders below ``landing_dir``.  Takes all files present and stops; call it again
    for those that land later.
    """
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
              .option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def add(batch: DataFrame, number: int) -> None:
        files = [r["path"] for r in batch.collect()]       # at most max_files_per_trigger names
        if files:
            materialize(clean(read_text_shards(spark, files, columns, fmt, line_breaks=line_breaks)),
                        f"{table_dir}/batch-{number:09d}")

    # Only the names are read here, not the files.
    (reader.load(landing_dir).select("path").writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_batches(spark, table_dir, clean(spark.createDataFrame([], text_schema(columns))).schema)


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The table that ``load_text_shards`` writes."""
    fs, pattern = _jvm_fs(spark, f"{table_dir.rstrip('/')}/batch-*/{CURRENT}")
    batches = [str(s.getPath().getParent()) for s in fs.globStatus(pattern) or []]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{batch}/{_published(spark, batch)}" for batch in batches])


__all__ = ["load_text_shards", "read_batches"]
