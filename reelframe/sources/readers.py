"""Readers for the catalogue's delivery files.

Every delivery is read with all columns as text, by column name, so shards
whose columns come in a different order still line up and no type inference
pass is needed.  Parquet, CSV and tab-separated shards are supported.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.sources.sinks import _jvm_fs, data_files, path_exists

# Column names of the three raw deliveries, in delivery order.
TITLE_COLUMNS = ("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes",
                 "genres", "averageRating", "numVotes")
LINK_COLUMNS = ("tconst", "parentTconst", "seasonNumber", "episodeNumber")
RATING_COLUMNS = ("series_primaryTitle", "seasonNumber", "episodeNumber",
                  "episode_averageRating", "episode_numVotes")

# Typed schema of the rating refresh feed.
FEED_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("numVotes", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])


SEPARATORS = {"csv": ",", "tsv": "\t"}
# A text file's first line is looked for in so many bytes.
HEADER_BYTES = 1 << 16
HEADERS_AT_ONCE = 32


class MissingInputError(FileNotFoundError):
    """A delivery path does not exist."""


class MissingColumnError(ValueError):
    """A delivery lacks a column the job needs."""


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _as_list(paths) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    return list(paths)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lower = path.lower().rstrip("/")
    if lower.endswith(".tsv"):
        return "tsv"
    if lower.endswith(".csv"):
        return "csv"
    return "parquet"


def _read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input path does not exist: {', '.join(paths)}") from exc
        raise


def read_header(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """The column names in the first line of a text file, of which only the beginning is read."""
    fs, jpath = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
    stream = fs.open(jpath)
    try:
        start = (codec.createInputStream(stream) if codec else stream).readNBytes(HEADER_BYTES)
    finally:
        stream.close()
    lines = io.StringIO(bytes(start).decode("utf-8", "replace").removeprefix("\ufeff"), newline="")
    return tuple(next(csv.reader(lines, delimiter=sep), ()))


def read_text_files(spark: SparkSession, files: Sequence[str], header: Sequence[str], columns: Sequence[str],
                    sep: str, line_breaks: bool = True) -> DataFrame:
    """Text files that all have the columns ``header``; of a repeated name, the first column counts."""
    names = [c if c in columns and header.index(c) == i else f"_{i}" for i, c in enumerate(header)]
    # Doubled quotes escape a quote.  Quoted empty cells stay empty text, others are null.
    return (spark.read.schema(text_schema(names)).option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
            .option("nullValue", None).option("emptyValue", "").csv(list(files))).select(*columns)


def read_text_shards(spark: SparkSession, paths, columns: Sequence[str],
                     fmt: str | None = None, missing_ok: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read one or more shards as one table of text columns, matched by name.

    A shard is a Parquet table, or a CSV or tab-separated file or a folder of them.
    The headers of text files are read side by side without a Spark job, and all
    files with the same header in one scan.  Raises ``MissingInputError`` for a missing
    path, or with ``missing_ok`` leaves it out (a typed empty table if none is left),
    and ``MissingColumnError`` when a file lacks one of ``columns``.  Extra columns are
    ignored.

    Only a text file's start tells which line breaks are quoted, so one task reads
    the whole file.  Say ``line_breaks=False`` of a delivery that has none in its
    cells, and large files are split over tasks.
    """
    paths = _as_list(paths)
    if not paths and not missing_ok:
        raise ValueError("no input paths given")
    layouts: dict[tuple[str, Sequence[str]], list[str]] = {}
    texts: list[tuple[str, str]] = []
    for path in paths:
        kind = _format_of(path, fmt)
        if not path_exists(spark, path):
            if not missing_ok:
                raise MissingInputError(f"input path does not exist: {path}")
        elif kind == "parquet":
            layouts.setdefault((kind, tuple(_read_parquet(spark, [path]).schema.names)), []).append(path)
        else:
            texts += [(SEPARATORS[kind], file) for file in data_files(spark, [path])]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for (sep, file), header in zip(texts, pool.map(lambda text: read_header(spark, text[1], text[0]), texts)):
            layouts.setdefault((sep, header), []).append(file)
    for (_, header), files in layouts.items():
        missing = [c for c in columns if c not in header]
        if missing:
            raise MissingColumnError(f"{files[0]} lacks required column(s) {missing}; it has {sorted(header)}")
    frames = [_read_parquet(spark, files).select(*[F.col(c).cast("string").alias(c) for c in columns])
              if kind == "parquet" else read_text_files(spark, files, header, columns, kind, line_breaks)
              for (kind, header), files in layouts.items()]
    if not frames:
        return spark.createDataFrame([], text_schema(columns))
    return reduce(DataFrame.unionByName, frames)


def read_or_empty(spark: SparkSession, paths, columns: Sequence[str],
                  fmt: str | None = None) -> DataFrame:
    """As ``read_text_shards``, but missing paths count as empty."""
    return read_text_shards(spark, paths, columns, fmt, missing_ok=True)


def read_feed(spark: SparkSession, paths) -> DataFrame:
    """Read the rating refresh feed (Parquet) with its typed columns."""
    frames = []
    for path in _as_list(paths):
        df = _read_parquet(spark, [path])
        frames.append(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                  for f in FEED_SCHEMA.fields]))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def table_path(data_dir: str, name: str) -> str:
    """Path of a table delivered as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shard_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Where ``data_dir`` holds the table ``name``.

    That is ``<name>.parquet``, or without it every ``<name>.csv``, ``<name>.tsv``,
    ``<name>-*.csv`` and ``<name>-*.tsv``.
    """
    whole = table_path(data_dir, name)
    if path_exists(spark, whole):
        return [whole]
    fs, pattern = _jvm_fs(spark, f"{data_dir.rstrip('/')}/{name}{{,-*}}.{{csv,tsv}}")
    return sorted(str(s.getPath()) for s in fs.globStatus(pattern) or []) or [whole]


__all__ = ["TITLE_COLUMNS", "LINK_COLUMNS", "RATING_COLUMNS", "FEED_SCHEMA",
           "MissingInputError", "MissingColumnError", "text_schema", "read_text_shards",
           "read_or_empty", "read_feed", "table_path", "shard_paths"]
