"""Writers: materialised tables that later jobs read back, and result tables.

``materialize`` writes a DataFrame once to a folder keyed by a fingerprint of
its inputs and returns the read-back table, so a cleaned input is computed
once and every later query reads typed, partitioned Parquet with filter and
partition pushdown.  A write goes to a private staging folder first and is
renamed into place, so a job that dies half way never leaves a partial table
where readers look for it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


#: Names the folder of a published table.
CURRENT = "_CURRENT"

_CODE_DIGEST: str | None = None


def code_digest() -> str:
    """A hash of this package's source, so tables built by other code are not reused."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha256()
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(f for f in files if f.endswith(".py")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
        _CODE_DIGEST = h.hexdigest()[:12]
    return _CODE_DIGEST


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (0 when it does not exist)."""
    fs, jpath = _jvm_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0


def _files(spark: SparkSession, path: str) -> list:
    """The status of every file under ``path`` (none when it does not exist)."""
    fs, jpath = _jvm_fs(spark, path)
    found = []
    if fs.exists(jpath):
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            found.append(files.next())
    return found


def data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The files that a read of ``paths`` takes in."""
    return [str(f.getPath()) for path in paths for f in _files(spark, path)
            if not f.getPath().getName().startswith(("_", "."))]


def fingerprint(spark: SparkSession, paths: Sequence[str], *extra: str) -> str:
    """A short hash of input paths, their sizes and modification times, and the code."""
    h = hashlib.sha256(code_digest().encode())
    for path in paths:
        h.update(path.encode())
        h.update("\n".join(sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}"
                                  for f in _files(spark, path))).encode())
    for item in extra:
        h.update(str(item).encode())
    return h.hexdigest()[:16]


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _jvm_fs(spark, src)
    _, jdst = _jvm_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, False)
    out.writeBytes(text)
    out.close()


def _published(spark: SparkSession, path: str) -> str | None:
    """The folder below ``path`` that holds the published table."""
    fs, jpath = _jvm_fs(spark, f"{path}/{CURRENT}")
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself in the same run."""
    fs, jpath = _jvm_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``df`` as a table (Parquet by default, or CSV with a header)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    elif fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a written table; with ``schema``, partition values keep its types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    df = reader.load(path)
    if columns:
        df = df.select(*columns)
    return df


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` once and return the table read back.

    A complete table already at ``path`` is read instead of being rebuilt, so
    ``path`` should carry a fingerprint of the inputs.  Every writer has a
    folder of its own below ``path`` and publishes it by moving a small file
    that names it into place, so jobs that start together each read a whole
    table.  Columns keep their order; partition columns are moved back to where
    ``df`` had them.
    """
    spark = df.sparkSession
    columns, schema = df.columns, df.schema
    current = _published(spark, path)
    if current is None:
        own = f"table-{uuid.uuid4().hex[:12]}"
        write_table(df, f"{path}/{own}", partition_by, mode="errorifexists")
        _write_text(spark, f"{path}/{own}.name", own)
        if not _rename(spark, f"{path}/{own}.name", f"{path}/{CURRENT}"):
            # Another writer published first; its table holds the same rows.
            remove_own(spark, f"{path}/{own}.name")
        current = _published(spark, path)
    return read_table(spark, f"{path}/{current}", columns, schema=schema)


__all__ = ["path_exists", "total_bytes", "data_files", "fingerprint", "write_table", "read_table", "materialize",
           "remove_own"]
