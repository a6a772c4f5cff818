"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC time (days and hours of
# timestamps are UTC days and hours) and adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reelframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


# The settings that are applied to an existing session as well: results
# depend on them (UTC days and hours) or plans need them (adaptive execution).
SESSION_CONF = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled",
                "spark.sql.adaptive.skewJoin.enabled")


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key in SESSION_CONF:
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder (HDFS, object store);
    it is read from the session and never replaced.  Only a local-mode session
    without the setting gets a fresh private folder, so tests and single-machine
    runs work without configuration; it becomes the context's checkpoint
    folder, where later calls find it.  The setting itself is a startup
    setting and is never changed at run time.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not (sc.master or "").startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors "
                "(for example an HDFS or object-store path)")
        value = tempfile.mkdtemp(prefix="reelframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for tables the jobs write."""
    return "/".join([checkpoint_dir(spark), "reelframe", *parts])


__all__ = ["build_session", "apply_session_conf", "checkpoint_dir", "work_dir",
           "DEFAULT_CONF", "SESSION_CONF"]

