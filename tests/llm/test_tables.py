"""Steps that are written once leave nothing else behind."""

import time

from reelframe.llm.tables import settle


def _shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {x for x in blocks.split("\n") if "/shuffle_" in x}


def test_a_settled_step_keeps_its_rows_but_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = settle(spark.range(1000).repartition(3, "id").groupBy("id").count())
    until = time.time() + 20                     # Spark deletes them in the background
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert kept.count() == 1000
