"""Prepare a text corpus for training: the corpus operators in order.

``STAGES`` lists the steps.  Each is a function of ``(spark, docs, data_dir)``;
``docs`` is what the step before it kept, with the columns of the table
``documents``.  ``run`` applies them all, writing every step's result as
Parquet under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import decontamination, mixing, near_duplicates, quality, repeated_passages
from reelframe.llm.tables import read
from reelframe.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality score rejects."""
    return quality.drop_low_quality(docs, read(spark, data_dir, "labels"), host=F.col("source"), path=F.col("lang"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of passages, and drop documents that held nothing else."""
    cut = repeated_passages.remove_repeated_passages(docs)
    left = (F.col("removed_chunks") == 0) | F.col("text").rlike(mixing.WORD)
    return decontamination.with_length(cut.where(left).select(*[f"`{c}`" for c in docs.columns]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that mostly consist of them."""
    return decontamination.decontaminate(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights in shuffled shards."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_passages", cut_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the mixed corpus."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
