"""Reading the corpus tables and cutting lineage between an operator's steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built here delete their shuffle files as soon as they have run.

    Else the files stay until the driver happens to collect its garbage, and those of
    many steps add up on the executors' disks.
    """
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later steps read the written rows, so a lost executor costs no more than
    the step that was running.
    """
    checkpoint_dir(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used.

    A plain column that several lambdas refer to may be put in place of each
    reference by the optimiser and then be computed for every array element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
