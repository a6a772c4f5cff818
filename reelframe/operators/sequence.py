"""Positions and previous rows within ordered groups, safe under skew.

A plain ``Window.partitionBy(keys)`` sends every row of a group to one task.
When one series or one title holds a large share of all rows that task does
most of the work.  ``ordered_sequence`` instead range-partitions on
(keys, order), so a hot group is split over several partitions, numbers rows
and takes the previous row inside each partition, then repairs the first row
of each partition from a small table holding one boundary row per partition.
That table has at most ``num_partitions`` rows, a bound fixed by the caller,
so it is broadcast.

The numbered rows are written as a Parquet table below the shared checkpoint
folder with their partition number.  Both the row pass and the boundary pass
read that one table; two independent range exchanges could sample different
bounds and disagree.  A lost executor recomputes from the written rows.
Parquet takes a small part of the space that a checkpoint of the same rows does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.session import work_dir
from reelframe.sources.sinks import write_table

_PART = "_seq_part"
_LPOS = "_seq_lpos"


def ordered_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     carry: Sequence[str] = (), position_col: str = "position",
                     prev_prefix: str = "prev_", num_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (from 0 within each group) and ``prev_<c>`` columns.

    ``keys`` name the group columns (rows with a null key are not allowed;
    filter them first).  ``order`` is a list of sort expressions (with their
    direction and null placement) that orders rows within a group.  For every
    column ``c`` in ``carry`` the result has ``prev_<c>``: the value of the row
    just before in the same group, null on a group's first row.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_sort = [F.col(k).asc() for k in keys]
    ranged = (df.repartitionByRange(n, *key_sort, *order)
              .withColumn(_PART, F.spark_partition_id()))

    local_w = Window.partitionBy(_PART, *keys).orderBy(*order)
    local = ranged.withColumn(_LPOS, F.row_number().over(local_w) - 1)
    for c in carry:
        local = local.withColumn(f"_seq_lag_{c}", F.lag(c).over(local_w))
    path = work_dir(spark, "sequences", uuid.uuid4().hex)
    write_table(local, path)
    local = spark.read.schema(local.schema).parquet(path)

    # One row per partition: its first key, and the last row of its last key
    # (its local position plus one is how many rows of that key it holds).
    key_struct = F.struct(*[F.col(k) for k in keys])
    last_row = F.struct(key_struct.alias("k"), F.col(_LPOS).alias("lpos"),
                        *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    bounds = (local.groupBy(_PART)
              .agg(F.min(key_struct).alias("first_key"),
                   F.max_by(last_row, F.struct(key_struct, F.col(_LPOS))).alias("last")))
    # Rows of one key that spill over several partitions sit in consecutive
    # partitions, and every one of them has that key as its last key, so a
    # running sum over partitions sharing a last key counts the rows before.
    run_w = (Window.partitionBy(F.col("last.k")).orderBy(_PART)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    part_w = Window.orderBy(_PART)
    bounds = (bounds.withColumn("run_rows", F.sum(F.col("last.lpos") + 1).over(run_w))
              .withColumn("prev_last", F.lag("last").over(part_w))
              .withColumn("prev_run_rows", F.lag("run_rows").over(part_w))
              .withColumn("continues", F.coalesce(F.col("prev_last.k") == F.col("first_key"),
                                                  F.lit(False)))
              .select(_PART, "first_key", "continues", "prev_last", "prev_run_rows"))

    joined = local.join(F.broadcast(bounds), _PART, "left")
    cont = F.col("continues") & (key_struct == F.col("first_key"))
    out = joined.withColumn(
        position_col,
        (F.col(_LPOS) + F.when(cont, F.col("prev_run_rows")).otherwise(F.lit(0))).cast("int"))
    for i, c in enumerate(carry):
        out = out.withColumn(
            f"{prev_prefix}{c}",
            F.when((F.col(_LPOS) == 0) & cont, F.col(f"prev_last.c{i}"))
             .otherwise(F.col(f"_seq_lag_{c}")))
    drop = [_PART, _LPOS, "first_key", "continues", "prev_last", "prev_run_rows",
            *[f"_seq_lag_{c}" for c in carry]]
    return out.drop(*drop)


__all__ = ["ordered_sequence"]
