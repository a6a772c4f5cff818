"""Exact duplicate documents by content-defined chunk recipes.

White space does not count: texts are equal when they match after it is
removed.  Each normalised text is cut where its own characters say so (see
``CUT``) and is described by its *recipe*, the ordered list of its chunks'
identifiers.  One pass over the distinct chunks verifies the identifiers by
comparing the chunks, each of which moves once however many documents hold it;
from then on only recipes are compared, and long texts stay where they are.

Everything is built-in expressions; no text goes through Python.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chunk_ids
from .tables import read, settle

SPACE = r"[\x20\x09-\x0D]+"
# A chunk ends after a run of three characters from these classes, at 512 characters
# at the earliest and at 8192 at the latest (also in scripts without these letters).
CUT = r"(?s).{512,8192}?(?<=[aiqyAIQY19][emuEMU5][dltDLT4])|.{1,8192}"


def _plain(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, "")


def _chunks(plain: str) -> Column:
    return F.regexp_extract_all(F.col(plain), F.lit(CUT), F.lit(0))


def _recipes(docs: DataFrame, id_col: str, text_col: str, seed: int) -> DataFrame:
    recipe = F.flatten(F.transform("chunks", lambda c: F.array(*chunk_ids.hash_pair(c, seed))))
    return (docs.select(F.col(id_col).alias("id"), F.length(text_col).alias("chars"), _plain(text_col).alias("plain"))
            .select("id", "chars", "plain", _chunks("plain").alias("chunks"))
            .select("id", F.coalesce("chars", F.lit(0)).alias("chars"), F.sha2("plain", 256).alias("sha256"),
                    recipe.alias("recipe")))


def _distinct_chunks(docs: DataFrame, text_col: str, seed: int) -> DataFrame:
    chunks = docs.select(_plain(text_col).alias("plain")).select(F.explode(_chunks("plain")).alias("chunk"))
    first, second = chunk_ids.hash_pair(F.col("chunk"), seed)
    return chunks.select(first.alias("id1"), second.alias("id2"), "chunk").distinct()


def group_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that every document belongs to.

    Returns one row per row of ``docs``: ``id``, ``sha256`` (of the normalised
    text), ``group_size`` and ``keep_id``, the id of the row with the longest
    original text, the smallest id among several.  Null counts as empty, and
    all empty or blank texts are equal.  Repeated rows count each; rows
    without an id are kept only where no row with one is as long.
    """
    seed = next(s for s in count() if chunk_ids.all_distinct(_distinct_chunks(docs, text_col, s)))
    recipes = settle(_recipes(docs, id_col, text_col, seed))
    groups = settle(recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"), F.max(F.struct("chars", (-F.col("id")).alias("minus"))).alias("best")))
    shared = groups.where("group_size > 1").select("recipe", "group_size", (-F.col("best.minus")).alias("keep_id"))
    return recipes.join(shared, "recipe", "left").select(
        "id", "sha256", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    groups = group_exact_duplicates(read(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))
