"""Identifiers for pieces of text, verified by comparing the pieces themselves.

An identifier is a pair of 64-bit hashes.  It is only used once a pass over the
distinct pieces has shown that no two of them share one; else the caller starts
again with another seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_pair(piece: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed), piece), F.xxhash64(piece, F.lit(2 * seed + 1))]


def all_distinct(pieces: DataFrame) -> bool:
    """Whether the identifiers ``id1, id2`` of a table with a row per distinct piece differ."""
    return pieces.groupBy("id1", "id2").count().where("count > 1").isEmpty()
