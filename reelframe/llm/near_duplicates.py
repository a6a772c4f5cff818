"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; linked documents form a group.

1. Every document gets its set's size, a 128-bit key of the set and a MinHash
   signature.  Documents with the same set collapse to one representative, so
   groups of copies cost nothing further on.
2. The forest: ``TREES`` orders of the signature's values.  In each, the
   representatives are sorted by their values in that order.  Those that share the
   first ``DEPTH`` values form a region, and the longest common prefixes stand side
   by side.  In a small region all documents are paired.  In a crowded one the depth
   adapts: each is paired only with the ``NEIGHBOURS`` rows after it, which agree furthest.
3. Pairs are confirmed on the full shingle sets, in two steps.  First each
   document's most similar partner, which joins nearly every group; then all pairs
   whose ends are still in different groups.
4. The documents of crowded regions may have more links than their neighbours there.
   These are found exactly, by the fragments of their sets (``ngram_join``).

So the number of pairs grows with the number of documents, however large a group
is.  A link in a small region is missed if no tree puts its ends together, which
happens to about 6 of 100,000 pairs at the threshold itself, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .ngram_join import link_sets, linked_pairs, signed_sets
from .tables import read, settle
from .words import blocks, mix, shingles

VALUES = 128
TREES = 32
DEPTH = 4
# Regions of more documents than this are crowded.
CROWD = 16
NEIGHBOURS = 2
# Documents of a crowd are alike, so it takes many bits to tell them apart.
CROWD_BITS = 2048
# Of the 8 values after the shared prefix, so many must agree for a pair to be checked.
# All 32 trees together miss about 6 of 100,000 pairs whose similarity is exactly 0.8,
# and fewer of those that are more similar.
AGREE = 5

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(1, 1 << 63, VALUES, dtype=np.uint64)
_ORDERS = np.stack([_rng.permutation(VALUES)[:DEPTH + 8] for _ in range(TREES)])


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, at = shingles(part.column("text"), size)
                n = np.diff(at)
                full = np.flatnonzero(n)
                keys = np.zeros((2, len(n)), np.uint64)
                values = np.zeros((len(n), VALUES), np.uint32)
                if len(full):
                    start = at[:-1][full]
                    for k, salt in enumerate((11, 29)):
                        keys[k, full] = np.add.reduceat(mix(hashes + np.uint64(salt)), start)
                    for k in range(VALUES):
                        least = np.minimum.reduceat((hashes ^ _FLIP[k]) * _MULTIPLY[k], start)
                        values[full, k] = least >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in keys),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    ["id", "n", "key1", "key2", "signature"])
    return sign


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per representative and tree: its place in that tree's order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
        ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
        for tree, order in enumerate(_ORDERS):
            prefix = np.full(len(ids), tree, np.uint64)
            for k in order[:DEPTH]:
                prefix = mix(prefix * np.uint64(31) + values[:, k])
            rest = np.ascontiguousarray(values[:, order[DEPTH:]].astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)), pa.array(rest.view(">i8")[:, 0].astype(np.int64)),
                 pa.array(ids), pa.array(n)], ["prefix", "rest", "id", "n"])


def _pair(rows: np.ndarray, percent: int) -> pa.RecordBatch:
    """Candidate pairs of sorted rows; a pair of a document with itself marks it as crowded."""
    begins = np.diff(rows[0], prepend=rows[0, :1] - 1) != 0
    region = np.cumsum(begins) - 1
    crowded = np.diff(np.append(np.flatnonzero(begins), rows.shape[1]))[region] > CROWD
    alone = np.unique(rows[2, crowded])
    found = [np.stack([alone, alone, *[np.zeros_like(alone)] * 3])]
    for step in range(1, CROWD):
        x, y = rows[:, :-step], rows[:, step:]
        near = (x[0] == y[0]) & ((step <= NEIGHBOURS) | ~crowded[:x.shape[1]])
        x, y = x[:, near], y[:, near]
        agree = (np.ascontiguousarray(x[1] ^ y[1]).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        fits = ((agree >= AGREE) & (x[2] != y[2])
                & (100 * np.minimum(x[3], y[3]) >= percent * np.maximum(x[3], y[3])))
        x, y, agree = x[:, fits], y[:, fits], agree[fits]
        a, b = np.where(x[2] > y[2], x[2:], y[2:]), np.where(x[2] > y[2], y[2:], x[2:])
        found.append(np.stack([a[0], b[0], a[1], b[1], agree]))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                      ["a", "b", "n_a", "n_b", "agree"])


def _neighbours(percent: int):
    """Pair the rows of every region, which may run over many batches."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.stack([batch.column(c).to_numpy() for c in ("prefix", "rest", "id", "n")])
            rows = np.concatenate([kept, fresh], axis=1)
            last = int(np.flatnonzero(rows[0] != rows[0, -1]).max(initial=-1)) + 1
            crowded = rows.shape[1] - last > CROWD
            # The last region may go on.  Enough rows of a crowded one stay to know it by.
            kept = rows[:, -CROWD - 1:] if crowded else rows[:, last:]
            yield _pair(rows if crowded else rows[:, :last], percent)
        yield _pair(kept, percent)
    return pairs


def candidate_pairs(representatives: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a > b`` of some region, with the agreement summed over trees, and the crowded documents."""
    rows = representatives.select("id", "n", "signature").mapInArrow(
        _plant, "prefix long, rest long, id long, n long")
    found = settle(rows.repartition("prefix").sortWithinPartitions("prefix", "rest", "id")
                   .mapInArrow(_neighbours(percent), "a long, b long, n_a long, n_b long, agree long"))
    return (found.where("a != b").groupBy("a", "b", "n_a", "n_b").agg(F.sum("agree").alias("agree")),
            found.where("a = b").select(F.col("a").alias("id")).distinct())


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of anything but white space, with A-Z lower-cased.  Returns
    one row per row of ``docs``: ``id`` (an integer column, unique),
    ``n_shingles`` and ``group``, the smallest id of the document's group.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id share its group; rows without an id have none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settle(texts.mapInArrow(_signatures(shingle),
                                     "id long, n long, key1 long, key2 long, signature binary"))
    sets = (signed.where("n > 0 and id is not null").groupBy("n", "key1", "key2")
            .agg(F.min(F.struct("id", "signature")).alias("x")).select("n", "key1", "key2", "x.*"))
    sets = settle(sets)
    pairs, crowded = (settle(x) for x in candidate_pairs(sets, percent))
    nearest = pairs.groupBy("a", "n_a").agg(F.max_by(F.struct("b", "n_b"), F.struct("agree", "b")).alias("x"))
    groups = settle(connected_components(linked_pairs(nearest.select("a", "n_a", "x.*"), texts, shingle, percent)))
    apart = pairs
    for end in "ab":
        apart = _relabel(apart, groups, end).join(crowded.select(F.col("id").alias(end), F.lit(1).alias(f"crowd_{end}")), end, "left")
    # Links within a crowd are found below.
    apart = apart.where("group_a != group_b and (crowd_a is null or crowd_b is null)")
    more = linked_pairs(settle(apart), texts, shingle, percent)
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = settle(connected_components(known.unionByName(more)))
    if not crowded.isEmpty():
        crowd = settle(signed_sets(texts.join(crowded, "id", "left_semi"), shingle, percent, CROWD_BITS))
        groups = link_sets(crowd, texts, shingle, percent, groups)
    member = sets.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "n", "key1", "key2", F.coalesce("component", "id").alias("group"))
    return signed.select("id", "n", "key1", "key2").join(member, ["n", "key1", "key2"], "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("group"))


def _relabel(pairs: DataFrame, groups: DataFrame, end: str) -> DataFrame:
    """Add the group of one end of each pair."""
    names = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    return pairs.join(names, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest id."""
    groups = group_near_duplicates(docs, id_col, **options).where("id != group").select(
        F.col("id").alias(id_col)).distinct()
    return docs.join(groups, id_col, "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group at 80 % similarity of two-word shingle sets."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"), shingle=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
                         (F.col("id") == F.col("group")).alias("kept"))
