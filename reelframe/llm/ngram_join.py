"""Find documents with nearly equal n-gram sets by vertical partitioning, exactly.

All n-grams stand in one global order, that of their hashes.  The order is cut into
fragments, and so is every document's set.

1. Two sets that reach the threshold differ in a known number of n-grams at most.
   Cut into more fragments than that, they must agree in a whole one.  So a
   candidate pair shares a fragment's hash; no other pair can be a link.
2. Sets that share a fragment form a bucket.  Its pairs are compared inside the task
   by bitmaps of their n-grams, which give a lower bound of the difference; only
   pairs that pass it leave the task.
3. For these, the overlap is counted in each fragment separately and summed per pair.

Large groups of near copies would still pass in all pairs.  So every document is
first linked with its most similar partner alone, then with the most similar one
outside its group, until no such link is left.  Each pass at least halves the groups
that go on growing.  Only then all pairs whose ends are still apart are looked at.
Buckets are cut into blocks, so none needs to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read, settle
from .words import blocks, mix, shingles

# Bits of a set's bitmap: twice as many tell a third of the false pairs of a crowd apart.
BITS = 1024
# Sets of a bucket compared in one go; two blocks take about 10 MB.
BLOCK = 16384
# All sets form one bucket if that takes so many times fewer comparisons.
CHEAPER = 8
# Tables of up to this many short rows are small enough to send to every task.
BROADCAST_ROWS = 1_000_000
# Fragments in which the overlap of a pair is counted.
COUNTED = 4


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Where size classes begin; sizes that can reach ``percent`` are at most one class apart."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(-(-edges[-1] * 100 // percent), edges[-1] + 1))
    return np.array([*edges, -(-edges[-1] * 100 // percent) + 1], np.int64)


def most_different(total: np.ndarray, percent: int) -> np.ndarray:
    """The most n-grams in which two linked sets of ``total`` n-grams together differ."""
    return (100 - percent) * total // (100 + percent)


def fragment_keys(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets' fragments and the set of each; ``hashes[at[i]:at[i + 1]]`` is set i, sorted.

    Every set is cut once for partners of its own size class or the one below, and
    once, with odd keys, for partners of the class above.
    """
    size = np.diff(at)
    edges = size_classes(percent, int(size.max(initial=1)))
    row = np.repeat(np.arange(len(size)), size)
    keys, owners = [], []
    for above in (0, 1):
        level = np.searchsorted(edges, size, "right") - 1 + above
        apart = most_different(2 * (edges[level + 1] - 1), percent)
        # Spare fragments, so that one which is empty in both sets need not count.
        spare = np.minimum(apart // 2, 2)
        count = np.where(apart > 0, apart + 1 + spare, 0)      # sets that may not differ are equal
        begin = np.cumsum(count) - count
        used = count[row] > 0
        piece = begin[row[used]] + ((hashes[used] >> np.uint64(32)) * count[row[used]].astype(np.uint64)
                                    >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        total = np.add.reduceat(mix(hashes[used] + np.uint64(77)), first) if len(first) else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(size)), count)
        content = np.zeros(len(owner), np.uint64)
        content[piece[first]] = total
        full = np.zeros(len(owner), bool)
        full[piece[first]] = True
        empty = np.bincount(owner[~full], minlength=len(size))
        kept = full | (empty > spare)[owner]
        place = (np.arange(len(owner)) - begin[owner] + (level[owner] << 32)).astype(np.uint64)
        keys.append((mix(content + mix(place)) & ~np.uint64(1) | np.uint64(above))[kept])
        owners.append(owner[kept])
    return np.concatenate(keys), np.concatenate(owners)


def bitmaps(hashes: np.ndarray, at: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For every set, which of ``bits`` bits an odd number of its n-grams falls on."""
    size, out = np.diff(at), []
    for i in range(0, len(size), 1024):
        part = size[i:i + 1024]
        row = np.repeat(np.arange(len(part)), part)
        bit = (mix(hashes[at[i]:at[i] + part.sum()]) % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(row * bits + bit, minlength=len(part) * bits) & 1
        out.append(np.packbits(odd.astype(np.uint8).reshape(-1, bits), axis=1))
    return np.concatenate(out) if out else np.zeros((0, bits // 8), np.uint8)


def _sign(size: int, percent: int, bits: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, at = shingles(part.column("text"), size)
                n = np.diff(at)
                full = np.flatnonzero(n)
                same = np.zeros((2, len(n)), np.uint64)
                for k, salt in enumerate((11, 29)):
                    if len(full):
                        same[k, full] = np.add.reduceat(mix(hashes + np.uint64(salt)), at[:-1][full])
                keys, owner = fragment_keys(hashes, at, percent)
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(n)))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in same),
                     pa.array([b.tobytes() for b in bitmaps(hashes, at, bits)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64)))],
                    ["id", "n", "key1", "key2", "bits", "fragments"])
    return sign


def signed_sets(texts: DataFrame, size: int, percent: int, bits: int = BITS) -> DataFrame:
    """Each text's set: ``id``, its size ``n``, a 128-bit key, its bitmap and its fragments' keys."""
    return texts.select("id", "text").mapInArrow(
        _sign(size, percent, bits), "id long, n long, key1 long, key2 long, bits binary, fragments array<long>")


def _looked_up(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Join ``rows`` with a ``table`` of one row per key, which goes to every task if it is small."""
    table = settle(table)
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, on)


def _units(members: DataFrame, front: Column) -> DataFrame:
    """Deal each bucket's rows to units of at most two blocks.

    Every row marked ``front`` meets all rows of its bucket in some unit.
    """
    marked = members.withColumn("front", front)
    counted = _looked_up(marked, marked.groupBy("key").agg(
        F.ceil(F.sum(F.col("front").cast("int")) / BLOCK).alias("fronts"), F.count("*").alias("all")).where("fronts > 0"), "key")
    fronts, small = F.col("fronts"), F.col("all") <= BLOCK
    spread = F.xxhash64("id")
    backs = F.ceil(F.col("all") / BLOCK)
    own = F.when(F.col("front"), F.pmod(spread, fronts)).otherwise(fronts + F.pmod(spread, backs))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("front"), fronts + backs).otherwise(fronts) - 1)
    dealt = counted.withColumn("own", F.when(small, 0).otherwise(own)).withColumn(
        "met", F.explode(F.when(small, F.array(F.lit(0).cast("long"))).otherwise(met)))
    return dealt.select("key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                        "own", "id", "component")


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, put together so that no unit is cut."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")])
        starts = np.flatnonzero((np.diff(unit, axis=1) != 0).any(axis=0)) + 1
        if kept:
            last = [kept[-1].column(c)[-1].as_py() for c in ("key", "low", "high")]
            if last != unit[:, 0].tolist():
                starts = np.concatenate([[0], starts])
        if len(starts):
            if kept or starts[-1]:
                yield pa.Table.from_batches([*kept, batch.slice(0, starts[-1])])
            kept = []
            batch = batch.slice(starts[-1])
        kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _compare(percent: int, nearest: bool):
    """Pairs of a unit that may be links; with ``nearest``, only each row's most similar partner."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_units(batches):
            key, low, high, own, ids, component, n = (
                table.column(c).to_numpy() for c in ("key", "low", "high", "own", "id", "component", "n"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(key), -1)
            begins = np.ones(len(key) + 1, bool)
            begins[1:-1] = (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
            run = np.cumsum(begins[:-1])
            left = np.flatnonzero(begins)[run] - np.arange(len(key)) - 1       # rows after this one in its unit
            none = np.iinfo(np.int64).max
            best, partner = np.full(len(key), none), np.zeros(len(key), np.int64)
            alive, step, found = np.flatnonzero(left > 0), 1, []
            while len(alive):
                for i in np.array_split(alive, -(-len(alive) // 65536)):
                    j = i + step
                    fits = ((component[i] != component[j]) & ((own[i] != own[j]) | (low[i] == high[i]))
                            & (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])))
                    i, j = i[fits], j[fits]
                    gap = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
                    fits = gap <= most_different(n[i] + n[j], percent)
                    i, j, gap = i[fits], j[fits], gap[fits]
                    if nearest:
                        for x, y in ((i, j), (j, i)):
                            closer = gap < best[x]
                            best[x[closer]], partner[x[closer]] = gap[closer], y[closer]
                    else:
                        found.append(np.stack([i, j]))
                step += 1
                alive = alive[left[alive] >= step]
            if nearest:
                a = np.flatnonzero(best < none)
                b, gap = partner[a], best[a]
            else:
                a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
                gap = np.zeros(len(a), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[a], ids[b], n[a], n[b], gap)],
                                             ["a", "b", "n_a", "n_b", "gap"])
    return compare


def _candidates(members: DataFrame, sets: DataFrame, front: Column, percent: int, nearest: bool) -> DataFrame:
    unit = ["key", "low", "high"]
    return (_units(members, front).join(sets.select("id", "n", "bits"), "id").repartition(*unit).sortWithinPartitions(*unit)
            .mapInArrow(_compare(percent, nearest), "a long, b long, n_a long, n_b long, gap long"))


def _fragments(size: int):
    """Every text's set, cut into ``COUNTED`` fragments of the global order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, at = shingles(part.column("text"), size)
                rows = [(i, k, piece.tobytes()) for i, own in enumerate(part.column("id").to_pylist())
                        for k, piece in enumerate(np.split(hashes[at[i]:at[i + 1]], np.searchsorted(
                            hashes[at[i]:at[i + 1]], _CUTS))) if len(piece)]
                row, k, pieces = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row, pa.int64())), pa.array(k, pa.int32()), pa.array(pieces, pa.binary())],
                    ["id", "fragment", "grams"])
    return cut


_CUTS = np.array([(k << 64) // COUNTED for k in range(1, COUNTED)], np.uint64)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = []
        for x, y in zip(batch.column("grams_a").to_pylist(), batch.column("grams_b").to_pylist()):
            both = np.frombuffer(x + y, np.uint64).copy()
            both.sort()
            shared.append(np.count_nonzero(both[1:] == both[:-1]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b", "fragment")), pa.array(shared, pa.int64())],
                                         ["a", "b", "n_a", "n_b", "fragment", "shared"])


def linked_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` (of sizes ``n_a, n_b``) that share enough n-grams, summed over the fragments."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    grams = settle(texts.join(ends, "id", "left_semi").select("id", "text").mapInArrow(
        _fragments(size), "id long, fragment int, grams binary"))
    sides = [grams.withColumnsRenamed({"id": c, "grams": f"grams_{c}"}) for c in "ab"]
    shared = (pairs.select("a", "b", "n_a", "n_b").join(sides[0], "a").join(sides[1], ["b", "fragment"])
              .mapInArrow(_overlaps, "a long, b long, n_a long, n_b long, fragment int, shared long")
              .groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("shared").alias("shared"))   # ids may repeat
              .groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")))
    return shared.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _buckets(sets: DataFrame) -> DataFrame:
    """The rows ``key, rows, id`` of all sets that share a fragment with another.

    The documents of a crowd, such as many that share boilerplate, meet in most of
    their fragments.  Where it takes far fewer comparisons, all sets form one bucket.
    """
    rows = sets.select(F.explode("fragments").alias("x"), "id").select(
        F.col("x").bitwiseAND(F.lit(-2)).alias("key"), F.col("x").bitwiseAND(F.lit(1)).alias("above"), "id")
    # Sets that all look for a partner of the class above have none here.
    shared = settle(_looked_up(rows.drop("above"), rows.groupBy("key").agg(
        F.count("*").alias("rows"), F.min("above").alias("above")).where("rows > 1 and above = 0").drop("above"), "key"))
    compared = shared.agg(F.sum(F.col("rows").cast("double"))).first()[0] or 0
    n = sets.count()
    return sets.select(F.lit(0).cast("long").alias("key"), F.lit(n).alias("rows"), "id") if CHEAPER * n * n < compared else shared


def link_sets(sets: DataFrame, texts: DataFrame, size: int, percent: int, groups: DataFrame | None = None) -> DataFrame:
    """Components of the documents whose sets reach ``percent`` similarity: ``node`` and ``component``.

    ``sets`` holds one row of ``signed_sets`` for each distinct set; ``texts`` their texts by ``id``.
    Documents without a smaller partner have no row.  ``groups``, in the form of the result, are
    links already known.
    """
    members = _buckets(sets)

    def named(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return members.withColumn("component", F.col("id"))
        return members.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))

    def joined(links: DataFrame) -> DataFrame:
        known = [] if groups is None else [groups.select(F.col("node").alias("a"), F.col("component").alias("b"))]
        return settle(connected_components(reduce(DataFrame.unionByName, known, links)))

    def nearest(members: DataFrame, front: Column) -> DataFrame:
        """The links of rows with their most similar partners outside their components."""
        pairs = (_candidates(members, sets, front, percent, True).groupBy("a", "n_a")
                 .agg(F.min(F.struct("gap", "b", "n_b")).alias("x")).select("a", "n_a", "x.*"))
        return settle(linked_pairs(settle(pairs), texts, size, percent))

    links = nearest(named(groups), F.pmod(F.xxhash64("id"), F.ceil(F.col("rows") / BLOCK)) == 0)
    # In each bucket, all rows outside its largest component meet every other row.
    outside = F.col("component") != F.col("main")
    while True:
        groups = joined(links)
        placed = named(groups)
        largest = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
            F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
        apart = settle(_looked_up(placed, largest.select("key", "main"), "key"))
        members = apart.select("key", "rows", "id")      # a bucket of one component is done
        links = nearest(apart, outside)
        if links.isEmpty():
            break
    rest = settle(_candidates(apart, sets, outside, percent, False).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
        F.when(F.col("a") > F.col("b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
        F.when(F.col("a") > F.col("b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct())
    return joined(linked_pairs(rest, texts, size, percent))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                 percent: int = 90) -> DataFrame:
    """The group of every document, linked by sets of ``size`` words at ``percent`` Jaccard similarity.

    Words are runs of anything but white space, with A-Z lower-cased.  A text of
    fewer words is one n-gram.  Returns ``id`` (a unique integer), ``n_shingles`` and
    ``component``, the smallest id the document is linked to, directly or through
    others, or its own.  Null, empty and blank texts have no n-grams and no links.
    Rows that repeat an id share its component; rows without an id have none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settle(signed_sets(texts, size, percent))
    sets = settle(signed.where("n > 0 and id is not null").groupBy("n", "key1", "key2")
                  .agg(F.min(F.struct("id", "bits", "fragments")).alias("x")).select("n", "key1", "key2", "x.*"))
    groups = link_sets(sets, texts, size, percent).select(F.col("node").alias("id"), "component")
    member = sets.select("id", "n", "key1", "key2").join(groups, "id", "left").select(
        "n", "key1", "key2", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n", "key1", "key2").join(member, ["n", "key1", "key2"], "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group at 90 % similarity of three-word shingle sets."""
    return join_similar(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
