"""Compress vectors to short codes, exactly, by integer Walsh-Hadamard transforms.

Every vector is cut into ``parts`` pieces, and each piece is coded by the number
of its nearest entry in a small codebook of that part (product quantisation).
Components are integers, so every result is exact and the same on any cluster.

The transform of zero-padded pieces and entries multiplies all squared distances
by the padded length and gathers most of the difference in the coefficients of
low sequency.  Squared differences are added up in that order: as soon as an
entry's partial sum exceeds the distance of an entry already measured in full, it
is out.  Integers are 32 or 64 bits wide as the values need, else Python's own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, settle

SCALE = 1024
# Components beyond this size count as unusable, like infinite ones.
LARGEST = float(1 << 60)
# Sets of equal labels up to this many rows are small enough to send to every task.
BROADCAST_LABELS = 100_000
# Distances worked on at once: pieces times entries.
BLOCK = 1 << 18


class Codebooks(NamedTuple):
    """``entries[part, entry]`` holds the integer components of an entry."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(int(x)) for x in self.entries.ravel()).encode()).hexdigest()


@lru_cache
def sequency_order(size: int) -> np.ndarray:
    """The rows of the Hadamard matrix of ``size`` by their number of sign changes."""
    rows = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1), kind="stable")


def _butterflies(x: np.ndarray) -> np.ndarray:
    size, step = x.shape[-1], 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * step), 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        step *= 2
    return x


def transform(pieces: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients, in sequency order, of zero-padded integer pieces."""
    size = 1 << max(pieces.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*pieces.shape[:-1], size), pieces.dtype)
    padded[..., :pieces.shape[-1]] = pieces
    return _butterflies(padded)[..., sequency_order(size)]


def _fitting_type(largest: int, width: int):
    """The narrowest type that holds every squared distance of transformed pieces."""
    size = 1 << max(width - 1, 0).bit_length()
    reach = (2 * size * largest) ** 2
    return np.int32 if reach < 1 << 31 else np.int64 if reach < 1 << 63 else object


def nearest(pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's nearest entry, ties to the lower number, and the squared distance.

    Both arguments are transformed: rows of coefficients in sequency order.
    """
    size = pieces.shape[1]
    cuts = sorted({max(size // 4, 1), max(size // 2, 1), size})
    best, distance = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), object if pieces.dtype == object else np.int64)
    step = max(BLOCK // len(entries), 1)
    for at in range(0, len(pieces), step):
        x = pieces[at:at + step]
        partial = np.zeros((len(x), len(entries)), pieces.dtype)
        for k in range(cuts[0]):
            gap = x[:, k, None] - entries[None, :, k]
            partial += gap * gap
        full = ((x - entries[partial.argmin(axis=1)]) ** 2).sum(axis=1, dtype=distance.dtype)
        row, entry = np.nonzero(partial <= full[:, None])
        total = partial[row, entry].astype(distance.dtype)
        for a, b in zip(cuts, cuts[1:]):
            total += ((x[row, a:b] - entries[entry, a:b]) ** 2).sum(axis=1, dtype=distance.dtype)
            alive = total <= full[row]
            row, entry, total = row[alive], entry[alive], total[alive]
        # The entry measured in full is always left, so every row still has one.
        first = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(total, first)
        hit = np.flatnonzero(total == np.repeat(least, np.diff(first, append=len(row))))
        hit = hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]
        best[at:at + step], distance[at:at + step] = entry[hit], least // size
    return best, distance


def _components(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of floor(SCALE * x), in Python's integers where 64 bits are too few."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    if len(values) and np.abs(values).max() >= 2.0**50:
        return np.array([[int(np.floor(v)) * SCALE if abs(v) >= 2.0**50 else int(np.floor(v * SCALE)) for v in row]
                         for row in values.tolist()], object).reshape(-1, length)
    return np.floor(values * SCALE).astype(np.int64)


def _pieces(components: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts; a length that does not divide is filled up with zeros."""
    width = -(-components.shape[1] // parts)
    padded = np.zeros((len(components), parts * width), components.dtype)
    padded[:, :components.shape[1]] = components
    return padded.reshape(len(components), parts, width)


def _assigned(components: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pieces = _pieces(components, len(books.entries))
    largest = max(int(np.abs(a).max()) if a.size else 0 for a in (pieces, books.entries))
    kind = _fitting_type(largest, pieces.shape[2])
    found = [nearest(transform(pieces[:, p].astype(kind)), transform(entries.astype(kind)))
             for p, entries in enumerate(books.entries)]
    return pieces, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _kept(vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None) -> DataFrame:
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    usable = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), label.alias("label"))
            .where(F.col("v").isNotNull() & (F.size("v") > 0)).where(usable))


def _recentred(kept: DataFrame, books: Codebooks, length: int) -> Codebooks:
    """Replace every entry in use by the mean of its pieces, rounded down."""
    parts, count, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), object)
        for batch in batches:
            if not batch.num_rows:
                continue
            pieces, codes, _ = _assigned(_components(batch.column("v"), length), books)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                with_count = np.concatenate([pieces[order, p], np.ones((len(order), 1), pieces.dtype)], axis=1)
                sums[p, used] += np.add.reduceat(with_count, first).astype(object)
        slot = np.flatnonzero(sums.ravel() != 0)
        values = sums.ravel()[slot]
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot, pa.int64()), pa.array([int(v) >> 32 for v in values], pa.int64()),
             pa.array([int(v) & 0xFFFFFFFF for v in values], pa.int64())], ["slot", "high", "low"])

    # As many rows as the codebooks have numbers, whatever the number of vectors.
    rows = (kept.select("v").mapInArrow(add_up, "slot long, high long, low long").groupBy("slot")
            .agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    total = np.zeros(parts * count * (width + 1), object)
    for slot, high, low in rows:
        total[slot] = (high << 32) + low
    total = total.reshape(parts, count, width + 1)
    used = total[..., -1] > 0
    means = books.entries.astype(object)
    means[used] = total[used][:, :-1] // total[used][:, -1:]
    return Codebooks(_narrow(means))


def _narrow(entries: np.ndarray) -> np.ndarray:
    small = not entries.size or max(abs(int(x)) for x in entries.ravel()) < 1 << 62
    return entries.astype(np.int64) if small else entries.astype(object)


def encode_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None = None,
                   parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to all vectors and code every vector by them.

    Codebooks start as the pieces of the ``entries`` vectors with the smallest
    ids and are recentred ``rounds`` times.  Returns the codes, with columns
    ``id``, ``label``, ``code`` (a list of one entry number per part) and
    ``error`` (squared distance; null where it passes 64 bits), and the codebooks.

    Vectors that are null or empty, or hold a component that is null, not finite
    or beyond 2**60, are left out; so are vectors of another length than the one
    with the smallest id.  Repeated rows count each time.
    """
    kept = _kept(vectors, id_col, vector_col, label_col)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "v").select("v").first()
    length = len(first["v"]) if first else parts
    kept = kept.where(F.size("v") == length)
    seeds = kept.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").toArrow().column("v").combine_chunks()
    books = Codebooks(_narrow(_pieces(_components(seeds, length), parts).transpose(1, 0, 2)))
    for _ in range(rounds if first else 0):
        books = _recentred(kept, books, length)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, codes, distances = _assigned(_components(batch.column("v"), length), books)
            errors = [e if e < 1 << 63 else None for e in distances.astype(object).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel(), pa.int32()), parts).cast(pa.list_(pa.int32())),
                 pa.array(errors, pa.int64())], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long"), books


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``vector``, the entries that each code names, in the scale of the first vectors."""
    values = F.array(*[F.array(*[F.array(*[F.lit(float(x) / SCALE) for x in entry]) for entry in part])
                       for part in books.entries])
    return codes.withColumn("vector", F.flatten(F.transform("code", lambda entry, part: values[part][entry])))


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all rows with the same label; null is a label."""
    sums = settle(codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"))
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, as two hex digits for each of four parts, with their errors."""
    codes, books = encode_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return with_label_error(settle(codes)).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))
