"""Vector codes equal a plain search over all entries in Python's integers."""

import hashlib
import math
import random

import numpy as np

from reelframe.llm import vector_codes
from tests.conftest import data_root


def _plain(rows, parts=4, entries=256, rounds=4):
    """(id, label, codes, error) and the codebooks, by the definition."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in sorted(rows, key=lambda r: r[0])
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def near(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(near(c[p], books[p])[1], []).append(c[p])
            for k, pieces in members.items():
                books[p][k] = [sum(x) // len(pieces) for x in zip(*pieces)]
    found = []
    for (i, _, label), c in zip(kept, cut):
        best = [near(c[p], books[p]) for p in range(parts)]
        found.append((i, label, [k for _, k in best], sum(d for d, _ in best)))
    return found, books


def _check(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(table, "vec_id", "embedding", "label", **options)
    expected, plain_books = _plain(rows, **options)
    expected = [(*row, error if error < 2**63 else None) for *row, error in expected]
    assert sorted(map(tuple, codes.collect())) == sorted(expected)
    assert [[list(map(int, e)) for e in part] for part in books.entries] == plain_books


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(20)], i % 3) for i in range(300)]
    rows += [(900 + i, rows[i][1], None) for i in range(20)]                 # equal vectors
    rows += [(950, None, 1), (951, [None] * 20, 1), (952, [float("nan")] * 20, 1), (953, [float("inf")] * 20, 2)]
    _check(spark, rows, entries=16)


def test_huge_components_stay_exact(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([1.5, -3e6, 7e11, 2.0**48]) + rng.random() for _ in range(12)], None) for i in range(60)]
    _check(spark, rows, entries=8, rounds=2)


def test_eliminated_entries_are_never_the_nearest():
    rng = np.random.default_rng(5)
    for width in (1, 2, 5, 16):
        pieces, entries = rng.integers(-9, 9, (200, width)), rng.integers(-9, 9, (40, width))
        found, distance = vector_codes.nearest(*(vector_codes.transform(a) for a in (pieces, entries)))
        all_of_them = ((pieces[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (found == all_of_them.argmin(axis=1)).all() and (distance == all_of_them.min(axis=1)).all()


def test_decoded_vectors_are_as_far_as_the_error_says(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-900, 900) / 1024 for _ in range(8)], 0) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(table, "vec_id", "embedding", entries=10)
    given = dict((i, v) for i, v, _ in rows)
    for row in vector_codes.decode_vectors(codes, books).collect():
        assert row["error"] == round(sum((1024 * (a - b)) ** 2 for a, b in zip(given[row["id"]], row["vector"])))


def test_small_tables(spark):
    for rows in ([], [(1, [0.5, 0.25, 0.0, -1.0, 2.0], 4)]):   # none, and a length that does not divide
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        codes, _ = vector_codes.encode_vectors(table, "vec_id", "embedding", "label")
        assert [(r["id"], r["code"], r["error"]) for r in codes.collect()] == [(i, [0] * 4, 0) for i, _, _ in rows]


def test_whole_table(spark, sf001):
    got = vector_codes.vector_code_table(spark, sf001).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/sf0.01/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    expected, books = _plain(rows)
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for e in part for x in e).encode()).hexdigest()
    assert sorted(map(tuple, got)) == sorted(
        (i, "".join(f"{k:02x}" for k in codes), error, by_label[label], digest) for i, label, codes, error in expected)
