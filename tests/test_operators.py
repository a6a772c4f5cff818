"""Operators against brute-force versions on small frames the tests build."""

import random
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.operators.histogram import histogram
from reelframe.operators.ranking import best_by_key, first_by_key, top_k, top_k_per_group
from reelframe.operators.sequence import ordered_sequence
from reelframe.session import checkpoint_dir
from reelframe.sources.sinks import data_files


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def _skewed_rows(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about half of all rows; the rest are spread out.
        g = "hot" if rng.random() < 0.5 else f"g{rng.randint(0, 40)}"
        rows.append((g, rng.randint(1, 3), rng.randint(0, 500), rng.choice([None, 1, 2, 3]), i))
    # Repeated rows and ties on the order key.
    rows += [("hot", 1, 7, 2, 10_000), ("hot", 1, 7, 2, 10_001), ("g1", 2, 0, None, 10_002)]
    return rows


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_ordered_sequence_matches_window(spark, parts):
    df = spark.createDataFrame(_skewed_rows(), "g string, s int, e int, v int, id long")
    order = [F.col("e").asc(), F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = ordered_sequence(df, ["g", "s"], order, carry=["e", "id"], num_partitions=parts)
    w = Window.partitionBy("g", "s").orderBy(*order)
    want = (df.withColumn("position", F.row_number().over(w) - 1)
            .withColumn("prev_e", F.lag("e").over(w)).withColumn("prev_id", F.lag("id").over(w)))
    cols = ["g", "s", "e", "v", "id", "position", "prev_e", "prev_id"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def test_ordered_sequence_with_payload_columns(spark):
    # Columns used by neither the order nor the carried values still come out right.
    rows = [(g, s, e, v, i, f"p{i}") for g, s, e, v, i in _skewed_rows(800, seed=3)]
    df = spark.createDataFrame(rows, "g string, s int, e int, v int, id long, payload string")
    order = [F.col("e").asc(), F.col("id").asc()]
    got = ordered_sequence(df, ["g"], order, carry=["payload"], num_partitions=9)
    w = Window.partitionBy("g").orderBy(*order)
    want = (df.withColumn("position", F.row_number().over(w) - 1)
            .withColumn("prev_payload", F.lag("payload").over(w)))
    cols = ["g", "id", "payload", "position", "prev_payload"]
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def test_ordered_sequence_splits_hot_group_over_partitions(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, s int, e int, v int, id long")
    order = [F.col("e").asc(), F.col("id").asc()]
    hot = ordered_sequence(df.where("g = 'hot' and s = 1"), ["g", "s"], order, num_partitions=6)
    positions = sorted(r["position"] for r in hot.collect())
    assert positions == list(range(len(positions)))


def test_top_k_and_per_group(spark):
    rows = [(f"k{i % 3}", i % 7, i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    top = top_k(df, order, 5).orderBy("rank").collect()
    brute = sorted(rows, key=lambda r: (-r[1], r[2]))[:5]
    assert [(r["k"], r["v"], r["id"]) for r in top] == brute
    per = top_k_per_group(df, ["k"], order, 3).collect()
    for key in ("k0", "k1", "k2"):
        mine = sorted((r for r in per if r["k"] == key), key=lambda r: r["rank"])
        want = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))[:3]
        assert [(r["k"], r["v"], r["id"]) for r in mine] == want


def test_first_by_key(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")], "k string, o int, v string")
    got = sorted((r["k"], r["v"]) for r in first_by_key(df, ["k"], [F.col("o").asc()]).collect())
    assert got == [("a", "y"), ("b", "z")]


def test_best_by_key_ties_are_deterministic(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 0, "z"), ("b", None, "q")],
                               "k string, r int, t string")
    got = sorted(best_by_key(df, ["k"], F.struct("r"), ["r", "t"]).collect())
    assert [(r["k"], r["r"], r["t"]) for r in got] == [("a", 1, "y"), ("b", None, "q")]


def _floor(x):
    return x.to_integral_value(rounding=ROUND_FLOOR)


def _nice_width(lo, hi, max_bins):
    if lo == hi:
        return Decimal(1)
    for e in range(-6, 25):
        for m in (1, 2, 5):
            w = Decimal(m).scaleb(e)
            if _floor(hi / w) - _floor(lo / w) + 1 <= max_bins:
                return w
    raise AssertionError


@pytest.mark.parametrize("values", [
    ["0.1", "0.2", "0.3", "0.7"],
    ["1.0", "10.0", "5.5", "7.1", "7.15"],
    ["11.2", "1.0", "3.3"],
    ["4.0", "4.0"],
    ["-2.5", "3.0", "0.0"],
    ["7.4999999", "7.5", "1.0", "10.0"],
    ["7.1", "1e12", "3.0"],
    ["7.1", "1e20"],
])
def test_histogram_matches_exact_decimals(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    got = {(r["bin_start"], r["bin_end"]): r["n"] for r in histogram(df, "r").collect()}
    dec = [Decimal(v) for v in values]
    w = _nice_width(min(dec), max(dec), 20)
    want = {}
    for v in dec:
        k = _floor(v / w)
        key = (float(k * w), float((k + 1) * w))
        want[key] = want.get(key, 0) + 1
    assert got == want
    assert sum(got.values()) == len(values)


def test_histogram_groups_have_their_own_width(spark):
    rows = [("a", 1.0), ("a", 10.0), ("b", 7.0), ("b", 7.4)]
    df = spark.createDataFrame(rows, "g string, r double")
    widths = {r["g"]: r["width"] for r in histogram(df, "r", ["g"]).collect()}
    assert widths == {"a": 0.5, "b": 0.05}


def test_ordered_rows_are_written_once_as_a_compact_table(spark):
    def stored():
        return {f for f in data_files(spark, [checkpoint_dir(spark)]) if "/rdd-" in f}

    # Made-up episodes of one series.
    df = spark.range(20000).select(F.lit("A series with a long name").alias("g"), F.col("id").alias("e"))
    before = stored()
    got = ordered_sequence(df, ["g"], [F.col("e").asc()], carry=["e"], num_partitions=4)
    assert got.where("position = e and (prev_e = e - 1 or e = 0)").count() == 20000
    assert stored() == before
    assert all(f.endswith(".zstd.parquet") for f in got.inputFiles())
