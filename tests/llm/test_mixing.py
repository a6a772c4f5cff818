"""Source mixing: targets, exact splits and words taken."""

import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from reelframe.llm.mixing import hypergeometric, mix, mixed_documents, shard_quotas, source_targets


def targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return out | share
        for s in above:
            out[s] = 3 * sizes[s]
            left -= 3 * sizes[s]
        open_ -= above
    return out


def test_targets_share_the_excess(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 900, None: 50}, {"a": 7}, {"a": 5, "b": 5, "c": 90, "d": 1, "e": 0}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = targets(sizes)
        assert {r.source for r in rows} == set(sizes)
        assert all(math.isclose(r.target, want[r.source], abs_tol=1e-6) for r in rows)


def test_hypergeometric_draws_follow_the_distribution(spark):
    good, bad, draws, n = 7, 12, 9, 4000
    frame = spark.range(n).select(hypergeometric(
        *[F.lit(x).cast("long") for x in (good, bad, draws)], (F.col("id") + 0.5) / n).alias("k"))
    counts = {r.k: r["count"] for r in frame.groupBy("k").count().collect()}
    for k in range(8):
        exact = math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
        assert abs(counts.get(k, 0) - n * exact) <= 2


def test_quotas_are_whole(spark):
    blocks = {"a": 1000, "b": 17, "c": 1, None: 333, "d": 0}
    rows = shard_quotas(spark.createDataFrame(list(blocks.items()), "source string, draws long"), 8).collect()
    drawn, shards = defaultdict(list), defaultdict(int)
    for r in rows:
        drawn[r.source].append((r["first"], r["last"]))
        shards[r.shard] += r["last"] - r["first"]
    for source, runs in drawn.items():
        runs.sort()
        assert runs[0][0] == 0 and runs[-1][1] == blocks[source]
        assert all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1


def test_taken_words_come_near_the_targets(spark, sf001):
    rows = mixed_documents(spark, sf001).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    source, taken, sizes = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id].text or ""))
        assert r.taken <= 3 * r["size"]
        name = texts[r.doc_id].source
        sizes[name] += r["size"]
        taken[name] += r.taken
        source[name] = r.target
    want = targets(sizes)
    assert all(math.isclose(source[s], want[s], rel_tol=1e-9) for s in sizes)
    assert all(abs(taken[s] - want[s]) <= 3 * 64 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_documents(spark, sf001).collect()))


def test_pieces_hold_their_words_and_odd_rows_pass(spark):
    docs = [(i, " \n".join(f"w{i}.{k}" for k in range(i * 7)), "ab"[i % 2], "x") for i in range(40)]
    docs += [(100, None, "a", "x"), (101, " ", None, "x"), (102, "one", None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size string")
    words = {d[0]: (d[1] or "").split() for d in docs}
    pieces = mix(frame, shards=4, block=10).collect()
    for r in pieces:
        assert r.text.split(" ") == words[r.doc_id][r.first_word:r.last_word]
    assert {r.shard for r in pieces} == set(range(4))
    assert mix(frame.limit(0)).count() == 0
