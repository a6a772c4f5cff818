"""The quality score: accuracy on held-out labels, and how sites shrink."""

import os
import random
import tracemalloc

from pyspark.sql import functions as F

from reelframe.llm.quality import drop_low_quality, score_documents, fit, train


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = labels.where("doc_id % 3 = 0")
    model = train(docs, labels.where("doc_id % 3 != 0"))
    rows = score_documents(docs, model, host=F.col("source"), path=F.col("lang")).join(
        held_out, F.col("id") == F.col("doc_id")).collect()
    clean = [r for r in rows if r[6] == 1 and r[7] == 0]
    rest = [r for r in rows if not (r[6] == 1 and r[7] == 0)]
    assert len(rows) == held_out.count() and rest
    assert sum(r.score >= 0.5 for r in clean) >= 0.98 * len(clean)
    assert sum(r.score < 0.5 for r in rest) >= 0.95 * len(rest)


# Invented texts: calm sentences, and lines of noise.
def invented(rng, good):
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(40)]
    return " ".join(words) + "." if good else "!!! ".join(words).upper()


def test_small_sites_stay_near_the_whole_and_large_ones_count(spark):
    rng = random.Random(4)
    texts = [(invented(rng, i % 2), i % 2) for i in range(200)]
    model = fit([t for t, _ in texts], [g for _, g in texts], [0] * 200)
    docs = [(i, invented(rng, i % 20 > 0), "fine") for i in range(400)]
    docs += [(1000 + i, invented(rng, i % 20 == 0), "noisy") for i in range(400)]
    docs += [(2000, invented(rng, False), "tiny"), (2001, None, "noisy"), (2002, "", None), (None, "x", None)]
    got = {r.id: r for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string, quality string"),
                                            model, host=F.col("quality")).collect()}
    assert len(got) == len(docs)
    assert got[1].site_share > 0.85 and got[1001].site_share < 0.15
    assert abs(got[2000].site_share - 0.5) < 0.3
    assert got[2001].score < 0.5 and got[2001].quality is None


def test_nothing_labelled_and_empty_tables_reject_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_low_quality(docs, labels).count() == 2
    assert drop_low_quality(docs.limit(0), labels).count() == 0


def test_training_leaves_the_texts_to_the_tasks(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(invented(rng, i % 2) for _ in range(100)), i % 2, i % 4 // 3) for i in range(100)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int, toxic int").repartition(4).checkpoint()
    assert sum(len(t[1]) for t in texts) > 2_000_000

    def traced(run):
        tracemalloc.start()
        out, peak = run(), tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return out, peak

    here, most = traced(lambda: fit(*zip(*(t[1:] for t in texts))))
    model, peak = traced(lambda: train(table.select("doc_id", "text"), table.drop("text")))
    assert peak < most / 4
    assert all((a == b).all() for a, b in zip(model, here))
