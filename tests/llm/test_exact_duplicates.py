"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import random
import re
from collections import defaultdict

from reelframe.llm import chunk_ids
from reelframe.llm.exact_duplicates import exact_duplicate_groups, group_exact_duplicates
from pyspark.sql import functions as F


def brute_force(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


def found(frame):
    return {r.id: (r.keep_id, r.group_size, r.sha256) for r in frame.collect()}


def invented_texts():
    rng = random.Random(5)
    long = "".join(rng.choices("aimdelt xé\n", k=40_000))
    texts = [None, "", " \t\r\n", "a b", "ab", "A b", "a b", "ab ", long, long.replace(" ", ""), long + "x",
             "x" * 30_000, "x" * 30_001, " " + "x" * 30_000, "\U0001F600 a", "\U0001F600a", long[1:], long]
    return list(enumerate(texts))


def test_groups_match_a_dictionary(spark):
    docs = invented_texts()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", F.lit("x"))
    assert found(group_exact_duplicates(frame)) == brute_force(docs)
    assert group_exact_duplicates(frame.limit(0)).count() == 0


def test_clashing_identifiers_are_noticed(spark, monkeypatch):
    strong = chunk_ids.hash_pair
    seeds = []

    def weak_at_first(piece, seed):
        seeds.append(seed)
        return [F.length(piece).cast("long") % 3] * 2 if seed == 0 else strong(piece, seed)

    monkeypatch.setattr(chunk_ids, "hash_pair", weak_at_first)
    docs = invented_texts()
    assert found(group_exact_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))) == brute_force(docs)
    assert 1 in seeds


def test_job_covers_every_document(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_duplicate_groups(spark, sf001).collect()}
    assert got == brute_force(docs)
