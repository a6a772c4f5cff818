"""Groups of the n-gram join equal a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelframe.llm import ngram_join
from tests.conftest import data_root


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)) if words else frozenset()


def all_pairs_groups(rows, size, percent):
    """{id: (set size, smallest linked id)}; pairs of distinct sets are compared one by one."""
    sets = {}
    for i, text in rows:
        sets.setdefault(grams(text, size), []).append(i)
    parent = {s: s for s in sets}

    def root(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    ordered = sorted((s for s in sets if s), key=len)
    for k, a in enumerate(ordered):
        for b in ordered[k + 1:]:
            if 100 * len(a) < percent * len(b):
                break
            both = len(a & b)
            if both and 100 * both >= percent * (len(a) + len(b) - both):
                parent[root(a)] = root(b)
    least = {}
    for s, ids in sets.items():
        least[root(s)] = min(least.get(root(s), min(ids)), *ids)
    return {i: (len(s), least[root(s)] if s else i) for s, ids in sets.items() for i in ids}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


def crowd(seed, copies, length=120, edits=6):
    """Copies of one text with a few words changed in each: some pairs just link, most just don't."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(length)]
    return [" ".join(edited(rng, base, rng.randrange(edits))) for _ in range(copies)]


def _check(spark, rows, size=3, percent=90):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in ngram_join.join_similar(table, size=size, percent=percent).collect()}
    assert got == all_pairs_groups(rows, size, percent)
    return got


@pytest.mark.parametrize("size,percent,block", [(3, 90, 2048), (2, 80, 2048), (3, 90, 16)])
def test_crowds_of_near_copies(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(size)
    texts = crowd(1, 150) + crowd(2, 60, 15, 3) + crowd(3, 30, 900, 60)
    texts += [None, "", " \t\n", "one", "One", "one two", "one  TWO", "a b c", "a b c a b c", "東京 é É"]
    rng.shuffle(texts)
    got = _check(spark, list(enumerate(texts)), size, percent)
    assert len({c for _, c in got.values()}) < len(got) - 50


def test_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """All copies link with each other, but each needs one partner at a time only."""
    rng, looked_at, linked = random.Random(5), [], ngram_join.linked_pairs
    monkeypatch.setattr(ngram_join, "linked_pairs", lambda pairs, *a: looked_at.append(pairs.count()) or linked(pairs, *a))
    base = [f"w{i}" for i in range(120)]
    got = _check(spark, [(i, " ".join(edited(rng, base, 1))) for i in range(300)])
    assert {c for _, c in got.values()} == {0}
    assert max(looked_at) <= 300


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(spark, sf0001).collect()}
    assert got == all_pairs_groups(rows, 3, 90)


def test_every_link_shares_a_fragment():
    rng = np.random.default_rng(1)
    for percent in (60, 80, 90, 95):
        sets = []
        for _ in range(40):
            base = rng.integers(0, 1 << 63, rng.integers(5, 200), dtype=np.uint64) * np.uint64(2)
            sets += [np.unique(np.concatenate([rng.permutation(base)[rng.integers(0, 4):], rng.integers(0, 1 << 63, rng.integers(0, 4), dtype=np.uint64)]))
                     for _ in range(4)]
        keys, owner = ngram_join.fragment_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
        of = [set(keys[owner == i].tolist()) for i in range(len(sets))]
        for i, j in combinations(range(len(sets)), 2):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and (len(sets[i]), len(sets[j])) != (both, both):
                shared = {k & ~1 for k in of[i]} & {k & ~1 for k in of[j]}
                assert any(k in of[i] | of[j] for k in shared)      # not both odd


def test_no_documents(spark):
    assert _check(spark, []) == {}
