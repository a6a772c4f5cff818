"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from reelframe.llm import near_duplicates
from reelframe.llm.components import connected_components
from reelframe.llm.near_duplicates import candidate_pairs as pairs, drop_near_duplicates, group_near_duplicates

SPACE = " \t\n\x0b\f\r"


def shingle_set(text, size):
    w = [x for x in "".join(" " if c in SPACE else c for c in text or "").split(" ") if x]
    w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in w]
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(docs, size):
    group = {i: i for i, _ in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = {i: shingle_set(t, size) for i, t in docs}
    for (i, s), (j, t) in combinations(sets.items(), 2):
        if s and t and 100 * len(s & t) >= 80 * len(s | t):
            a, b = sorted((root(i), root(j)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i, _ in docs}


def edited(rng, words, share):
    return [rng.choice("qwertz") * rng.randint(2, 9) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_a_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    vocabulary = ["".join(rng.choices("aeioulmnst", k=rng.randint(2, 8))) for _ in range(400)]
    docs = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice((3, 40, 150, 600)))
        for _ in range(rng.choice((1, 2, 3, 12))):
            docs.append(" ".join(edited(rng, base, rng.choice((0, 0.01, 0.04, 0.09) if size == 2 else (0, 0.01, 0.03)))))
    base = rng.choices(vocabulary, k=120)
    docs += [" ".join(edited(rng, base, 0.05 if size == 2 else 0.02)) for _ in range(150)]
    docs += [None, "", " \n", "one", "ONE ", "é", "é x", docs[0].upper(), docs[0], docs[0].replace(" ", "\n ")]
    docs = list(enumerate(docs))
    got = group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle=size).collect()
    assert {r.id: (r.n_shingles, r.group) for r in got} == brute_force(docs, size)


def test_links_within_a_crowd_that_shares_boilerplate(spark, monkeypatch):
    """Documents are 76 % alike by one common passage; pairs at 80 % must still be found, and nothing else."""
    passage = " ".join(f"b{i}" for i in range(221))                     # 220 shingles
    docs = [f"{passage} " + " ".join(f"w{i}-{k}" for k in range(35)) for i in range(3000)]
    partner = {}
    for i in range(0, 3000, 75):                                        # 8 more shared shingles: 228 of 282
        docs[i + 30] = " ".join(docs[i].split()[:229]) + " " + " ".join(f"v{i}-{k}" for k in range(27))
        partner[i + 30] = i
    made = []
    monkeypatch.setattr(near_duplicates, "candidate_pairs", lambda *a: made.append(pairs(*a)) or made[-1])
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), shingle=2)
    assert {r.id: r.group for r in got.collect()} == {i: partner.get(i, i) for i in range(3000)}
    # A fixed number for each document, not the 4.5 million pairs of the crowd.
    assert made[0][0].count() < near_duplicates.TREES * near_duplicates.NEIGHBOURS * len(docs)


def test_components_of_a_long_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1500)] + [(2000, 2000), (7, 7)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1500)}


def test_one_document_of_a_group_stays_and_odd_rows_are_kept(spark):
    text = "some words that are long enough to be the same text again"
    rows = [(3, text, "x"), (2, text, None), (5, None, "y"), (6, None, "y"), (None, text, "z"), (9, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` string")
    assert sorted((r[0] or -1 for r in drop_near_duplicates(docs).collect())) == [-1, 2, 5, 6, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
