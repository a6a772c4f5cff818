"""Licence passages against a word-by-word search."""

import random
import re

from reelframe.llm.licenses import TEMPLATES, license_report, scan_licenses

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def phrases(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if tuple(w[i:i + len(p)]) == p]
    return len(w), sorted(found)


def test_names_match_a_plain_search(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in license_report(spark, sf001).collect():
        n, found = phrases(texts.pop(r.doc_id))
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n, len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
    assert not texts


def test_edited_grants_are_found_and_odd_rows_kept(spark):
    rng = random.Random(3)
    noise = [" ".join("".join(rng.choices("abcdeo", k=4)) for _ in range(80)) for _ in range(9)]
    grant = next(t.text for t in TEMPLATES if t.label == "bsd")
    edited = grant.replace("and use ", "and any use ").replace(" are ", " ")
    docs = [(1, noise[0] + " " + edited + " " + noise[1]), (2, noise[2]), (3, None), (4, ""), (5, "MIT"),
            (6, "mit license MIT-License, general public license general public license"), (7, grant[:40] + noise[3])]
    got = {r.id: r for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs)
    assert [(x.label, x.first) for x in got[1].found] == [("bsd", 79)] or got[1].found[0].first in (79, 80, 81)
    assert [len(got[i].found) for i in (2, 3, 4, 5, 7)] == [0] * 5
    assert sorted(x.first for x in got[6].found if x.phrase) == [0, 2, 4, 7]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licences_with_nearly_the_same_text_are_told_apart(spark):
    cases = {
        "4.0 4.0 4.0 4.0": [], "licensed under 4.0 licensed under 4.0": [],
        "licensed under CC BY 4.0": ["cc-by"], "CC BY-SA 4.0": ["cc-by-sa"], "licensed under CC BY-SA 3.0": ["cc-by-sa"],
        "text licensed under CC BY-NC 4.0.": ["cc-by-nc"], "licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
        "licensed under the Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa"],
        "code licensed under CC BY 4.0, and all of the pictures in it licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.id: sorted(x.label for x in r.found) for r in scan_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))
