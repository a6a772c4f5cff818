"""Benchmark decontamination against a plain loop over words."""

import hashlib
import random
import re

import pytest

from reelframe.llm import decontamination
from reelframe.llm.decontamination import decontaminate, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = {}
    for doc, text in docs:
        w, hit, met = words(text), set(), set()
        for item, item_text in items:
            x = words(item_text)
            n = min(window, len(x))
            grams = {tuple(x[i:i + n]) for i in range(len(x) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in grams:
                    hit |= set(range(i, i + n))
                    met.add(str(item))
        out[doc] = (len(w), len(hit), sorted(met))
    return out


@pytest.fixture
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["the", "Of", "näh", "x1", "to", "run", "Éa"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((6, 9, 2, 30, 4, 1))]
    items[5] = (5, "unseen")
    items += [(6, None), (7, "?!"), (10, items[0][1])]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice((1, 5, 60, 400))))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " \n--"), (63, items[3][1] + "\n" + items[3][1]), (64, items[0][1]),
             (65, items[0][1])]
    return docs, items


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_hits_match_a_plain_search(spark, tables, block_chars, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    found = scan(spark.createDataFrame(docs, "doc_id long, text string"),
                 spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    got = {r.doc_id: (r.benchmark_hits.n_words,
                      sum(x.last - x.first for x in r.benchmark_hits.words),
                      r.benchmark_hits["items"]) for r in found}
    assert got == brute_force(docs, items, 5)
    texts = dict(docs)
    for r in found:
        for run, span in zip(r.benchmark_hits.words, r.benchmark_hits.spans):
            assert words(texts[r.doc_id][span.first:span.last]) == words(texts[r.doc_id])[run.first:run.last]


def test_cleaning_leaves_no_passage_and_keeps_clean_documents(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "clean Text, as it was", 21), (2, "a b c d e f g h i j k l. " + passage + "! m n", 0),
            (3, passage, 0), (4, None, None), (5, "", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r for r in decontaminate(
        frame, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()}
    assert set(kept) == {1, 2, 4, 5}
    assert kept[1].text == docs[0][1] and kept[4].text is None
    assert kept[2].text == "a b c d e f g h i j k l. \n! m n" and kept[2].n_chars == len(kept[2].text)


def test_a_document_is_cut_again_where_a_cut_makes_a_new_passage(spark):
    item = "one two three four five six seven eight nine ten"
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 2
    nested = text + "one two three four " + item + " five six seven eight nine ten " + text
    docs = spark.createDataFrame([(1, nested), (2, text)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert kept[1].split() == (text * 2).split() and kept[2] == text


def test_empty_tables_and_a_clashing_column(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert scan(docs, none).first().benchmark_hits.n_words == 2
    assert scan(docs.limit(0), none).count() == 0
    with pytest.raises(ValueError):
        scan(docs.withColumnRenamed("text", "benchmark_hits"), none, text_col="benchmark_hits")


def test_report_has_a_row_for_every_document(spark, sf001):
    report = decontamination.contamination_report(spark, sf001).collect()
    assert len(report) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    hit = [r for r in report if r.contaminated]
    assert hit and all(r.n_hit > 0 for r in hit)
    assert all(r.items_sha256 == hashlib.sha256(b"").hexdigest() for r in report if not r.contaminated)
