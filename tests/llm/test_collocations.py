"""Collocations equal a plain count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from reelframe.llm import collocations
from tests.conftest import data_root


def _plain(rows, least, best=2000):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words[lang] += 0
        for piece in re.split("[.,;:!?\n\r\v\f]", lower):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for size in range(1, 5):
                counts.update((lang, *w[i:i + size]) for i in range(len(w) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longer = {}
    for (lang, *w), a in frequent.items():
        for size in range(2, len(w)):
            for i in range(len(w) - size + 1):
                part = (lang, *w[i:i + size])
                longer[part] = max(longer.get(part, 0), a)
    found = {}
    for p, a in frequent.items():
        if 100 * longer.get(p, 0) >= 80 * a:
            continue
        lang, *w = p
        cuts = [(2000000 * a // (counts[(lang, *w[:k])] + counts[(lang, *w[k:])]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        found.setdefault(lang, []).append(
            (-score, -a, " ".join(w).encode(), counts[(lang, *w[:k])], counts[(lang, *w[k:])]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for lang, rows in found.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best]))


def _check(spark, rows, least, **options):
    table = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations.collocations(table, least=least, **options)
    expected = _plain(rows, least, options.get("best", 2000))
    assert sorted(map(tuple, got.collect())) == expected
    return expected


def _texts(seed, n, vocabulary="a b c D É ß 東京 of The".split(), languages=("en", "de", None)):
    rng = random.Random(seed)
    return [(rng.choice(languages), "".join(
        rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(rng.randrange(90)))) for _ in range(n)]


def test_equals_a_plain_count(spark):
    rows = _texts(1, 60) + [("en", None), ("en", ""), (None, "..,, "), ("fr", "x"), ("en", "a b a b A B")]
    assert len(_check(spark, rows, least=5)) > 100
    _check(spark, rows, least=5, best=7)


def test_full_tries_and_burst_tables_change_nothing(monkeypatch):
    texts = _texts(2, 40, [f"w{i}" for i in range(9)], ["en", "de"])
    batch = pa.record_batch([pa.array([lang for lang, _ in texts]), pa.array([text for _, text in texts])], ["lang", "text"])

    def count():
        total, runs = Counter(), 0
        for run in collocations._phrase_counts(np.full(collocations.BITS // 8, 255, np.uint8))(iter([batch, batch])):
            rows = run.to_pylist()
            runs += 1
            places = [(r["lang"], r["phrase"].encode()) for r in rows]
            assert places == sorted(places) or not rows[0]["size"]
            total.update({(r["lang"], r["phrase"]): r["n"] for r in rows})
        return total, runs

    whole, few = count()
    for name, small in (("BURST", 3), ("TRIE_SIZE", 50), ("SLICE", 64), ("RUN", 9)):
        monkeypatch.setattr(collocations, name, small)
    cut, many = count()
    assert cut == whole and many > few


def test_counted_phrases_take_little_memory():
    rng, held = random.Random(4), []

    def batches():
        tracemalloc.start()
        for _ in range(30):
            text = " ".join(f"w{rng.randrange(300)}" for _ in range(4000))
            yield pa.record_batch([pa.array(["en"]), pa.array([text])], ["lang", "text"])
        held.append(tracemalloc.get_traced_memory()[0])
        tracemalloc.stop()

    small = pa.record_batch([pa.array(["en"]), pa.array(["a b"])], ["lang", "text"])
    all_bits = np.full(collocations.BITS // 8, 255, np.uint8)
    list(collocations._phrase_counts(all_bits)(iter([small])))          # tables kept for all texts are made once
    phrases = sum(run.num_rows for run in collocations._phrase_counts(all_bits)(batches()))
    assert phrases > 250_000 and held[0] < 40 * phrases


def test_one_trie_counts_many_small_partitions(spark, monkeypatch):
    """A phrase is written out once for each trie, so their number must not follow that of the partitions."""
    made, counted = [], collocations._gathered
    monkeypatch.setattr(collocations, "_gathered", lambda texts: made.append(counted(texts)) or made[-1])
    rows = _texts(3, 200)
    table = spark.createDataFrame(rows, "lang string, text string").repartition(100)
    assert sorted(map(tuple, collocations.collocations(table, least=5).collect())) == _plain(rows, 5)
    assert made[0].rdd.getNumPartitions() == max(2 * spark.sparkContext.defaultParallelism, 13)


def test_whole_table(spark, sf001):
    got = collocations.document_collocations(spark, sf001)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, got.collect())) == _plain(rows, 30)


def test_no_documents(spark):
    assert _check(spark, [], least=1) == []
