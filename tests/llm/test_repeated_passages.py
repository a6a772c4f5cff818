"""Removal of repeated passages on small invented corpora."""

import random

from pyspark.sql import functions as F

from reelframe.llm.repeated_passages import WORD, count_words, documents_without_repeats, remove_repeated_passages


def line(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_later_copies_go_wherever_they_stand(spark):
    rng = random.Random(1)
    passage, short = line(rng, 60), line(rng, 4)
    own = [[line(rng, rng.randint(5, 50)) for _ in range(12)] for _ in range(20)]
    docs = []
    for i, lines in enumerate(own):
        k = rng.randint(0, 12)
        docs.append((i, "\n".join([short, *lines[:k], passage, *lines[k:]])))
    docs.append((20, "\n".join([passage, "own words", passage])))
    docs.append((21, passage))
    docs += [(22, None), (23, ""), (24, "\n\n"), (25, short), (None, passage)]
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0].text == docs[0][1] and got[0].removed_chunks == 0
    for i in range(1, 20):
        assert got[i].text == "\n".join([short, *own[i]]) and got[i].removed_chunks == 1
    assert got[20].text == "own words" and got[21].text == ""
    assert [got[i].text for i in (22, 23, 24, 25, None)] == [None, "", "\n\n", short, passage]


def test_passages_of_short_lines_go_whole(spark):
    rng = random.Random(2)
    for n_lines, words in ((40, 12), (8, 15), (4, 15), (51, 1)):
        passage = [line(rng, words) for _ in range(n_lines)]
        own = [["}", "}", line(rng, 9), line(rng, 9)] for _ in range(10)]
        docs = [(i, "\n".join([*x[:3], *passage, x[3]])) for i, x in enumerate(own)]
        got = {r.doc_id: r.text for r in remove_repeated_passages(
            spark.createDataFrame(docs, "doc_id long, text string")).collect()}
        assert got == {i: docs[0][1] if i == 0 else "\n".join(x) for i, x in enumerate(own)}


def without_copies(docs):
    """Every run of lines looked up in all documents before it."""
    seen, out = {}, {}
    for i, text in docs:
        lines = text.split("\n")
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = lines[a:b + 1]
                if lines[a] and lines[b] and (sum(len(x.split()) for x in run) > 50 or a == b and len(lines[a]) >= 200):
                    doc, last = seen.setdefault(tuple(run), (i, b))
                    if doc != i or a > last:
                        gone |= set(range(a, b + 1))
        left = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        out[i] = left if left.strip() or not gone else ""
    return out


def test_cuts_match_a_search_of_all_runs_of_lines(spark):
    rng = random.Random(4)
    known = ["", "", *(line(rng, n) for n in (1, 1, 2, 5, 9, 14, 20, 30, 36, 45, 52))]
    pieces = [rng.choices(known, k=rng.randint(2, 9)) for _ in range(12)]
    docs = [(i, "\n".join(x for _ in range(rng.randint(1, 5)) for x in rng.choice(pieces + [[line(rng, 8)]] * 9)))
            for i in range(80)]
    docs.append((80, "\n".join(["again and again"] * 70)))
    got = {r.doc_id: r.text for r in remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == without_copies(docs)


def test_plain_and_other_lines_have_the_same_words(spark):
    rng = random.Random(6)
    plain, other = [chr(i) for i in range(128)], list("é ß\u00a0\u3000ท東京のカ漢字")
    lines = [("".join(rng.choices(letters, k=rng.randint(0, 40))),) for letters in (plain, plain + other * 9) for _ in range(200)]
    counts = spark.createDataFrame([*lines, (None,)], "line string").select(
        count_words(F.col("line")).alias("n"), F.regexp_count("line", F.lit(WORD)).alias("expected"))
    assert counts.where("not n <=> expected").isEmpty() and counts.where("n > 9").count() > 20


def test_clean_tables_stay_as_they_are(spark, sf001):
    docs = spark.createDataFrame([(1, "a\nb\nc", 1), (1, "d", 2)], "doc_id long, text string, removed_chunks int")
    assert sorted((r.text, r.removed_chunks) for r in remove_repeated_passages(docs).collect()) == [("a\nb\nc", 0), ("d", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert documents_without_repeats(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
