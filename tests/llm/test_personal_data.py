"""Personal data: the patterns against plain regular expressions, the chain model on unseen lines."""

import re

import numpy as np

from reelframe.llm import crf
from reelframe.llm.personal_data import KINDS, find_personal_data, pattern_spans, personal_data_report


def plain_search(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        odd = sum(d[-1::-2]) + sum(x * 2 - 9 * (x > 4) for x in d[-2::-2])
        if 13 <= len(d) <= 19 and odd % 10 == 0:
            out.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.findall("[0-9]", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


# Invented numbers and addresses throughout.
def test_patterns_match_plain_regular_expressions(spark, sf001):
    odd = ["a@b.c_d@e.f", "a@b@c.de", "@x.y", "x@y", "é.a@b-.c.", "1.2.3.4.5.6.7.8", "01.002.3.255 256.1.1.1", "1.2.3.",
           "4111 1111-1111 1111x", "4111 1111 1111 1112", "+1 (555) 010-2233.", "++1 5 5 5 0 1 0 2 2 3 3-", "a" * 9999 + "@b.c",
           "\U0001F600 a@b.cd", "12345678901234567890123", "a@b.c.@d.e"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if r.text]
    for text in texts:
        assert pattern_spans(text) == plain_search(text)


def test_chain_model_adds_what_patterns_miss(spark):
    docs = [(1, "please call (555) 010-7766 tonight"), (2, "é and then password=0f9e8d7c6b5a4f3e2d came"),
            (3, "a plain text of 12 words, from 1999 to 2004, at 3.5 percent"), (4, None), (5, ""),
            (6, "mail a@b.cd or +1 (555) 010-2233 now")]
    got = {r.id: r for r in find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1].spans == "phone:12:26" and got[1].base == ""
    assert got[2].spans == "secret:11:38"
    assert [got[i].spans for i in (3, 4, 5)] == [""] * 3
    assert got[6].spans == got[6].base == "email:5:11,phone:15:32"


def test_whole_plain_documents_get_no_spans_and_planted_data_is_found(spark, sf001):
    """Precision on prose in four languages, and the share found of invented data put into it."""
    docs = [r for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()
            if r.text and not re.search("[0-9@=]", r.text)]
    assert {r.lang for r in docs} >= {"en", "de", "fr", "es"} and len(docs) > 400
    kinds = [("phone", "call 555-010-{:04d} today"), ("secret", "password=ab{:04d}cd9f7e1a22"), ("email", "write to joe{:04d} at mail dot example dot org now")]
    rows = [(i, r.text) for i, r in enumerate(docs)]
    for i, r in enumerate(docs):
        half = r.text.find(" ", len(r.text) // 2) + 1
        rows.append((10_000 + i, r.text[:half] + kinds[i % 3][1].format(i) + " " + r.text[half:]))
    got = {r.id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not [got[i] for i in range(len(docs)) if got[i]]
    found = [got[10_000 + i].split(":")[0] == kinds[i % 3][0] and "," not in got[10_000 + i] for i in range(len(docs))]
    assert sum(found) >= 0.95 * len(found)


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(0)
    sizes, t = [1, 4, 0, 6, 3], rng.normal(size=(3, 3))
    at = np.concatenate([[0], np.cumsum(sizes)])
    e = rng.normal(size=(at[-1], 3))
    labels = crf.decode(e, at, t)
    for i, j in zip(at, at[1:]):
        def score(path, i=i):
            steps = zip([0, *path], [*path, 0])
            return sum(t[a, b] for a, b in steps) + sum(e[i + k, x] for k, x in enumerate(path))
        paths = np.stack(np.meshgrid(*[range(3)] * (j - i), indexing="ij"), -1).reshape(-1, j - i) if j > i else []
        if len(paths):
            assert np.isclose(score(labels[i:j]), max(map(score, paths)))
    sure = crf.surely_outside(e, t)
    assert not labels[sure].any()


def test_report_keeps_every_document(spark, sf001):
    rows = personal_data_report(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    kinds = {s.split(":")[0] for r in rows if r.spans for s in r.spans.split(",")}
    assert {"email", "ip", "card", "phone"} <= kinds <= set(KINDS)
