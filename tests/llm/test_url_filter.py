"""URL verdicts: rules word for word, the model against plain arithmetic."""

import math
import random
from collections import Counter

from reelframe.llm.url_filter import LETTERS, SMOOTHING, Rule, fit_model, judge_urls, url_verdicts


def test_rules(spark):
    urls = ["http://a.b.NET/x", "https://example.net/en/1?q=/", "http://www.example.net/en", "http://net/",
            "http://net", "x://fonet/", "http://example.com/de/#a", "http://example.com?/de/", "http://a.org/fr/x://y",
            None, "", "no scheme/net/", "://net/a\nb", "HTTP://Example.ORG/FR/"]
    want = [("a.b.net", "/x", "net/"), ("example.net", "/en/1", "example.net/en/"), ("www.example.net", "/en", "net/"),
            ("net", "/", "net/"), ("net", "", None), ("fonet", "/", None), ("example.com", "/de/", "example.com/de/"),
            ("example.com", "", None), ("a.org", "/fr/x://y", "org/fr/"), ("", "", None), ("", "", None), ("", "", None),
            ("net", "/a\nb", "net/"), ("example.org", "/FR/", None)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == want
    assert all(r.allow == (r.rule in ("example.net/en/", "org/fr/")) for r in rows if r.rule)
    assert all(r.allow for r in rows if not r.host)


def test_model_matches_plain_arithmetic(spark):
    rng = random.Random(1)
    grams = {"".join(rng.choices("abc", k=3)): (rng.randint(0, 9), rng.randint(0, 4)) for _ in range(20)}

    def chance(gram, kind):
        seen = [Counter() for _ in range(3)]
        for g, n in grams.items():
            for order in range(3):
                seen[order][g[2 - order:]] += n[kind]
        p = 1 / LETTERS
        for order in range(3):
            context = sum(v for k, v in seen[order].items() if k[:-1] == gram[2 - order:2])
            p = (seen[order][gram[2 - order:]] + SMOOTHING * p) / (context + SMOOTHING)
        return p

    table = spark.createDataFrame([(g, *n) for g, n in grams.items()], "gram string, accepted long, rejected long")
    for r in fit_model(table).collect():
        assert math.isclose(r.difference, math.log(chance(r.gram, 1) / chance(r.gram, 0)), abs_tol=1e-9)


# Invented addresses of two spellings; the rules decide some of each.
def test_spelling_decides_where_no_rule_does(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        bad = i % 2
        name = "".join(rng.choices("xzqk0-" if bad else "aeilnorst", k=12))
        rows.append((i, f"http://{name}.{('bad' if bad else 'good') if i % 3 else 'else'}/{name[::-1]}"))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                     rules=[Rule("bad", "/", False), Rule("good", "/", True)]).where("rule is null").collect()
    assert len(got) == 200 and sum(r.allow == (r.id % 2 == 0) for r in got) >= 190


def test_every_page_has_a_verdict(spark, sf001):
    rows = url_verdicts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert {r.verdict for r in rows} == {"allow", "block"}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
