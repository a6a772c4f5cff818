"""Number parsing and missing-value rules against a plain-Python reading of the same rules.

The texts are generated for the tests.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelframe.functions.labels import one_decimal, thousands
from reelframe.functions.parsing import MISSING_TOKENS, null_if_missing, parse_double, parse_integer

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def py_int(text, bits=32):
    value = py_double(text)
    if value is None or math.isinf(value):
        return None
    t = text.strip(" ")
    whole = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else math.trunc(value)
    return whole if -(2 ** (bits - 1)) <= whole < 2 ** (bits - 1) else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-eE ,x", max_size=8),
    st.sampled_from(["1994.0", "19xx", "7,3", "unrated", "NaN", "\\N", "", " 42 ", ".5", "5.",
                     "-0.9", "1e3", "2.5E-1", "+7", "99999999999", "1e400"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=40))
def test_parsing_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_double("t").alias("d"), parse_integer("t").alias("i"),
                     parse_integer("t", "bigint").alias("b")).collect()
    for r in rows:
        want_d = py_double(r["t"])
        if want_d is None:
            assert r["d"] is None, r
        else:
            assert r["d"] == want_d or (math.isinf(want_d) and math.isinf(r["d"])), r
        assert r["i"] == py_int(r["t"], 32), r
        assert r["b"] == py_int(r["t"], 64), r


def test_missing_tokens_are_whole_cells_only(spark):
    cells = [*MISSING_TOKENS, "", "NA ", "nan?", "Nan", "\\N", "None of them"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    out = {r["t"]: r["m"] for r in df.select("t", null_if_missing("t").alias("m")).collect()}
    for token in [*MISSING_TOKENS, ""]:
        assert out[token] is None
    for kept in ["NA ", "nan?", "Nan", "\\N", "None of them"]:
        assert out[kept] == kept


def test_one_decimal_rounds_the_exact_double_half_to_even(spark):
    values = [7.25, 6.95, 6.85, 0.05, 1234.5, 7.0, -2.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(one_decimal("v")).collect()]
    assert got == [f"{v:.1f}" for v in values]
    votes = spark.createDataFrame([(1234,), (None,), (1_000_000,)], "v bigint")
    assert [r[0] for r in votes.select(thousands("v")).collect()] == ["1,234", "unknown", "1,000,000"]
