"""Allow or block URLs by site rules and by a character language model.

Rules decide the URLs they fit.  Those URLs also train two models of how
accepted and rejected URLs are spelled: smoothed Markov models that use as much
of the last ``ORDER`` characters as they have seen.  Other URLs are judged by
the difference of the two log-likelihoods per character, against a threshold
calibrated on the URLs that rules decided.

URLs are folded to at most ``LETTERS`` different characters, so the model has
at most LETTERS ** (ORDER + 1) rows whatever the number of URLs, which bounds
what is broadcast.  Everything is built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, settle

ORDER = 2
SMOOTHING = 2.0
LETTERS = 47
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits count as 0; what is neither a letter nor one of these marks counts as *.
_KEPT = r"[^a-z0/._\-%+=&:,;@$!()']"


class Rule(NamedTuple):
    """Covers the host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


RULES = [Rule("net", "/", False), Rule("example.net", "/en/", True),
         Rule("example.com", "/de/", False), Rule("org", "/fr/", True)]


def _parts(url: Column) -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _deciding(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict."""
    def fits(rule: Rule) -> Column:
        host = F.col("host")
        return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)

    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    none = F.lit(None).cast("struct<rule:string,allow:boolean>")
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
                        for r in longest], none)


def _grams(text: Column) -> Column:
    """Every character with the ORDER characters before it, the end included."""
    folded = F.regexp_replace(F.regexp_replace(F.translate(text, _UPPER, _LOWER), "[0-9]", "0"), _KEPT, "*")
    padded = F.concat(F.lit("^" * ORDER), folded, F.lit("|"))
    return F.transform(F.sequence(F.lit(1), F.length(folded) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def fit_model(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference (rejected minus accepted) of every ``gram``.

    ``grams`` has columns ``gram``, ``accepted`` and ``rejected``, the counts in
    URLs of either kind.  A character's probability after a context is its
    count there, smoothed towards its probability after a shorter context.
    """
    total = grams.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).first()

    def seen(kind: str, first: int, length: int) -> Column:
        return F.sum(kind).over(Window.partitionBy(F.substring("gram", first, length)))

    def chance(kind: str) -> Column:
        below = F.lit(1.0 / LETTERS)
        for order in range(ORDER + 1):
            first = ORDER + 1 - order
            context = seen(kind, first, order) if order else F.lit(total[kind] or 0)
            below = (seen(kind, first, order + 1) + below * SMOOTHING) / (context + SMOOTHING)
        return below

    return grams.select("gram", (F.log(chance("rejected")) - F.log(chance("accepted"))).alias("difference"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[Rule] = RULES) -> DataFrame:
    """The verdict on every URL.

    Returns one row per row of ``pages``: ``id``, ``host``, ``path``, ``rule``
    (the deciding rule or null), ``score`` (the difference per character;
    null without characters) and ``allow``.  Null URLs and those without
    ``://`` have an empty host and path, and are allowed for want of evidence,
    as is everything no rule covers when the rules decide URLs of one kind only.
    """
    host, path = _parts(F.col(url_col))
    urls = settle(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
                  .withColumn("decided", _deciding(rules)))
    text = F.concat("host", "path")
    spelled = urls.where(text != "").select("host", "path", "decided", F.explode(_grams(text)).alias("gram"))
    counts = settle(spelled.groupBy("gram").agg(
        F.count(F.when(F.col("decided.allow"), 1)).alias("accepted"),
        F.count(F.when(~F.col("decided.allow"), 1)).alias("rejected")))
    model = settle(fit_model(counts))
    # One score for each spelling; repeated URLs share it.
    scores = settle(spelled.join(F.broadcast(model), "gram").groupBy("host", "path", "decided").agg(
        F.avg("difference").alias("score")))
    kinds = scores.where("decided is not null").groupBy("decided.allow").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("spread")).collect()
    by = {r.allow: r for r in kinds}
    if len(by) == 2:
        # As many standard deviations from the accepted as from the rejected URLs.
        good, bad = by[True], by[False]
        width = good.spread + bad.spread
        limit = (good.mean * bad.spread + bad.mean * good.spread) / width if width else (good.mean + bad.mean) / 2
    else:
        limit = float("inf")
    return urls.join(scores.drop("decided"), ["host", "path"], "left").select(
        "id", "host", "path", F.col("decided.rule").alias("rule"), "score",
        F.coalesce("decided.allow", F.col("score") <= limit, F.lit(True)).alias("allow"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read(spark, data_dir, "pages")).select(
        F.col("id").alias("page_id"), "host", "path", "rule",
        F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")
