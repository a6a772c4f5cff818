"""Document quality by hierarchical empirical Bayes.

A document's own evidence comes from a small classifier over its text, fitted
on labelled documents.  The site it comes from adds what is known of the site's
other documents: sites (hosts) and their sections (paths) get a posterior share
of good documents, shrunk towards the level above as far as the spread between
sites leaves doubt, so a site with few documents hardly moves the decision.

Site counts cover every document.  Only the classifier is fitted on a sample,
of at most ``MAX_LABELLED`` labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import free_name, read, settle
from .words import ALPHANUMERIC, NON_SPACE, blocks, mix, split_words, text_bytes

MAX_LABELLED = 4000
# A word or word beginning tells of toxic text when at least this share of the toxic
# documents has it, and the others have it so many times less often.
TELLING_SHARE = 0.02
TELLING_RATIO = 20
HEADS = (4, 5, 6, 7)
LIMIT = 8.0

_TERMS = pa.schema([("term", pa.int64()), ("yes", pa.float64()), ("no", pa.float64())])

_BYTE = np.arange(256)
_KINDS = {
    "mark": ~ALPHANUMERIC & NON_SPACE & ~np.isin(_BYTE, [ord(c) for c in ".,;:'\"()-"]),
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digit": (_BYTE >= 48) & (_BYTE <= 57),
    "inside": NON_SPACE,
}


class Classifier(NamedTuple):
    """Weights over the columns of ``features``, and the words that tell of toxic text."""

    quality: np.ndarray
    toxic: np.ndarray
    words: np.ndarray       # sorted hashes
    word_weights: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, object]:
    """Shares of marks, capitals, digits, repeated neighbours and repeated words; and the words."""
    words = split_words(texts, ALPHANUMERIC)
    data, at = text_bytes(texts)
    counts = {}
    for kind, table in _KINDS.items():
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        counts[kind] = sums[at[1:]] - sums[at[:-1]]
    n = np.maximum(np.bincount(words.row, minlength=words.rows), 1)
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    distinct = np.unique(words.hash ^ (words.row.astype(np.uint64) << np.uint64(44)), return_index=True)[1]
    kinds = np.bincount(words.row[distinct], minlength=words.rows)
    inside = np.maximum(counts["inside"], 1)
    # Any text repeats more words the longer it is; the square root takes that out.
    return np.stack([
        np.ones(words.rows), np.minimum(counts["mark"] / n, 3), counts["upper"] / inside,
        counts["digit"] / inside, np.bincount(words.row, same, words.rows) / n,
        np.maximum(0, 1 - kinds / np.minimum(n, 4 * np.sqrt(n)))], axis=1), words


def _terms(words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text: hashes, and texts."""
    found = [(words.hash, words.row), *((h, words.row[i]) for h, i in map(words.heads, HEADS))]
    hashes, row = (np.concatenate(x) for x in zip(*found))
    first = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True)[1]
    return hashes[first], row[first]


def _toxic_words(words, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weight of the telling words of each text."""
    total = np.zeros(words.rows)
    if len(known):
        for hashes, row in [(words.hash, words.row), *((h, words.row[i]) for h, i in map(words.heads, HEADS))]:
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[place] == hashes)
            if len(hit):
                pairs = np.unique(row[hit] * len(known) + place[hit])
                total += np.bincount(pairs // len(known), weights[pairs % len(known)], words.rows)
    return total


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by Newton steps; the first column is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), 0.05)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
    return w


def _term_counts(among: np.ndarray | None = None):
    """How many toxic and other texts have each word or word beginning, or each ``among`` some."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                terms, row = _terms(split_words(part.column("text"), ALPHANUMERIC))
                if among is not None:
                    asked = np.isin(terms, among)
                    terms, row = terms[asked], row[asked]
                toxic = part.column("toxic").to_numpy()[row]
                kinds, which = np.unique(terms, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), *(pa.array(np.bincount(which, v, len(kinds))) for v in (toxic, 1 - toxic))],
                    ["term", "yes", "no"])
    return count


def _telling_words(terms: pa.Table, toxic: float, other: float) -> tuple[np.ndarray, np.ndarray]:
    """The words that tell of toxic text, sorted, and their weights; ``toxic`` and ``other`` count texts."""
    kinds, yes, no = (terms.column(c).to_numpy() for c in ("term", "yes", "no"))
    share, rest = yes / max(toxic, 1), (no + 0.5) / max(other, 1)
    telling = np.flatnonzero((yes >= 3) & (share >= TELLING_SHARE) & (share >= TELLING_RATIO * rest))
    known = kinds.view(np.uint64)[telling]
    order = np.argsort(known)
    return known[order], np.log(share[telling] / rest[telling])[order]


def _observed(known: np.ndarray, weights: np.ndarray):
    """Each labelled text's features and its summed weight of telling words."""
    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                x, words = features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "good", "toxic")), pa.array(list(x), pa.list_(pa.float64())),
                     pa.array(_toxic_words(words, known, weights))], ["id", "good", "toxic", "x", "found"])
    return observe


def _classifier(seen: pa.Table, known: np.ndarray, weights: np.ndarray) -> Classifier:
    """Fit both classifiers; without labelled texts, no text gives evidence."""
    if not seen.num_rows:
        return Classifier(np.zeros(len(_KINDS) + 2), np.zeros(2), np.zeros(0, np.uint64), np.zeros(0))
    good, toxic, found = (seen.column(c).to_numpy() for c in ("good", "toxic", "found"))
    return Classifier(_logistic(np.array(seen.column("x").to_pylist()), good),
                      _logistic(np.stack([np.ones(len(found)), found], axis=1), toxic), known, weights)


def fit(texts: list[str | None], good: list[int], toxic: list[int]) -> Classifier:
    """Fit on a few texts at hand; ``train`` does the same with tables."""
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string()),
                             pa.array(good, pa.float64()), pa.array(toxic, pa.float64())], ["id", "text", "good", "toxic"])
    terms = pa.Table.from_batches(_term_counts()([batch]), _TERMS).group_by("term").aggregate([("yes", "sum"), ("no", "sum")])
    known, weights = _telling_words(terms.select(["term", "yes_sum", "no_sum"]).rename_columns(_TERMS.names),
                                    sum(toxic), len(toxic) - sum(toxic))
    seen = pa.schema([("id", pa.int64()), ("good", pa.float64()), ("toxic", pa.float64()),
                      ("x", pa.list_(pa.float64())), ("found", pa.float64())])
    return _classifier(pa.Table.from_batches(_observed(known, weights)([batch]), seen), known, weights)


def evidence(texts: pa.Array, model: Classifier) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that each text is of good quality, and that it is toxic; null without words."""
    x, words = features(texts)
    found = _toxic_words(words, model.words, model.word_weights)
    return (np.clip(x @ model.quality, -LIMIT, LIMIT),
            np.clip(model.toxic[0] + model.toxic[1] * found, -LIMIT, LIMIT))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Fit on at most MAX_LABELLED labelled documents, the same ones every time.

    Their texts are read in tasks; the driver gets their features and the telling words.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).select(
        F.col(id_col).alias("id"), "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "quality", "toxic").limit(MAX_LABELLED)
    texts = settle(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select(
        "id", "text", F.col("quality").cast("double").alias("good"), F.col("toxic").cast("double").alias("toxic")))
    n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("toxic"), F.count("*").alias("all")).first()

    def counted(texts: DataFrame, among: np.ndarray | None = None) -> DataFrame:
        return texts.mapInArrow(_term_counts(among), "term long, yes double, no double").groupBy("term").agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no"))

    # Few words are in enough toxic texts; only these are counted in the others.
    often = counted(texts.where("toxic != 0")).where(F.col("yes") / max(n.toxic, 1) >= TELLING_SHARE).select("term").toArrow()
    terms = counted(texts, often.column("term").to_numpy().view(np.uint64)).toArrow()
    known, weights = _telling_words(terms, n.toxic, n.all - n.toxic)
    kind = texts.schema["id"].dataType.simpleString()
    seen = texts.mapInArrow(_observed(known, weights), f"id {kind}, good double, toxic double, x array<double>, found double")
    return _classifier(seen.orderBy("id", "good", "toxic", "x", "found").toArrow(), known, weights)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(scores: DataFrame, keys: list[str], above: DataFrame, above_keys: list[str], name: str) -> DataFrame:
    """Share of good documents per group, shrunk to the share of the group above it.

    The strength of the shrinking, in documents, is the spread within groups over
    the spread between them (method of moments), never under one document.
    """
    groups = scores.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("good").alias("mean"))
    groups = settle(groups.join(above, above_keys) if above_keys else groups.crossJoin(F.broadcast(above)))
    prior = F.col("above")
    within = prior * (1 - prior)
    total = groups.where("n > 1").agg(
        F.sum(F.col("n") * (F.col("mean") - prior) ** 2 - within).alias("between"),
        F.sum("n").alias("n"), F.sum(within * F.col("n")).alias("within")).first()
    between = max(total.between or 0.0, 0.0) / (total.n or 1)
    strength = min(max((total.within or 0.0) / (total.n or 1) / max(between, 1e-9), 1.0), 1e9)
    return groups.select(*keys, ((F.col("mean") * F.col("n") + prior * strength) / (F.col("n") + strength)).alias(name))


def score_documents(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text",
                    host: Column | None = None, path: Column | None = None) -> DataFrame:
    """The probability that each document is good, from its text and its site.

    Returns one row per row of ``docs``: ``id``, ``quality`` and ``toxic`` (the
    text's own log-odds), ``site_share`` (the posterior share of good documents
    of its section) and ``score``.  Null hosts and paths are sites of their own.
    A text without words gives no evidence and scores as its site does.
    """
    host = F.lit(None) if host is None else host
    path = F.lit(None) if path is None else path
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit("")).alias("host"),
                        F.coalesce(F.concat(F.lit("="), path.cast("string")), F.lit("")).alias("path"))

    def judge(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                quality, toxic = evidence(part.column("text"), model)
                has_words = np.bincount(split_words(part.column("text"), ALPHANUMERIC).row, minlength=part.num_rows) > 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("host"), part.column("path"),
                     *(pa.array(x, mask=~has_words) for x in (quality, toxic))],
                    ["id", "host", "path", "quality", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    scores = settle(texts.mapInArrow(judge, f"id {kind}, host string, path string, quality double, toxic double"))
    own = F.least("quality", -F.col("toxic"))
    known = scores.where("quality is not null").withColumn("good", 1 / (1 + F.exp(-own)))
    overall = known.agg(F.coalesce(F.avg("good"), F.lit(0.5)).alias("above"))
    base = min(max(overall.first().above, 1e-4), 1 - 1e-4)
    hosts = _posterior(known, ["host"], overall, [], "above")
    sections = settle(_posterior(known, ["host", "path"], hosts, ["host"], "site_share"))
    share = F.least(F.greatest(F.coalesce("site_share", F.lit(base)), F.lit(1e-4)), F.lit(1 - 1e-4))
    prior = _logit(F.lit(base))
    total = F.coalesce(own, prior) + _logit(share) - prior
    return scores.join(sections, ["host", "path"], "left").select(
        "id", "quality", "toxic", share.alias("site_share"), (1 / (1 + F.exp(-total))).alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", least: float = 0.5,
                     **options) -> DataFrame:
    """Keep the documents that score at least ``least``; rows without an id stay."""
    scores = score_documents(docs, train(docs, labels, id_col), id_col, **options)
    key = free_name(docs, "rejected_id")
    rejected = scores.where(F.col("score") < least).select(F.col("id").alias(key)).distinct()
    return docs.join(rejected, F.col(id_col) == F.col(key), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; its source is the site and its language the section."""
    docs = read(spark, data_dir, "documents")
    scores = score_documents(docs, train(docs, read(spark, data_dir, "labels")),
                             host=F.col("source"), path=F.col("lang"))
    return scores.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("score") >= 0.5)
