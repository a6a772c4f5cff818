"""Find and remove benchmark passages in training documents.

A benchmark item gives every run of ``window`` consecutive words (its *test
n-grams*); a shorter item is one n-gram.  The hashes of all n-grams go to every
task, which slides a window over each document's words, looks the hashes up and
compares the words themselves on a hit.  Documents are read once and never
shuffled.

The hash set is broadcast only up to ``BLOCK_CHARS`` characters of benchmark
text.  A larger benchmark is split into blocks by item, and the documents pass
one scan per block, so memory stays bounded whatever the benchmark's size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import free_name, read, settle
from .words import ALPHANUMERIC, blocks, split_words, text_bytes, window_hashes

WINDOW = 10
BLOCK_CHARS = 8_000_000


class TestGrams:
    """The n-grams of one block of benchmark items, ready for lookup."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.items: dict[bytes, set[str]] = {}
        found: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            words = split_words(pa.array([text], pa.string()), ALPHANUMERIC)
            size = min(window, len(words.hash))
            if size:
                hashes, first = window_hashes(words, size)
                found.setdefault(size, []).append(hashes)
                for i in first:
                    self.items.setdefault(words.text(i, i + size), set()).add(item)
        self.hashes = {size: np.unique(np.concatenate(x)) for size, x in found.items()}

    def hits(self, words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, one past the last, items) of every n-gram in the words."""
        for size, known in self.hashes.items():
            hashes, first = window_hashes(words, size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in first[known[place] == hashes]:
                items = self.items.get(words.text(i, i + size))
                if items:
                    yield i, i + size, items


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS) or 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) if n > 1 else items
        yield [tuple(r) for r in rows.collect()]


def scan(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
         item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Mark the benchmark passages of every document.

    Returns all columns of ``docs`` and a struct column ``benchmark_hits``:
    ``n_words``; ``words``, the numbers of all words inside a passage, as
    ``[first, last)`` runs in order; ``spans``, the same runs in characters;
    and ``items``, the ids of the items met, as sorted text.  An existing
    column of that name is an error.  Null or empty texts have no words; null
    items are skipped; an item without an id counts under the empty id; items
    that share an id are one item.
    """
    name = "benchmark_hits"
    if free_name(docs, name) != name:
        raise ValueError(f"the documents already have a column {name}")
    run = "array<struct<first:bigint,last:bigint>>"
    kind = T._parse_datatype_string(f"struct<n_words:bigint,words:{run},spans:{run},items:array<string>>")
    arrow_run = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    arrow_kind = pa.struct([("n_words", pa.int64()), ("words", arrow_run), ("spans", arrow_run),
                            ("items", pa.list_(pa.string()))])
    out, names = docs, [*docs.columns, name]
    for k, items in enumerate(_item_blocks(benchmark, item_col, item_text_col)):
        if k:
            out = settle(out)      # or all blocks would be in memory together
        grams = TestGrams(items, window)

        def find(batches, grams=grams, again=k > 0):
            for batch in batches:
                for part in blocks(batch, text_col):
                    old = part.column(name).to_pylist() if again else None
                    marks = pa.array(_marks(part.column(text_col), grams, old), arrow_kind)
                    columns = part.columns[:-1] if again else part.columns
                    yield pa.RecordBatch.from_arrays([*columns, marks], names)

        out = out.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))
    return out


def _marks(texts: pa.Array, grams: TestGrams, old: list[dict] | None) -> list[dict]:
    """What ``scan`` says of each text; ``old`` has what earlier blocks of items gave."""
    words = split_words(texts, ALPHANUMERIC)
    first_word = np.searchsorted(words.row, np.arange(words.rows + 1))
    out = [{"n_words": int(n), "words": [], "spans": [], "items": set()} for n in np.diff(first_word)]
    edge = np.zeros(len(words.hash) + 1, np.int64)
    for i, j, items in grams.hits(words):
        edge[i] += 1
        edge[j] -= 1
        out[words.row[i]]["items"] |= items
    for row, marks in enumerate(old or []):
        out[row]["items"] |= set(marks["items"])
        for run in marks["words"]:
            edge[first_word[row] + run["first"]] += 1
            edge[first_word[row] + run["last"]] -= 1
    inside = np.cumsum(edge[:-1]) > 0
    opens = np.diff(words.row, prepend=-1) != 0      # first word of a text
    starts = np.flatnonzero(inside & (opens | ~np.roll(inside, 1)))
    stops = np.flatnonzero(inside & (np.roll(opens, -1) | ~np.roll(inside, -1))) + 1
    if len(starts):
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        text_start = text_bytes(texts)[1]
        for i, j in zip(starts, stops):
            row = words.row[i]
            base = points[text_start[row]]
            out[row]["words"].append({"first": i - first_word[row], "last": j - first_word[row]})
            out[row]["spans"].append({"first": points[words.start[i]] - base,
                                      "last": points[words.end[j - 1]] - base})
    return [x | {"items": sorted(x["items"])} for x in out]


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  max_share: float = 0.5, **options) -> DataFrame:
    """Remove benchmark passages, and documents that consist mostly of them.

    A document keeps its row while at most ``max_share`` of its words lie in
    passages; the passages are cut out, each leaving a line break.  Words on both
    sides of a cut can form a new n-gram; such a document is cut again, until no
    benchmark n-gram is left.  Untouched documents keep their text, null
    included.  ``n_chars``, where present, follows the new text.
    """
    marks = F.col("benchmark_hits")
    n_hit = F.aggregate(marks["words"], F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    text, spans = F.col(text_col), marks["spans"]
    # The text between two passages: from the end of one to the start of the next.
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(
        text, F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["last"]).cast("int") + 1,
        (F.coalesce(F.get(spans, i)["first"], F.length(text).cast("long"))
         - F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(spans, i - 1)["last"])).cast("int")))
    columns = [F.col(f"`{c}`") for c in docs.columns]

    def cut(seen: DataFrame) -> DataFrame:
        """The few documents with passages, without them."""
        return settle(seen.where((F.size(spans) > 0) & (n_hit <= max_share * marks["n_words"])).select(
            *[F.array_join(pieces, "\n").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]))

    seen = scan(docs, benchmark, text_col, **options)
    clean, left = seen.where(F.size(spans) == 0).select(*columns), cut(seen)
    while not left.isEmpty():
        seen = settle(scan(left, benchmark, text_col, **options))
        clean, left = clean.unionByName(seen.where(F.size(spans) == 0).select(*columns)), cut(seen)
    return with_length(clean, text_col)


def with_length(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Bring the column ``n_chars``, where there is one, in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marks = F.col("benchmark_hits")
    n_hit = F.aggregate(marks["words"], F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return scan(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id", marks["n_words"].alias("n_words"), n_hit.alias("n_hit"),
        F.size(marks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(marks["items"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
