"""Remove passages of lines that repeat across a corpus.

A passage is a run of whole lines with over ``WORDS`` words, or one line of at
least ``LONG`` characters.  Every passage that stands earlier too, in a document
with a smaller id or further up in the same one, is cut out whole.

It is enough to look at the shortest passages: the one that begins at each line
and the one that ends there.  They depend on their own lines only, so they are
the same in every copy, and together they cover each longer passage from its
first line to its last.  They are compared by their SHA-256, so only digests and
line numbers travel until the texts are put together again.  Everything is
built-in expressions; no text goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import free_name, let, read, settle

WORDS = 50
LONG = 200
# Most passages end within so many lines; the others take a second look.
NEAR = 6

# Scripts without spaces between words count by characters.
_DENSE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_LOOSE = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[^\s{_DENSE}{_LOOSE}]+|[{_DENSE}]{{1,2}}|[{_LOOSE}]{{1,5}}"


def _span(first: Column, last: Column) -> Column:
    """Two line numbers in one, which sorts by the first."""
    return F.shiftleft(first.cast("long"), 32) + last


def _first(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _last(span: Column) -> Column:
    return span.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def count_words(line: Column) -> Column:
    """The matches of ``WORD``; lines of ASCII have the same words by a pattern several times as fast."""
    plain = F.octet_length(line) == F.length(line)
    return F.when(plain, F.regexp_count(line, F.lit(r"\S+"))).otherwise(F.regexp_count(line, F.lit(WORD)))


def shortest_passages(lines: Column) -> Column:
    """The spans of the shortest passages that begin or end at each line with words."""
    def grow(start: Column, rows: Column) -> Column:
        return F.aggregate(rows, start, lambda grown, row: F.when(grown["words"] > WORDS, grown).otherwise(
            F.struct(row["at"].alias("at"), (grown["words"] + row["words"]).alias("words"))))

    def reach(rows: Column) -> Column:
        def passage(row: Column, i: Column) -> Column:
            end = let(grow(row, F.slice(rows, i + 2, NEAR)), lambda near: F.when(near["words"] > WORDS, near).otherwise(
                grow(near, F.slice(rows, i + 2 + NEAR, WORDS - NEAR))))
            return let(end, lambda end: F.when(end["words"] > WORDS, _span(
                F.least(row["at"], end["at"]), F.greatest(row["at"], end["at"]))))
        return F.transform(rows, passage)

    counted = F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), count_words(line).alias("words"))), lambda row: row["words"] > 0)
    long = F.transform(lines, lambda line, i: F.when(F.length(line) >= LONG, _span(i, i)))
    spans = let(counted, lambda rows: F.concat(reach(rows), reach(F.reverse(rows)), long))
    return F.array_distinct(F.array_compact(spans))


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``version`` (of the text), ``span`` and ``digest`` of all shortest passages."""
    def digests(lines: Column) -> Column:
        def digest(span: Column) -> Column:
            passage = F.array_join(F.slice(lines, _first(span) + 1, _last(span) - _first(span) + 1), "\n")
            return F.struct(span.alias("span"), F.unhex(F.sha2(passage, 256)).alias("digest"))
        return F.transform(shortest_passages(lines), digest)

    text = F.col(text_col)
    return docs.where(F.col(id_col).isNotNull() & text.isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
        F.inline(let(F.split(text, "\n"), digests)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines of later copies of a passage: ``id``, ``version`` and ``at``, line numbers from 0 in order."""
    passages = settle(_passages(docs, id_col, text_col))
    place = F.struct("id", "version", "span")
    repeated = (passages.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("kept"))
                .where("copies > 1").drop("copies"))
    kept = F.col("kept")
    # A copy that overlaps the passage that stays is a part of it.
    apart = ((F.col("id") != kept["id"]) | (F.col("version") != kept["version"])
             | (_first(F.col("span")) > _last(kept["span"])))
    lines = F.sequence(_first(F.col("span")), _last(F.col("span")))
    return (passages.join(repeated, "digest").where(apart).groupBy("id", "version")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(lines)))).alias("at")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of the text.

    Adds ``removed_chunks`` (long), the number of cuts.  Other columns and
    untouched texts stay as they are, null and empty ones included; a text that
    was all copies becomes empty.  Ids are integers; rows that share an id are
    documents of their own unless their texts are equal, and rows without an id
    are left alone.  A column named ``removed_chunks`` already there is replaced.
    """
    at, key, version = (free_name(docs, f"copies_{c}") for c in ("at", "id", "version"))
    copies = repeated_lines(docs, id_col, text_col).toDF(key, version, at)
    joined = docs.join(copies, (F.col(id_col) == F.col(key)) & (F.xxhash64(text_col) == F.col(version)), "left")
    places = F.col(at)

    def left(lines: Column) -> Column:
        """The lines between one removed line and the next, put together."""
        def between(i: Column) -> Column:
            start = F.when(i == 0, F.lit(0)).otherwise(F.get(places, i - 1) + 1)
            return F.slice(lines, start + 1, F.coalesce(F.get(places, i), F.size(lines)) - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), between)), "\n")

    cut = let(let(F.split(text_col, "\n"), left), lambda text: F.when(text.rlike(r"\S"), text).otherwise(""))
    text = F.when(places.isNull(), F.col(text_col)).otherwise(cut)
    cuts = F.filter(places, lambda line, i: (i == 0) | (F.get(places, i - 1) < line - 1))
    removed = F.when(places.isNull(), F.lit(0)).otherwise(F.size(cuts)).cast("long")
    names = [c for c in docs.columns if c != "removed_chunks"]
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in names], removed.alias("removed_chunks"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, later copies of repeated passages cut out."""
    return remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
