"""Find phrases whose words stand together more often than their parts suggest.

Phrases of up to four words are counted exactly:

1. Words and word pairs are counted by hash, then longer phrases whose parts are
   frequent.  The hashes of frequent ones set bits in a bitmap of fixed size.  This
   rules out nearly all rare phrases; a bit that two hashes share costs some work and
   changes no count.
2. Every task counts the remaining phrases in a HAT-trie: a trie over word numbers
   whose leaves are compact tables, each for a range of next words.  A table that
   grows too large bursts into several for smaller ranges.  When the trie is full, its
   largest tables are written out as sorted runs.  Spark deals the runs by the phrases'
   first two words and adds up equal phrases there.

Scores are integers, with products in 38-digit decimals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import brief_shuffles, read, settle
from .words import blocks, mix, split_words

LONGEST = 4
# Bits of the bitmap: 8 MB, however large the corpus.
BITS = 1 << 26
# Word numbers take 21 bits, so that three of them fit into one key.
WORD_BITS = 21
BURST = 16384
TRIE_SIZE = 2_000_000
# Phrases that wait to be brought to their tables together.
FRESH = 1 << 20
# Input partitions whose phrases one trie counts.
SPLITS = 8
# Tables are written out together until a run has so many phrases.
RUN = 20_000
# Words looked at in one go, so that a very long text takes no more memory.
SLICE = 1 << 20
# Hashes counted together: 32 MB before equal ones are merged.
HASHES = 1 << 22
# Rows handed to Spark at a time, so that its side of the exchange stays small too.
ROWS = 1 << 16

_BYTE = np.arange(256)
_ENDS_PIECE = np.isin(_BYTE, [ord(c) for c in ".,;:!?\n\r\v\f"])
_WORD = ~(_ENDS_PIECE | np.isin(_BYTE, [0x20, 0x09]))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)


class HatTrie:
    """Counts word-number paths of up to ``LONGEST`` words.

    A phrase is the number of its first word and the packed numbers of the words after
    it.  Each table holds the phrases of a range of paths, in sorted arrays: 24 bytes a
    phrase.  Paths are a phrase's first two words, and a table never splits one.
    """

    def __init__(self):
        self.begins = np.zeros(1, np.int64)                  # the first path of each table
        self.tables: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
        self.waiting: list[np.ndarray] = []
        self.fresh = self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases given as rows of first words, packed words after them, and counts."""
        self.waiting.append(phrases)
        self.fresh += phrases.shape[1]
        if self.fresh > FRESH:
            self.settle()

    def settle(self) -> None:
        """Bring waiting phrases to their tables; those that grow too large burst."""
        if not self.fresh:
            return
        fresh = _summed(np.concatenate(self.waiting, axis=1))
        self.waiting, self.fresh = [], 0
        cuts = [*np.searchsorted(_paths(fresh), self.begins), fresh.shape[1]]
        begins, tables = [], []
        for begin, table, i, j in zip(self.begins.tolist(), self.tables, cuts, cuts[1:]):
            if i < j:
                table = _summed(np.concatenate([table, fresh[:, i:j]], axis=1))
            parts = [0]
            if table.shape[1] > BURST:
                paths = _paths(table)
                parts = np.unique(np.searchsorted(paths, paths[::max(BURST // 2, 1)])).tolist()
                begins += [begin, *paths[parts[1:]].tolist()]
            else:
                begins.append(begin)
            tables += [table[:, x:y].copy() for x, y in zip(parts, [*parts[1:], None])] if len(parts) > 1 else [table]
        self.begins, self.tables = np.array(begins), tables
        self.size = sum(table.shape[1] for table in tables)

    def take_largest(self, left: int) -> Iterator[np.ndarray]:
        """Remove whole tables, largest first, until ``left`` phrases remain."""
        self.settle()
        for i in sorted(range(len(self.tables)), key=lambda i: -self.tables[i].shape[1]):
            if self.size <= left:
                break
            table, self.tables[i] = self.tables[i], np.zeros((3, 0), np.int64)
            self.size -= table.shape[1]
            yield table


def _paths(phrases: np.ndarray) -> np.ndarray:
    return (phrases[0] << WORD_BITS) + (phrases[1] >> (2 * WORD_BITS))


def _summed(phrases: np.ndarray) -> np.ndarray:
    """Phrases in order, the counts of equal ones added up."""
    phrases = phrases[:, np.lexsort((phrases[1], phrases[0]))]
    new = np.ones(phrases.shape[1], bool)
    new[1:] = (phrases[0, 1:] != phrases[0, :-1]) | (phrases[1, 1:] != phrases[1, :-1])
    at = np.flatnonzero(new)
    return np.stack([phrases[0, at], phrases[1, at], np.add.reduceat(phrases[2], at)]) if len(at) else phrases


def _words(part: pa.RecordBatch):
    """The words of a block, their piece's number, and a hash of each that includes the language."""
    words = split_words(part.column("text"), _WORD)
    ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[words.data])])
    piece = ends[words.start] + words.row            # grows between pieces and between texts
    language = split_words(part.column("lang"), np.ones(256, bool))
    salt = np.zeros(words.rows, np.uint64)
    salt[language.row] = language.hash
    return words, piece, mix(words.hash ^ salt[words.row])


def _phrase_hashes(hashes: np.ndarray, piece: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one to ``LONGEST`` words from each word on: their hash, and whether one piece holds them."""
    out = [(hashes, np.ones(len(hashes), bool))]
    for k in range(1, LONGEST):
        whole = piece[:-k] == piece[k:]
        out.append((mix(out[-1][0][:len(whole)] * np.uint64(3) + hashes[k:] + np.uint64(k)), whole))
    return out


def _candidates(phrases: list[tuple[np.ndarray, np.ndarray]], bits: np.ndarray) -> list[np.ndarray]:
    """Where phrases of one, two and more words begin all of whose parts may be frequent."""
    out = []
    for hashes, whole in phrases:
        known = whole & _is_set(bits, hashes)
        out.append(known & out[-1][:len(known)] & out[-1][1:len(known) + 1] if out else known)
    return out


def _hash_counts(sizes: list[int], bits: np.ndarray):
    """Count phrases of some sizes by hash, if all shorter parts have their bit set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate([np.zeros(0, np.uint64), *waiting])
            waiting.clear()
            keys.sort()
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            at = np.flatnonzero(new)
            for i in range(0, len(at), ROWS):
                first = at[i:i + ROWS]
                after = at[i + ROWS] if i + ROWS < len(at) else len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first].view(np.int64)), pa.array(np.diff(first, append=after))], ["key", "n"])

        for batch in batches:
            for part in blocks(batch, "text"):
                _, piece, hashes = _words(part)
                phrases = _phrase_hashes(hashes, piece)
                if sizes[0] > 1:
                    parts = _candidates(phrases[:sizes[0] - 1], bits)[-1]
                    phrases = [(h, whole & parts[:len(h)] & parts[1:len(h) + 1]) for h, whole in phrases[sizes[0] - 1:sizes[0]]]
                for found, whole in phrases[:len(sizes)]:
                    waiting.append(found[whole] >> np.uint64(16))
                    total += len(waiting[-1])
                if total > HASHES:
                    yield from counted()
                    total = 0
        yield from counted()
    return count


def _frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the bit of every phrase that may occur ``least`` times."""
    key = F.col("key").bitwiseAND(F.lit(BITS - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    bits = np.zeros(BITS // 64, np.int64)
    for sizes in ([1, 2], *([k] for k in range(3, LONGEST + 1))):
        with brief_shuffles(texts.sparkSession):
            frequent = (texts.mapInArrow(_hash_counts(sizes, bits.view(np.uint8)), "key long, n long")
                        .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                        .groupBy(F.shiftright(key, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow())
        bits[frequent.column("at").to_numpy()] |= frequent.column("bits").to_numpy()
    return bits.view(np.uint8)


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(16)) & np.uint64(BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


class _Counter:
    """One task's trie, with the words and languages behind its numbers."""

    def __init__(self):
        self.trie = HatTrie()
        none = pa.array([], pa.large_binary())
        self.keys = self.langs = self.words = none          # word number - 1 is the place in all three

    def number(self, words, chosen: np.ndarray, languages: list[str]) -> np.ndarray:
        """Numbers of the chosen words, from 1; the same word in two languages has two."""
        size = words.end[chosen] - words.start[chosen]
        offsets = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(offsets[-1]) + np.repeat(words.start[chosen] - offsets[:-1], size)
        text = pa.Array.from_buffers(pa.large_binary(), len(chosen), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[words.data[at]])]).dictionary_encode()
        names, code = np.unique(languages, return_inverse=True)
        both = code[words.row[chosen]] * len(text.dictionary) + text.indices.to_numpy()
        distinct, where = np.unique(both, return_inverse=True)
        named, spelled = np.divmod(distinct, max(len(text.dictionary), 1))
        langs = pa.array([name.encode() for name in names.tolist()], pa.large_binary()).take(pa.array(named))
        spelled = text.dictionary.take(pa.array(spelled))
        keys = pc.binary_join_element_wise(langs, spelled, pa.scalar(b" ", pa.large_binary()))   # words have no spaces
        found = pc.index_in(keys, self.keys)
        new = found.is_null()
        numbers = found.fill_null(0).to_numpy().astype(np.int64) + 1
        at = np.flatnonzero(new.to_numpy(zero_copy_only=False))
        numbers[at] = len(self.keys) + 1 + np.arange(len(at))
        self.keys, self.langs, self.words = (pa.concat_arrays([old, more.filter(new)]) for old, more in (
            (self.keys, keys), (self.langs, langs), (self.words, spelled)))
        return numbers[where]

    def add(self, words, languages: list[str], at: int, hashes: np.ndarray, piece: np.ndarray,
            bits: np.ndarray) -> None:
        """Count the phrases that begin within ``SLICE`` words from word ``at``."""
        begins = _candidates(_phrase_hashes(hashes, piece), bits)
        chosen = np.flatnonzero(begins[0])
        number = np.zeros(len(hashes), np.int64)
        number[chosen] = self.number(words, chosen + at, languages)
        first, rest = [], []
        for k, starts in enumerate(begins):
            starts = np.flatnonzero(starts[:SLICE])
            packed = np.zeros(len(starts), np.int64)
            for i in range(1, k + 1):
                packed |= number[starts + i] << (WORD_BITS * (LONGEST - 1 - i))
            first.append(number[starts])
            rest.append(packed)
        first, rest = np.concatenate(first), np.concatenate(rest)
        self.trie.add(_summed(np.stack([first, rest, np.ones_like(first)])))

    def run(self, left: int) -> Iterator[pa.RecordBatch]:
        """Write out tables as sorted runs until ``left`` phrases remain."""
        tables, rows = [], 0
        for table in self.trie.take_largest(left):
            tables.append(table)
            rows += table.shape[1]
            if rows > RUN:
                yield self._sorted(np.concatenate(tables, axis=1))
                tables, rows = [], 0
        if rows:
            yield self._sorted(np.concatenate(tables, axis=1))

    def _sorted(self, phrases: np.ndarray) -> pa.RecordBatch:
        first, rest, n = phrases
        mask = (1 << WORD_BITS) - 1
        numbers = [first, *(rest >> (WORD_BITS * k) & mask for k in range(LONGEST - 2, -1, -1))]
        words = [self.words.take(pa.array(k - 1, mask=k == 0)) for k in numbers]

        def joined(words: list[pa.Array]) -> pa.Array:
            text = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
            return text.cast(pa.large_string()).cast(pa.string())

        run = pa.RecordBatch.from_arrays(
            [joined([self.langs.take(pa.array(first - 1))]), joined(words[:2]), joined(words),
             pa.array(sum((k > 0).astype(np.int32) for k in numbers)), pa.array(n)],
            ["lang", "prefix", "phrase", "size", "n"])
        return run.sort_by([("lang", "ascending"), ("phrase", "ascending")])


def _phrase_counts(bits: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, totals = _Counter(), {}
        for batch in batches:
            for part in blocks(batch, "text"):
                words, piece, hashes = _words(part)
                languages = part.column("lang").to_pylist()
                for lang, n in zip(languages, np.bincount(words.row, minlength=words.rows).tolist()):
                    totals[lang] = totals.get(lang, 0) + n
                for at in range(0, len(hashes), SLICE):
                    if len(counter.words) + SLICE + LONGEST > 1 << WORD_BITS:
                        yield from counter.run(0)
                        counter = _Counter()
                    reach = slice(at, at + SLICE + LONGEST - 1)
                    counter.add(words, languages, at, hashes[reach], piece[reach], bits)
                    if counter.trie.size + counter.trie.fresh > TRIE_SIZE:
                        yield from counter.run(TRIE_SIZE // 2)
        yield from counter.run(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array([""] * len(totals)), pa.array([""] * len(totals)),
             pa.array([0] * len(totals), pa.int32()), pa.array(list(totals.values()), pa.int64())],
            ["lang", "prefix", "phrase", "size", "n"])
    return count


def _gathered(texts: DataFrame) -> DataFrame:
    """``texts`` in fewer, larger partitions, without a shuffle.

    A frequent phrase stands in nearly every partition, and each trie writes it out
    once.  So a trie takes up to ``SPLITS`` partitions, while every core has two tasks.
    """
    cores, splits = texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions()
    return texts.coalesce(max(2 * cores, -(-splits // SPLITS)))


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> DataFrame:
    """All phrases of one to four words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase``, ``size`` (its words) and ``n``.  The row of size 0
    holds the language's number of words, 0 included.  Phrases never cross a mark of
    punctuation or a line break; occurrences that overlap all count.  Null texts
    are empty and a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    runs = _gathered(texts).mapInArrow(_phrase_counts(_frequent_bits(texts, least)),
                            "lang string, prefix string, phrase string, size int, n long")
    return (runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)).drop("prefix"))


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 best: int = 2000, absorbed: int = 80) -> DataFrame:
    """Each language's ``best`` phrases of two to four words.

    A phrase of frequency ``a`` cut into two parts of frequencies ``l`` and ``r``
    scores ``2000000 * a / (l + r)``, rounded down; its weakest cut counts.  Phrases
    of which ``absorbed`` percent of the occurrences lie in one longer phrase are
    left out.  Ties go to the more frequent phrase, then to the smaller text.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's
    words) and ``score``.
    """
    counts = settle(count_phrases(docs, text_col, lang_col, least))
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    known = counts.where("size > 0")
    found = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = found.select("lang", "phrase", "a", "w", "size", cut).select(
        "lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for end in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(end), F.col("n").alias(end[0])), ["lang", end])
    score = F.call_function("div", _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), _exact("l") + _exact("r"))
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("x")).select("lang", "phrase", "a", "x.*"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: joined(start, length))))
    inside = (found.where("size > 2").select("lang", F.explode(places).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    apart = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * absorbed))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(read(spark, data_dir, "documents"))
