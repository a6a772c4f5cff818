"""Mix sources to target weights in blocks of words.

Every source's documents are put in a random order and cut into blocks of
``BLOCK`` words; a long document spans several blocks.  The mix takes whole
blocks, so each source comes within a block of its target, and a source whose
target exceeds its size has all its blocks repeated before any is taken again.

The blocks are dealt to output shards by a splitting tree: at every node, each
source's blocks are divided between the two halves as if drawn without
replacement from the node's pool (a multivariate hypergeometric draw), so every
shard has the same size and, up to chance, the same mix.  The tree works on
block counts alone, one row per node; documents are touched only when their
blocks are looked up.  Everything is built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import let, read, settle

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are ordered in ranges of about so many rows.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words, without building them: the white-space runs of the trimmed text."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.regexp_replace(plain, r"[^w]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """How many words of each source the mix should hold.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, take the weights in turn.  All words are
    shared by weight; a source stops at ``most`` times its size, and what it
    leaves is shared among the others until none is above.  The table has one
    row per source, so ordering it in one task is bounded by the sources named.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = settle(sizes.withColumn("weight", F.get(table, (F.row_number().over(order) - 1) % len(weights))))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    limit = F.col("source_size") * float(most)
    while True:
        above = F.col("weight") * level > limit
        x = ranked.agg(F.count(F.when(above, 1)), F.sum(F.when(above, limit).otherwise(0.0)),
                       F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if x[0] == full or not x[2]:
            break
        full, level = x[0], (total - x[1]) / x[2]
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def _place_words(docs: DataFrame) -> DataFrame:
    """Add ``start``: the words before each document in its source's random order.

    A source is ordered range by range of a hash, so a large one spreads over
    many tasks; only the ranges' sums are added up across a source.
    """
    ranges = max(1, math.ceil(docs.count() / RANGE_ROWS))
    dealt = docs.withColumn("draw", F.xxhash64(F.lit(9), "id")).withColumn(
        "range", F.floor((F.col("draw") / 2.0**64 + 0.5) * ranges))
    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = settle(sums.select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("source", "range").orderBy("draw", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(offsets["source"]) & (placed["range"] == offsets["range"])
    return placed.join(offsets, same).select(placed["id"], placed["source"], "size",
                                             (F.col("inner") + F.col("offset")).alias("start"))


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) fixed by the key."""
    return (F.xxhash64(*key) / 2.0**64 + 0.5) * (1 - 2e-16) + 1e-16


def hypergeometric(good: Column, bad: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` balls drawn from ``good + bad`` are good, by inverting the distribution.

    Probabilities come from their ratios, starting at the mode, within ten
    standard deviations of it; what lies beyond is under 1e-20.
    """
    total = good + bad
    mode = F.floor((draws + 1) * (good + 1) / (total + 2))
    spread = F.ceil(10 * F.sqrt(draws * good / total * (bad / total) * F.greatest(total - draws, F.lit(1)) / total) + 10)
    low = F.greatest(F.lit(0).cast("long"), draws - bad, mode - spread)
    high = F.least(draws, good, mode + spread)

    def ratio(k: Column) -> Column:
        """P(k + 1) / P(k)"""
        return (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1.0))

    def side(ks: Column, step) -> Column:
        """Running probabilities, relative to the mode's."""
        start = F.array(F.lit(1.0))
        return F.aggregate(ks, start, lambda p, k: F.concat(p, F.array(F.element_at(p, -1) * step(k))))

    up = side(F.when(high > mode, F.sequence(mode, high - 1)).otherwise(F.array().cast("array<bigint>")), ratio)
    down = side(F.when(low < mode, F.sequence(mode - 1, low, F.lit(-1).cast("long")))
                .otherwise(F.array().cast("array<bigint>")), lambda k: 1 / ratio(k))

    def pick(weights: Column) -> Column:
        goal = chance * F.aggregate(weights, F.lit(0.0), lambda s, p: s + p)
        state = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("k"))
        return F.aggregate(weights, state, lambda s, p: F.struct(
            (s["sum"] + p).alias("sum"), (s["k"] + (s["sum"] + p < goal).cast("long")).alias("k")))["k"]

    picked = let(F.concat(F.reverse(F.slice(down, 2, F.size(down))), up), pick)
    return F.when((total == 0) | (draws == 0) | (good == 0), F.lit(0).cast("long")).when(
        bad == 0, draws).otherwise(F.least(low + picked, high))


def shard_quotas(blocks: DataFrame, shards: int) -> DataFrame:
    """Split each source's ``draws`` among shards, a power of two.

    Returns ``source``, ``shard`` and the half-open range of the source's draws
    ``[first, last)`` that the shard gets.
    """
    node = blocks.select(F.lit(0).alias("shard"), "source", F.lit(0).cast("long").alias("first"), F.col("draws").alias("n"))
    for level in range(int(math.log2(shards))):
        pool = Window.partitionBy("shard")
        after = pool.orderBy(F.col("source").isNull(), "source").rowsBetween(1, Window.unboundedFollowing)
        nodes = node.withColumn("rest", F.coalesce(F.sum("n").over(after), F.lit(0))).groupBy("shard").agg(
            F.sum("n").alias("total"),
            F.sort_array(F.collect_list(F.struct((-F.col("rest")).alias("order"), F.col("source").isNull().alias("last"),
                                                 "source", "first", "n", "rest"))).alias("sources"))
        start = F.struct(F.floor(F.col("total") / 2).alias("left"), F.array().cast("array<bigint>").alias("taken"))

        def draw(state: Column, x: Column) -> Column:
            chance = _uniform(F.lit(level), F.col("shard"), x["source"])
            taken = hypergeometric(x["n"], x["rest"], state["left"], chance)
            return let(taken, lambda k: F.struct((state["left"] - k).alias("left"),
                                                 F.concat(state["taken"], F.array(k)).alias("taken")))

        split = nodes.withColumn("taken", F.aggregate("sources", start, draw)["taken"])
        pairs = split.select("shard", F.explode(F.arrays_zip("sources", "taken")).alias("x"))
        x, taken = F.col("x.sources"), F.col("x.taken")
        node = settle(pairs.select("shard", F.explode(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), x["source"].alias("source"), x["first"].alias("first"), taken.alias("n")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), x["source"].alias("source"),
                     (x["first"] + taken).alias("first"), (x["n"] - taken).alias("n")))).alias("y")).select("y.*"))
    return node.where("n > 0").select("source", "shard", "first", (F.col("first") + F.col("n")).alias("last"))


def mix_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               shards: int = 16, block: int = BLOCK, **options) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents every shard gets.

    The first table has one row per row of ``docs``: ``id``, ``source``,
    ``size`` in words, ``source_size`` and ``target``.  The second has the
    mix: ``id``, ``shard``, ``pass`` (0 for the first use of a text),
    ``first_word`` and ``last_word`` (exclusive).  Ids are unique.  Null and
    blank texts have no words and yield no piece; null is a source of its own.
    """
    sized = settle(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    blocks = F.ceil(F.col("source_size") / block)
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    sources = settle(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
                     .withColumn("blocks", blocks).withColumn("draws", F.round(share * F.col("blocks")).cast("long"))
                     .withColumnRenamed("source", "of"))
    quotas = shard_quotas(sources.select(F.col("of").alias("source"), "draws"), shards)
    # Draw d takes block d modulo blocks, so a shard's draws are one run of blocks for each pass.
    table = quotas.join(sources.select("of", "blocks"), F.col("source").eqNullSafe(F.col("of")))
    table = table.withColumn("pass", F.explode(F.sequence(F.floor(F.col("first") / F.col("blocks")),
                                                          F.floor((F.col("last") - 1) / F.col("blocks")))))
    skipped = F.col("pass") * F.col("blocks")
    runs = settle(table.select("of", "shard", "pass",
                               (F.greatest(F.col("first") - skipped, F.lit(0)) * block).alias("from"),
                               (F.least(F.col("last") - skipped, "blocks") * block).alias("to")))
    start, end = F.col("start"), F.col("start") + F.col("size")
    meets = F.col("source").eqNullSafe(F.col("of")) & (F.col("from") < end) & (F.col("to") > start)
    pieces = _place_words(sized).where("size > 0").join(runs, meets).select(
        "id", "shard", "pass", (F.greatest("from", start) - start).cast("int").alias("first_word"),
        (F.least("to", end) - start).cast("int").alias("last_word"))
    rows = sized.join(sources.select("of", "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
    return rows.select("id", "source", "size", "source_size", "target"), pieces


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **options) -> DataFrame:
    """The mixed corpus: one row per piece of a document that a shard holds.

    Returns ``shard``, ``position`` (random order within the shard), the id
    and source columns, ``first_word``, ``last_word`` and the text of those
    words with one space between.
    """
    _, pieces = mix_pieces(docs, id_col, text_col, source_col, **options)
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    text = F.array_join(F.slice(words, F.col("first_word") + 1, F.col("last_word") - F.col("first_word")), " ")
    texts = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return pieces.join(texts, "id").select(
        "shard", F.xxhash64(F.lit(5), "id", "pass", "first_word").alias("position"), F.col("id").alias(id_col),
        F.col("source").alias(source_col), "first_word", "last_word", text.alias(text_col)
    ).repartition("shard", F.pmod("position", F.lit(16))).sortWithinPartitions("shard", "position")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    rows, pieces = mix_pieces(read(spark, data_dir, "documents"))
    taken = pieces.groupBy("id").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return rows.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
