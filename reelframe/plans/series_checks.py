"""Consistency checks between series titles, episode links and episode ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.sequence import ordered_sequence
from reelframe.plans.inputs import Catalog

SERIES_TYPES = ("tvSeries", "tvMiniSeries")
# Written links for each task that counts episodes: about a million rows.
LINK_BYTES = 8 * 1024 * 1024


def normalized_name(c) -> F.Column:
    """A name trimmed of white space at both ends and lower-cased (full Unicode)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def series_structure(titles: DataFrame, links: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Seasons, episodes and numbering range of every series with links.

    Episodes are counted apart from the rest, over ``num_partitions`` partitions
    (default: the shuffle partition count).  Counting both kinds of distinct values in
    one pass would hold three copies of every link in memory.
    """
    series_ids = titles.where(F.col("titleType").isin(list(SERIES_TYPES))).select("tconst").distinct()
    shape = (links.groupBy(F.col("parentTconst").alias("tconst"), "seasonNumber")
             .agg(F.count(F.lit(1)).alias("n"), F.max("episodeNumber").alias("last"))
             .groupBy("tconst")
             .agg(F.sum("n").alias("n_links"), F.count("seasonNumber").alias("n_seasons"),
                  F.min("seasonNumber").alias("first_season"), F.max("seasonNumber").alias("last_season"),
                  F.max("last").alias("max_episode")))
    # Dealt by series and episode, so the links of one very long series spread over tasks.
    n = num_partitions or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    episodes = (links.where(F.col("episodeTconst").isNotNull())
                .select(F.col("parentTconst").alias("tconst"), "episodeTconst")
                .repartition(n, "tconst", "episodeTconst").distinct()
                .groupBy("tconst").agg(F.count(F.lit(1)).alias("n_episodes")))
    return (shape.join(series_ids, "tconst", "left_semi").join(episodes, "tconst", "left")
            .select("tconst", "n_links", F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes"),
                    "n_seasons", "first_season", "last_season", "max_episode"))


def shared_series_names(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Series names held by two or more series ids, with their rating rows."""
    names = (titles.where((F.col("titleType") == "tvSeries") & F.col("primaryTitle").isNotNull())
             .groupBy(F.col("primaryTitle").alias("series"))
             .agg(F.countDistinct("tconst").alias("n_series"))
             .where(F.col("n_series") >= 2))
    rating_rows = (ratings.groupBy(F.col("series_primaryTitle").alias("series"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (names.join(rating_rows, "series", "left")
            .select("series", "n_series",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rating_rows")))


def unmatched_rating_series(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating series names matching no series title, flagging near matches."""
    series_names = (titles.where((F.col("titleType") == "tvSeries")
                                 & F.col("primaryTitle").isNotNull())
                    .select(F.col("primaryTitle").alias("series")).distinct())
    counts = (ratings.groupBy(F.col("series_primaryTitle").alias("series"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    unmatched = counts.join(series_names, "series", "left_anti")
    near = series_names.select(normalized_name("series").alias("_norm")).distinct()
    return (unmatched.withColumn("_norm", normalized_name("series"))
            .join(near.withColumn("near_match", F.lit(True)), "_norm", "left")
            .select("series", "n_rows",
                    F.coalesce("near_match", F.lit(False)).alias("near_match")))


def orphan_episode_links(raw_titles: DataFrame, links: DataFrame) -> DataFrame:
    """Parents of clean links that are unknown titles or not series."""
    per_parent = links.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("n_links"))
    kinds = (raw_titles.groupBy(F.col("tconst").alias("parentTconst"))
             .agg(F.max(F.coalesce(F.col("titleType").isin(list(SERIES_TYPES)), F.lit(False)))
                  .alias("_is_series")))
    kind = (F.when(F.col("_is_series").isNull(), F.lit("unknown"))
            .when(~F.col("_is_series"), F.lit("not_series")))
    return (per_parent.join(kinds, "parentTconst", "left")
            .select("parentTconst", kind.alias("kind"), "n_links")
            .where(F.col("kind").isNotNull()))


def episode_numbering_gaps(links: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Maximal runs of missing episode numbers within each (series, season).

    The expected numbers run from 1 to the largest present; numbers below 1
    are ignored.  Each present number is paired with the one before it
    (skew-safe ordering), and a jump of more than one opens a run.
    """
    present = (links.where(F.col("episodeNumber") >= 1)
               .select("parentTconst", F.col("seasonNumber").alias("season"),
                       F.col("episodeNumber").alias("episode")).distinct())
    seq = ordered_sequence(present, ["parentTconst", "season"], [F.col("episode").asc()],
                           carry=["episode"], num_partitions=num_partitions)
    prev = F.coalesce(F.col("prev_episode"), F.lit(0))
    return (seq.where(F.col("episode") - prev > 1)
            .select("parentTconst", "season",
                    (prev + 1).cast("int").alias("first_missing"),
                    (F.col("episode") - 1).cast("int").alias("last_missing"),
                    (F.col("episode") - prev - 1).cast("bigint").alias("n_missing")))


def duplicate_episode_ratings(ratings: DataFrame) -> DataFrame:
    """Episodes rated more than once under one name, season and number."""
    rows = ratings.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull())
    keys = [F.col("series_primaryTitle").alias("series"), F.col("seasonNumber").alias("season"),
            F.col("episodeNumber").alias("episode")]
    # Two levels: first per distinct row version, then per episode, so the
    # distinct counts need no second pass over the rows.
    versions = (rows.groupBy(*keys, "episode_averageRating", "episode_numVotes")
                .agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("series", "season", "episode")
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.countDistinct("episode_averageRating").alias("n_ratings"),
                 (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("n_rows") >= 2))


# -- jobs over a delivery folder -------------------------------------------
def run_series_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    links = cat.links()
    return series_structure(cat.titles(), links, cat.partitions_for("links", LINK_BYTES))


def run_shared_series_names(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return shared_series_names(cat.titles(), cat.ratings())


def run_unmatched_rating_series(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return unmatched_rating_series(cat.titles(), cat.ratings())


def run_orphan_episode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return orphan_episode_links(cat.raw_titles(), cat.links())


def run_episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return episode_numbering_gaps(cat.links(), num_partitions=cat.partitions_for("links"))


def run_duplicate_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_episode_ratings(Catalog(spark, data_dir).ratings())
