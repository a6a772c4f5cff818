"""Loading jobs, quarantines and data-quality reports over the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.parsing import (
    BACKSLASH_N, MISSING_TOKENS, is_plain_decimal, null_if_backslash_n, parse_double,
    parse_integer, split_tags,
)
from reelframe.operators.ranking import best_by_key
from reelframe.plans.cleaning import CLEAN_TITLE_COLUMNS
from reelframe.plans.inputs import Catalog
from reelframe.plans.series_checks import normalized_name
from reelframe.sources.readers import LINK_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS
from reelframe.sources.sinks import fingerprint, materialize
from reelframe.session import work_dir

NUMERIC_TITLE_COLUMNS = ("startYear", "runtimeMinutes", "averageRating", "numVotes")


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def title_column_profile(raw_titles: DataFrame) -> DataFrame:
    """Per raw title column: nulls, missing tokens and unparsable numbers (one pass)."""
    missing = [*MISSING_TOKENS, BACKSLASH_N, ""]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    for c in TITLE_COLUMNS:
        col = F.col(c)
        is_missing = col.isin(missing)
        aggs.append(_count_if(col.isNull()).alias(f"{c}__null"))
        aggs.append(_count_if(col.isNotNull() & is_missing).alias(f"{c}__missing"))
        if c in NUMERIC_TITLE_COLUMNS:
            bad = col.isNotNull() & ~is_missing & ~is_plain_decimal(col)
            aggs.append(_count_if(bad).alias(f"{c}__unparsable"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__unparsable"))
    one = raw_titles.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"),
                              F.col(f"{c}__missing").alias("n_missing"),
                              F.col(f"{c}__unparsable").alias("n_unparsable"))
                     for c in TITLE_COLUMNS])
    return (one.select("n_rows", F.explode(rows).alias("r"))
            .select(F.col("r.column").alias("column"), "n_rows", F.col("r.n_null").alias("n_null"),
                    F.col("r.n_missing").alias("n_missing"),
                    F.col("r.n_unparsable").alias("n_unparsable")))


def duplicate_titles(raw_titles: DataFrame) -> DataFrame:
    """Title ids delivered more than once: rows, and distinct versions among them."""
    versions = raw_titles.groupBy(*TITLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("tconst")
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def dedupe_titles(titles: DataFrame) -> DataFrame:
    """One clean row per id: most votes (null lowest), then highest rating.

    Of rows still tied, the one with the smallest values stays, compared column
    by column with nulls last.
    """
    others = [c for c in CLEAN_TITLE_COLUMNS if c != "tconst"]
    # Smallest first: the complement of a number of votes turns its order around.
    order = F.struct(F.col("numVotes").isNull(), F.bitwise_not("numVotes"), -F.col("averageRating"),
                     *[x for c in others for x in (F.col(c).isNull(), F.col(c))])
    return (titles.groupBy("tconst").agg(F.min_by(F.struct(*others), order).alias("row"))
            .select("tconst", "row.*").select(*CLEAN_TITLE_COLUMNS))


def genre_token_profile(raw_titles: DataFrame) -> DataFrame:
    """Raw genre tokens with counts and their case/space spelling variants."""
    tokens = (raw_titles.where(F.col("genres").isNotNull())
              .select(F.explode(split_tags(F.col("genres"))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("canonical", normalized_name("token")))
    w = Window.partitionBy("canonical")
    return tokens.withColumn("n_variants", F.count(F.lit(1)).over(w).cast("bigint"))


def _check_rows(pairs: list[tuple[str, F.Column]], df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df`` giving (check, n_rows) for each predicate."""
    one = df.agg(*[_count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(pairs)])
    arr = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("n_rows"))
                    for i, (name, _) in enumerate(pairs)])
    return one.select(F.explode(arr).alias("r")).select("r.check", "r.n_rows")


def _repeated_rows(df: DataFrame, columns) -> DataFrame:
    """Rows beyond the first copy of each identical row, as one (check, n_rows) row."""
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows")) \
        .select(F.lit("repeated_row").alias("check"), "n_rows")


def link_quality_report(raw_links: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Counts of each kind of problem in the raw episode links (six rows)."""
    season = null_if_backslash_n(F.col("seasonNumber"))
    episode = null_if_backslash_n(F.col("episodeNumber"))
    row_checks = _check_rows([
        ("missing_episode_id", F.col("tconst") == F.lit(BACKSLASH_N)),
        ("missing_parent", F.col("parentTconst") == F.lit(BACKSLASH_N)),
        ("missing_season", season.isNull() | ~is_plain_decimal(season)),
        ("missing_episode", episode.isNull() | ~is_plain_decimal(episode)),
    ], raw_links)
    parents = (raw_links.where(F.col("parentTconst") != F.lit(BACKSLASH_N))
               .groupBy("parentTconst").agg(F.count(F.lit(1)).alias("_n")))
    known = raw_titles.select(F.col("tconst").alias("parentTconst")).distinct()
    unknown = (parents.join(known, "parentTconst", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))
               .select(F.lit("unknown_parent").alias("check"), "n_rows"))
    return _repeated_rows(raw_links, LINK_COLUMNS).unionByName(row_checks).unionByName(unknown)


def episode_ratings_quality(raw_ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Counts of each kind of problem in the raw episode ratings (seven rows)."""
    rating = parse_double("episode_averageRating")
    row_checks = _check_rows([
        ("missing_season", parse_integer("seasonNumber", "int").isNull()),
        ("missing_episode", parse_integer("episodeNumber", "int").isNull()),
        ("missing_rating", rating.isNull()),
        ("missing_votes", parse_integer("episode_numVotes", "bigint").isNull()),
        ("rating_out_of_range", (rating < 1) | (rating > 10)),
    ], raw_ratings)
    names = (raw_ratings.groupBy(F.col("series_primaryTitle").alias("series"))
             .agg(F.count(F.lit(1)).alias("_n")))
    series = (titles.where(F.col("titleType") == "tvSeries")
              .select(F.col("primaryTitle").alias("series")).distinct())
    unknown = (names.join(series, "series", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))
               .select(F.lit("unknown_series").alias("check"), "n_rows"))
    return (_repeated_rows(raw_ratings, RATING_COLUMNS).unionByName(row_checks)
            .unionByName(unknown))


# -- jobs over a delivery folder -------------------------------------------
def run_load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the title file once and return the written table (partitioned by type)."""
    return Catalog(spark, data_dir).titles()


def run_load_episode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).links()


def run_load_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).ratings()


def run_quarantine_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped title rows, written beside the clean titles table."""
    return Catalog(spark, data_dir).title_quarantine()


def run_quarantine_episode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).link_quarantine()


def run_title_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_column_profile(Catalog(spark, data_dir).raw_titles())


def run_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_titles(Catalog(spark, data_dir).raw_titles())


def deduped_titles_table(cat: Catalog) -> DataFrame:
    """The deduplicated titles table, written once and read back."""
    key = fingerprint(cat.spark, cat.paths["titles"], "dedupe_titles")
    return materialize(dedupe_titles(cat.titles()),
                       work_dir(cat.spark, "clean", f"titles_deduped-{key}"))


def run_dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped_titles_table(Catalog(spark, data_dir))


def run_genre_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_token_profile(Catalog(spark, data_dir).raw_titles())


def run_link_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return link_quality_report(cat.raw_links(), cat.raw_titles())


def run_episode_ratings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return episode_ratings_quality(cat.raw_ratings(), cat.titles())
