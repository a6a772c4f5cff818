"""Trends page: genre and format trends by release year.

All aggregations group on few values (year, genre, type) and combine
partially inside each task before the shuffle, so the shuffled data is tiny
whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.labels import TYPE_LABELS
from reelframe.functions.parsing import split_tags
from reelframe.functions.stats import exact_mean, exact_mean_of_counted, exact_weighted_mean
from reelframe.operators.ranking import first_n_flag
from reelframe.plans.inputs import Catalog

TYPE_DEFAULT_GENRES = 3


def _chosen_type(titles: DataFrame, title_type: str | None) -> DataFrame:
    return titles if title_type is None else titles.where(F.col("titleType") == title_type)


def genres_of_type(titles: DataFrame, title_type: str | None = None,
                   n_default: int = TYPE_DEFAULT_GENRES) -> DataFrame:
    """Distinct genre pieces of a type (or all rows), the first ``n_default`` flagged."""
    genres = (_chosen_type(titles, title_type)
              .select(F.explode(split_tags(F.col("genres"))).alias("genre")).distinct())
    return first_n_flag(genres, "genre", n_default).select("genre", "is_default").orderBy("genre")


def _validate(genres: Sequence[str] | None) -> None:
    if genres is not None and not (1 <= len(genres) <= 5):
        raise ValueError(f"choose between 1 and 5 genres, got {len(genres)}")


def _genre_pairs(titles: DataFrame, title_type: str | None,
                 genres: Sequence[str] | None, row_filter=None) -> DataFrame:
    """(title row, chosen genre) pairs: explicit genres, or the type's defaults.

    ``row_filter`` narrows the rows that give pairs; the default genres are
    still those of every row of the type.
    """
    chosen = _chosen_type(titles, title_type)
    if row_filter is not None:
        chosen = chosen.where(row_filter)
    if genres is not None:
        wanted = F.array(*[F.lit(g) for g in genres])
        # Keep only rows holding a chosen genre before exploding them.
        chosen = chosen.where(F.arrays_overlap(split_tags(F.col("genres")), wanted))
        return (chosen.withColumn("genre", F.explode(split_tags(F.col("genres"))))
                .where(F.col("genre").isin(list(genres))))
    defaults = (_chosen_type(titles, title_type).select("genres").distinct()   # few, and split once each
                .select(F.explode(split_tags(F.col("genres"))).alias("genre")).distinct()
                .orderBy(F.col("genre").asc()).limit(TYPE_DEFAULT_GENRES))
    exploded = chosen.withColumn("genre", F.explode(split_tags(F.col("genres"))))
    # The default table has at most three rows, so it is broadcast.
    return exploded.join(F.broadcast(defaults), "genre", "left_semi")


def genre_trend(titles: DataFrame, title_type: str | None = None,
                genres: Sequence[str] | None = None, min_count: int = 10) -> DataFrame:
    """Plain mean rating per (year, chosen genre) with at least ``min_count`` pairs."""
    _validate(genres)
    pairs = _genre_pairs(titles, title_type, genres)
    return (pairs.groupBy(F.col("startYear").alias("year"), "genre")
            .agg(exact_mean("averageRating").alias("avg_rating"),
                 F.count(F.lit(1)).alias("n_titles"))
            .where(F.col("n_titles") >= min_count))


def genre_trend_all_genres(titles: DataFrame, title_type: str | None = None,
                           min_count: int = 10) -> DataFrame:
    """``genre_trend`` over every genre piece, without a selection."""
    pairs = _chosen_type(titles, title_type).withColumn(
        "genre", F.explode(split_tags(F.col("genres"))))
    return (pairs.groupBy(F.col("startYear").alias("year"), "genre")
            .agg(exact_mean("averageRating").alias("avg_rating"),
                 F.count(F.lit(1)).alias("n_titles"))
            .where(F.col("n_titles") >= min_count))


def vote_weighted_genre_trend(titles: DataFrame, title_type: str | None = None,
                              genres: Sequence[str] | None = None,
                              min_count: int = 10) -> DataFrame:
    """Vote-weighted and plain mean rating per (year, chosen genre)."""
    _validate(genres)
    pairs = _genre_pairs(titles, title_type, genres, row_filter=F.col("numVotes") > 0)
    return (pairs.groupBy(F.col("startYear").alias("year"), "genre")
            .agg(exact_weighted_mean("averageRating", "numVotes").alias("weighted_rating"),
                 exact_mean("averageRating").alias("avg_rating"),
                 F.sum("numVotes").cast("bigint").alias("total_votes"),
                 F.count(F.lit(1)).alias("n_titles"))
            .where(F.col("n_titles") >= min_count))


def year_options(titles: DataFrame) -> DataFrame:
    """Every year from the first to the last release year, empty years included."""
    bounds = titles.agg(F.min("startYear").alias("lo"), F.max("startYear").alias("hi"))
    # A stray year far away makes many rows, so they are made a thousand at a time, in many tasks.
    blocks = bounds.select("hi", F.explode(F.sequence("lo", "hi", F.lit(1000))).alias("first")).repartition("first")
    years = blocks.select(F.explode(F.sequence("first", F.least(F.col("first") + 999, "hi"))).alias("year"))
    return years.select(F.col("year").cast("int").alias("year"))


def format_comparison(titles: DataFrame, start: int | None = None, end: int | None = None,
                      min_count: int = 50, labels: dict | None = None) -> DataFrame:
    """Mean rating per year for movies and for series within [start, end]."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"start year {start} is after end year {end}")
    if (start is None) != (end is None):   # the open side ends with the data
        bound = titles.agg(F.min("startYear") if start is None else F.max("startYear")).first()[0]
        if bound is not None and (start is None and bound > end or end is None and start > bound):
            raise ValueError(f"no year from {bound if start is None else start} to {bound if end is None else end}")
    labels = TYPE_LABELS if labels is None else labels
    rows = titles.where(F.col("titleType").isin(list(labels)))
    if start is not None:
        rows = rows.where(F.col("startYear") >= start)
    if end is not None:
        rows = rows.where(F.col("startYear") <= end)
    label = None
    for code, text in labels.items():
        cond = F.col("titleType") == code
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    alike = rows.groupBy("startYear", "titleType", "averageRating").agg(F.count(F.lit(1)).alias("n"))
    return (alike.groupBy(F.col("startYear").alias("year"), label.alias("format"))
            .agg(exact_mean_of_counted("averageRating", "n").alias("avg_rating"),
                 F.sum("n").alias("n_titles"))
            .where(F.col("n_titles") >= min_count))


def runtime_trend(titles: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean, smallest and largest runtime per (year, type) of titles with a runtime.

    Groups with fewer than ``min_count`` titles are left out; null types form
    their own group.
    """
    rows = titles.where(F.col("runtimeMinutes").isNotNull())
    return (rows.groupBy(F.col("startYear").alias("year"), F.col("titleType").alias("title_type"))
            .agg(exact_mean("runtimeMinutes").alias("avg_runtime"),
                 F.min("runtimeMinutes").alias("min_runtime"),
                 F.max("runtimeMinutes").alias("max_runtime"),
                 F.count(F.lit(1)).alias("n_titles"))
            .where(F.col("n_titles") >= min_count))


def type_year_counts(titles: DataFrame) -> DataFrame:
    """Rows and distinct titles per (year, type); null types form their own group."""
    return (titles.groupBy(F.col("startYear").alias("year"), F.col("titleType").alias("title_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("tconst").alias("n_titles")))


def decade_genre_stats(titles: DataFrame) -> DataFrame:
    """Rating statistics per (decade, genre piece)."""
    pairs = titles.select((F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade"),
                          F.explode(split_tags(F.col("genres"))).alias("genre"),
                          "averageRating")
    return (pairs.groupBy("decade", "genre")
            .agg(F.count(F.lit(1)).alias("n_titles"),
                 exact_mean("averageRating").alias("avg_rating"),
                 F.min("averageRating").alias("min_rating"),
                 F.max("averageRating").alias("max_rating")))


def genre_popularity_trend(titles: DataFrame) -> DataFrame:
    """Each genre's share of all votes per decade, beside its share ten years earlier."""
    votes = (titles.where(F.col("numVotes").isNotNull())
             .select((F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade"),
                     F.explode(split_tags(F.col("genres"))).alias("genre"), "numVotes")
             .groupBy("decade", "genre").agg(F.sum("numVotes").alias("total_votes")))
    share = F.try_divide("total_votes", F.sum("total_votes").over(Window.partitionBy("decade")))
    earlier = Window.partitionBy("genre").orderBy("decade").rangeBetween(-10, -10)
    return votes.withColumn("vote_share", share).withColumn(
        "previous_share", F.first("vote_share").over(earlier))


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """Rows holding both genres of each pair, and their mean rating.

    A row's pieces are taken as a set; each row yields only the pairs of its
    own (at most a handful of) genres.
    """
    pieces = F.array_sort(F.array_distinct(split_tags(F.col("genres"))))
    pairs = F.flatten(F.transform(
        pieces, lambda a: F.transform(F.filter(pieces, lambda b: b > a),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = titles.select(F.explode(pairs).alias("p"), "averageRating")
    return (exploded.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("n_titles"), exact_mean("averageRating").alias("avg_rating")))


# -- jobs over a delivery folder -------------------------------------------
def run_genres_of_type(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genres_of_type(Catalog(spark, data_dir).titles(), **controls)


def run_genre_trend(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genre_trend(Catalog(spark, data_dir).titles(), **controls)


def run_genre_trend_all_genres(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genre_trend_all_genres(Catalog(spark, data_dir).titles(), **controls)


def run_vote_weighted_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_weighted_genre_trend(Catalog(spark, data_dir).titles())


def run_year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_options(Catalog(spark, data_dir).titles())


def run_format_comparison(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return format_comparison(Catalog(spark, data_dir).titles(), **controls)


def run_runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime_trend(Catalog(spark, data_dir).titles())


def run_type_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_year_counts(Catalog(spark, data_dir).titles())


def run_decade_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return decade_genre_stats(Catalog(spark, data_dir).titles())


def run_genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_popularity_trend(Catalog(spark, data_dir).titles())


def run_genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pair_counts(Catalog(spark, data_dir).titles())
