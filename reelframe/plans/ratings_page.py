"""Ratings page: rating distribution, genre shares by band and top titles.

Every function takes the clean titles table and returns a lazy DataFrame;
``run_*`` functions bind them to a delivery folder through ``Catalog``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.labels import (
    ALL_LABEL, TYPE_LABELS, band_of, parse_band, type_label, type_of_label,
)
from reelframe.functions.parsing import split_tags
from reelframe.operators.histogram import histogram
from reelframe.operators.ranking import (
    best_by_key, first_n_flag, order_by_total, share_of_total, top_k, top_k_per_group,
)
from reelframe.operators.sketches import distinct_count_exact_when_small
from reelframe.plans.inputs import Catalog

DEFAULT_BAND = "7.1 - 8.0"
BAND_DEFAULT_GENRES = 5


def _pieces(titles: DataFrame, col: str = "genres") -> DataFrame:
    """One row per (title row, genre piece)."""
    return titles.withColumn("genre", F.explode(split_tags(F.col(col))))


def _in_band(titles: DataFrame, band: str) -> DataFrame:
    lo, hi = parse_band(band)
    return titles.where((F.col("averageRating") >= F.lit(lo)) & (F.col("averageRating") <= F.lit(hi)))


# --------------------------------------------------------------------------
def title_type_options(titles: DataFrame, known_only: bool = False,
                       labels: dict | None = None, all_label: str = ALL_LABEL) -> DataFrame:
    """The 'all' option, then each type present: movie, tvSeries, then the rest.

    Columns: position, title_type, label.
    """
    labels = TYPE_LABELS if labels is None else labels
    types = titles.where(F.col("titleType").isNotNull()).select(
        F.col("titleType").alias("title_type")).distinct()
    if known_only:
        types = types.where(F.col("title_type").isin(list(labels)))
    spark = titles.sparkSession
    all_row = spark.createDataFrame([(None,)], "title_type string")
    options = all_row.unionByName(types)
    prio = F.when(F.col("title_type").isNull(), F.lit(0))
    for i, code in enumerate(labels, start=1):
        prio = prio.when(F.col("title_type") == F.lit(code), F.lit(i))
    prio = prio.otherwise(F.lit(len(labels) + 1))
    w = Window.orderBy(prio, F.col("title_type").asc_nulls_first())
    return options.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.col("title_type"),
        F.when(F.col("title_type").isNull(), F.lit(all_label))
         .otherwise(type_label(F.col("title_type"), labels)).alias("label"))


def rating_histogram(titles: DataFrame, title_type: str | None = None, max_bins: int = 20,
                     origin: float = 0, width: float | None = None) -> DataFrame:
    """Titles per equal-width rating bin for one type (or all rows)."""
    chosen = titles if title_type is None else titles.where(F.col("titleType") == title_type)
    h = histogram(chosen, "averageRating", (), max_bins=max_bins, origin=origin, width=width)
    return h.select("bin_start", "bin_end", F.col("n").alias("n_titles"))


def rating_histogram_by_type(titles: DataFrame, max_bins: int = 20, origin: float = 0) -> DataFrame:
    """A histogram per title type, each with the width its own range needs."""
    typed = titles.where(F.col("titleType").isNotNull()).withColumnRenamed("titleType", "title_type")
    h = histogram(typed, "averageRating", ["title_type"], max_bins=max_bins, origin=origin)
    return h.select("title_type", "width", "bin_start", "bin_end", F.col("n").alias("n_titles"))


def genres_in_band(titles: DataFrame, band: str = DEFAULT_BAND,
                   n_default: int = BAND_DEFAULT_GENRES) -> DataFrame:
    """Distinct genres among titles in ``band``, the first ``n_default`` flagged."""
    genres = _pieces(_in_band(titles, band)).select("genre").distinct()
    return first_n_flag(genres, "genre", n_default).select("genre", "is_default").orderBy("genre")


def _validate_count(genres: Sequence[str] | None, lo: int, hi: int) -> None:
    if genres is not None and not (lo <= len(genres) <= hi):
        raise ValueError(f"choose between {lo} and {hi} genres, got {len(genres)}")


def genre_share(titles: DataFrame, band: str = DEFAULT_BAND,
                genres: Sequence[str] | None = None) -> DataFrame:
    """Count and share of each chosen genre among (title, genre) pairs in a band."""
    _validate_count(genres, 3, 5)
    # Titles alike are counted first, so that genres are split once for all of them.
    alike = _in_band(titles, band).groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    pairs = _pieces(alike)
    if genres is not None:
        chosen = pairs.where(F.col("genre").isin(list(genres)))
    else:
        # The default table has at most five rows, so it is broadcast.
        chosen = pairs.join(F.broadcast(_default_genres(titles, band)), "genre", "left_semi")
    counts = chosen.groupBy("genre").agg(F.sum("n").alias("n_titles"))
    return share_of_total(counts, "n_titles").select("genre", "n_titles", "share")


def _default_genres(titles: DataFrame, band: str) -> DataFrame:
    """The band's default genres (at most five rows), empty when fewer than three."""
    genres = _pieces(_in_band(titles, band).select("genres").distinct()).select("genre").distinct()
    firsts = genres.orderBy(F.col("genre").asc()).limit(BAND_DEFAULT_GENRES)
    # At most five rows: the count over them decides whether a default exists.
    return (firsts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
            .where(F.col("_n") >= 3).select("genre"))


def genre_share_all_bands(titles: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Genre shares of the chosen genres in each of the nine bands, in one pass.

    Without ``genres`` the default selection of the default band is used.
    """
    _validate_count(genres, 3, 5)
    banded = (titles.withColumn("band", band_of(F.col("averageRating")))
              .where(F.col("band").isNotNull()))
    if genres is not None:
        banded = banded.where(F.arrays_overlap(split_tags(F.col("genres")),
                                               F.array(*[F.lit(g) for g in genres])))
        pairs = _pieces(banded).where(F.col("genre").isin(list(genres)))
    else:
        pairs = _pieces(banded).join(F.broadcast(_default_genres(titles, DEFAULT_BAND)),
                                     "genre", "left_semi")
    counts = pairs.groupBy("band", "genre").agg(F.count(F.lit(1)).alias("n_titles"))
    return share_of_total(counts, "n_titles", ["band"]).select("band", "genre", "n_titles", "share")


def genre_share_by_type(titles: DataFrame, band: str = DEFAULT_BAND,
                        genres: Sequence[str] | None = None) -> DataFrame:
    """``genre_share`` within one band for every title type at once; shares sum to 1 per type."""
    _validate_count(genres, 3, 5)
    pairs = _pieces(_in_band(titles.where(F.col("titleType").isNotNull()), band))
    if genres is not None:
        chosen = pairs.where(F.col("genre").isin(list(genres)))
    else:
        chosen = pairs.join(F.broadcast(_default_genres(titles, band)), "genre", "left_semi")
    counts = (chosen.groupBy(F.col("titleType").alias("title_type"), "genre")
              .agg(F.count(F.lit(1)).alias("n_titles")))
    return share_of_total(counts, "n_titles", ["title_type"]).select(
        "title_type", "genre", "n_titles", "share")


def rating_band_counts(titles: DataFrame) -> DataFrame:
    """Titles per rating band (or 'none') and title type."""
    return (titles.select(F.coalesce(band_of(F.col("averageRating")), F.lit("none")).alias("band"),
                          F.col("titleType").alias("title_type"))
            .groupBy("band", "title_type").agg(F.count(F.lit(1)).alias("n_titles")))


def _top_order():
    """Best rating first, then most votes, then the smallest id."""
    return [F.col("rating").desc(), F.col("votes").desc(), F.col("tconst").asc()]


def _top_candidates(titles: DataFrame, min_votes: int, group_cols: Sequence[str]) -> DataFrame:
    """One row per (group, tconst) with at least ``min_votes``: its best-ordered row."""
    cand = titles.where(F.col("numVotes") >= F.lit(min_votes)).select(
        *[F.col(g) for g in group_cols], "tconst",
        F.col("primaryTitle").alias("title"), F.col("startYear").alias("year"), "genres",
        F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes"))
    keys = [*group_cols, "tconst"]
    values = [c for c in ("title", "year", "genres", "rating", "votes") if c not in keys]
    return best_by_key(cand, keys, F.struct("rating", "votes"), values)


def top_titles(titles: DataFrame, title_type: str | Column = "movie", min_votes: int = 5000,
               k: int = 30) -> DataFrame:
    """The ``k`` best titles of a type by rating, then votes, then id."""
    chosen = titles.where(F.col("titleType") == title_type)
    best = _top_candidates(chosen, min_votes, [])
    ranked = top_k(best, _top_order(), k)
    return ranked.select(F.col("rank").cast("int"), "tconst", "title", "year", "genres",
                         "rating", "votes")


def top_titles_chart(titles: DataFrame, type_label: str = "Películas", min_votes: int = 5000,
                     k: int = 30) -> DataFrame:
    """The top titles as stacked bars: one per name, ordered by the sum of its ratings."""
    top = top_titles(titles, type_of_label(F.lit(type_label)), min_votes, k)
    bars = order_by_total(top.where(F.col("title").isNotNull()), "title", "rating", "total_rating", count_col="n_titles")
    return bars.select("position", "title", "total_rating", "n_titles")


def top_titles_by_type(titles: DataFrame, min_votes: int = 5000, k: int = 30) -> DataFrame:
    """``top_titles`` for every type at once; ranks restart per type."""
    typed = titles.where(F.col("titleType").isNotNull()).withColumnRenamed("titleType", "title_type")
    best = _top_candidates(typed, min_votes, ["title_type"])
    ranked = top_k_per_group(best, ["title_type"], _top_order(), k)
    return ranked.select("title_type", F.col("rank").cast("int"), "tconst", "title", "year",
                         "genres", "rating", "votes")


def top_titles_per_year(titles: DataFrame, title_type: str = "movie", min_votes: int = 5000,
                        k: int = 10) -> DataFrame:
    """The ``k`` best titles of a type in every release year."""
    chosen = titles.where(F.col("titleType") == title_type)
    best = _top_candidates(chosen.withColumn("_year", F.col("startYear")), min_votes, ["_year"])
    ranked = top_k_per_group(best, ["_year"], _top_order(), k)
    return ranked.select(F.col("_year").alias("year"), F.col("rank").cast("int"), "tconst",
                         "title", "rating", "votes")


def genre_frequency(titles: DataFrame) -> DataFrame:
    """(row, genre) pairs per genre, ranked with ties sharing a rank."""
    counts = _pieces(titles).groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))
    # Only the distinct counts, far fewer than the genres, are ranked in one place.
    above = Window.orderBy(F.col("n_titles").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("n_titles").agg(F.count(F.lit(1)).alias("_genres")).select(
        "n_titles", (F.coalesce(F.sum("_genres").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, "n_titles").select("genre", "n_titles", "rank")


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_rating_quantiles(titles: DataFrame, probs: Sequence[float] = QUANTILE_PROBS,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate rating percentiles per type (rank error at most n / accuracy)."""
    typed = titles.where(F.col("titleType").isNotNull())
    agg = typed.groupBy(F.col("titleType").alias("title_type")).agg(
        F.percentile_approx("averageRating", list(probs), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_titles"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    zipped = F.arrays_zip(p_arr.alias("p"), F.col("q").alias("rating"))
    return (agg.select("title_type", "n_titles", F.explode(zipped).alias("z"))
            .select("title_type", F.col("z.p").alias("p"), F.col("z.rating").alias("rating"),
                    "n_titles"))


def approx_distinct_titles_per_genre(titles: DataFrame, rsd: float = 0.01,
                                     exact_below: int = 1000) -> DataFrame:
    """Distinct titles per genre: a sketch for large genres, exact for small ones."""
    pairs = _pieces(titles).select("genre", "tconst")
    return distinct_count_exact_when_small(pairs, "genre", "tconst", rsd=rsd,
                                           exact_below=exact_below).withColumnRenamed(
        "n_distinct", "n_titles")


# -- jobs over a delivery folder -------------------------------------------
def run_title_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_type_options(Catalog(spark, data_dir).titles())


def run_rating_histogram(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return rating_histogram(Catalog(spark, data_dir).titles(), **controls)


def run_rating_histogram_by_type(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return rating_histogram_by_type(Catalog(spark, data_dir).titles(), **controls)


def run_genres_in_band(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genres_in_band(Catalog(spark, data_dir).titles(), **controls)


def run_genre_share(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genre_share(Catalog(spark, data_dir).titles(), **controls)


def run_genre_share_all_bands(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genre_share_all_bands(Catalog(spark, data_dir).titles(), **controls)


def run_genre_share_by_type(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return genre_share_by_type(Catalog(spark, data_dir).titles(), **controls)


def run_rating_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_band_counts(Catalog(spark, data_dir).titles())


def run_top_titles(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return top_titles(Catalog(spark, data_dir).titles(), **controls)


def run_top_titles_chart(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return top_titles_chart(Catalog(spark, data_dir).titles(), **controls)


def run_top_titles_by_type(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return top_titles_by_type(Catalog(spark, data_dir).titles(), **controls)


def run_top_titles_per_year(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    return top_titles_per_year(Catalog(spark, data_dir).titles(), **controls)


def run_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_frequency(Catalog(spark, data_dir).titles())


def run_approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_quantiles(Catalog(spark, data_dir).titles())


def run_approx_distinct_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_titles_per_genre(Catalog(spark, data_dir).titles())
