"""Episodes page: series catalogue, season counts and episode rating paths.

The episode ratings name their series only by title, so the catalogue is the
set of series names that have both linked episodes (by id) and ratings (by
name).  All queries answer for every catalogue series at once; a ``series``
argument narrows them to one name.

Scale notes: links are aggregated per (series, season) before any join, so a
series with hundreds of thousands of episodes never fans out; per-episode
ordering goes through ``ordered_sequence``, which splits a hot series over
several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.labels import (
    PREFERRED_SERIES, one_decimal, rating_category, thousands,
)
from reelframe.functions.stats import exact_mean
from reelframe.operators.ranking import best_by_key, top_k
from reelframe.operators.sequence import ordered_sequence
from reelframe.plans.inputs import Catalog

SERIES_TYPE = "tvSeries"
SERIES_TYPES = ("tvSeries", "tvMiniSeries")
SUMMARY_COLUMNS = ("tconst", "primaryTitle", "startYear", "runtimeMinutes", "genres",
                   "averageRating", "numVotes")

# Published tables with a series column are laid out in folders by a hash
# bucket of the series name.  Names can be thousands of characters long, more
# than a folder name may hold, and there are millions of them at full scale;
# the buckets keep every folder name short and their number fixed, and a
# reader looking for one series reads one bucket.
SERIES_BUCKETS = 256
BUCKET_COLUMN = "series_bucket"


def series_bucket(col: str | F.Column = "series") -> F.Column:
    """The folder bucket of a series name (0 to ``SERIES_BUCKETS - 1``)."""
    return F.pmod(F.xxhash64(col), F.lit(SERIES_BUCKETS)).cast("int")


def _linked_parents(links: DataFrame) -> DataFrame:
    """Distinct parents having a link with a known episode id (combined per task)."""
    return (links.where(F.col("episodeTconst").isNotNull())
            .select(F.col("parentTconst").alias("tconst")).distinct())


def series_with_episodes(titles: DataFrame, links: DataFrame) -> DataFrame:
    """``tvSeries`` titles with at least one linked episode id, one row per id."""
    series = titles.where(F.col("titleType") == SERIES_TYPE)
    qualified = series.join(_linked_parents(links), "tconst", "left_semi")
    # One row per id; among repeated clean rows the smallest is kept.
    picked = F.min(F.struct(*[F.col(c) for c in SUMMARY_COLUMNS[1:]])).alias("_r")
    return (qualified.groupBy("tconst").agg(picked)
            .select("tconst", *[F.col(f"_r.{c}").alias(c) for c in SUMMARY_COLUMNS[1:]]))


def series_catalog(titles: DataFrame, links: DataFrame, ratings: DataFrame,
                   preferred: Sequence[str] = PREFERRED_SERIES) -> DataFrame:
    """Series names with linked episodes and episode ratings; one default marked."""
    names = (series_with_episodes(titles, links).where(F.col("primaryTitle").isNotNull())
             .select(F.col("primaryTitle").alias("series")).distinct())
    rated = ratings.select(F.col("series_primaryTitle").alias("series")).distinct()
    catalog = names.join(rated, "series", "left_semi")
    prio = F.lit(len(preferred))
    for i, name in reversed(list(enumerate(preferred))):
        prio = F.when(F.col("series") == F.lit(name), F.lit(i)).otherwise(prio)
    # The default is one global aggregate row, joined back on the name.
    default = catalog.agg(F.min(F.struct(prio.alias("p"), F.col("series").alias("s")))
                          .alias("d")).select(F.col("d.s").alias("_default"))
    return (catalog.join(F.broadcast(default), F.col("series") == F.col("_default"), "left")
            .select("series", F.col("_default").isNotNull().alias("is_default")))


def _narrow(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def series_summary(titles: DataFrame, links: DataFrame, ratings: DataFrame,
                   series: str | None = None, catalog: DataFrame | None = None) -> DataFrame:
    """Per catalogue name: the smallest series id of that name and its own rating."""
    catalog = catalog if catalog is not None else series_catalog(titles, links, ratings)
    names = _narrow(catalog, "series", series).select("series")
    swe = series_with_episodes(titles, links).withColumnRenamed("primaryTitle", "series")
    swe = swe.join(names, "series", "left_semi")
    first = (swe.groupBy("series")
             .agg(F.min_by(F.struct("tconst", "averageRating", "numVotes"), F.col("tconst"))
                  .alias("_f"))
             .select("series", F.col("_f.tconst").alias("tconst"),
                     F.col("_f.averageRating").alias("rating"),
                     F.col("_f.numVotes").alias("votes")))
    summary = F.concat(one_decimal(F.col("rating")), F.lit(" ("), thousands(F.col("votes")),
                       F.lit(" votes)"))
    return first.select("series", "tconst", "rating", "votes", summary.alias("summary"))


def episodes_per_season(titles: DataFrame, links: DataFrame, ratings: DataFrame,
                        series: str | None = None, require_runtime: bool = True,
                        summary: DataFrame | None = None) -> DataFrame:
    """Linked episodes per season of the series each catalogue name resolves to.

    Each (clean title row of that id, link with an episode id) pair counts,
    so links are counted per (parent, season) first and multiplied by the
    number of qualifying title rows; nothing is joined row by row.
    """
    summary = summary if summary is not None else series_summary(titles, links, ratings, series)
    ids = _narrow(summary, "series", series).select("series", "tconst")
    title_rows = titles
    if require_runtime:
        title_rows = title_rows.where(F.col("runtimeMinutes").isNotNull())
    title_rows = (title_rows.join(ids.select("tconst"), "tconst", "left_semi")
                  .groupBy("tconst").agg(F.count(F.lit(1)).alias("_rows")))
    per_season = (links.where(F.col("episodeTconst").isNotNull())
                  .join(ids.select(F.col("tconst").alias("parentTconst")), "parentTconst",
                        "left_semi")
                  .groupBy("parentTconst", "seasonNumber")
                  .agg(F.count(F.lit(1)).alias("_links")))
    return (ids.join(title_rows, "tconst")
            .join(per_season, F.col("tconst") == F.col("parentTconst"))
            .select("series", F.col("seasonNumber").alias("season"),
                    (F.col("_links") * F.col("_rows")).cast("bigint").alias("n_episodes")))


def season_options(ratings: DataFrame, catalog: DataFrame, series: str | None = None) -> DataFrame:
    """Seasons each catalogue name has in the episode ratings, rated or not."""
    names = _narrow(catalog, "series", series).select("series")
    seasons = (ratings.where(F.col("seasonNumber").isNotNull())
               .select(F.col("series_primaryTitle").alias("series"),
                       F.col("seasonNumber").alias("season")).distinct())
    return seasons.join(names, "series", "left_semi")


def _rated_rows(ratings: DataFrame, catalog: DataFrame, series: str | None,
                season: int | None) -> DataFrame:
    names = _narrow(catalog, "series", series).select("series")
    rows = (ratings.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
                          & F.col("episode_averageRating").isNotNull())
            .select(F.col("series_primaryTitle").alias("series"),
                    F.col("seasonNumber").alias("season"),
                    F.col("episodeNumber").alias("episode"),
                    F.col("episode_averageRating").alias("rating"),
                    F.col("episode_numVotes").alias("votes")))
    rows = _narrow(rows, "season", season)
    return rows.join(names, "series", "left_semi")


def _episode_order():
    return [F.col("episode").asc(), F.col("rating").asc(), F.col("votes").asc_nulls_last()]


def episode_sequence(ratings: DataFrame, catalog: DataFrame, series: str | None = None,
                     season: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Rated catalogue episodes with their position in the season and the previous episode.

    Columns: series, season, episode, rating, votes, position, prev_episode,
    prev_rating.  ``rated_episodes``, ``episode_segments`` and
    ``biggest_rating_swings`` all derive from it, so a job can build it once.
    Series lie in the order of their buckets, so tables made from it are
    published without dealing the rows again.
    """
    rows = _rated_rows(ratings, catalog, series, season).withColumn(BUCKET_COLUMN, series_bucket())
    return ordered_sequence(rows, [BUCKET_COLUMN, "series", "season"], _episode_order(),
                            carry=["episode", "rating"], num_partitions=num_partitions).drop(BUCKET_COLUMN)


def _sequenced(ratings: DataFrame, catalog: DataFrame, series: str | None,
               season: int | None, sequenced: DataFrame | None = None) -> DataFrame:
    if sequenced is None:
        return episode_sequence(ratings, catalog, series, season)
    return _narrow(_narrow(sequenced, "series", series), "season", season)


def _describe(df: DataFrame) -> DataFrame:
    description = F.concat(F.lit("Episode "), F.col("episode").cast("string"), F.lit(": "),
                           one_decimal(F.col("rating")), F.lit(" ("), F.col("category"),
                           F.lit("), "), thousands(F.col("votes")), F.lit(" votes"))
    return df.withColumn("description", description)


def rated_episodes(ratings: DataFrame, catalog: DataFrame, series: str | None = None,
                   season: int | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """Rated episodes of each catalogue series and season, in order, with text."""
    seq = _sequenced(ratings, catalog, series, season, sequenced)
    out = seq.withColumn("category", rating_category(F.col("rating")))
    return _describe(out).select("series", "season", "episode", "position", "rating", "votes",
                                 "category", "description")


def episode_segments(ratings: DataFrame, catalog: DataFrame, series: str | None = None,
                     season: int | None = None, sequenced: DataFrame | None = None) -> DataFrame:
    """Consecutive episode pairs per season; a pair takes the later category."""
    seq = _sequenced(ratings, catalog, series, season, sequenced)
    return (seq.where(F.col("position") >= 1)
            .select("series", "season", F.col("position").alias("to_position"),
                    F.col("prev_episode").alias("from_episode"),
                    F.col("episode").alias("to_episode"),
                    F.col("prev_rating").alias("from_rating"),
                    F.col("rating").alias("to_rating"),
                    rating_category(F.col("rating")).alias("category")))


def best_episode_per_season(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Top-rated episode per season: rating, then votes (null lowest), then number."""
    rows = _rated_rows(ratings, catalog, None, None)
    rank = F.struct(F.col("rating"), F.col("votes"), (-F.col("episode")).alias("neg_episode"))
    return best_by_key(rows, ["series", "season"], rank, ["episode", "rating", "votes"])


def season_category_counts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = _rated_rows(ratings, catalog, None, None)
    return (rows.groupBy("series", "season", rating_category(F.col("rating")).alias("category"))
            .agg(F.count(F.lit(1)).alias("n_episodes")))


def biggest_rating_swings(ratings: DataFrame, catalog: DataFrame, k: int = 100,
                          sequenced: DataFrame | None = None) -> DataFrame:
    """The ``k`` largest rating jumps between consecutive episodes."""
    seg = episode_segments(ratings, catalog, sequenced=sequenced).withColumn(
        "delta", F.col("to_rating") - F.col("from_rating"))
    order = [F.abs(F.col("delta")).desc(), F.col("series").asc(), F.col("season").asc(),
             F.col("to_position").asc()]
    return top_k(seg, order, k).select(F.col("rank").cast("int"), "series", "season",
                                       "to_position", "from_episode", "to_episode", "delta")


def season_to_season_change(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean episode rating per season and its change from the previous season."""
    per_season = (_rated_rows(ratings, catalog, None, None)
                  .groupBy("series", "season").agg(exact_mean("rating").alias("avg_rating")))
    # After aggregation a series has one row per season, so a window per
    # series is small even for the longest-running series.
    w = Window.partitionBy("series").orderBy("season")
    return (per_season.withColumn("prev_season", F.lag("season").over(w))
            .withColumn("_prev_avg", F.lag("avg_rating").over(w))
            .select("series", "season", "avg_rating", "prev_season",
                    (F.col("avg_rating") - F.col("_prev_avg")).alias("change")))


def season_rating_summary(ratings: DataFrame) -> DataFrame:
    """Rating summary per (series name, season) over all names."""
    rows = ratings.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
                         & F.col("episode_averageRating").isNotNull())
    return (rows.groupBy(F.col("series_primaryTitle").alias("series"),
                         F.col("seasonNumber").alias("season"))
            .agg(F.count(F.lit(1)).alias("n_episodes"),
                 exact_mean("episode_averageRating").alias("avg_rating"),
                 F.min("episode_averageRating").alias("min_rating"),
                 F.max("episode_averageRating").alias("max_rating"),
                 F.coalesce(F.sum("episode_numVotes"), F.lit(0)).cast("bigint")
                 .alias("total_votes")))


def series_vs_episode_rating(titles: DataFrame, links: DataFrame, ratings: DataFrame,
                             catalog: DataFrame | None = None,
                             summary: DataFrame | None = None) -> DataFrame:
    """Each catalogue series' own rating beside the mean of its rated episodes."""
    catalog = catalog if catalog is not None else series_catalog(titles, links, ratings)
    summary = (summary if summary is not None
               else series_summary(titles, links, ratings, catalog=catalog))
    episodes = (_rated_rows(ratings, catalog, None, None).groupBy("series")
                .agg(exact_mean("rating").alias("episode_mean"),
                     F.count(F.lit(1)).alias("n_episodes")))
    return (catalog.select("series")
            .join(summary.select("series", F.col("rating").alias("series_rating")), "series", "left")
            .join(episodes, "series", "left")
            .select("series", "series_rating", "episode_mean",
                    F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes"),
                    (F.col("episode_mean") - F.col("series_rating")).alias("gap")))


def episode_count_reconciliation(titles: DataFrame, links: DataFrame, ratings: DataFrame,
                                 summary: DataFrame | None = None) -> DataFrame:
    """Per catalogue series and season, linked episodes beside rated episodes."""
    summary = summary if summary is not None else series_summary(titles, links, ratings)
    ids = summary.select("series", "tconst")
    linked = (links.where(F.col("episodeTconst").isNotNull())
              .join(ids.select(F.col("tconst").alias("parentTconst")), "parentTconst", "left_semi")
              .groupBy("parentTconst", F.col("seasonNumber").alias("season"))
              .agg(F.count(F.lit(1)).alias("n_linked")))
    linked = (ids.join(linked, F.col("tconst") == F.col("parentTconst"))
              .select("series", "season", "n_linked"))
    rated = (ratings.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
                           & F.col("episode_averageRating").isNotNull())
             .select(F.col("series_primaryTitle").alias("series"),
                     F.col("seasonNumber").alias("season"))
             .join(ids.select("series"), "series", "left_semi")
             .groupBy("series", "season").agg(F.count(F.lit(1)).alias("n_rated")))
    return (linked.join(rated, ["series", "season"], "full")
            .select("series", "season",
                    F.coalesce("n_linked", F.lit(0)).cast("bigint").alias("n_linked"),
                    F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"))
            .where((F.col("n_linked") > 0) | (F.col("n_rated") > 0)))


def series_rating_trend(ratings: DataFrame, catalog: DataFrame,
                        num_partitions: int | None = None) -> DataFrame:
    """Least-squares slope of episode rating over episode order, per catalogue series.

    Episodes are ordered by season, then as ``rated_episodes`` orders them;
    ``slope`` is the rating change per episode (null with fewer than two).
    The fit needs only sums per series, which combine inside each task.
    """
    rows = _rated_rows(ratings, catalog, None, None)
    seq = ordered_sequence(rows, ["series"], [F.col("season").asc(), *_episode_order()],
                           num_partitions=num_partitions)
    x, y = F.col("position").cast("double"), F.col("rating")
    sums = seq.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.min_by("rating", "position").alias("first_rating"),
        F.max_by("rating", "position").alias("last_rating"))
    n = F.col("n_episodes")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((n >= 2) & (denom != 0),
                   (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    return sums.select("series", "n_episodes", (F.col("sy") / n).alias("mean_rating"),
                       slope.alias("slope"), "first_rating", "last_rating")


def season_premiere_finale(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """First and last rated episode of every catalogue season and the rating change."""
    rows = _rated_rows(ratings, catalog, None, None)
    order = F.struct(F.col("episode"), F.col("rating"),
                     F.coalesce(F.col("votes"), F.lit(2**62)).alias("v"))
    ends = rows.groupBy("series", "season").agg(
        F.min_by(F.struct("episode", "rating"), order).alias("p"),
        F.max_by(F.struct("episode", "rating"), order).alias("f"),
        F.count(F.lit(1)).alias("n_episodes"))
    return ends.select("series", "season", "n_episodes",
                       F.col("p.episode").alias("premiere_episode"),
                       F.col("p.rating").alias("premiere_rating"),
                       F.col("f.episode").alias("finale_episode"),
                       F.col("f.rating").alias("finale_rating"),
                       (F.col("f.rating") - F.col("p.rating")).alias("change"))


def approx_episode_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median episode rating per series name (rank error <= n / accuracy)."""
    rows = ratings.where(F.col("episode_averageRating").isNotNull())
    return (rows.groupBy(F.col("series_primaryTitle").alias("series"))
            .agg(F.percentile_approx("episode_averageRating", 0.5, accuracy).alias("median_rating"),
                 F.count(F.lit(1)).alias("n_episodes")))


def title_episodes(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Every clean title with its clean links; titles without links keep one row.

    Written as an inner join plus the titles that have no link, rather than a
    left join: an inner join lets adaptive execution split the partition of a
    series with a huge number of links, which a left join cannot do on its
    right side.
    """
    link_cols = links.select(F.col("parentTconst").alias("tconst"), "episodeTconst",
                             "seasonNumber", "episodeNumber")
    matched = titles.join(link_cols, "tconst", "inner")
    parents = links.select(F.col("parentTconst").alias("tconst")).distinct()
    unmatched = (titles.join(parents, "tconst", "left_anti")
                 .withColumn("episodeTconst", F.lit(None).cast("string"))
                 .withColumn("seasonNumber", F.lit(None).cast("int"))
                 .withColumn("episodeNumber", F.lit(None).cast("int")))
    cols = [*titles.columns, "episodeTconst", "seasonNumber", "episodeNumber"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


# -- jobs over a delivery folder -------------------------------------------
def _inputs(spark: SparkSession, data_dir: str):
    cat = Catalog(spark, data_dir)
    return cat, cat.titles(), cat.links(), cat.ratings()


def run_series_with_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, titles, links, _ = _inputs(spark, data_dir)
    return series_with_episodes(titles, links)


def run_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).series_catalog()


def run_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).series_summary()


def run_episodes_per_season(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    cat, titles, links, ratings = _inputs(spark, data_dir)
    return episodes_per_season(titles, links, ratings, summary=cat.series_summary(), **controls)


def run_season_options(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return season_options(cat.ratings(), cat.series_catalog(), **controls)


def run_rated_episodes(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return rated_episodes(cat.ratings(), cat.series_catalog(), sequenced=cat.episode_sequence(), **controls)


def run_episode_segments(spark: SparkSession, data_dir: str, **controls) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return episode_segments(cat.ratings(), cat.series_catalog(),
                            sequenced=cat.episode_sequence(), **controls)


def run_best_episode_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return best_episode_per_season(cat.ratings(), cat.series_catalog())


def run_season_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return season_category_counts(cat.ratings(), cat.series_catalog())


def run_biggest_rating_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return biggest_rating_swings(cat.ratings(), cat.series_catalog(),
                                 sequenced=cat.episode_sequence())


def run_season_to_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return season_to_season_change(cat.ratings(), cat.series_catalog())


def run_season_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_rating_summary(Catalog(spark, data_dir).ratings())


def run_series_vs_episode_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    cat, titles, links, ratings = _inputs(spark, data_dir)
    return series_vs_episode_rating(titles, links, ratings, catalog=cat.series_catalog(),
                                    summary=cat.series_summary())


def run_episode_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    cat, titles, links, ratings = _inputs(spark, data_dir)
    return episode_count_reconciliation(titles, links, ratings, summary=cat.series_summary())


def run_series_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return series_rating_trend(cat.ratings(), cat.series_catalog(),
                               num_partitions=cat.partitions_for("ratings"))


def run_season_premiere_finale(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return season_premiere_finale(cat.ratings(), cat.series_catalog())


def run_approx_episode_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_episode_rating_median(Catalog(spark, data_dir).ratings())


def run_title_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, titles, links, _ = _inputs(spark, data_dir)
    return title_episodes(titles, links)
