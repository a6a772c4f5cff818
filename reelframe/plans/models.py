"""Models over the catalogue: genre effects, next-episode forecasts, title clusters.

* ``genre_rating_effects`` fits a ridge regression of rating on genre
  indicators.  Spark aggregates the sufficient statistics (row count, genre
  counts, genre co-occurrence counts and rating sums), which are at most
  (genres + 1) squared numbers whatever the row count; the small linear
  system is then solved exactly.
* ``episode_rating_forecast`` predicts each series' next episode rating as an
  exponentially weighted mean of its earlier episodes, most recent first.
* ``title_genre_clusters`` groups titles with Spark ML's distributed k-means
  on genre indicators and rating; ``title_genre_cluster_profile`` describes the groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.parsing import split_tags
from reelframe.functions.stats import exact_mean, exact_weighted_mean
from reelframe.operators.sequence import ordered_sequence
from reelframe.plans.inputs import Catalog
from reelframe.plans.quality import dedupe_titles
from reelframe.session import checkpoint_dir


# -- genre effects -----------------------------------------------------------
def genre_statistics(titles: DataFrame):
    """Sufficient statistics of the genre ridge fit, as three small DataFrames."""
    rows = titles.select(F.array_distinct(split_tags(F.col("genres"))).alias("g"),
                         F.col("averageRating").alias("y"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"))
    per_genre = (rows.select(F.explode("g").alias("genre"), "y").groupBy("genre")
                 .agg(F.count(F.lit(1)).alias("n_titles"), F.sum("y").alias("sum_y")))
    pairs = F.flatten(F.transform(
        "g", lambda a: F.transform(F.filter("g", lambda b: b > a),
                                   lambda b: F.struct(a.alias("a"), b.alias("b")))))
    co = (rows.select(F.explode(pairs).alias("p"))
          .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
          .agg(F.count(F.lit(1)).alias("n")))
    return totals, per_genre, co


def genre_rating_effects(titles: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients of each genre; the null-genre row holds the intercept.

    Minimises sum((y - b - sum(w_g))^2) + alpha * sum(w_g^2); b is not
    penalised.  Columns: genre, coefficient, n_titles.  The driver holds one
    number for each pair of genres.
    """
    spark = titles.sparkSession
    totals, per_genre, co = genre_statistics(titles)
    tot = totals.first()
    genres = per_genre.orderBy("genre").collect()
    names = [r["genre"] for r in genres]
    n = int(tot["n"] or 0)
    if n == 0:
        return spark.createDataFrame([], "genre string, coefficient double, n_titles bigint")
    index = {g: i + 1 for i, g in enumerate(names)}
    p = len(names) + 1
    a = np.zeros((p, p))
    b = np.zeros(p)
    a[0, 0] = n
    b[0] = float(tot["sum_y"])
    for r in genres:
        i = index[r["genre"]]
        a[0, i] = a[i, 0] = r["n_titles"]
        a[i, i] = r["n_titles"] + alpha
        b[i] = float(r["sum_y"])
    for r in co.collect():
        i, j = index[r["a"]], index[r["b"]]
        a[i, j] = a[j, i] = r["n"]
    coef = np.linalg.solve(a, b)
    rows = [(None, float(coef[0]), n)] + [(g["genre"], float(coef[index[g["genre"]]]),
                                            int(g["n_titles"])) for g in genres]
    return spark.createDataFrame(rows, "genre string, coefficient double, n_titles bigint")


# -- next-episode forecast ---------------------------------------------------
def _episode_rows(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
                          & F.col("episode_averageRating").isNotNull())
            .select(F.col("series_primaryTitle").alias("series"),
                    F.col("seasonNumber").alias("season"), F.col("episodeNumber").alias("episode"),
                    F.col("episode_averageRating").alias("rating")))


def _from_the_end(episodes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Episodes per series, the last one numbered 0."""
    return ordered_sequence(episodes, ["series"], [F.col("season").desc(), F.col("episode").desc(),
                                                   F.col("rating").desc()], num_partitions=num_partitions)


def _forecast(half_life: float, after: int = 0) -> Column:
    """Exponentially weighted mean rating; the episode numbered ``after`` weighs most, later ones nothing."""
    age = F.col("position") - after
    weight = F.when(age >= 0, F.pow(F.lit(0.5), age / F.lit(half_life)))
    return F.sum(weight * F.col("rating")) / F.sum(weight)


def episode_rating_forecast(ratings: DataFrame, half_life: float = 5.0,
                            num_partitions: int | None = None) -> DataFrame:
    """Predicted rating of each series' next episode from its rated episodes."""
    return (_from_the_end(_episode_rows(ratings), num_partitions).groupBy("series")
            .agg(F.count(F.lit(1)).alias("n_episodes"), F.max(F.struct("season", "episode")).alias("last"),
                 _forecast(half_life).alias("predicted_rating"))
            .select("series", "n_episodes", F.col("last.season").alias("last_season"),
                    F.col("last.episode").alias("last_episode"), "predicted_rating"))


def episode_rating_forecast_backtest(ratings: DataFrame, half_life: float = 5.0,
                                     num_partitions: int | None = None) -> DataFrame:
    """Hold out each series' last episode and forecast it from the earlier ones.

    ``previous_rating``, the rating of the episode just before, is the naive
    forecast to compare with.  An episode rated in several rows counts once,
    with their mean.
    """
    episodes = _episode_rows(ratings).groupBy("series", "season", "episode").agg(exact_mean("rating").alias("rating"))
    at = F.col("position")
    tested = (_from_the_end(episodes, num_partitions).groupBy("series")
              .agg(F.max(F.struct("season", "episode")).alias("last"), (F.count(F.lit(1)) - 1).alias("n_earlier"),
                   F.max(F.when(at == 1, F.col("rating"))).alias("previous_rating"),
                   F.max(F.when(at == 0, F.col("rating"))).alias("actual_rating"),
                   _forecast(half_life, after=1).alias("predicted_rating"))
              .where(F.col("n_earlier") > 0))
    return tested.select("series", "last.season", "last.episode", "n_earlier", "previous_rating", "actual_rating",
                         "predicted_rating",
                         F.abs(F.col("predicted_rating") - F.col("actual_rating")).alias("abs_error"))


# -- title clusters ------------------------------------------------------------
def _clustered(titles: DataFrame, k: int, rating_weight: float, seed: int, max_iter: int) -> DataFrame:
    """The distinct (``genres``, ``averageRating``) of ``titles`` with their ``cluster`` and number of rows.

    Rows alike in both are clustered as one weighted point.  The points are
    written in a fixed order, so the same data and seed give the same clusters
    however the titles are stored.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer, VectorAssembler

    spark = titles.sparkSession
    checkpoint_dir(spark)
    key = ["genres", "averageRating"]
    points = (titles.groupBy(*key).agg(F.count(F.lit(1)).alias("n_titles"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *key).sortWithinPartitions(*key)
              .withColumn("genre_list", F.array_distinct(split_tags(F.col("genres")))).checkpoint())
    data = points.withColumn("rating_feature", F.col("averageRating") / F.lit(10.0) * rating_weight)
    vec = CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0,
                          vocabSize=2**31 - 1)
    feats = VectorAssembler(inputCols=["genre_vec", "rating_feature"], outputCol="features")
    data = feats.transform(vec.fit(data).transform(data))
    means = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster",
                   weightCol="n_titles")
    return means.fit(data).transform(data).select(*points.columns, F.col("cluster").cast("int"))


def title_genre_clusters(titles: DataFrame, k: int = 8, rating_weight: float = 1.0,
                         seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster titles on genre indicators and rating with distributed k-means.

    One row per title id (its most-voted clean row), with its cluster, the
    cluster's size and mean rating and its three most frequent genres.
    """
    points = _clustered(titles, k, rating_weight, seed, max_iter).drop("n_titles")
    assigned = (dedupe_titles(titles).select("tconst", "primaryTitle", "genres", "averageRating")
                .join(points, ["genres", "averageRating"]))
    # Cluster profiles: at most k rows, joined back by broadcast.
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"),
                                            F.avg("averageRating").alias("cluster_avg_rating"))
    genre_counts = (assigned.select("cluster", F.explode("genre_list").alias("genre"))
                    .groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("genre").asc())
    top = (genre_counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 3)
           .groupBy("cluster")
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "genre"))),
                                         lambda s: s["genre"]), ",").alias("cluster_genres")))
    profile = sizes.join(top, "cluster", "left")
    return (assigned.join(F.broadcast(profile), "cluster")
            .select("tconst", F.col("primaryTitle").alias("title"), "cluster", "cluster_size",
                    "cluster_genres", "cluster_avg_rating",
                    F.col("averageRating").alias("rating")))


PROFILE_SCHEMA = ("cluster int, n_titles bigint, mean_rating double, top_genres array<string>, "
                  "genre_counts array<struct<genre:string,n_titles:bigint>>")


def title_genre_cluster_profile(titles: DataFrame, k: int = 8, rating_weight: float = 1.0,
                                seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Size, mean rating and genres of each cluster that ``title_genre_clusters`` forms, repeated rows counted."""
    if titles.isEmpty():
        return titles.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    assigned = _clustered(titles, k, rating_weight, seed, max_iter)
    sizes = assigned.groupBy("cluster").agg(F.sum("n_titles").alias("n_titles"),
                                            exact_weighted_mean("averageRating", "n_titles").alias("mean_rating"))
    # One entry per genre and cluster, most frequent first.
    counts = (assigned.select("cluster", "n_titles", F.explode("genre_list").alias("genre"))
              .groupBy("cluster", "genre").agg(F.sum("n_titles").alias("n"))
              .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "genre"))).alias("g"))
              .select("cluster", F.transform("g", lambda x: F.struct(x["genre"].alias("genre"), (-x["n"]).alias("n_titles")))
                      .alias("genre_counts")))
    return sizes.join(counts, "cluster").select(
        "cluster", "n_titles", "mean_rating", F.slice("genre_counts.genre", 1, 3).alias("top_genres"), "genre_counts")


# -- jobs over a delivery folder -------------------------------------------
def run_genre_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_effects(Catalog(spark, data_dir).titles())


def run_episode_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return episode_rating_forecast(cat.ratings(), num_partitions=cat.partitions_for("ratings"))


def run_episode_rating_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return episode_rating_forecast_backtest(cat.ratings(), num_partitions=cat.partitions_for("ratings"))


def run_title_genre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_genre_clusters(Catalog(spark, data_dir).titles())


def run_title_genre_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_genre_cluster_profile(Catalog(spark, data_dir).titles())
