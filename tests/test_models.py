"""Model jobs: exact ridge solution, held-out forecast accuracy, sane clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.plans import models
from reelframe.plans.inputs import Catalog


def test_ridge_matches_direct_solution(spark):
    # Invented titles: repeated rows, a repeated genre within a row, one genre only.
    rows = [("a", "Drama", 7.0), ("b", "Drama,Comedy", 6.0), ("c", "Comedy", 5.5),
            ("d", "Action,Drama,Drama", 8.0), ("d", "Action,Drama,Drama", 8.0),
            ("e", "Action", 4.0), ("f", "Horror", 3.0)]
    df = spark.createDataFrame(rows, "tconst string, genres string, averageRating double")
    got = {r["genre"]: (r["coefficient"], r["n_titles"])
           for r in models.genre_rating_effects(df, alpha=1.0).collect()}
    names = sorted({g for _, gs, _ in rows for g in gs.split(",")})
    x = np.array([[1.0 if g in set(gs.split(",")) else 0.0 for g in names] for _, gs, _ in rows])
    y = np.array([r for _, _, r in rows])
    design = np.hstack([np.ones((len(rows), 1)), x])
    penalty = np.eye(len(names) + 1)
    penalty[0, 0] = 0.0
    coef = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    assert got[None][0] == pytest.approx(coef[0])
    assert got[None][1] == len(rows)
    for i, g in enumerate(names):
        assert got[g][0] == pytest.approx(coef[i + 1])
        assert got[g][1] == int(x[:, i].sum())


def test_forecast_beats_global_mean_on_held_out_episodes(spark, sf001):
    ratings = Catalog(spark, sf001).ratings()
    bt = models.episode_rating_forecast_backtest(ratings).toPandas()
    assert len(bt) > 100
    global_mean = (ratings.where(F.col("episode_averageRating").isNotNull())
                   .agg(F.avg("episode_averageRating")).first()[0])
    err_global = (bt["actual_rating"] - global_mean).abs().mean()
    err_previous = (bt["actual_rating"] - bt["previous_rating"]).abs().mean()
    assert bt["abs_error"].mean() < min(err_global, err_previous)


def test_ridge_takes_thousands_of_genres(spark):
    titles = spark.range(5000).selectExpr("concat('g', id) AS genres", "CAST(id % 10 AS DOUBLE) AS averageRating")
    assert models.genre_rating_effects(titles).count() == 5001


def test_forecast_one_row_per_series(spark, sf001):
    out = models.episode_rating_forecast(Catalog(spark, sf001).ratings())
    assert out.count() == out.select("series").distinct().count()
    bounds = out.agg(F.min("predicted_rating"), F.max("predicted_rating")).first()
    assert bounds[0] >= 0 and bounds[1] <= 20


def test_clusters_cover_each_title_once(spark, sf0001):
    titles = Catalog(spark, sf0001).titles()
    out = models.title_genre_clusters(titles, k=5).toPandas()
    assert len(out) == out["tconst"].nunique() == titles.select("tconst").distinct().count()
    assert out["cluster"].nunique() <= 5
    sizes = out.groupby("cluster").size()
    assert (sizes == out.groupby("cluster")["cluster_size"].first()).all()


def test_clusters_are_tighter_than_random_assignment(spark, sf0001):
    titles = Catalog(spark, sf0001).titles()
    out = models.title_genre_clusters(titles, k=5).toPandas()
    genres = (titles.select("tconst", "genres").dropDuplicates(["tconst"]).toPandas()
              .set_index("tconst")["genres"])
    vocab = sorted({g for gs in genres for g in set(gs.split(","))})
    feats = np.array([[1.0 if g in set(genres[t].split(",")) else 0.0 for g in vocab]
                      + [r / 10.0] for t, r in zip(out["tconst"], out["rating"])])

    def spread(labels):
        return sum(((feats[labels == c] - feats[labels == c].mean(axis=0)) ** 2).sum()
                   for c in np.unique(labels))

    labels = out["cluster"].to_numpy()
    shuffled = np.random.default_rng(0).permutation(labels)
    assert spread(labels) < 0.8 * spread(shuffled)


def test_profile_describes_the_clusters_of_titles(spark, sf0001):
    titles = Catalog(spark, sf0001).titles().dropDuplicates(["tconst"])
    sizes = {r.cluster: r.cluster_size for r in models.title_genre_clusters(titles).collect()}
    assert sizes == {r.cluster: r.n_titles for r in models.title_genre_cluster_profile(titles).collect()}
