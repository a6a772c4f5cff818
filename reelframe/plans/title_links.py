"""Links between tables and titles: rated episodes to their ids, titles to similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.parsing import split_tags
from reelframe.operators.ranking import top_k_per_group
from reelframe.plans.inputs import Catalog
from reelframe.plans.quality import deduped_titles_table
from reelframe.session import work_dir
from reelframe.sources.sinks import fingerprint, materialize


def link_episode_ratings(ratings: DataFrame, titles: DataFrame, links: DataFrame) -> DataFrame:
    """Every episode rating with the ids of its series and episode, found by name and number.

    Names match without outer spaces and whatever their case.  A rating is
    'matched' when exactly one (series, episode) pair fits, 'ambiguous' when
    several do and 'unmatched' when none does; only matched ones get ids.
    """
    place = ["name", "seasonNumber", "episodeNumber"]
    series = titles.select(F.col("tconst").alias("parentTconst"),
                           F.lower(F.trim("primaryTitle")).alias("name")).distinct()
    episodes = links.where(F.col("episodeTconst").isNotNull()).distinct()
    # Both sides are distinct, so each joined row is a pair of its own.
    candidates = (episodes.join(series, "parentTconst").groupBy(*place)
                  .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("parentTconst", "episodeTconst")).alias("pair")))
    n = F.coalesce("n", F.lit(0))
    return (ratings.withColumn("name", F.lower(F.trim("series_primaryTitle"))).join(candidates, place, "left")
            .select(*ratings.columns,
                    F.when(n == 1, "matched").when(n > 1, "ambiguous").otherwise("unmatched").alias("status"),
                    n.alias("n_candidates"),
                    F.when(n == 1, F.col("pair.parentTconst")).alias("series_tconst"),
                    F.when(n == 1, F.col("pair.episodeTconst")).alias("episode_tconst")))


def similar_titles(titles: DataFrame, k: int = 10, min_votes: int = 5000) -> DataFrame:
    """The ``k`` most similar well-known titles of every title.

    Candidates have the same type, at least ``min_votes`` votes and a genre in
    common; similarity is the share of common genres among those of either.
    ``titles`` holds each id once.  Titles with the same type and genres have
    the same candidates, so the comparison runs over the distinct genre lists,
    of which there are few, and each brings only its best ``k + 1`` titles.
    """
    listed = titles.where(F.col("titleType").isNotNull()).select(
        "tconst", "titleType", "averageRating", "numVotes",
        F.array_sort(F.array_distinct(split_tags("genres"))).alias("genres"))
    best = [F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst").asc()]
    known = top_k_per_group(listed.where(F.col("numVotes") >= min_votes), ["titleType", "genres"], best, k + 1)
    known = known.drop("rank").withColumnRenamed("genres", "others")
    kinds = listed.select("titleType", "genres").distinct()
    pairs = (kinds.withColumn("genre", F.explode("genres"))
             .join(known.select("titleType", "others").distinct().withColumn("genre", F.explode("others")),
                   ["titleType", "genre"]).select("titleType", "genres", "others").distinct())
    pairs = pairs.withColumn("similarity", F.size(F.array_intersect("genres", "others"))
                             / F.size(F.array_union("genres", "others")))
    ranked = top_k_per_group(pairs.join(known, ["titleType", "others"]), ["titleType", "genres"],
                             [F.col("similarity").desc(), *best], k + 1)
    # At most k + 1 entries for each list: one may be the title itself.
    lists = ranked.groupBy("titleType", "genres").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.col("tconst").alias("similar_tconst"), "similarity"))).alias("similar"))
    return (listed.join(lists, ["titleType", "genres"])
            .select("tconst", F.posexplode(F.slice(F.filter(
                "similar", lambda s: s["similar_tconst"] != F.col("tconst")), 1, k)).alias("at", "s"))
            .select("tconst", (F.col("at") + 1).alias("rank"), "s.similar_tconst", "s.similarity"))


# -- jobs over a delivery folder -------------------------------------------
def run_link_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linked ratings, and those without a single match to a review table."""
    cat = Catalog(spark, data_dir)
    key = fingerprint(spark, [p for t in ("titles", "episode_links", "episode_ratings") for p in cat.paths[t]],
                      "link_episode_ratings")
    linked = materialize(link_episode_ratings(cat.ratings(), cat.titles(), cat.links()),
                         work_dir(spark, "links", f"episode_ratings-{key}"))
    materialize(linked.where(F.col("status") != "matched"), work_dir(spark, "links", f"episode_ratings_review-{key}"))
    return linked


def run_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_titles(deduped_titles_table(Catalog(spark, data_dir)))
