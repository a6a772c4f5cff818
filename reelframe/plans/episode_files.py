"""Build the episode-rating shards from titles, episode links and a file of ratings by id.

Series and episodes meet by their ids, never by name, so series that share a
name keep their own episodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.parsing import null_if_backslash_n, parse_double, parse_integer
from reelframe.operators.ranking import best_by_key
from reelframe.sources.readers import RATING_COLUMNS, read_text_shards
from reelframe.sources.sinks import materialize

ID_RATING_COLUMNS = ("tconst", "averageRating", "numVotes")
SHARDS = 5


def read_ratings_by_id(spark: SparkSession, paths) -> DataFrame:
    """The typed ratings file, one row per id: of several, the one with most votes."""
    raw = read_text_shards(spark, paths, ID_RATING_COLUMNS)
    typed = raw.select(null_if_backslash_n(F.col("tconst")).alias("tconst"), parse_double("averageRating").alias("averageRating"),
                       parse_integer("numVotes", "bigint").alias("numVotes")).where("tconst is not null")
    return best_by_key(typed, ["tconst"], F.col("numVotes"), ["averageRating", "numVotes"])


def rated_links(titles: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every distinct link of a rated episode, with the name of its series where that is known.

    ``titles`` and ``ratings`` hold each id once.
    """
    episodes = links.where("episodeTconst is not null").distinct()
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_primaryTitle"))
    return (episodes.join(ratings.withColumnRenamed("tconst", "episodeTconst"), "episodeTconst")
            .join(series, "parentTconst", "left")
            .select(F.col("parentTconst").alias("series_tconst"), "series_primaryTitle", "seasonNumber", "episodeNumber",
                    F.col("episodeTconst").alias("episode_tconst"), F.col("averageRating").alias("episode_averageRating"),
                    F.col("numVotes").alias("episode_numVotes")))


def write_rating_shards(episodes: DataFrame, folder: str, n_shards: int = SHARDS) -> list[str]:
    """Write the columns of the episode ratings as CSV shards, each a folder of part files."""
    paths = [f"{folder}/episode_ratings-{i}.csv" for i in range(n_shards)]
    for i, path in enumerate(paths):
        (episodes.where(F.pmod(F.xxhash64("episode_tconst", "series_tconst", "seasonNumber", "episodeNumber"),
                               F.lit(n_shards)) == i)
         .select(*RATING_COLUMNS).write.option("header", True).option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return paths


def build_episode_ratings(titles: DataFrame, links: DataFrame, ratings: DataFrame, folder: str) -> DataFrame:
    """Write the shards below ``folder`` and return their rows with the ids of series and episode.

    Rated episodes whose series is unknown or has no name go to the table
    ``set_aside`` instead.  ``folder`` is one that no earlier run has written.
    """
    linked = materialize(rated_links(titles, links, ratings), f"{folder}/rated_links")
    materialize(linked.where("series_primaryTitle is null"), f"{folder}/set_aside")
    episodes = linked.where("series_primaryTitle is not null")
    write_rating_shards(episodes, folder)
    return episodes
