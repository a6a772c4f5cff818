"""One table that answers every selection of title type, year, rating band and genre."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.labels import band_of
from reelframe.functions.parsing import split_tags
from reelframe.functions.stats import exact_mean
from reelframe.plans.inputs import Catalog
from reelframe.session import work_dir
from reelframe.sources.sinks import read_table, write_table

DIMENSIONS = ("title_type", "year", "band", "genre")
SCHEMA = ("level string, title_type string, year int, band string, genre string, n_titles bigint, avg_rating double, "
          "total_votes bigint")


def selection_cube(titles: DataFrame) -> DataFrame:
    """Titles, mean rating and votes for all 16 sets of dimensions.

    ``level`` names the dimensions of a row, joined by ``+``, or is ``all``.  A title
    of several genres counts once for each genre, and once where there is no genre.
    """
    rows = titles.select(F.col("titleType").alias("title_type"), F.col("startYear").alias("year"),
                         F.coalesce(band_of("averageRating"), F.lit("none")).alias("band"),
                         F.array_distinct(split_tags(F.col("genres"))).alias("genre"), "averageRating", "numVotes")
    by_genre = rows.withColumn("genre", F.explode("genre"))

    def cube(table: DataFrame, *more: str) -> DataFrame:
        """All sets of the first three dimensions, each with the dimensions ``more``."""
        shown = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS[:3]] + [F.lit(c) for c in more]
        level = F.concat_ws("+", *shown)
        sets = [[c for i, c in enumerate(DIMENSIONS[:3]) if n >> i & 1] + list(more) for n in range(8)]
        return table.groupingSets(sets, *DIMENSIONS[:3], *more).agg(
            F.when(level == "", "all").otherwise(level).alias("level"), F.count(F.lit(1)).alias("n_titles"),
            exact_mean("averageRating").alias("avg_rating"), F.coalesce(F.sum("numVotes"), F.lit(0)).alias("total_votes"))

    plain = cube(rows).withColumn("genre", F.lit(None).cast("string"))
    return plain.unionByName(cube(by_genre, "genre")).where("n_titles > 0").select(
        "level", *DIMENSIONS, "n_titles", "avg_rating", "total_votes")


def run_selection_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cube with a folder for each level, so that a selection reads its own level only."""
    out = out_dir or work_dir(spark, "cube", uuid.uuid4().hex)
    write_table(selection_cube(Catalog(spark, data_dir).titles()).repartition("level"), out, ["level"])
    return read_table(spark, out, [c.split()[0] for c in SCHEMA.split(", ")], schema=SCHEMA)
