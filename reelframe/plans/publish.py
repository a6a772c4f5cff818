"""Publishing jobs: write each page's chart tables and report what was written.

Each job cleans its inputs once (through ``Catalog``), writes every chart
table under one output folder and returns one row per table: its name and
the number of rows written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelframe.plans import episodes_page, ratings_page, trends_page
from reelframe.plans.episodes_page import BUCKET_COLUMN, series_bucket
from reelframe.plans.inputs import Catalog
from reelframe.session import work_dir
from reelframe.sources.sinks import write_table


# Tables made from the ordered episodes, which lie in runs of buckets already.
IN_ORDER = ("rated_episodes", "episode_segments")
WRITERS = 4   # tables written at a time

Table = tuple[str, DataFrame, str | None]
# Arguments of each table's query, by table name.
Controls = Mapping[str, Mapping[str, object]]


def publish_tables(tables: Sequence[Table],
                   out_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Write ``(name, df, cluster_col)`` tables under ``out_dir``; return their row counts.

    A table with a ``cluster_col`` gets a ``series_bucket`` folder column
    computed from it and is range-partitioned by (bucket, cluster column), so
    each task writes a contiguous run of buckets and a bucket holding a huge
    series is still split over several tasks; the tables named in ``IN_ORDER``
    are written as they lie.  ``num_partitions`` sizes that
    (default: the shuffle partition count).  Rows are counted while they are
    written (a Spark ``Observation``), with no second pass.
    """
    spark = tables[0][1].sparkSession

    def write(table: Table) -> tuple[str, int]:
        name, df, cluster_col = table
        path = f"{out_dir.rstrip('/')}/{name}"
        partition_by = None
        if cluster_col:
            df = df.withColumn(BUCKET_COLUMN, series_bucket(cluster_col))
            if name not in IN_ORDER:
                cols = [F.col(BUCKET_COLUMN), F.col(cluster_col)]
                df = (df.repartitionByRange(num_partitions, *cols) if num_partitions
                      else df.repartitionByRange(*cols))
            partition_by = [BUCKET_COLUMN]
        observed = Observation(f"written_{name}")
        write_table(df.observe(observed, F.count(F.lit(1)).alias("n_rows")), path, partition_by)
        return name, int(observed.get["n_rows"])

    with ThreadPoolExecutor(WRITERS) as pool:      # one table's last tasks leave cores free for the next
        counts = list(pool.map(write, tables))
    return spark.createDataFrame(counts, "output string, n_rows bigint")


def read_published(spark: SparkSession, out_dir: str, name: str, series: str | None = None) -> DataFrame:
    """A published table with the columns of its query.

    With ``series``, only that series' rows, read from its bucket's folder alone.
    """
    table = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    if series is not None:
        table = table.where((F.col("series") == series) & (F.col(BUCKET_COLUMN) == series_bucket(F.lit(series))))
    return table.drop(BUCKET_COLUMN)


def _out_dir(spark: SparkSession, page: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, "publish", f"{page}-{uuid.uuid4().hex[:12]}")


def ratings_tables(titles: DataFrame, controls: Controls = {}) -> list[Table]:
    return [(name, query(titles, **controls.get(name, {})), None) for name, query in (
        ("rating_histogram", ratings_page.rating_histogram),
        ("genre_share", ratings_page.genre_share),
        ("top_titles", ratings_page.top_titles))]


def trends_tables(titles: DataFrame, controls: Controls = {}) -> list[Table]:
    return [(name, query(titles, **controls.get(name, {})), None) for name, query in (
        ("genre_trend", trends_page.genre_trend),
        ("format_comparison", trends_page.format_comparison),
        ("year_options", trends_page.year_options))]


def episodes_tables(titles: DataFrame, links: DataFrame, ratings: DataFrame, catalog: DataFrame,
                    summary: DataFrame, sequenced: DataFrame, controls: Controls = {}) -> list[Table]:
    """The episode page's tables, from the series catalogue, summary and episode order built before."""
    def of(name: str, query, *inputs, **built) -> Table:
        return name, query(*inputs, **built, **controls.get(name, {})), "series"

    return [
        ("series_catalog", catalog, "series"),
        ("series_summary", summary, "series"),
        of("episodes_per_season", episodes_page.episodes_per_season, titles, links, ratings, summary=summary),
        of("rated_episodes", episodes_page.rated_episodes, ratings, catalog, sequenced=sequenced),
        of("episode_segments", episodes_page.episode_segments, ratings, catalog, sequenced=sequenced),
    ]


def publish_ratings_page(cat: Catalog, out_dir: str) -> DataFrame:
    return publish_tables(ratings_tables(cat.titles()), out_dir)


def publish_trends_page(cat: Catalog, out_dir: str) -> DataFrame:
    return publish_tables(trends_tables(cat.titles()), out_dir)


def publish_episodes_page(cat: Catalog, out_dir: str) -> DataFrame:
    return publish_tables(
        episodes_tables(cat.titles(), cat.links(), cat.ratings(), cat.series_catalog(), cat.series_summary(),
                        cat.episode_sequence()),
        out_dir, num_partitions=cat.partitions_for("ratings"))


def run_publish_ratings_page(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    return publish_ratings_page(Catalog(spark, data_dir), _out_dir(spark, "ratings", out_dir))


def run_publish_trends_page(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    return publish_trends_page(Catalog(spark, data_dir), _out_dir(spark, "trends", out_dir))


def run_publish_episodes_page(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    return publish_episodes_page(Catalog(spark, data_dir), _out_dir(spark, "episodes", out_dir))
