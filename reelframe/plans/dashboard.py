"""Refreshing every chart table of the three pages from the current ratings."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans import episodes_page
from reelframe.plans.feed import merged_titles_table
from reelframe.plans.inputs import Catalog
from reelframe.plans.publish import (
    Controls, episodes_tables, publish_tables, ratings_tables, read_published, trends_tables,
)
from reelframe.plans.quality import deduped_titles_table
from reelframe.session import checkpoint_dir, work_dir
from reelframe.sources.sinks import _jvm_fs, _write_text

COMPLETE = "_COMPLETE"
# Tables that show a title's rating or votes or choose by them; the feed changes nothing else.
RATED = ("rating_histogram", "genre_share", "top_titles", "genre_trend", "format_comparison", "series_summary")


def changed_rows(table: DataFrame, before: DataFrame) -> int:
    """Rows of ``table`` that ``before`` lacks, fractions compared to nine decimal places."""
    def rounded(df: DataFrame) -> DataFrame:
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    new, old = rounded(table).alias("new"), rounded(before).alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in table.columns]
    return new.join(old, same, "left_anti").count()


def refresh_dashboard(cat: Catalog, out_dir: str, controls: Controls = {}) -> DataFrame:
    """Merge the rating feed into the titles and write all chart tables from the result.

    ``controls`` sets the arguments of single tables' queries, such as
    ``{"top_titles": {"k": 10}, "rated_episodes": {"series": "Name"}}``.  Title and
    link rows that cleaning drops are written with the reason.  Every refresh
    writes a folder of its own below ``out_dir`` and marks it when all tables are
    there; ``current_dashboard`` finds the latest, so a failed refresh leaves
    the tables before it in use.  Returns each table's name, its rows, and those
    of them that the same table lacks without the feed.
    """
    spark = cat.spark
    checkpoint_dir(spark)
    cat.title_quarantine(), cat.link_quarantine()
    before, titles = deduped_titles_table(cat), merged_titles_table(cat).drop("updated_at")
    links, ratings = cat.links(), cat.ratings()
    catalog = episodes_page.series_catalog(titles, links, ratings, **controls.get("series_catalog", {})).checkpoint()
    partitions = cat.partitions_for("ratings")
    sequenced = episodes_page.episode_sequence(ratings, catalog, num_partitions=partitions)

    def tables(titles: DataFrame) -> list:
        summary = episodes_page.series_summary(titles, links, ratings, catalog=catalog,
                                               **controls.get("series_summary", {}))
        return [*ratings_tables(titles, controls), *trends_tables(titles, controls),
                *episodes_tables(titles, links, ratings, catalog, summary, sequenced, controls)]

    current = tables(titles)
    unknown = set(controls) - {name for name, _, _ in current}
    if unknown:
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")
    folder = f"{out_dir.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    written = {r["output"]: r["n_rows"] for r in publish_tables(current, folder, partitions).collect()}
    old = {name: df for name, df, _ in tables(before)}
    report = [(name, n, changed_rows(read_published(spark, folder, name), old[name]) if name in RATED else 0)
              for name, n in written.items()]
    _write_text(spark, f"{folder}/{COMPLETE}", "")
    return spark.createDataFrame(report, "output string, n_rows bigint, n_changed bigint")


def current_dashboard(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest complete refresh, to read with ``read_published``."""
    fs, pattern = _jvm_fs(spark, f"{out_dir.rstrip('/')}/*/{COMPLETE}")
    return max((str(s.getPath().getParent()) for s in fs.globStatus(pattern) or []), default=None)


def run_refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_dashboard(Catalog(spark, data_dir), out_dir or work_dir(spark, "publish", "dashboard"))
