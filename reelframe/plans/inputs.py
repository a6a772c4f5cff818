"""The catalogue's inputs for one delivery folder, cleaned once and reused.

``Catalog(spark, data_dir)`` reads ``<data_dir>/<table>.parquet``, or the
table's CSV and tab-separated shards there (or a list of shard paths per table), and exposes the raw and the cleaned tables.  The
cleaned tables are written once under the shared checkpoint folder, in a
folder named by a fingerprint of the input files (paths, sizes, modification
times), and every later query reads that written table: typed Parquet with
column pruning and filter pushdown, titles partitioned by ``titleType`` so a
type filter prunes whole folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans.cleaning import (
    clean_episode_links, clean_titles, link_drop_reason, title_drop_reason,
    type_episode_ratings,
)
from reelframe.session import apply_session_conf, work_dir
from reelframe.sources.readers import (
    LINK_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS, read_feed, read_text_shards, shard_paths,
)
from reelframe.sources.sinks import fingerprint, materialize, total_bytes


# Read-back cleaned tables, per (application, session, table folder).
_READ_BACK: dict[tuple[str, int, str], DataFrame] = {}


class Catalog:
    """Raw and cleaned tables of one delivery."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 titles: Sequence[str] | None = None, links: Sequence[str] | None = None,
                 ratings: Sequence[str] | None = None, feed: Sequence[str] | None = None,
                 materialize_clean: bool = True, missing_ok: bool = False, line_breaks: bool = True):
        self.spark = spark
        apply_session_conf(spark)
        given = {"titles": titles, "episode_links": links, "episode_ratings": ratings,
                 "rating_updates": feed}
        self.paths = {
            name: list(paths) if paths else (shard_paths(spark, data_dir, name) if data_dir else [])
            for name, paths in given.items()
        }
        self.materialize_clean = materialize_clean
        self.missing_ok = missing_ok   # missing text files count as empty
        self.line_breaks = line_breaks   # cells of text files may hold some; without, large files are split
        self._cache: dict[str, DataFrame] = {}
        self._paths_written: dict[str, str] = {}

    # -- raw deliveries -------------------------------------------------
    def _raw(self, name: str, columns: Sequence[str]) -> DataFrame:
        return read_text_shards(self.spark, self.paths[name], columns, missing_ok=self.missing_ok,
                                line_breaks=self.line_breaks)

    def raw_titles(self) -> DataFrame:
        return self._raw("titles", TITLE_COLUMNS)

    def raw_links(self) -> DataFrame:
        return self._raw("episode_links", LINK_COLUMNS)

    def raw_ratings(self) -> DataFrame:
        return self._raw("episode_ratings", RATING_COLUMNS)

    def raw_feed(self) -> DataFrame:
        return read_feed(self.spark, self.paths["rating_updates"])

    # -- cleaned tables ---------------------------------------------------
    _SOURCES = {"titles": ["titles"], "title_quarantine": ["titles"],
                "links": ["episode_links"], "link_quarantine": ["episode_links"],
                "ratings": ["episode_ratings"], "feed": ["rating_updates"],
                "series_catalog": ["titles", "episode_links", "episode_ratings"],
                "series_summary": ["titles", "episode_links", "episode_ratings"],
                "episode_sequence": ["titles", "episode_links", "episode_ratings"]}

    def _store(self, name: str, build, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Build a table once per delivery (written and read back) and keep it.

        Read-back tables are kept per session, keyed by their folder (which
        carries the input fingerprint), so later jobs in the same session skip
        listing and reading the table's footers again.
        """
        if name in self._cache:
            return self._cache[name]
        if not self.materialize_clean:
            df = build()
        else:
            paths = [p for source in self._SOURCES[name] for p in self.paths[source]]
            key = fingerprint(self.spark, paths, name)
            path = work_dir(self.spark, "clean", f"{name}-{key}")
            session_key = (self.spark.sparkContext.applicationId, id(self.spark), path)
            df = _READ_BACK.get(session_key)
            if df is None:
                df = materialize(build(), path, partition_by)
                _READ_BACK[session_key] = df
            self._paths_written[name] = path
        self._cache[name] = df
        return df

    def partitions_for(self, name: str, target_bytes: int = 128 * 1024 * 1024) -> int:
        """Partitions for a shuffle of the written table ``name``: about one per
        ``target_bytes`` of Parquet, and at least the context's default
        parallelism (every core busy)."""
        path = self._paths_written.get(name)
        if path is None:
            return int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        size = total_bytes(self.spark, path)
        floor = self.spark.sparkContext.defaultParallelism
        return max(1, floor, -(-size // target_bytes))

    def titles(self) -> DataFrame:
        """Clean titles, written once partitioned by ``titleType``."""
        return self._store("titles", lambda: clean_titles(self.raw_titles()), ["titleType"])

    def title_quarantine(self) -> DataFrame:
        return self._store("title_quarantine", lambda: title_drop_reason(self.raw_titles()))

    def links(self) -> DataFrame:
        """Clean episode links, written once."""
        return self._store("links", lambda: clean_episode_links(self.raw_links()))

    def link_quarantine(self) -> DataFrame:
        return self._store("link_quarantine", lambda: link_drop_reason(self.raw_links()))

    def ratings(self) -> DataFrame:
        """Typed episode ratings (no row dropped), written once."""
        return self._store("ratings", lambda: type_episode_ratings(self.raw_ratings()))

    def feed(self) -> DataFrame:
        """The refresh feed with redelivered copies removed, written once."""
        return self._store("feed", lambda: self.raw_feed().dropDuplicates(["update_id"]))

    # -- derived tables shared by the episode queries --------------------------
    def series_catalog(self) -> DataFrame:
        """Catalogue series names (small), built once per delivery."""
        from reelframe.plans.episodes_page import series_catalog
        return self._store("series_catalog",
                           lambda: series_catalog(self.titles(), self.links(), self.ratings()))

    def episode_sequence(self) -> DataFrame:
        """Rated catalogue episodes in season order with their previous episode, built once per session.

        Its rows are written while they are put in order, so they are not written again.
        """
        from reelframe.plans.episodes_page import episode_sequence
        if "episode_sequence" not in self._cache:
            paths = [p for source in self._SOURCES["episode_sequence"] for p in self.paths[source]]
            key = (self.spark.sparkContext.applicationId, id(self.spark),
                   fingerprint(self.spark, paths, "episode_sequence"))
            if key not in _READ_BACK or not self.materialize_clean:
                ratings = self.ratings()
                _READ_BACK[key] = episode_sequence(ratings, self.series_catalog(),
                                                   num_partitions=self.partitions_for("ratings"))
            self._cache["episode_sequence"] = _READ_BACK[key]
        return self._cache["episode_sequence"]

    def series_summary(self) -> DataFrame:
        """Each catalogue name's resolved series and own rating, built once per delivery."""
        from reelframe.plans.episodes_page import series_summary
        return self._store("series_summary",
                           lambda: series_summary(self.titles(), self.links(), self.ratings(),
                                                  catalog=self.series_catalog()))


__all__ = ["Catalog"]
