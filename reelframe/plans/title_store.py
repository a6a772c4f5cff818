"""The catalogue as a stored table that takes in one rating feed after another.

Titles lie in buckets by a hash of their id.  A merge rewrites only the buckets in
which a title changes and only the chart tables that come out different; a small
manifest lists which folder holds each part.  It is moved into place at the very
end, so a merge that fails leaves the state before it, and every earlier state
stays readable under its name.

Beside a rating and a number of votes stands the key of the report they come from.
So a late report never replaces a value observed after it, a feed that is silent on
a title leaves it alone, and merging a feed again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.dashboard import changed_rows
from reelframe.plans.inputs import Catalog
from reelframe.plans.publish import ratings_tables, trends_tables
from reelframe.plans.quality import deduped_titles_table
from reelframe.session import work_dir
from reelframe.sources.sinks import _jvm_fs, _rename, _write_text, data_files

BUCKETS = 64
UNKNOWN = "unknown"   # stands for a bucket where reports on titles that the store lacks are written
KEY = "struct<observed_at:timestamp,arrived_at:timestamp,update_id:bigint>"
PUBLIC = ["tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes",
          "updated_at"]
SCHEMA = ("tconst string, titleType string, primaryTitle string, startYear int, runtimeMinutes double, genres string, "
          f"averageRating double, numVotes bigint, updated_at timestamp, rating_key {KEY}, votes_key {KEY}")
REPORT = "output string, n_rows bigint, n_changed bigint"


def _bucket(buckets: int) -> Column:
    """The bucket of a title: the partition it comes to when rows are dealt by id to as many."""
    return F.pmod(F.hash("tconst"), F.lit(buckets)).cast("string")


def _newest(value: str) -> Column:
    key = F.struct("observed_at", "arrived_at", "update_id")
    return F.max(F.when(F.col(value).isNotNull(), F.struct(key.alias("key"), F.col(value).alias("value"))))


class TitleStore:
    """A stored titles table below ``root``, with the six chart tables of the ratings and trends pages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # -- reading ------------------------------------------------------------
    def states(self) -> list[str]:
        """The names of all states, oldest first."""
        return [path.rsplit("/", 1)[1].removesuffix(".json").split("-", 1)[1] for path in self._manifests()]

    def titles(self, state: str | None = None) -> DataFrame:
        """The titles after the merge named ``state``, or after the last one."""
        return self._rows(self._manifest(state)).select(*PUBLIC)

    def chart(self, name: str, state: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self._manifest(state)["charts"][name]["folder"])

    def _manifests(self) -> list[str]:
        fs, pattern = _jvm_fs(self.spark, f"{self.root}/states/*.json")
        return sorted(str(s.getPath()) for s in fs.globStatus(pattern) or [])

    def _manifest(self, state: str | None = None) -> dict:
        found = [p for p, name in zip(self._manifests(), self.states()) if state in (None, name)]
        if not found:
            raise KeyError(f"{self.root} holds no state {state or ''}".rstrip())
        return json.loads(self.spark.read.text(found[-1], wholetext=True).first()[0])

    def _rows(self, manifest: dict) -> DataFrame:
        folders = sorted(set(manifest["titles"].values()))
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    # -- writing ------------------------------------------------------------
    def create(self, titles: DataFrame, state: str = "start", buckets: int = BUCKETS) -> None:
        """Store deduplicated ``titles`` as the first state.  A bucket should hold about a gigabyte."""
        if self._manifests():
            raise ValueError(f"{self.root} already holds titles")
        none = {"updated_at": "timestamp", "rating_key": KEY, "votes_key": KEY}
        rows = titles.select(*[c for c in PUBLIC if c != "updated_at"], *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
        dealt = rows.repartition(buckets, "tconst").withColumn("bucket", _bucket(buckets))
        manifest = {"buckets": buckets, "titles": self._buckets(self._write(dealt)), "charts": {}, "rejects": None}
        manifest["charts"], _ = self._charts(manifest, {})
        self._publish(manifest, state)

    def merge(self, reports: DataFrame, state: str) -> DataFrame:
        """Merge one feed and name the result ``state``.

        Returns each table's name, its rows, and those of them that it did not hold
        before.  Reports on titles that the store lacks are written to a reject table.
        """
        old = self._manifest()
        # Copies of a report need no care: the newest of equal reports is the same one.
        news = reports.groupBy("tconst").agg(_newest("averageRating").alias("rating"), _newest("numVotes").alias("votes"),
                                             F.max("observed_at").alias("seen"))
        reported = {r[0] for r in reports.select(_bucket(old["buckets"])).distinct().collect()}
        rows = self._rows({"titles": {b: folder for b, folder in old["titles"].items() if b in reported}})

        def later(new: str, key: str) -> Column:
            return F.col(new).isNotNull() & (F.col(key).isNull() | (F.col(f"{new}.key") > F.col(key)))

        def take(new: str, key: str, value: str) -> list[Column]:
            return [F.when(later(new, key), F.col(f"{new}.{part}")).otherwise(F.col(c)).alias(f"new_{c}")
                    for part, c in (("key", key), ("value", value))]

        changing = ["rating_key", "averageRating", "votes_key", "numVotes", "updated_at"]
        # Both sides are dealt as the buckets are, so the merged rows are written where they are.
        sides = [df.repartition(old["buckets"], "tconst") for df in (rows.withColumn("known", F.lit(True)), news)]
        merged = sides[0].join(sides[1], "tconst", "full").select(
            *rows.columns, "known", *take("rating", "rating_key", "averageRating"), *take("votes", "votes_key", "numVotes"),
            F.greatest("updated_at", "seen").alias("new_updated_at"))

        def differs(columns: list[str]) -> Column:
            return ~F.forall(F.array(*[F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in columns]), lambda same: same)

        folder = self._write(merged.select(
            *[F.col(f"new_{c}").alias(c) if c in changing else F.col(c) for c in rows.columns],
            differs(changing).alias("changed"), differs(["averageRating", "numVotes", "updated_at"]).alias("shown"),
            F.when(F.col("known"), _bucket(old["buckets"])).otherwise(UNKNOWN).alias("bucket")))
        written = self._buckets(folder)
        manifest = {**old, "titles": dict(old["titles"]), "rejects": written.pop(UNKNOWN, None)}
        touched = {r["bucket"]: r["n"] for r in self.spark.read.schema("changed boolean, shown boolean, bucket string")
                   .parquet(folder).where(F.col("changed") & (F.col("bucket") != UNKNOWN))
                   .groupBy("bucket").agg(F.count_if("shown").alias("n")).collect()} if written else {}
        manifest["titles"] |= {b: written[b] for b in touched}
        manifest["charts"], report = self._charts(manifest, old["charts"])
        n = self._rows(manifest).count()
        self._publish(manifest, state)
        return self.spark.createDataFrame([("titles", n, sum(touched.values())), *report], REPORT)

    def rejects(self, state: str | None = None) -> DataFrame:
        """The newest values the merge named ``state`` brought for titles unknown to the store."""
        folder = self._manifest(state)["rejects"]
        return self._rows({"titles": {UNKNOWN: folder} if folder else {}}).select(
            "tconst", F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes"),
            F.col("updated_at").alias("last_observed_at"))

    def _folder(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> str:
        folder = self._folder("titles")
        rows.write.partitionBy("bucket").parquet(folder)
        return folder

    def _buckets(self, folder: str) -> dict[str, str]:
        """The folder of each bucket written to ``folder``."""
        found = {file.rsplit("/", 2)[1] for file in data_files(self.spark, [folder]) if "/bucket=" in file}
        return {name.removeprefix("bucket="): f"{folder}/{name}" for name in found}

    def _charts(self, manifest: dict, old: dict) -> tuple[dict, list[tuple[str, int, int]]]:
        """Write the chart tables that are not as they were; report on all."""
        titles = self._rows(manifest).select(*[c for c in PUBLIC if c != "updated_at"])

        def build(table) -> tuple[str, dict, int]:
            name, df, _ = table
            folder = self._folder(name)
            df.write.parquet(folder)
            new = self.spark.read.parquet(folder)
            entry, before = {"folder": folder, "rows": new.count()}, old.get(name)
            n_changed = changed_rows(new, self.spark.read.parquet(before["folder"])) if before else entry["rows"]
            return name, entry if n_changed or not before or entry["rows"] != before["rows"] else before, n_changed

        tables = [*ratings_tables(titles), *trends_tables(titles)]
        with ThreadPoolExecutor(len(tables)) as pool:      # small tables, so their jobs run side by side
            built = list(pool.map(build, tables))
        return {name: entry for name, entry, _ in built}, [(name, entry["rows"], n) for name, entry, n in built]

    def _publish(self, manifest: dict, state: str) -> None:
        number = len(self._manifests())
        draft = f"{self._folder('drafts')}.json"
        _write_text(self.spark, draft, json.dumps(manifest))
        taken = self._manifests()[number:]
        if taken or not _rename(self.spark, draft, f"{self.root}/states/{number:06d}-{state}.json"):
            raise RuntimeError(f"another merge into {self.root} finished first; merge {state} again")


def merge_monthly_feeds(store: TitleStore, reports: DataFrame) -> DataFrame:
    """Merge the reports month by month of their arrival (UTC); report on every table after each month."""
    month = F.trunc(F.to_date("arrived_at"), "month")
    months = [r[0] for r in reports.select(month.alias("m")).distinct().orderBy("m").collect()]
    done = None
    for first in months:
        part = reports.where((F.col("arrived_at") >= F.lit(first).cast("timestamp"))
                             & (F.col("arrived_at") < F.add_months(F.lit(first), 1).cast("timestamp")))
        report = store.merge(part, f"{first:%Y-%m}").select(F.lit(first).alias("month"), "*")
        done = report if done is None else done.unionByName(report)
    return done if done is not None else store.spark.createDataFrame([], f"month date, {REPORT}")


def run_merge_monthly_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the deduplicated titles, then merge the delivered feed into them month by month."""
    cat = Catalog(spark, data_dir)
    store = TitleStore(spark, root or work_dir(spark, "titles", uuid.uuid4().hex))
    store.create(deduped_titles_table(cat))
    return merge_monthly_feeds(store, cat.feed())
