"""The rating refresh feed: deduplication, current values, history and merges.

Reports of a title are ordered by (observed_at, arrived_at, update_id).  The
"last non-null value" of a field is taken with an aggregate rather than a
window: ``max`` over a struct whose first fields are the ordering key and
that is null when the field is null.  Aggregates combine partially inside
each task, so a title with a huge number of reports costs no more than any
other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.operators.ranking import top_k
from reelframe.operators.sequence import ordered_sequence
from reelframe.plans.inputs import Catalog
from reelframe.plans.quality import deduped_titles_table
from reelframe.session import work_dir
from reelframe.sources.sinks import fingerprint, materialize

DEFAULT_AS_OF = "2026-04-01 00:00:00"
LATE_AFTER_SECONDS = 3600


def dedupe_rating_updates(feed: DataFrame) -> DataFrame:
    """One row per update_id; copies share every value, so any copy will do."""
    return feed.dropDuplicates(["update_id"])


def _report_key() -> Column:
    return F.struct(F.col("observed_at"), F.col("arrived_at"), F.col("update_id"))


def last_non_null(value: str) -> Column:
    """The value of the last report (in report order) where it is not null."""
    keyed = F.when(F.col(value).isNotNull(),
                   F.struct(_report_key().alias("k"), F.col(value).alias("v")))
    return F.max(keyed)["v"]


def first_non_null(value: str) -> Column:
    keyed = F.when(F.col(value).isNotNull(),
                   F.struct(_report_key().alias("k"), F.col(value).alias("v")))
    return F.min(keyed)["v"]


def latest_title_ratings(reports: DataFrame) -> DataFrame:
    """Current rating and votes per title from deduplicated reports."""
    return (reports.groupBy("tconst")
            .agg(last_non_null("averageRating").alias("rating"),
                 last_non_null("numVotes").alias("votes"),
                 F.max("observed_at").alias("last_observed_at"),
                 F.count(F.lit(1)).alias("n_reports")))


def rating_as_of(reports: DataFrame, at: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each title's rating and votes as known at ``at`` (arrived by then).

    ``at`` is a timestamp text read in the session time zone (UTC), or a
    timezone-aware datetime.
    """
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            raise ValueError("pass a timezone-aware datetime or a timestamp text")
        at = at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    arrived = reports.where(F.col("arrived_at") <= F.to_timestamp(F.lit(at)))
    return (arrived.groupBy("tconst")
            .agg(last_non_null("averageRating").alias("rating"),
                 last_non_null("numVotes").alias("votes"),
                 F.max("observed_at").alias("as_of_observed_at")))


def daily_vote_stats(reports: DataFrame) -> DataFrame:
    """Per title and UTC observation day: reports, vote movement, rating range."""
    return (reports.groupBy("tconst", F.to_date("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 first_non_null("numVotes").alias("first_votes"),
                 last_non_null("numVotes").alias("last_votes"),
                 F.min("averageRating").alias("min_rating"),
                 F.max("averageRating").alias("max_rating")))


def top_vote_gainers(reports: DataFrame, k: int = 50) -> DataFrame:
    """Titles gaining the most votes between their first and last report."""
    gains = (reports.where(F.col("numVotes").isNotNull()).groupBy("tconst")
             .agg(first_non_null("numVotes").alias("first_votes"),
                  last_non_null("numVotes").alias("last_votes"))
             .withColumn("gain", F.col("last_votes") - F.col("first_votes")))
    ranked = top_k(gains, [F.col("gain").desc(), F.col("tconst").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "tconst", "first_votes", "last_votes", "gain")


def late_update_report(reports: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per observation day: reports, late reports and the largest delay."""
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("observed_at")) / 1_000_000)
    rows = reports.select(F.to_date("observed_at").alias("day"), delay.cast("bigint").alias("d"))
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.sum(F.when(F.col("d") > late_after, 1).otherwise(0)).cast("bigint").alias("n_late"),
                 F.max("d").alias("max_delay_seconds")))


def rating_change_events(reports: DataFrame, min_change_tenths: int = 5,
                         num_partitions: int | None = None) -> DataFrame:
    """Reports whose rating moved by half a point or more from the title's previous one.

    Ratings are compared in tenths (rounded) so 0.5 exactly counts.  The
    pairing uses the skew-safe ordered sequence, so a title with a huge
    report history is split over several tasks.
    """
    rated = reports.where(F.col("averageRating").isNotNull()).select(
        "tconst", "update_id", "observed_at", "arrived_at", "averageRating")
    seq = ordered_sequence(rated, ["tconst"],
                           [F.col("observed_at").asc(), F.col("arrived_at").asc(),
                            F.col("update_id").asc()],
                           carry=["update_id", "averageRating"], num_partitions=num_partitions)
    tenths = F.abs(F.round(F.col("averageRating") * 10) - F.round(F.col("prev_averageRating") * 10))
    return (seq.where(F.col("position") >= 1).where(tenths >= min_change_tenths)
            .select("tconst", F.col("prev_update_id").alias("from_update_id"),
                    F.col("update_id").alias("to_update_id"), "observed_at",
                    F.col("prev_averageRating").alias("from_rating"),
                    F.col("averageRating").alias("to_rating")))


def title_rating_history(reports: DataFrame) -> DataFrame:
    """From when to when each title had which rating and votes, from deduplicated reports.

    A title's state is its last known rating and votes; a row spans the
    instants over which it stays the same, and the current one has no
    ``valid_to``.  Days are worked through apart, each starting from the state
    the days before left, so the reports of one busy title spread over tasks.
    """
    day, by_day = ["tconst", "day"], Window.partitionBy("tconst").orderBy("day")
    within = Window.partitionBy("tconst", "day").orderBy("valid_from")
    known = (reports.groupBy("tconst", F.col("observed_at").alias("valid_from"))
             .agg(last_non_null("averageRating").alias("rating"), last_non_null("numVotes").alias("votes"))
             .withColumn("day", F.to_date("valid_from")))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("valid_from"))).alias(f"day_{c}")
              for c in ("rating", "votes")]
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    opening = known.groupBy(*day).agg(*latest).select(
        *day, F.last("day_rating", True).over(before).alias("old_rating"),
        F.last("day_votes", True).over(before).alias("old_votes"), (F.row_number().over(by_day) == 1).alias("new"))
    states = known.join(opening, day).select(
        *day, "valid_from", "new", "old_rating", "old_votes", F.row_number().over(within).alias("at"),
        *[F.coalesce(F.last(c, True).over(within), f"old_{c}").alias(c) for c in ("rating", "votes")])

    def same(c: str) -> Column:
        return F.col(c).eqNullSafe(F.when(F.col("at") == 1, F.col(f"old_{c}")).otherwise(F.lag(c).over(within)))

    begins = ~(same("rating") & same("votes")) | (F.col("new") & (F.col("at") == 1))
    runs = states.withColumn("begins", begins).where("begins")
    later = runs.groupBy(*day).agg(F.min("valid_from").alias("first")).select(
        *day, F.lead("first").over(by_day).alias("next_day"))
    return runs.join(later, day).select(
        "tconst", "valid_from", F.coalesce(F.lead("valid_from").over(within), "next_day").alias("valid_to"),
        "rating", "votes")


def upsert_title_ratings(titles: DataFrame, latest: DataFrame) -> DataFrame:
    """Deduplicated titles with the feed's latest non-null rating and votes merged in."""
    feed = latest.select("tconst", F.col("rating").alias("_r"), F.col("votes").alias("_v"),
                         F.col("last_observed_at").alias("updated_at"))
    merged = titles.join(feed, "tconst", "left")
    return merged.select(
        "tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres",
        F.coalesce("_r", "averageRating").alias("averageRating"),
        F.coalesce("_v", "numVotes").alias("numVotes"),
        "updated_at")


def unknown_feed_titles(titles: DataFrame, latest: DataFrame) -> DataFrame:
    """Feed titles absent from the titles table (the merge's reject rows)."""
    return latest.join(titles.select("tconst"), "tconst", "left_anti")


# -- jobs over a delivery folder -------------------------------------------
def run_dedupe_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and return the written table."""
    return Catalog(spark, data_dir).feed()


def run_latest_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_title_ratings(Catalog(spark, data_dir).feed())


def run_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_as_of(Catalog(spark, data_dir).feed())


def run_daily_vote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_vote_stats(Catalog(spark, data_dir).feed())


def run_top_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vote_gainers(Catalog(spark, data_dir).feed())


def run_late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_update_report(Catalog(spark, data_dir).feed())


def run_rating_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return rating_change_events(cat.feed(), num_partitions=cat.partitions_for("feed"))


def run_title_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table of a delivery's feed and return it."""
    cat = Catalog(spark, data_dir)
    key = fingerprint(spark, cat.paths["rating_updates"], "title_rating_history")
    return materialize(title_rating_history(cat.feed()), work_dir(spark, "history", f"title_ratings-{key}"))


def merged_titles_table(cat: Catalog) -> DataFrame:
    """The deduplicated titles with the feed merged in, written once with its rejects."""
    titles = deduped_titles_table(cat)
    latest = latest_title_ratings(cat.feed())
    key = fingerprint(cat.spark, [*cat.paths["titles"], *cat.paths["rating_updates"]], "upsert")
    materialize(unknown_feed_titles(titles, latest),
                work_dir(cat.spark, "merge", f"title_ratings_rejects-{key}"))
    return materialize(upsert_title_ratings(titles, latest),
                       work_dir(cat.spark, "merge", f"title_ratings-{key}"))


def run_upsert_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the deduplicated titles; write the table and its rejects.

    Both outputs live in folders keyed by a fingerprint of the two inputs,
    so running the merge again with the same feed finds the table already
    written and changes nothing.
    """
    return merged_titles_table(Catalog(spark, data_dir))
