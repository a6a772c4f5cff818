"""Cleaning of the three raw deliveries, and the rows each cleaning sets aside.

* Titles: a whole-cell missing token (or empty text) becomes null in every
  column; year, runtime, rating and votes are numbers only when their trimmed
  text is a plain decimal; rows lacking a year, a rating or genres are dropped.
* Episode links: ``\\N`` cells become null; season and episode numbers are
  typed the same way; rows lacking a parent, season or episode number are
  dropped.  A missing episode id does not drop the row.
* Episode ratings: every row is kept and typed.

Each cleaning has a quarantine twin returning the dropped rows as delivered,
with the first reason that applies, so every input row lands in exactly one
of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.parsing import (
    null_if_backslash_n, null_if_missing, parse_double, parse_integer,
)
from reelframe.sources.readers import LINK_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS

CLEAN_TITLE_COLUMNS = TITLE_COLUMNS
CLEAN_LINK_COLUMNS = ("episodeTconst", "parentTconst", "seasonNumber", "episodeNumber")
TYPED_RATING_COLUMNS = RATING_COLUMNS


def _typed_titles(raw: DataFrame) -> DataFrame:
    c = {name: null_if_missing(F.col(name)) for name in TITLE_COLUMNS}
    return raw.select(
        c["tconst"].alias("tconst"),
        c["titleType"].alias("titleType"),
        c["primaryTitle"].alias("primaryTitle"),
        parse_integer(c["startYear"], "int").alias("startYear"),
        parse_double(c["runtimeMinutes"]).alias("runtimeMinutes"),
        c["genres"].alias("genres"),
        parse_double(c["averageRating"]).alias("averageRating"),
        parse_integer(c["numVotes"], "bigint").alias("numVotes"),
    )


def clean_titles(raw: DataFrame) -> DataFrame:
    """Typed titles with a year, a rating and genres; repeated rows stay."""
    typed = _typed_titles(raw)
    return typed.where(F.col("startYear").isNotNull() & F.col("averageRating").isNotNull()
                       & F.col("genres").isNotNull())


def title_drop_reason(raw: DataFrame) -> DataFrame:
    """Raw title rows the cleaning drops, as delivered, with the first reason."""
    c = {name: null_if_missing(F.col(name)) for name in TITLE_COLUMNS}
    reason = (F.when(parse_integer(c["startYear"], "int").isNull(), F.lit("missing_year"))
              .when(parse_double(c["averageRating"]).isNull(), F.lit("missing_rating"))
              .when(c["genres"].isNull(), F.lit("missing_genres")))
    return (raw.select(*TITLE_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _typed_links(raw: DataFrame) -> DataFrame:
    c = {name: null_if_backslash_n(F.col(name)) for name in LINK_COLUMNS}
    return raw.select(
        c["tconst"].alias("episodeTconst"),
        c["parentTconst"].alias("parentTconst"),
        parse_integer(c["seasonNumber"], "int").alias("seasonNumber"),
        parse_integer(c["episodeNumber"], "int").alias("episodeNumber"),
    )


def clean_episode_links(raw: DataFrame) -> DataFrame:
    """Typed links with a parent, a season and an episode number."""
    typed = _typed_links(raw)
    return typed.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull()
                       & F.col("episodeNumber").isNotNull())


def link_drop_reason(raw: DataFrame) -> DataFrame:
    """Raw link rows the cleaning drops, as delivered, with the first reason."""
    c = {name: null_if_backslash_n(F.col(name)) for name in LINK_COLUMNS}
    reason = (F.when(c["parentTconst"].isNull(), F.lit("missing_parent"))
              .when(parse_integer(c["seasonNumber"], "int").isNull(), F.lit("missing_season"))
              .when(parse_integer(c["episodeNumber"], "int").isNull(), F.lit("missing_episode")))
    return (raw.select(*LINK_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def type_episode_ratings(raw: DataFrame) -> DataFrame:
    """Every rating row, typed; the series name is kept exactly."""
    return raw.select(
        F.col("series_primaryTitle"),
        parse_integer("seasonNumber", "int").alias("seasonNumber"),
        parse_integer("episodeNumber", "int").alias("episodeNumber"),
        parse_double("episode_averageRating").alias("episode_averageRating"),
        parse_integer("episode_numVotes", "bigint").alias("episode_numVotes"),
    )


__all__ = ["CLEAN_TITLE_COLUMNS", "CLEAN_LINK_COLUMNS", "TYPED_RATING_COLUMNS",
           "clean_titles", "title_drop_reason", "clean_episode_links", "link_drop_reason",
           "type_episode_ratings"]
