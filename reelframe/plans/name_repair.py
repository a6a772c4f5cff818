"""Correct misspelt series names by the known name that takes the fewest edits.

Comparing every name with every known one would not scale.  A name within k edits
of another leaves at least one of that name's k + 1 pieces unharmed, at nearly
the same place.  So known names are listed by their pieces, each misspelt name
looks up the few places where such a piece could stand, and only names that
share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.parsing import null_if_missing
from reelframe.sources.sinks import materialize

SERIES_TYPES = ("tvSeries", "tvMiniSeries")
# A name may differ from the known one in one of so many characters.
CHARACTERS_PER_EDIT = 5
MAX_EDITS = 2


def known_series_names(raw_titles: DataFrame) -> DataFrame:
    """The distinct names (``name``) of all delivered series, those without year, rating or genres included."""
    return (raw_titles.where(F.col("titleType").isin(*SERIES_TYPES))
            .select(null_if_missing(F.col("primaryTitle")).alias("name")).where("name is not null").distinct())


def _compared(name: str) -> Column:
    return F.lower(F.trim(name))


def _piece_start(part: Column, size: Column) -> Column:
    """Where piece ``part`` of a text of ``size`` characters in ``edits_allowed`` + 1 pieces begins, from 0."""
    return F.floor(part * size / (F.col("edits_allowed") + 1)).cast("int")


def _known_pieces(known: DataFrame, max_edits: int) -> DataFrame:
    size, allowed, part = F.col("size"), F.col("edits_allowed"), F.col("part")
    start = _piece_start(part, size)
    return (known.withColumn("size", F.length("target"))
            .withColumn("edits_allowed", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
            # A shorter name is out of reach of every name that may have so many edits.
            .where(size >= allowed * (CHARACTERS_PER_EDIT - 1))
            .withColumn("part", F.explode(F.sequence(F.lit(0), allowed)))
            .select("target", "size", "edits_allowed", "part",
                    F.substring("target", start + 1, _piece_start(part + 1, size) - start).alias("piece")))


def _places_to_look(names: DataFrame, max_edits: int) -> DataFrame:
    length, allowed, part = F.length("compared"), F.col("edits_allowed"), F.col("part")
    size, start, end = F.col("size"), F.col("start"), F.col("end")
    longer = length - size
    # With ``part`` edits at most before the piece, or the others after it, it cannot have moved further.
    first = F.greatest(F.lit(0), start - part, start + longer - (allowed - part))
    last = F.least(length - (end - start), start + part, start + longer + (allowed - part))
    return (names.withColumn("edits_allowed", F.least(F.lit(max_edits), F.floor(length / CHARACTERS_PER_EDIT)).cast("int"))
            .withColumn("size", F.explode(F.sequence(length - allowed, length + allowed)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), allowed)))
            .withColumn("start", _piece_start(part, size)).withColumn("end", _piece_start(part + 1, size))
            .withColumn("first", first).withColumn("last", last).where("first <= last")
            .withColumn("at", F.explode(F.sequence("first", "last")))
            .select("compared", "size", "edits_allowed", "part",
                    F.substring("compared", F.col("at") + 1, end - start).alias("piece")))


def nearest_names(names: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each ``compared`` text with a known name in reach: ``edits``, and ``n`` nearest names with the first ``name``."""
    targets = known.groupBy(_compared("name").alias("target")).agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name"))
    pairs = (_places_to_look(names, max_edits)
             .join(_known_pieces(targets.select("target"), max_edits), ["edits_allowed", "size", "part", "piece"])
             .select("compared", "target", "edits_allowed").distinct()
             .withColumn("edits", F.levenshtein("compared", "target", max_edits))
             .where((F.col("edits") >= 0) & (F.col("edits") <= F.col("edits_allowed"))))
    return (pairs.join(targets, "target").groupBy("compared", "edits")
            .agg(F.sum("n").alias("n"), F.min("name").alias("name"))
            .groupBy("compared").agg(F.min(F.struct("edits", "n", "name")).alias("nearest"))
            .select("compared", "nearest.*"))


def repair_series_names(ratings: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """What becomes of each series name in ``ratings`` that is not among the ``known`` ones.

    Names are compared without outer spaces and whatever their case; an edit
    inserts, deletes or replaces a character.  A name is 'corrected' when one
    known name is nearest, 'ambiguous' when several are and 'unknown' when none
    is within ``max_edits`` and a fifth of its length.  Null names are left out.
    """
    names = (ratings.groupBy(F.col("series_primaryTitle").alias("series")).agg(F.count(F.lit(1)).alias("n_rows"))
             .where("series is not null").join(known.withColumnRenamed("name", "series"), "series", "left_anti")
             .withColumn("compared", _compared("series")))
    nearest = nearest_names(names.select("compared").distinct(), known, max_edits)
    one = F.col("n") == 1
    return names.join(nearest, "compared", "left").select(
        "series", "n_rows", F.when(one, "corrected").when(F.col("n") > 1, "ambiguous").otherwise("unknown").alias("status"),
        "edits", F.when(one, F.col("name")).alias("correct_name"))


def write_repaired_ratings(ratings: DataFrame, known: DataFrame, folder: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Write the ratings under their corrected names, every row kept, and return the report on the names.

    ``folder`` gets the tables ``names`` (the report), ``ratings``, and
    ``review`` with the names that someone has to look at.
    """
    report = materialize(repair_series_names(ratings, known, max_edits), f"{folder}/names")
    materialize(report.where("status != 'corrected'"), f"{folder}/review")
    corrected = report.where("status = 'corrected'").select(F.col("series").alias("series_primaryTitle"), "correct_name")
    name = F.coalesce("correct_name", "series_primaryTitle").alias("series_primaryTitle")
    materialize(ratings.join(corrected, "series_primaryTitle", "left")
                .select(*[name if c == "series_primaryTitle" else c for c in ratings.columns]), f"{folder}/ratings")
    return report
