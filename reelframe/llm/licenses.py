"""Find licence texts in documents by diagonal voting.

All runs of ``GRAM`` consecutive words of every document are hashed and joined
with the word runs of known licence texts.  Matches that belong to one copy of
a template lie on one *diagonal*: document position minus template position
stays the same.  Votes are counted per diagonal; diagonals next to each other,
which a few inserted or lost words produce, are merged; and a merged span is
verified by the share of the template's word runs it holds, each counted once
however often it occurs.  Licences whose texts are nearly the same are told
apart by their *name*, which a copy must hold word for word; where one name
continues another ("CC BY", "CC BY-NC"), the longest counts.

The templates are a fixed small table, broadcast while it has at most
``BROADCAST_GRAMS`` rows; beyond that the join shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read
from .words import ALPHANUMERIC, blocks, split_words, window_hashes

GRAM = 2
BROADCAST_GRAMS = 200_000
# Diagonals at most so far apart belong to one copy.
DRIFT = 3
# A copy holds at least this share of its template's word runs.
COVERAGE = 0.6


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False    # counts only word for word
    name: str = ""          # part of the text that must be there word for word


#: Names of licences, and the sentences that grant them, as their publishers word them.
TEMPLATES = [
    Template("mit", "MIT License", True),
    Template("apache", "Apache License", True),
    Template("gpl", "General Public License", True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
                       "the License at"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
]
for _label, _name in [("cc-by", "Attribution"), ("cc-by-nc", "Attribution-NonCommercial"),
                      ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
                      ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                      ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")]:
    _short = _label.upper().replace("-", " ")
    TEMPLATES += [
        Template(_label, f"licensed under {_short} 4.0", name=_short),
        Template(_label, f"licensed under a Creative Commons {_name} 4.0 International License", name=f"Commons {_name}"),
    ]


def _grams(texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of words of each text, and the hashes of its word runs in order."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, first = window_hashes(words, GRAM)
    at = np.searchsorted(words.row[first], np.arange(words.rows + 1))
    return np.bincount(words.row, minlength=words.rows), pa.ListArray.from_arrays(
        pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)))


def template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row per word run of each template: ``template``, ``at``, ``size``, ``label``, ``phrase``, ``gram``.

    ``named`` is the number of runs in the template's name, and ``name_at`` the first of them.
    """
    texts, names = (_grams(pa.array(x, pa.string()))[1].to_pylist()
                    for x in ([t.text for t in templates], [t.name for t in templates]))
    rows = []
    for i, (t, runs, name) in enumerate(zip(templates, texts, names)):
        start = next(k for k in range(len(runs) + 1) if runs[k:k + len(name)] == name)
        rows += [(i, at, len(runs), t.label, t.phrase, len(name), start, gram) for at, gram in enumerate(runs)]
    table = spark.createDataFrame(rows, "template int, at int, size int, label string, phrase boolean, named int, "
                                        "name_at int, gram long")
    return F.broadcast(table) if len(rows) <= BROADCAST_GRAMS else table


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] = TEMPLATES) -> DataFrame:
    """The licence passages of all documents.

    Returns ``id``, ``n_words`` and ``found``, an array of structs: ``label``,
    ``phrase`` (a word-for-word name), ``first`` (the passage's first word, from
    0) and ``coverage``.  Every document with an id has a row; null and empty
    texts have no words.  Rows that share an id are read as one document each
    and reported together.  Templates have at least ``GRAM`` words.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def hash_runs(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                sizes, grams = _grams(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes.astype(np.int64)), grams],
                                                 ["id", "n_words", "grams"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = (texts.mapInArrow(hash_runs, f"id {kind}, n_words long, grams array<long>")
            .select("id", "n_words", F.posexplode_outer("grams").alias("pos", "gram")))
    # The first run of a document stays without a match, so that every document keeps a row.
    met = runs.join(template_grams(docs.sparkSession, templates), "gram", "left").where(
        "template is not null or pos is null or pos = 0")
    kinds = ["id", "n_words", "template", "size", "label", "phrase", "named"]
    in_name = (F.col("at") >= F.col("name_at")) & (F.col("at") < F.col("name_at") + F.col("named"))
    votes = met.groupBy(*kinds, "name_at", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("held"), F.count_if(in_name).alias("in_name"))
    # Where the whole name stands in the document.
    name = F.when((F.col("named") > 0) & (F.col("in_name") >= F.col("named")), F.col("diagonal") + F.col("name_at"))
    # A phrase's diagonals stay apart; other copies begin where the gap to the last diagonal is wide.
    beside = Window.partitionBy("id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(beside)
    starts = F.coalesce(F.col("phrase") | (gap > DRIFT), F.lit(True)).cast("int")
    copies = (votes.withColumn("starts", starts).withColumn("copy", F.sum("starts").over(beside))
              .groupBy(*kinds, "copy")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("votes"),
                   F.max_by("diagonal", F.size("held")).alias("first"), F.collect_set(name).alias("names")))
    coverage = F.when(F.col("size") > 0, F.col("votes") / F.col("size"))
    verified = (coverage >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE)) & (
        (F.col("named") == 0) | (F.size("names") > 0))
    found = copies.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(verified, F.struct(
            "label", "phrase", F.greatest("first", F.lit(0)).cast("long").alias("first"),
            coverage.alias("coverage"), "named", "names"))).alias("found"))

    def own_name(x):
        """Whether some name of the copy is not the beginning of a longer one."""
        longer = F.flatten(F.transform(F.filter("found", lambda y: y["named"] > x["named"]), lambda y: y["names"]))
        return (x["named"] == 0) | (F.size(F.array_except(x["names"], longer)) > 0)

    return found.select("id", "n_words", F.transform(F.filter("found", own_name), lambda x: F.struct(
        x["label"].alias("label"), x["phrase"].alias("phrase"), x["first"].alias("first"),
        x["coverage"].alias("coverage"))).alias("found"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in each document, with the places of their names."""
    found = F.col("found")
    phrases = F.filter(found, lambda x: x["phrase"])
    places = F.transform(phrases, lambda x: x["first"])

    def labels(which):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(which, lambda x: x["label"]))), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["coverage"])), F.lit(0.0)).alias("score"))
