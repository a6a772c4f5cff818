"""Correction of series names against a comparison of all pairs."""

import random

from reelframe.plans.name_repair import known_series_names, repair_series_names, write_repaired_ratings
from reelframe.sources.readers import TITLE_COLUMNS, text_schema
from reelframe.sources.sinks import materialize


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(name, known, max_edits):
    text = name.strip(" ").lower()
    found = sorted((edits(text, k.strip(" ").lower()), k) for k in known)
    found = [f for f in found if f[0] <= min(max_edits, len(text) // 5)]
    near = [k for d, k in found if d == found[0][0]]
    if not near:
        return "unknown", None, None
    return ("corrected", found[0][0], near[0]) if len(near) == 1 else ("ambiguous", found[0][0], None)


def change(rng, name, n):
    for _ in range(n):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "é", "a"]) + name[i + rng.randint(0, 1):]
    return name


def test_nearest_names_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    known = {"".join(rng.choices("abé ", k=rng.randint(1, 18))) for _ in range(120)} | {"The Long Road", "the long road"}
    names = {change(rng, k, rng.randint(0, 3)) for k in sorted(known) for _ in range(3)} | {"", "THE LONG ROAD", " the long rod"}
    ratings = spark.createDataFrame([(n,) for n in names] * 2 + [(None,)], "series_primaryTitle string")
    table = spark.createDataFrame([(k,) for k in known], "name string")
    for max_edits in (0, 1, 2, 3):
        got = {r.series: (r.status, r.edits, r.correct_name) for r in repair_series_names(ratings, table, max_edits).collect()}
        assert got == {n: expected(n, known, max_edits) for n in names - known}


def test_ratings_keep_every_row_under_corrected_names(spark, scratch_dir):
    titles = spark.createDataFrame([("t1", "tvSeries", "Harbour Lights", *[None] * 5), ("t2", "movie", "Night Train", *[None] * 5),
                                    ("t3", "tvSeries", "NA", *[None] * 5)], text_schema(TITLE_COLUMNS))
    ratings = spark.createDataFrame([("Habour Lights", 1), ("Habour Lights", 1), ("Harbour Lights", 2), ("Nigt Train", 3),
                                     (None, 4)], "series_primaryTitle string, seasonNumber int")
    report = write_repaired_ratings(ratings, known_series_names(titles), scratch_dir)
    assert sorted(map(tuple, report.collect())) == [("Habour Lights", 2, "corrected", 1, "Harbour Lights"),
                                                    ("Nigt Train", 1, "unknown", None, None)]
    kept = materialize(ratings, f"{scratch_dir}/ratings")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [
        ("Harbour Lights", 1), ("Harbour Lights", 1), ("Harbour Lights", 2), ("Nigt Train", 3), (None, 4)]
    assert materialize(ratings, f"{scratch_dir}/review").count() == 1
