"""The command line lists the jobs and runs one into a new folder."""

import os

from reelframe.__main__ import main
from reelframe.jobs import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["run", "top_titles", "--data", sf0001, "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["rank", "tconst", "title", "year", "genres", "rating", "votes"]


def test_explain_prints_the_plan(spark, sf0001, capsys):
    assert main(["run", "genre_trend", "--data", sf0001, "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_parameters_reach_the_query(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["run", "top_titles", "--data", sf0001, "--out", out, "--set", "title_type=tvSeries",
                 "--set", "min_votes=0", "--set", "k=4"]) == 0
    series = {r.tconst for r in spark.read.parquet(f"{sf0001}/titles.parquet").where("trim(titleType) = 'tvSeries'").collect()}
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4 and {r.tconst for r in rows} <= series


def test_one_series_is_chosen_from_the_shared_tables(spark, sf0001):
    every = JOBS["episodes_per_season"](spark, sf0001)
    name = every.first()["series"]
    one = JOBS["episodes_per_season"](spark, sf0001, series=name)
    assert sorted(one.collect()) == sorted(r for r in every.collect() if r.series == name)
