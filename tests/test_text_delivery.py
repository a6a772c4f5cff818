"""Deliveries of CSV and tab-separated files."""

import gzip

import pytest
from pyspark.sql import functions as F

from reelframe.plans.deliveries import load_text_delivery
from reelframe.plans.inputs import Catalog
from reelframe.sources.readers import LINK_COLUMNS, MissingColumnError, MissingInputError, read_text_shards

TITLES = "tconst,titleType,primaryTitle,startYear,runtimeMinutes,genres,averageRating,numVotes\n"
RATINGS = "series_primaryTitle,seasonNumber,episodeNumber,episode_averageRating,episode_numVotes\n"


@pytest.fixture()
def delivery(tmp_path):
    # Made-up rows with commas, tabs, quotes and line breaks inside cells.
    files = {
        "titles.csv": TITLES + 'tt1,movie,"One, ""two""\nthree",1990,90.0,Drama,7.5,10\ntt2,movie,Gone,,90,Drama,7,1\n',
        "episode_links-a.tsv": "tconst\tparentTconst\tseasonNumber\tepisodeNumber\n\"t\tt\"\ttt1\t1\t2\n",
        "episode_links-b.tsv": "episodeNumber\tseasonNumber\tparentTconst\ttconst\n4\t3\ttt1\ttt9\n\\N\t3\ttt1\ttt8\n",
        "episode_ratings-1.csv": RATINGS + '" A\r\nB ",1,2,6.95,3\n"",1,1,7,1\n',
        "episode_ratings-2.csv": RATINGS + ",1,1,7,1\n",
        "episode_ratings-3.csv": RATINGS,
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_a_text_delivery_loads_by_column_name(spark, delivery):
    cat = Catalog(spark, str(delivery))
    report = load_text_delivery(spark, cat.paths["titles"], cat.paths["episode_links"], cat.paths["episode_ratings"])
    assert [tuple(r) for r in report.collect()] == [
        ("titles", 1, 2, 1, 1), ("episode_links", 2, 3, 2, 1), ("episode_ratings", 3, 3, 3, 0)]
    assert cat.titles().first()["primaryTitle"] == 'One, "two"\nthree'
    assert sorted(tuple(r) for r in cat.links().collect()) == [("t\tt", "tt1", 1, 2), ("tt9", "tt1", 3, 4)]
    names = {r[0] for r in cat.ratings().select("series_primaryTitle").collect()}
    assert names == {" A\r\nB ", "", None}


def test_missing_files_and_columns(spark, delivery):
    gone, good = [str(delivery / "gone.csv")], [str(delivery / "titles.csv")]
    links, ratings = [str(delivery / "episode_links-a.tsv")], [str(delivery / "episode_ratings-1.csv")]
    with pytest.raises(MissingInputError, match="gone.csv"):
        load_text_delivery(spark, gone, links, ratings)
    with pytest.raises(MissingColumnError, match="numVotes"):
        load_text_delivery(spark, ratings, links, ratings)
    report = load_text_delivery(spark, gone + good, links, gone, missing_ok=True)
    assert [r.n_rows for r in report.collect()] == [2, 1, 0]


def test_files_of_a_folder_are_matched_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "episode_links.tsv"
    folder.mkdir()
    (folder / "1").write_text("tconst\tparentTconst\tseasonNumber\tepisodeNumber\na\tb\t1\t2\n")
    (folder / "2").write_text("\ufefftconst\t\"parentTconst\"\tepisodeNumber\tmore\tseasonNumber\na\tb\t2\tx\t1\n", "utf-8")
    with gzip.open(folder / "3.gz", "wt") as out:
        out.write("seasonNumber\ttconst\tparentTconst\tepisodeNumber\n1\ta\tb\t2\n")
    rows = read_text_shards(spark, str(folder), LINK_COLUMNS).collect()
    assert [tuple(r) for r in rows] == [("a", "b", "1", "2")] * 3
    (folder / "4").write_text("tconst\tparentTconst\tseasonNumber\nc\td\t1\n")
    with pytest.raises(MissingColumnError, match="episodeNumber"):
        read_text_shards(spark, str(folder), LINK_COLUMNS)


def test_many_shards_take_no_job_each_for_their_headers(spark, tmp_path):
    for i in range(300):
        columns = LINK_COLUMNS if i % 2 else LINK_COLUMNS[::-1]
        (tmp_path / f"{i}.csv").write_text(",".join(columns) + "\n" + ",".join(f"{c}{i}" for c in columns) + "\n")
    spark.sparkContext.setJobGroup("headers", "reading 300 headers")
    table = read_text_shards(spark, [str(tmp_path / f"{i}.csv") for i in range(300)], LINK_COLUMNS)
    # Spark lists the files of each of the two layouts; the headers take no job at all.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers")) <= 2
    assert {tuple(r) for r in table.collect()} == {tuple(f"{c}{i}" for c in LINK_COLUMNS) for i in range(300)}


def test_a_large_file_without_line_breaks_in_cells_is_split(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_text(",".join(LINK_COLUMNS) + "\n" + "".join(f"a{i},b,1,{i}\n" for i in range(20_000)))
    whole = read_text_shards(spark, str(path), LINK_COLUMNS)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        parts = read_text_shards(spark, str(path), LINK_COLUMNS, line_breaks=False)
        assert parts.select(F.spark_partition_id()).distinct().count() > 3
        assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0 and parts.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
