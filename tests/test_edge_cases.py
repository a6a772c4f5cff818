"""Small hand-built deliveries with the awkward cases the cleaning and queries must handle.

All rows are invented for these tests.
"""

import os

import pytest

from reelframe.plans import episodes_page as E
from reelframe.plans import ratings_page as R
from reelframe.plans import trends_page as T
from reelframe.plans.cleaning import clean_episode_links, clean_titles, title_drop_reason
from reelframe.plans.inputs import Catalog
from reelframe.sources.readers import MissingColumnError, MissingInputError

TITLES = '''tconst,titleType,primaryTitle,startYear,runtimeMinutes,genres,averageRating,numVotes
t01,movie,"Say ""Hi"", Bo",2000,90,"Action,Drama",8.0,5000
t02,movie,Béta,2000.0,\\N,Drama,8.0,5000
t03,movie,Gamma,2000,100,"Comedy,Musical",7.1,4999
t04,movie,Delta,\\N,80,Drama,9.9,9000
t05,movie,Epsilon,2001,80,,9.0,9000
t06,movie,NA,2001,80,\\N,10.0,6000
t07,movie,Zeta,2001,80,Music,7.05,
t08,tvSeries,Twin,2000,45,Drama,7.5,1200
t09,tvSeries,Twin,2003,30,Comedy,6.0,300
t10,tvSeries,Untimed,2001,\\N,Action,1.0,50
t11,tvSeries,Childless,2001,30,Drama,5.0,10
t12,short,Eta,2001,5,Drama,NaN,10
'''

LINKS = [
    ("e1", "t08", "1", "1"), ("e2", "t08", "1", "2"), ("e3", "t08", "2", "1"),
    ("e4", "t08", "10", "1"), ("e5", "t08", "\\N", "3"), ("e6", "t09", "1", "1"),
    ("e7", "t10", "1", "1"), ("\\N", "t11", "1", "1"), ("e8", "t99", "1", "1"),
    ("e9", "\\N", "1", "1"),
]

RATINGS = '''series_primaryTitle,seasonNumber,episodeNumber,episode_averageRating,episode_numVotes
Twin,1,1,7.0,1234
Twin,1,2,6.9,10
Twin,1,3,,10
Twin,1,4,6.95,10
Twin,1,5,4.0,10
Twin,1,10,3.9,10
Twin,2,1,8.0,10
Twin,10,1,,10
Untimed,1,1,5.0,10
Childless,1,1,5.0,10
'''


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    d = tmp_path_factory.mktemp("delivery")
    titles = _write(d / "titles.csv", TITLES)
    header = "tconst,parentTconst,seasonNumber,episodeNumber\n"
    links_csv = _write(d / "episode_links.csv", header + "".join(",".join(r) + "\n" for r in LINKS))
    tsv_header = "tconst\tparentTconst\tseasonNumber\tepisodeNumber\n"
    links_tsv = _write(d / "episode_links.tsv",
                       tsv_header + "".join("\t".join(r) + "\n" for r in LINKS))
    # Two shards whose columns come in different orders.
    shard_a = _write(d / "links_a.csv", header + "".join(",".join(r) + "\n" for r in LINKS[:5]))
    reordered = "episodeNumber,seasonNumber,parentTconst,tconst\n" + "".join(
        ",".join(reversed(r)) + "\n" for r in LINKS[5:])
    shard_b = _write(d / "links_b.csv", reordered)
    ratings = _write(d / "episode_ratings.csv", RATINGS)
    return {"titles": str(titles), "links_csv": str(links_csv), "links_tsv": str(links_tsv),
            "shards": [str(shard_a), str(shard_b)], "ratings": str(ratings)}


@pytest.fixture(scope="module")
def cat(spark, delivery):
    return Catalog(spark, titles=[delivery["titles"]], links=[delivery["links_csv"]],
                   ratings=[delivery["ratings"]], materialize_clean=False)


def _rows(df, *cols):
    def key(row):
        return tuple((v is not None, v if v is not None else 0) for v in row)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)


def test_clean_titles_keeps_exactly_the_usable_rows(cat):
    rows = {r["tconst"]: r for r in cat.titles().collect()}
    assert sorted(rows) == ["t01", "t02", "t03", "t06", "t07", "t08", "t09", "t10", "t11"]
    assert rows["t06"]["primaryTitle"] is None and rows["t06"]["genres"] == "\\N"
    assert rows["t01"]["primaryTitle"] == 'Say "Hi", Bo'
    assert rows["t02"]["startYear"] == 2000 and rows["t02"]["runtimeMinutes"] is None
    assert rows["t07"]["numVotes"] is None and rows["t07"]["averageRating"] == 7.05


def test_quarantine_and_clean_split_every_row(cat):
    clean = cat.titles().count()
    dropped = title_drop_reason(cat.raw_titles())
    assert clean + dropped.count() == cat.raw_titles().count()
    assert _rows(dropped, "tconst", "reason") == [
        ("t04", "missing_year"), ("t05", "missing_genres"), ("t12", "missing_rating")]


def test_links_clean_and_shard_formats_agree(spark, delivery, cat):
    expected = _rows(cat.links(), "episodeTconst", "parentTconst", "seasonNumber", "episodeNumber")
    assert len(expected) == 8
    assert (None, "t11", 1, 1) in expected
    for paths in ([delivery["links_tsv"]], delivery["shards"]):
        other = Catalog(spark, titles=[delivery["titles"]], links=paths,
                        ratings=[delivery["ratings"]], materialize_clean=False)
        assert _rows(other.links(), "episodeTconst", "parentTconst", "seasonNumber",
                     "episodeNumber") == expected


def test_missing_path_and_column_fail_clearly(spark, delivery, tmp_path):
    with pytest.raises(MissingInputError):
        Catalog(spark, titles=[str(tmp_path / "absent.csv")], materialize_clean=False).raw_titles()
    bad = _write(tmp_path / "bad.csv", "tconst,parentTconst\nx,y\n")
    with pytest.raises(MissingColumnError):
        Catalog(spark, titles=[delivery["titles"]], links=[str(bad)],
                materialize_clean=False).raw_links()


def test_missing_path_can_give_a_typed_empty_table(spark, tmp_path):
    from reelframe.sources.readers import TITLE_COLUMNS, read_or_empty
    empty = read_or_empty(spark, [str(tmp_path / "absent.csv")], TITLE_COLUMNS)
    assert empty.count() == 0 and empty.columns == list(TITLE_COLUMNS)
    assert clean_titles(empty).count() == 0


def test_title_episodes_keeps_titles_without_links(cat):
    rows = E.title_episodes(cat.titles(), cat.links()).collect()
    assert len(rows) == 12
    assert sum(1 for r in rows if r["episodeTconst"] is None) == 6
    assert sum(1 for r in rows if r["tconst"] == "t08") == 4


def test_band_genres_and_shares(cat):
    titles = cat.titles()
    assert _rows(R.genres_in_band(titles), "genre", "is_default") == [
        ("Action", True), ("Comedy", True), ("Drama", True), ("Musical", True)]
    share = _rows(R.genre_share(titles, genres=["Action", "Comedy", "Drama"]),
                  "genre", "n_titles", "share")
    assert share == [("Action", 1, 0.2), ("Comedy", 1, 0.2), ("Drama", 3, 0.6)]
    with pytest.raises(ValueError):
        R.genre_share(titles, genres=["Action", "Drama"])
    with pytest.raises(ValueError):
        R.genre_share(titles, genres=["a", "b", "c", "d", "e", "f"])


def test_genre_share_all_bands_explicit_genres(cat):
    rows = R.genre_share_all_bands(cat.titles(), genres=["Action", "Comedy", "Drama"]).collect()
    by_band = {}
    for r in rows:
        by_band.setdefault(r["band"], []).append(r)
    # t10 (1.0, Action), t11 (5.0, Drama), t09 (6.0, Comedy); t06 (10.0) has genre \N only.
    assert set(by_band) == {"1.0 - 2.0", "4.1 - 5.0", "5.1 - 6.0", "7.1 - 8.0"}
    for band_rows in by_band.values():
        assert sum(r["share"] for r in band_rows) == pytest.approx(1.0)
    seven = {r["genre"]: r["n_titles"] for r in by_band["7.1 - 8.0"]}
    assert seven == {"Action": 1, "Comedy": 1, "Drama": 3}


def test_top_titles_floor_nulls_and_tie_break(cat):
    rows = R.top_titles(cat.titles()).orderBy("rank").collect()
    assert [r["tconst"] for r in rows] == ["t06", "t01", "t02"]
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_genre_trend_whole_tokens_and_floor(cat):
    titles = cat.titles()
    music = _rows(T.genre_trend(titles, genres=["Music"], min_count=1), "year", "genre", "n_titles")
    assert music == [(2001, "Music", 1)]
    drama = T.genre_trend(titles, genres=["Drama"], min_count=3).collect()
    assert len(drama) == 1 and drama[0]["year"] == 2000 and drama[0]["n_titles"] == 3
    assert drama[0]["avg_rating"] == pytest.approx(23.5 / 3)
    assert T.genre_trend(titles, genres=["Drama"], min_count=4).count() == 0
    with pytest.raises(ValueError):
        T.genre_trend(titles, genres=[])


def test_years_and_format_comparison(cat):
    titles = cat.titles()
    assert [r["year"] for r in T.year_options(titles).orderBy("year").collect()] == [
        2000, 2001, 2002, 2003]
    got = _rows(T.format_comparison(titles, min_count=2), "year", "format", "n_titles")
    assert got == [(2000, "Películas", 3), (2001, "Películas", 2), (2001, "Series", 2)]
    means = {(r["year"], r["format"]): r["avg_rating"]
             for r in T.format_comparison(titles, min_count=2).collect()}
    assert means[(2000, "Películas")] == pytest.approx(7.7)
    assert means[(2001, "Películas")] == pytest.approx(8.525)
    assert means[(2001, "Series")] == pytest.approx(3.0)
    with pytest.raises(ValueError):
        T.format_comparison(titles, start=2003, end=2000)
    assert T.format_comparison(titles, start=2001, end=2001, min_count=1).count() == 2


def test_series_pages(cat):
    titles, links, ratings = cat.titles(), cat.links(), cat.ratings()
    assert _rows(E.series_with_episodes(titles, links), "tconst") == [("t08",), ("t09",), ("t10",)]
    catalog = E.series_catalog(titles, links, ratings)
    assert _rows(catalog, "series", "is_default") == [("Twin", True), ("Untimed", False)]
    summary = E.series_summary(titles, links, ratings, series="Twin").collect()
    assert [(r["tconst"], r["rating"], r["votes"], r["summary"]) for r in summary] == [
        ("t08", 7.5, 1200, "7.5 (1,200 votes)")]
    eps = E.episodes_per_season(titles, links, ratings, series="Twin")
    assert _rows(eps, "season", "n_episodes") == [(1, 2), (2, 1), (10, 1)]
    assert E.episodes_per_season(titles, links, ratings, series="Untimed").count() == 0
    assert E.episodes_per_season(titles, links, ratings, series="Untimed",
                                 require_runtime=False).count() == 1
    assert _rows(E.season_options(ratings, catalog, "Twin"), "season") == [(1,), (2,), (10,)]


def test_episode_rows_and_segments(cat):
    titles, links, ratings = cat.titles(), cat.links(), cat.ratings()
    catalog = E.series_catalog(titles, links, ratings)
    rated = E.rated_episodes(ratings, catalog, "Twin", 1).orderBy("position").collect()
    assert [(r["episode"], r["category"]) for r in rated] == [
        (1, "Alto"), (2, "Normal"), (4, "Bajo"), (5, "Normal"), (10, "Bajo")]
    assert [r["position"] for r in rated] == [0, 1, 2, 3, 4]
    assert rated[0]["description"] == "Episode 1: 7.0 (Alto), 1,234 votes"
    assert rated[2]["description"] == "Episode 4: 7.0 (Bajo), 10 votes"
    segs = E.episode_segments(ratings, catalog, "Twin", 1).orderBy("to_position").collect()
    assert [(r["from_episode"], r["to_episode"], r["category"]) for r in segs] == [
        (1, 2, "Normal"), (2, 4, "Bajo"), (4, 5, "Normal"), (5, 10, "Bajo")]
    assert E.episode_segments(ratings, catalog, "Twin", 2).count() == 0


def test_empty_selection_keeps_schema(cat):
    titles = cat.titles()
    empty = R.top_titles(titles, title_type="nothing")
    assert empty.count() == 0
    assert empty.columns == ["rank", "tconst", "title", "year", "genres", "rating", "votes"]
    assert R.rating_histogram(titles, title_type="nothing").count() == 0


def test_histogram_law(cat):
    titles = cat.titles()
    hist = R.rating_histogram(titles).collect()
    assert sum(r["n_titles"] for r in hist) == titles.count()


def test_clean_functions_are_pure_dataframe_functions(cat):
    raw = cat.raw_titles()
    assert clean_titles(raw).count() == 9
    assert clean_episode_links(cat.raw_links()).count() == 8
    assert os.path.exists(cat.paths["titles"][0])


def test_type_options_known_only_and_exact_types(spark):
    # Made-up titles with a type that differs only by case and one with a trailing space.
    rows = [("a", "movie"), ("b", "Movie"), ("c", "tvSeries "), ("d", "tvSeries"), ("e", None),
            ("f", "short")]
    df = spark.createDataFrame(rows, "tconst string, titleType string")
    every = [(r["position"], r["title_type"], r["label"])
             for r in R.title_type_options(df).orderBy("position").collect()]
    assert every == [(0, None, "Todos"), (1, "movie", "Películas"), (2, "tvSeries", "Series"),
                     (3, "Movie", "Movie"), (4, "short", "short"), (5, "tvSeries ", "tvSeries ")]
    known = [r["title_type"] for r in R.title_type_options(df, known_only=True)
             .orderBy("position").collect()]
    assert known == [None, "movie", "tvSeries"]
