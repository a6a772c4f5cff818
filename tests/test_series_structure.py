"""The shape of series from their links, counted without copies of the links."""

from reelframe.plans.series_checks import series_structure


def test_counts_repeats_and_missing_ids_without_copying_links(spark):
    titles = spark.createDataFrame([("s1", "tvSeries"), ("s1", "tvSeries"), ("s2", "tvMiniSeries"), ("m", "movie"),
                                    ("s3", "tvSeries")], "tconst string, titleType string")
    links = spark.createDataFrame(
        [("s1", "e1", 1, 1), ("s1", "e1", 1, 1), ("s1", "e1", 3, 9), ("s1", "e2", 1, 2), ("s1", None, 1, 4),
         ("s2", None, 2, 5), ("m", "e3", 1, 1), ("gone", "e4", 1, 1)],
        "parentTconst string, episodeTconst string, seasonNumber int, episodeNumber int")
    found = series_structure(titles, links)
    assert sorted(map(tuple, found.collect())) == [("s1", 5, 2, 2, 1, 3, 9), ("s2", 1, 0, 1, 2, 2, 5)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
