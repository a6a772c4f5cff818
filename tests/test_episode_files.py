"""Episode-rating shards built from files that know only ids."""

from reelframe.plans.episode_files import ID_RATING_COLUMNS, build_episode_ratings, read_ratings_by_id
from reelframe.plans.inputs import Catalog
from reelframe.sources.readers import text_schema
from reelframe.sources.sinks import materialize


def test_shards_load_as_they_were_built(spark, scratch_dir):
    spark.createDataFrame([("e1", "8.5", "10"), ("e1", "8.0", "90"), ("e2", "7.0", "5"), ("e3", "6.0", "5"), ("e4", "5.0", None),
                           ("\\N", "1.0", "1"), ("e9", "9.0", "9")], text_schema(ID_RATING_COLUMNS)
                          ).write.option("header", True).option("sep", "\t").csv(f"{scratch_dir}/raw.tsv")
    names = {"s1": ' "Tides", part\none ', "s2": "Twins", "s3": "Twins", "s4": None}
    titles = spark.createDataFrame(list(names.items()), "tconst string, primaryTitle string")
    links = spark.createDataFrame([("e1", "s1", 1, 1), ("e1", "s1", 1, 1), ("e2", "s2", 1, 1), ("e3", "s3", 1, 1), ("e4", "s1", 1, 2),
                                   ("e2", "s4", 1, 1), ("e3", "s5", 1, 1), (None, "s1", 1, 3), ("e5", "s1", 1, 4)],
                                  "episodeTconst string, parentTconst string, seasonNumber int, episodeNumber int")
    built = build_episode_ratings(titles, links, read_ratings_by_id(spark, f"{scratch_dir}/raw.tsv"), f"{scratch_dir}/out")
    rows = sorted(map(tuple, built.collect()))
    assert rows == [("s1", names["s1"], 1, 1, "e1", 8.0, 90), ("s1", names["s1"], 1, 2, "e4", 5.0, None),
                    ("s2", "Twins", 1, 1, "e2", 7.0, 5), ("s3", "Twins", 1, 1, "e3", 6.0, 5)]
    loaded = Catalog(spark, f"{scratch_dir}/out").ratings().collect()
    assert sorted(map(repr, map(tuple, loaded))) == sorted(repr((r[1], r[2], r[3], r[5], r[6])) for r in rows)
    aside = materialize(built, f"{scratch_dir}/out/set_aside").select("series_tconst", "episode_tconst").collect()
    assert sorted(map(tuple, aside)) == [("s4", "e2"), ("s5", "e3")]
