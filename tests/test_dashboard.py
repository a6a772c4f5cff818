"""The dashboard refresh, and the profile of the title clusters."""

from collections import Counter

import pytest

from reelframe.plans import dashboard, models, ratings_page
from reelframe.plans.feed import merged_titles_table
from reelframe.plans.inputs import Catalog
from reelframe.plans.publish import read_published
from reelframe.plans.quality import deduped_titles_table
from tests.compare import assert_same_rows


def test_refresh_writes_tables_of_the_current_ratings(spark, sf0001, scratch_dir):
    cat = Catalog(spark, sf0001)
    controls = {"top_titles": {"k": 12, "min_votes": 100}}
    report = {r.output: r for r in dashboard.refresh_dashboard(cat, scratch_dir, controls).collect()}
    folder = dashboard.current_dashboard(spark, scratch_dir)
    old, new = (ratings_page.top_titles(t, **controls["top_titles"])
                for t in (deduped_titles_table(cat), merged_titles_table(cat)))
    assert_same_rows(read_published(spark, folder, "top_titles").toPandas(), new.toPandas(), "top_titles")
    assert len(report) == 11
    assert report["top_titles"].n_rows == 12
    assert report["top_titles"].n_changed == len(set(new.collect()) - set(old.collect())) > 0
    # A refresh that fails leaves the last one in use.
    with pytest.raises(ValueError, match="no such table"):
        dashboard.refresh_dashboard(cat, scratch_dir, {"top": {}})
    assert dashboard.current_dashboard(spark, scratch_dir) == folder


def test_without_reports_nothing_changes(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/rating_updates.parquet").limit(0).write.parquet(f"{scratch_dir}/feed")
    cat = Catalog(spark, sf0001, feed=[f"{scratch_dir}/feed"])
    assert {r.n_changed for r in dashboard.refresh_dashboard(cat, f"{scratch_dir}/out").collect()} == {0}


def test_cluster_profile_adds_up_and_separates_genres(spark, sf001):
    titles = Catalog(spark, sf001).titles()
    rows = models.title_genre_cluster_profile(titles).collect()
    assert sorted(rows) == sorted(models.title_genre_cluster_profile(titles.repartition(5)).collect())
    all_rows = titles.select("genres", "averageRating").collect()
    assert sum(r.n_titles for r in rows) == len(all_rows)
    assert sum(r.n_titles * r.mean_rating for r in rows) == pytest.approx(sum(r[1] for r in all_rows))
    total = Counter(g for r in all_rows for g in set(r.genres.split(",")))
    found = Counter()
    for r in rows:
        assert r.genre_counts == sorted(r.genre_counts, key=lambda g: (-g.n_titles, g.genre))
        assert r.top_genres == [g.genre for g in r.genre_counts[:3]]
        found.update({g.genre: g.n_titles for g in r.genre_counts})
    assert found == total
    mixed = sum(g.n_titles * (1 - g.n_titles / r.n_titles) for r in rows for g in r.genre_counts)
    assert mixed <= 0.97 * sum(n * (1 - n / len(all_rows)) for n in total.values())
    assert models.title_genre_cluster_profile(titles.limit(0)).count() == 0
