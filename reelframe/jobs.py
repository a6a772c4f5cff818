"""Registry of the catalogue's jobs, each a function of ``(spark, data_dir)``.

Used by the command line (``python -m reelframe``) and the test suite.  Every
job reads the delivery tables under ``data_dir`` (``titles``,
``episode_links``, ``episode_ratings``, ``rating_updates``) and returns a
lazy DataFrame with its default parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans import (
    daily_chart, dashboard, episodes_page, feed, models, publish, quality, ratings_page, selection_cube, series_checks, title_links,
    title_store, trends_page,
)
from reelframe.streaming import feed_stream, ingest, rating_alerts

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # loading and quarantines
    "load_titles": quality.run_load_titles,
    "load_episode_links": quality.run_load_episode_links,
    "load_episode_ratings": quality.run_load_episode_ratings,
    "quarantine_titles": quality.run_quarantine_titles,
    "quarantine_episode_links": quality.run_quarantine_episode_links,
    "title_episodes": episodes_page.run_title_episodes,
    # data quality
    "title_column_profile": quality.run_title_column_profile,
    "duplicate_titles": quality.run_duplicate_titles,
    "dedupe_titles": quality.run_dedupe_titles,
    "genre_token_profile": quality.run_genre_token_profile,
    "link_quality_report": quality.run_link_quality_report,
    "episode_ratings_quality": quality.run_episode_ratings_quality,
    # ratings page
    "title_type_options": ratings_page.run_title_type_options,
    "rating_histogram": ratings_page.run_rating_histogram,
    "rating_histogram_by_type": ratings_page.run_rating_histogram_by_type,
    "genres_in_band": ratings_page.run_genres_in_band,
    "genre_share": ratings_page.run_genre_share,
    "genre_share_all_bands": ratings_page.run_genre_share_all_bands,
    "rating_band_counts": ratings_page.run_rating_band_counts,
    "genre_share_by_type": ratings_page.run_genre_share_by_type,
    "top_titles": ratings_page.run_top_titles,
    "top_titles_chart": ratings_page.run_top_titles_chart,
    "top_titles_by_type": ratings_page.run_top_titles_by_type,
    "top_titles_per_year": ratings_page.run_top_titles_per_year,
    "genre_frequency": ratings_page.run_genre_frequency,
    "approx_rating_quantiles": ratings_page.run_approx_rating_quantiles,
    "approx_distinct_titles_per_genre": ratings_page.run_approx_distinct_titles_per_genre,
    # trends page
    "genres_of_type": trends_page.run_genres_of_type,
    "genre_trend": trends_page.run_genre_trend,
    "genre_trend_all_genres": trends_page.run_genre_trend_all_genres,
    "vote_weighted_genre_trend": trends_page.run_vote_weighted_genre_trend,
    "year_options": trends_page.run_year_options,
    "format_comparison": trends_page.run_format_comparison,
    "type_year_counts": trends_page.run_type_year_counts,
    "runtime_trend": trends_page.run_runtime_trend,
    "decade_genre_stats": trends_page.run_decade_genre_stats,
    "genre_pair_counts": trends_page.run_genre_pair_counts,
    "genre_popularity_trend": trends_page.run_genre_popularity_trend,
    "link_episode_ratings": title_links.run_link_episode_ratings,
    "similar_titles": title_links.run_similar_titles,
    # episodes page
    "series_with_episodes": episodes_page.run_series_with_episodes,
    "series_catalog": episodes_page.run_series_catalog,
    "series_summary": episodes_page.run_series_summary,
    "episodes_per_season": episodes_page.run_episodes_per_season,
    "season_options": episodes_page.run_season_options,
    "rated_episodes": episodes_page.run_rated_episodes,
    "episode_segments": episodes_page.run_episode_segments,
    "best_episode_per_season": episodes_page.run_best_episode_per_season,
    "season_category_counts": episodes_page.run_season_category_counts,
    "biggest_rating_swings": episodes_page.run_biggest_rating_swings,
    "season_to_season_change": episodes_page.run_season_to_season_change,
    "season_rating_summary": episodes_page.run_season_rating_summary,
    "series_vs_episode_rating": episodes_page.run_series_vs_episode_rating,
    "episode_count_reconciliation": episodes_page.run_episode_count_reconciliation,
    "approx_episode_rating_median": episodes_page.run_approx_episode_rating_median,
    "series_rating_trend": episodes_page.run_series_rating_trend,
    "season_premiere_finale": episodes_page.run_season_premiere_finale,
    # series consistency checks
    "series_structure": series_checks.run_series_structure,
    "shared_series_names": series_checks.run_shared_series_names,
    "unmatched_rating_series": series_checks.run_unmatched_rating_series,
    "orphan_episode_links": series_checks.run_orphan_episode_links,
    "episode_numbering_gaps": series_checks.run_episode_numbering_gaps,
    "duplicate_episode_ratings": series_checks.run_duplicate_episode_ratings,
    # rating refresh feed
    "dedupe_rating_updates": feed.run_dedupe_rating_updates,
    "latest_title_ratings": feed.run_latest_title_ratings,
    "upsert_title_ratings": feed.run_upsert_title_ratings,
    "daily_vote_stats": feed.run_daily_vote_stats,
    "top_vote_gainers": feed.run_top_vote_gainers,
    "rating_as_of": feed.run_rating_as_of,
    "late_update_report": feed.run_late_update_report,
    "rating_change_events": feed.run_rating_change_events,
    "title_rating_history": feed.run_title_rating_history,
    "daily_top_titles": daily_chart.run_daily_top_titles,
    # models
    "genre_rating_effects": models.run_genre_rating_effects,
    "episode_rating_forecast": models.run_episode_rating_forecast,
    "episode_rating_forecast_backtest": models.run_episode_rating_forecast_backtest,
    "title_genre_clusters": models.run_title_genre_clusters,
    "title_genre_cluster_profile": models.run_title_genre_cluster_profile,
    # publishing
    "publish_ratings_page": publish.run_publish_ratings_page,
    "publish_trends_page": publish.run_publish_trends_page,
    "publish_episodes_page": publish.run_publish_episodes_page,
    "refresh_dashboard": dashboard.run_refresh_dashboard,
    "merge_monthly_feeds": title_store.run_merge_monthly_feeds,
    "selection_cube": selection_cube.run_selection_cube,
    # streaming
    "ingest_episode_ratings_stream": ingest.run_ingest_episode_ratings_stream,
    "stream_latest_ratings": feed_stream.run_stream_latest_ratings,
    "rating_outliers_stream": rating_alerts.run_rating_outliers_stream,
    "hourly_update_counts_stream": feed_stream.run_hourly_update_counts_stream,
}

__all__ = ["JOBS", "Job"]
