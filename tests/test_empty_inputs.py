"""Every batch job runs on tables that exist but hold no rows."""

import pytest
from pyspark.sql import functions as F

from cinelytics.plans import aggregates as ag
from cinelytics.plans import engagement as en
from cinelytics.plans import features as fe
from cinelytics.plans import intake as it
from cinelytics.plans import maintenance as mt
from cinelytics.plans import serving as sv
from cinelytics.sources.tables import read_table

TABLES = ["watch_events", "click_events", "rating_events", "search_events", "content_catalog", "topic_messages",
          "api_submissions", "rec_requests", "cache_posts"]
JOBS = [ag.content_popularity, ag.genre_trends, ag.genre_trends_distinct, ag.popularity_history_backfill,
        ag.content_performance_trend, ag.genre_history_backfill, ag.top_content_report, ag.kpi_summary,
        ag.genre_share, ag.catalog_genre_counts, ag.trending_content, ag.approx_genre_audience,
        ag.approx_kpi_users, ag.row_counts, fe.build_interactions, fe.interactions_zero_filled,
        fe.interactions_with_recency, fe.interactions_replay, fe.training_rows, fe.build_user_profiles,
        fe.user_profiles_distinct_titles, fe.most_active_users, fe.interactions_history_backfill,
        fe.interactions_as_of, fe.top_interactions_as_of, fe.interactions_incremental_merge, fe.five_signal_score,
        it.cleanse_watch_events, it.cleanse_rating_events, it.undecodable_messages, it.validate_watch_submissions,
        it.validate_rating_submissions, it.encode_watch_submissions, it.last_watch_from_submissions,
        sv.publish_cached_lists, sv.lookup_recommendations, sv.serve_recommendations,
        sv.user_recommendations_enriched, sv.sessionize_activity, en.completion_funnel, en.search_click_through,
        en.weekly_retention, en.device_mix_daily, en.lookup_sources_daily, mt.catalog_csv_load]
ONE_ROW = {"kpi_summary", "approx_kpi_users"}


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf001, name).where(F.lit(False)).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job.__name__ == "row_counts":
        assert sorted(r["rows"] for r in rows) == [0] * 5
    else:
        assert len(rows) == (1 if job.__name__ in ONE_ROW else 0)
