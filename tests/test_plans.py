"""Physical plans stay in the JVM, read only needed columns and push filters into the scan."""

import pytest

from cinelytics.plans import aggregates as ag
from cinelytics.plans import engagement as en
from cinelytics.plans import features as fe
from cinelytics.plans import intake as it
from cinelytics.plans import serving as sv

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

JOBS = [ag.content_popularity, ag.genre_trends, ag.genre_trends_distinct, ag.popularity_history_backfill,
        ag.genre_history_backfill, ag.kpi_summary, ag.approx_genre_audience, fe.build_interactions,
        fe.interactions_with_recency, fe.build_user_profiles, fe.user_profiles_distinct_titles,
        fe.interactions_history_backfill, fe.five_signal_score, it.cleanse_watch_events, it.undecodable_messages,
        it.validate_watch_submissions, it.validate_rating_submissions, it.encode_watch_submissions,
        sv.lookup_recommendations, sv.serve_recommendations, sv.sessionize_activity, en.completion_funnel,
        en.search_click_through, en.weekly_retention]


def _plan(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_interactions_read_only_needed_columns(spark, sf001):
    plan = fe.build_interactions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:string,user_id:int,content_id:int,completion_pct:double>" in plan
    assert "ReadSchema: struct<user_id:int,content_id:int,rating:double>" in plan
    assert "review_text" not in plan and "device" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_replay_pushes_the_arrival_range_into_the_scan(spark, sf001):
    plan = _plan(fe.interactions_replay(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingestion_time), GreaterThanOrEqual(ingestion_time" in plan


def test_sessions_read_each_table_once(spark, sf001):
    plan = sv.sessionize_activity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("watch_events.parquet") == 1 and plan.count("click_events.parquet") == 1


@pytest.mark.parametrize("job", [fe.build_interactions, fe.build_user_profiles, ag.genre_trends,
                                 it.cleanse_watch_events, sv.sessionize_activity, en.completion_funnel],
                         ids=lambda j: j.__name__)
def test_keys_are_combined_before_the_shuffle(spark, sf001, job):
    # A key holding a large share of the rows is reduced on the map side before it is shuffled.
    lines = job(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles
    below = lines[shuffles[-1] + 1]
    assert "HashAggregate" in below and "partial_" in below, below
