"""A hand-checked example: a NULL user, a malformed time, a title missing from the
catalog, a genre with no watch, and a device tie."""

import datetime as dt

import pytest

from cinelytics.operators import genres as gn
from cinelytics.operators import interactions as ix
from cinelytics.operators import popularity as pop
from cinelytics.operators import profiles as pf
from cinelytics.operators import reports as rp
from cinelytics import schemas

NOW = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 5, 1, 10, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark):
    watch = spark.createDataFrame([
        ("WE1", 1, 10, "started", 60, 100, 100.0, "tv", "2026-05-01T10:00:00+00:00", T0),
        ("WE2", 1, 10, "paused", 30, 60, 50.0, "mobile", "2026-05-01T11:00:00+00:00", T0),
        ("WE3", 2, 10, "resumed", 15, 60, 25.0, "tv", "2026-05-01T12:00:00+05:30", T0),
        ("WE4", 2, 20, "dropped", 1, 32, 3.12, "tv", "junk", T0),
        ("WE5", None, 20, "completed", 8, 32, 25.0, "laptop", "2026-05-01T13:00:00+00:00", T0),
        ("WE6", 3, 99, "completed", 20, 20, 100.0, None, "2026-05-02T09:00:00+00:00", T0),
    ], schemas.WATCH_EVENTS)
    clicks = spark.createDataFrame([
        ("CE1", 1, 10, "share", "home", "S1", "2026-05-01T10:00:00+00:00", T0),
        ("CE2", 2, 10, "share", "home", "S1", "2026-05-01T10:00:00+00:00", T0),
        ("CE3", 2, 10, "share", "home", "S1", "2026-05-01T10:00:00+00:00", T0),
        ("CE4", 4, 30, "share", "home", "S1", "2026-05-01T10:00:00+00:00", T0),
    ], schemas.CLICK_EVENTS)
    ratings = spark.createDataFrame([
        ("RE1", 1, 10, 4.0, None, "2026-05-01T10:00:00+00:00", T0),
        ("RE2", 1, 10, 5.0, None, "2026-05-01T10:00:00+00:00", T0),
        ("RE3", 4, 30, 3.0, None, "2026-05-01T10:00:00+00:00", T0),
    ], schemas.RATING_EVENTS)
    catalog = spark.createDataFrame([(10, "Action"), (20, "Drama"), (30, "Comedy")], "content_id bigint, genre string")
    return watch, clicks, ratings, catalog


def rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: tuple((x is None, x) for x in t))


def test_interactions_both_modes(tables):
    watch, clicks, ratings, _ = tables
    cols = ("user_id", "content_id", "watch_count", "avg_completion_pct", "click_count", "explicit_rating",
            "implicit_score")
    assert rows(ix.build_interactions(watch, clicks, ratings, NOW), *cols) == [
        (1, 10, 2, 75.0, 1, 4.5, 12.75), (2, 10, 1, 25.0, 2, None, 4.25), (2, 20, 1, 3.12, None, None, None),
        (3, 99, 1, 100.0, None, None, None), (4, 30, None, None, 1, 3.0, None)]
    zero = rows(ix.build_interactions(watch, clicks, ratings, NOW, missing="zero"), "user_id", "content_id",
                "implicit_score")
    assert zero == [(1, 10, 12.75), (2, 10, 4.25), (2, 20, 2.156), (3, 99, 7.0), (4, 30, 3.5)]


def test_profiles(tables):
    watch, _, ratings, _ = tables
    got = rows(pf.build_user_profiles(watch, ratings), "user_id", "total_watch_mins", "total_content_seen",
               "avg_rating_given", "favourite_device", "activity_score", "last_active", "favourite_genre")
    assert got == [
        (1, 90.0, 2, 4.5, "mobile", 1.5, dt.datetime(2026, 5, 1, 11, 0), "1"),
        (2, 16.0, 2, None, "tv", 0.27, dt.datetime(2026, 5, 1, 6, 30), "2"),
        (3, 20.0, 1, None, None, 0.33, dt.datetime(2026, 5, 2, 9, 0), "3"),
        (None, 8.0, 1, None, None, 0.13, dt.datetime(2026, 5, 1, 13, 0), None)]


def test_popularity(tables):
    watch, clicks, ratings, _ = tables
    got = rows(pop.content_popularity(watch, clicks, ratings, dt.date(2026, 5, 3)), "content_id", "total_watches",
               "avg_rating", "total_clicks", "popularity_rank", "trend_score")
    assert got == [(10, 3, 4.5, 3, 1, 47.4), (20, 2, 0.0, 0, 2, 1.0), (99, 1, 0.0, 0, 3, 0.5)]


def test_genres(tables):
    watch, _, ratings, catalog = tables
    day = dt.date(2026, 5, 3)
    assert rows(gn.genre_trends(watch, ratings, catalog, day), "genre", "total_watches", "avg_rating",
                "unique_users") == [("Action", 3, 4.5, 3), ("Drama", 2, 0.0, 1)]
    assert rows(gn.genre_trends(watch, ratings, catalog, day, distinct_users=True), "genre",
                "unique_users") == [("Action", 2), ("Drama", 1)]


def test_summary(tables):
    watch, clicks, ratings, catalog = tables
    popularity = pop.content_popularity(watch, clicks, ratings, dt.date(2026, 5, 3))
    got = rp.kpi_summary(pf.build_user_profiles(watch, ratings), catalog, popularity).first()
    assert tuple(got) == (3, 3, 6, 1.5)


def test_summary_on_empty_inputs(spark, tables):
    watch, clicks, ratings, catalog = tables
    empty_w, empty_c, empty_r = watch.limit(0), clicks.limit(0), ratings.limit(0)
    popularity = pop.content_popularity(empty_w, empty_c, empty_r, dt.date(2026, 5, 3))
    got = rp.kpi_summary(pf.build_user_profiles(empty_w, empty_r), catalog.limit(0), popularity).first()
    assert tuple(got) == (0, 0, 0, 0.0)


def test_user_profiles_with_catalog(tables):
    watch, _, ratings, catalog = tables
    got = rows(pf.build_user_profiles(watch, ratings, catalog=catalog, distinct_titles=True),
               "user_id", "total_content_seen", "favourite_genre")
    assert got == [(1, 1, "Action"), (2, 2, "Action"), (3, 1, None), (None, 1, None)]
