"""Serving jobs: the cache state, batch look-ups, served lists with fallback, flattened
lists for reports, and viewing sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import popularity as pop
from cinelytics.operators import serving as sv
from cinelytics.operators import sessions as ss
from cinelytics.plans import defaults as d
from cinelytics.plans.aggregates import CONTENT_POPULARITY_SQL
from cinelytics.plans.features import EVENT_TIME_SQL
from cinelytics.plans.inputs import Tables

_REC_LIST_SQL = "STRUCT(content_id INTEGER, score DOUBLE)[]"

PUBLISH_CACHED_LISTS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, post_id DESC) AS rn
           FROM cache_posts WHERE posted_at <= {d.sql_ts(d.CACHE_NOW)})
SELECT user_id, post_id, recs, posted_at AT TIME ZONE 'UTC' AS posted_at,
       (posted_at + INTERVAL 24 HOUR) AT TIME ZONE 'UTC' AS expires_at,
       CAST(len(recs) AS INTEGER) AS entries, {d.sql_ts(d.CACHE_NOW)} < posted_at + INTERVAL 24 HOUR AS live
FROM p WHERE rn = 1"""

MATCHED_POSTS_SQL = """
m AS (SELECT r.request_id, r.user_id, r.top_n, r.requested_at, p.recs, p.posted_at,
             row_number() OVER (PARTITION BY r.request_id ORDER BY p.posted_at DESC NULLS LAST, p.post_id DESC) AS rn
      FROM rec_requests r LEFT JOIN cache_posts p ON p.user_id = r.user_id AND p.posted_at <= r.requested_at)"""

LOOKUP_RECOMMENDATIONS_SQL = f"""
WITH {MATCHED_POSTS_SQL}
SELECT request_id, user_id,
       CASE WHEN recs IS NULL OR top_n <= 0 THEN CAST([] AS {_REC_LIST_SQL})
            ELSE list_transform(recs[1:top_n], lambda e: CASE WHEN e IS NULL THEN NULL
                 ELSE struct_pack(content_id := e.content_id, score := round_even(e.score, 4)) END) END
         AS recommendations
FROM m WHERE rn = 1"""

SERVE_RECOMMENDATIONS_SQL = f"""
WITH pop AS ({CONTENT_POPULARITY_SQL}),
fb AS (SELECT list(struct_pack(content_id := content_id, score := trend_score) ORDER BY popularity_rank) AS recs
       FROM pop WHERE content_id IS NOT NULL),
{MATCHED_POSTS_SQL},
s AS (SELECT *, recs IS NOT NULL AND requested_at < posted_at + INTERVAL 24 HOUR AS live FROM m WHERE rn = 1)
SELECT request_id, user_id, CASE WHEN live THEN 'cache' ELSE 'fallback_popular' END AS source,
       CASE WHEN top_n <= 0 THEN CAST([] AS {_REC_LIST_SQL})
            WHEN live THEN recs[1:top_n]
            ELSE coalesce((SELECT recs FROM fb), CAST([] AS {_REC_LIST_SQL}))[1:top_n] END AS recommendations
FROM s"""

USER_RECOMMENDATIONS_ENRICHED_SQL = """
WITH x AS (SELECT post_id, user_id, generate_subscripts(recs, 1) AS position, unnest(recs) AS e FROM cache_posts)
SELECT x.post_id, x.user_id, CAST(x.position AS INTEGER) AS position, x.e.content_id AS content_id,
       x.e.score AS score, c.content_name, c.genre, c.avg_rating AS catalog_rating
FROM x LEFT JOIN content_catalog c ON x.e.content_id = c.content_id"""

SESSIONIZE_ACTIVITY_SQL = f"""
WITH e AS (SELECT user_id, {EVENT_TIME_SQL.format(col='timestamp')} AS t, 1 AS w FROM watch_events
           UNION ALL SELECT user_id, {EVENT_TIME_SQL.format(col='timestamp')} AS t, 0 AS w FROM click_events),
f AS (SELECT * FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM f),
h AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(w) AS BIGINT) AS watches, CAST(sum(1 - w) AS BIGINT) AS clicks
FROM h GROUP BY user_id, sid"""


def publish_cached_lists(spark: SparkSession, tables_dir: str, now: dt.datetime = d.CACHE_NOW) -> DataFrame:
    """The serving state folded from posted lists: latest list per user, valid for 24 hours."""
    return sv.latest_posts(Tables(spark, tables_dir).table("cache_posts"), now)


def lookup_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every look-up answered from the stored lists, cut to its length."""
    t = Tables(spark, tables_dir)
    return sv.lookup(t.table("rec_requests"), t.table("cache_posts"))


def serve_recommendations(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Every look-up served from the live cache, else from the day's popular titles."""
    t = Tables(spark, tables_dir)
    popularity = pop.content_popularity(t.watch, t.clicks, t.ratings, day)
    return sv.serve(t.table("rec_requests"), t.table("cache_posts"), popularity)


def user_recommendations_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted lists flattened to one row per entry with catalog name, genre and score."""
    t = Tables(spark, tables_dir)
    return sv.enrich_lists(t.table("cache_posts"), t.catalog)


def sessionize_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing sessions of each user, split by 30 minutes of inactivity."""
    t = Tables(spark, tables_dir)
    return ss.sessionize(ss.activity_events(t.watch, t.clicks))
