"""Engagement report jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from cinelytics.operators import engagement as en
from cinelytics.operators import popularity as pop
from cinelytics.operators import serving as sv
from cinelytics.operators import similarity as sm
from cinelytics.plans import defaults as d
from cinelytics.plans.features import EVENT_TIME_SQL
from cinelytics.plans.inputs import Tables
from cinelytics.plans.serving import MATCHED_POSTS_SQL, SERVE_RECOMMENDATIONS_SQL

COMPLETION_FUNNEL_SQL = """
SELECT content_id,
       count(*) FILTER (WHERE watch_status = 'started') AS started,
       count(*) FILTER (WHERE watch_status = 'paused') AS paused,
       count(*) FILTER (WHERE watch_status = 'resumed') AS resumed,
       count(*) FILTER (WHERE watch_status = 'completed') AS completed,
       count(*) FILTER (WHERE watch_status = 'dropped') AS dropped,
       count(*) FILTER (WHERE NOT coalesce(watch_status IN ('started', 'paused', 'resumed', 'completed', 'dropped'),
                                           false)) AS other_status,
       count(DISTINCT user_id) AS viewers, avg(completion_pct) AS avg_completion_pct,
       CASE WHEN count(*) FILTER (WHERE watch_status = 'started') > 0
            THEN count(*) FILTER (WHERE watch_status = 'completed')
                 / count(*) FILTER (WHERE watch_status = 'started') END AS completion_rate
FROM watch_events WHERE content_id IS NOT NULL GROUP BY content_id"""

COMPLETION_FUNNEL_BY_DAY_SQL = f"""
WITH r AS (SELECT *, {EVENT_TIME_SQL.format(col='timestamp')} AS event_ts FROM watch_events WHERE content_id IS NOT NULL),
w AS (SELECT *, CAST(event_ts AS DATE) AS event_day FROM r WHERE event_ts IS NOT NULL),
s AS (SELECT content_id, event_day, user_id, min(event_ts) AS first_start FROM w
      WHERE watch_status = 'started' AND user_id IS NOT NULL GROUP BY ALL),
f AS (SELECT content_id, event_day, count(*) AS starters,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.content_id = s.content_id AND w.user_id = s.user_id
                                            AND w.watch_status = 'completed' AND w.event_ts >= s.first_start)) AS finishers
      FROM s GROUP BY ALL),
d AS (SELECT content_id, event_day, count(*) AS events,
             count(*) FILTER (WHERE watch_status = 'started') AS started,
             count(*) FILTER (WHERE watch_status = 'paused') AS paused,
             count(*) FILTER (WHERE watch_status = 'resumed') AS resumed,
             count(*) FILTER (WHERE watch_status = 'completed') AS completed,
             count(*) FILTER (WHERE watch_status = 'dropped') AS dropped,
             count(DISTINCT user_id) AS viewers, avg(completion_pct) AS avg_completion_pct
      FROM w GROUP BY ALL)
SELECT d.*, coalesce(starters, 0) AS starters, coalesce(finishers, 0) AS finishers,
       finishers / starters AS completion_share
FROM d LEFT JOIN f USING (content_id, event_day)"""

SEARCH_CLICK_THROUGH_SQL = r"""
SELECT query_text, count(*) AS searches, count(clicked_result_id) AS clicks,
       count(*) FILTER (WHERE results_count = 0) AS zero_result_searches, avg(results_count) AS avg_results,
       count(clicked_result_id) / count(*) AS click_through
FROM (SELECT lower(trim(regexp_replace(query, '\s+', ' ', 'g'))) AS query_text, clicked_result_id, results_count
      FROM search_events)
WHERE query_text IS NOT NULL AND query_text <> '' GROUP BY query_text"""

WEEKLY_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {EVENT_TIME_SQL.format(col='timestamp')}) AS DATE) AS week
                FROM watch_events WHERE user_id IS NOT NULL),
a AS (SELECT * FROM active WHERE week IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week),
o AS (SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT o.cohort_week, o.week_offset, o.active_users, c.cohort_users, o.active_users / c.cohort_users AS retention
FROM o JOIN c USING (cohort_week)"""


DEVICE_MIX_DAILY_SQL = f"""
WITH r AS (SELECT CAST({EVENT_TIME_SQL.format(col='timestamp')} AS DATE) AS day, lower(trim(device)) AS device,
                  watch_duration_mins FROM watch_events),
p AS (SELECT day, device, count(*) AS watch_events, CAST(sum(watch_duration_mins) AS BIGINT) AS minutes
      FROM r WHERE day IS NOT NULL GROUP BY day, device)
SELECT day, device, watch_events, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY day) > 0 THEN minutes / sum(minutes) OVER (PARTITION BY day) END
         AS minute_share
FROM p"""

LOOKUP_SOURCES_DAILY_SQL = f"""
WITH s AS ({SERVE_RECOMMENDATIONS_SQL}),
known AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM watch_events UNION ALL SELECT user_id FROM click_events
                                         UNION ALL SELECT user_id FROM rating_events) WHERE user_id IS NOT NULL),
r AS (SELECT CAST(q.requested_at AT TIME ZONE 'UTC' AS DATE) AS day, s.source, k.user_id IS NULL AS cold
      FROM s JOIN rec_requests q USING (request_id) LEFT JOIN known k ON s.user_id = k.user_id)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE source = 'cache') AS from_cache,
       count(*) FILTER (WHERE source = 'fallback_popular') AS from_fallback,
       count(*) FILTER (WHERE cold) AS from_users_without_events,
       count(*) FILTER (WHERE source = 'fallback_popular') / count(*) AS fallback_share
FROM r GROUP BY day"""


DEVICE_FAMILIES_SQL = f"""
WITH a AS (SELECT lower(trim(spelling)) AS device, arg_min(family, alias_id) AS family FROM device_aliases GROUP BY 1),
r AS (SELECT CAST({EVENT_TIME_SQL.format(col='timestamp')} AS DATE) AS event_day, lower(trim(device)) AS device, watch_duration_mins
      FROM watch_events),
p AS (SELECT event_day, coalesce(a.family, r.device) AS family, count(*) AS events,
             CAST(coalesce(sum(watch_duration_mins), 0) AS BIGINT) AS minutes
      FROM r LEFT JOIN a USING (device) WHERE event_day IS NOT NULL GROUP BY ALL)
SELECT event_day, family, events, minutes, minutes / nullif(sum(minutes) OVER (PARTITION BY event_day), 0) AS share FROM p"""

SIMILAR_TITLES_SQL = """
WITH v AS (SELECT DISTINCT user_id, content_id FROM watch_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL),
n AS (SELECT content_id, count(*) AS viewers FROM v GROUP BY 1),
p AS (SELECT a.content_id, b.content_id AS similar_id, count(*) AS common_viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY 1, 2),
s AS (SELECT p.*, common_viewers / (x.viewers + y.viewers - common_viewers) AS similarity
      FROM p JOIN n x ON x.content_id = p.content_id JOIN n y ON y.content_id = p.similar_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank FROM s)
SELECT content_id, rank, similar_id, common_viewers, similarity FROM r WHERE rank <= 10"""

_FOLLOWED_SQL = """EXISTS (SELECT 1 FROM {events} x WHERE x.user_id = e.user_id AND x.content_id = e.content_id
                           AND {time} >= e.requested_at AND {time} < e.ends_at)"""
RECOMMENDATION_CONVERSION_SQL = f"""
WITH {MATCHED_POSTS_SQL},
q AS (SELECT user_id, top_n, recs, requested_at AT TIME ZONE 'UTC' AS requested_at, (posted_at + INTERVAL 24 HOUR) AT TIME ZONE 'UTC' AS ends_at,
             coalesce(requested_at < posted_at + INTERVAL 24 HOUR, false) AS live FROM m WHERE rn = 1),
l AS (SELECT user_id, requested_at, ends_at, unnest(recs[1:top_n]) AS entry FROM q WHERE live AND top_n > 0),
e AS (SELECT user_id, requested_at, ends_at, entry.content_id AS content_id FROM l),
h AS (SELECT CAST(requested_at AS DATE) AS request_day, count(*) AS shown,
             count(*) FILTER (WHERE {_FOLLOWED_SQL.format(events='click_events', time=EVENT_TIME_SQL.format(col='timestamp'))}) AS clicked,
             count(*) FILTER (WHERE {_FOLLOWED_SQL.format(events='watch_events', time=EVENT_TIME_SQL.format(col='timestamp'))}) AS watched
      FROM e GROUP BY 1),
d AS (SELECT CAST(requested_at AS DATE) AS request_day, count(*) AS requests, count(*) FILTER (WHERE live) AS served FROM q GROUP BY 1)
SELECT request_day, requests, served, coalesce(shown, 0) AS shown, coalesce(clicked, 0) AS clicked, coalesce(watched, 0) AS watched,
       watched / nullif(shown, 0) AS watch_rate
FROM d LEFT JOIN h USING (request_day)"""


def device_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device family: watch events, minutes and the family's share of the day's minutes."""
    t = Tables(spark, tables_dir)
    return en.device_families(t.watch, t.table("device_aliases"))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each watched title the ten titles that share most of its viewers."""
    return sm.similar_titles(Tables(spark, tables_dir).watch, 10)


def recommendation_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how many of the recommended titles shown to users they went on to click or watch."""
    t = Tables(spark, tables_dir)
    return en.recommendation_conversion(t.table("rec_requests"), t.table("cache_posts"), t.watch, t.clicks)


def completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: playback statuses reached and the share of starts that complete."""
    return en.completion_funnel(Tables(spark, tables_dir).watch)


def completion_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and day: playback statuses reached and the share of starting viewers who complete."""
    return en.completion_funnel_by_day(Tables(spark, tables_dir).watch).select(
        "content_id", "event_day", "events", "started", "paused", "resumed", "completed", "dropped", "viewers",
        "avg_completion_pct", "starters", "finishers", "completion_share")


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search text: how often searching leads to a click on a result."""
    return en.search_click_through(Tables(spark, tables_dir).searches)


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of first-time watchers and how many come back in later weeks."""
    return en.weekly_retention(Tables(spark, tables_dir).watch)


def device_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device: watch events, minutes and the device's share of the day's minutes."""
    return en.device_mix_daily(Tables(spark, tables_dir).watch)


def lookup_sources_daily(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Per request day: how look-ups were served (cache or fallback) and how many came from users
    with no events."""
    t = Tables(spark, tables_dir)
    requests, posts = t.table("rec_requests"), t.table("cache_posts")
    served = sv.serve(requests, posts, pop.content_popularity(t.watch, t.clicks, t.ratings, day))
    users = (t.watch.select("user_id").unionByName(t.clicks.select("user_id"))
             .unionByName(t.ratings.select("user_id")).where(F.col("user_id").isNotNull()))
    return en.lookup_sources_daily(served, requests, users)
