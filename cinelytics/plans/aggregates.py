"""Daily aggregate jobs (popularity, genre trends), their history, and the reports read from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import genres as gn
from cinelytics.operators import interactions as ix
from cinelytics.operators import popularity as pop
from cinelytics.operators import profiles as pf
from cinelytics.operators import reports as rp
from cinelytics.plans import defaults as d
from cinelytics.plans.features import BUILD_INTERACTIONS_SQL, TRAINING_ROWS_SQL
from cinelytics.plans.inputs import Tables

_DAY = d.sql_date(d.RUN_DAY)

# The popularity table for one day, from the three per-title aggregates joined to the watched titles.
_POPULARITY_BODY = """
w AS (SELECT content_id, count(event_id) AS total_watches FROM watch_events {where} GROUP BY content_id),
r AS (SELECT content_id, avg(rating) AS avg_rating FROM rating_events {where} GROUP BY content_id),
c AS (SELECT content_id, count(event_id) AS total_clicks FROM click_events {where} GROUP BY content_id),
s AS (SELECT w.content_id, w.total_watches,
             CASE WHEN w.content_id IS NULL THEN 0e0 ELSE coalesce(r.avg_rating, 0e0) END AS avg_rating,
             CASE WHEN w.content_id IS NULL THEN 0 ELSE coalesce(c.total_clicks, 0) END AS total_clicks
      FROM w LEFT JOIN r ON w.content_id = r.content_id LEFT JOIN c ON w.content_id = c.content_id)"""

CONTENT_POPULARITY_SQL = f"""
WITH {_POPULARITY_BODY.format(where='')}
SELECT CAST(content_id AS INT) AS content_id, CAST(total_watches AS BIGINT) AS total_watches, avg_rating,
       CAST(total_clicks AS BIGINT) AS total_clicks,
       CAST(row_number() OVER (ORDER BY total_watches DESC, round(avg_rating, 9) DESC, total_clicks DESC,
                                        content_id ASC NULLS LAST) AS INT) AS popularity_rank,
       0.5e0 * total_watches + 10e0 * avg_rating + 0.3e0 * total_clicks AS trend_score,
       {_DAY} AS computed_date
FROM s"""

_GENRE_BODY = """
g AS (SELECT CAST(content_id AS INT) AS content_id, genre FROM content_catalog),
w AS (SELECT g.genre, count(w.event_id) AS total_watches, count(w.user_id) AS unique_users,
             count(DISTINCT w.user_id) AS distinct_users
      FROM watch_events w JOIN g ON w.content_id = g.content_id {where} GROUP BY g.genre),
r AS (SELECT g.genre, avg(r.rating) AS avg_rating
      FROM rating_events r JOIN g ON r.content_id = g.content_id {where} GROUP BY g.genre)"""

GENRE_TRENDS_SQL = f"""
WITH {_GENRE_BODY.format(where='')}
SELECT w.genre, CAST(total_watches AS BIGINT) AS total_watches,
       CASE WHEN w.genre IS NULL THEN 0e0 ELSE coalesce(r.avg_rating, 0e0) END AS avg_rating,
       CAST(unique_users AS BIGINT) AS unique_users, {_DAY} AS computed_date
FROM w LEFT JOIN r ON w.genre = r.genre"""

GENRE_TRENDS_DISTINCT_SQL = GENRE_TRENDS_SQL.replace(
    "CAST(unique_users AS BIGINT) AS unique_users", "CAST(distinct_users AS BIGINT) AS unique_users")

_DAYS = (f"days AS (SELECT CAST(x AS DATE) AS day FROM range({d.sql_date(d.HISTORY_FIRST_DAY)}, "
         f"{d.sql_date(d.HISTORY_LAST_DAY + dt.timedelta(days=1))}, INTERVAL 1 DAY) t(x))")
_BEFORE_END = "epoch_us(ingestion_time) < epoch_us(CAST(days.day + 1 AS TIMESTAMP))"

POPULARITY_HISTORY_BACKFILL_SQL = f"""
WITH {_DAYS},
w AS (SELECT day, content_id, count(event_id) AS total_watches FROM days JOIN watch_events ON {_BEFORE_END} GROUP BY 1, 2),
r AS (SELECT day, content_id, avg(rating) AS avg_rating FROM days JOIN rating_events ON {_BEFORE_END} GROUP BY 1, 2),
c AS (SELECT day, content_id, count(event_id) AS total_clicks FROM days JOIN click_events ON {_BEFORE_END} GROUP BY 1, 2),
s AS (SELECT w.day, w.content_id, w.total_watches,
             CASE WHEN w.content_id IS NULL THEN 0e0 ELSE coalesce(r.avg_rating, 0e0) END AS avg_rating,
             CASE WHEN w.content_id IS NULL THEN 0 ELSE coalesce(c.total_clicks, 0) END AS total_clicks
      FROM w LEFT JOIN r ON w.day = r.day AND w.content_id = r.content_id
      LEFT JOIN c ON w.day = c.day AND w.content_id = c.content_id)
SELECT CAST(content_id AS INT) AS content_id, CAST(total_watches AS BIGINT) AS total_watches, avg_rating,
       CAST(total_clicks AS BIGINT) AS total_clicks,
       CAST(row_number() OVER (PARTITION BY day ORDER BY total_watches DESC, round(avg_rating, 9) DESC, total_clicks DESC,
                                                 content_id ASC NULLS LAST) AS INT) AS popularity_rank,
       0.5e0 * total_watches + 10e0 * avg_rating + 0.3e0 * total_clicks AS trend_score,
       day AS computed_date
FROM s"""

CONTENT_PERFORMANCE_TREND_SQL = f"""
SELECT content_id, computed_date, total_watches, popularity_rank,
       total_watches - lag(total_watches) OVER (PARTITION BY content_id ORDER BY computed_date) AS watches_delta,
       CAST(lag(popularity_rank) OVER (PARTITION BY content_id ORDER BY computed_date) - popularity_rank AS INT)
         AS rank_change
FROM ({POPULARITY_HISTORY_BACKFILL_SQL}) h WHERE content_id IS NOT NULL"""

GENRE_HISTORY_BACKFILL_SQL = f"""
WITH {_DAYS},
g AS (SELECT CAST(content_id AS INT) AS content_id, genre FROM content_catalog),
w AS (SELECT day, g.genre, count(w.event_id) AS total_watches, count(w.user_id) AS unique_users
      FROM days JOIN watch_events w ON {_BEFORE_END.replace('ingestion_time', 'w.ingestion_time')}
      JOIN g ON w.content_id = g.content_id GROUP BY 1, 2),
r AS (SELECT day, g.genre, avg(r.rating) AS avg_rating
      FROM days JOIN rating_events r ON {_BEFORE_END.replace('ingestion_time', 'r.ingestion_time')}
      JOIN g ON r.content_id = g.content_id GROUP BY 1, 2)
SELECT w.genre, CAST(total_watches AS BIGINT) AS total_watches,
       CASE WHEN w.genre IS NULL THEN 0e0 ELSE coalesce(r.avg_rating, 0e0) END AS avg_rating,
       CAST(unique_users AS BIGINT) AS unique_users, w.day AS computed_date
FROM w LEFT JOIN r ON w.day = r.day AND w.genre = r.genre"""

TOP_CONTENT_REPORT_SQL = f"""
SELECT p.popularity_rank, p.content_id, coalesce(c.content_name, CAST(p.content_id AS VARCHAR)) AS label,
       c.content_name, c.genre, p.total_watches, p.avg_rating, p.total_clicks, p.trend_score
FROM ({CONTENT_POPULARITY_SQL}) p LEFT JOIN content_catalog c ON p.content_id = c.content_id
WHERE p.popularity_rank <= 10"""

KPI_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT user_id) FROM watch_events) AS users,
       (SELECT count(*) FROM content_catalog) AS catalog_size,
       (SELECT CAST(coalesce(sum(total_watches), 0) AS BIGINT) FROM ({CONTENT_POPULARITY_SQL}) p) AS total_watches,
       (SELECT coalesce(avg(avg_rating), 0e0) FROM ({CONTENT_POPULARITY_SQL}) p) AS mean_rating"""

GENRE_SHARE_SQL = f"""
SELECT genre, total_watches,
       CASE WHEN sum(total_watches) OVER () <> 0 THEN total_watches / sum(total_watches) OVER () END AS share
FROM ({GENRE_TRENDS_SQL}) g"""

CATALOG_GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS titles FROM content_catalog WHERE genre IS NOT NULL GROUP BY genre"""

GENRE_RATING_VS_VOLUME_SQL = f"""
SELECT genre, total_watches, avg_rating, unique_users FROM ({GENRE_TRENDS_SQL}) g"""

TRENDING_CONTENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trend_score DESC, content_id ASC) AS INT) AS rank,
       content_id, trend_score, popularity_rank
FROM ({CONTENT_POPULARITY_SQL}) p WHERE content_id IS NOT NULL
ORDER BY trend_score DESC, content_id ASC LIMIT 20"""

ROW_COUNTS_SQL = f"""
SELECT 'interactions' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({BUILD_INTERACTIONS_SQL}) i
UNION ALL SELECT 'user_profiles', CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM watch_events GROUP BY user_id) u
UNION ALL SELECT 'content_popularity', CAST(count(*) AS BIGINT) FROM ({CONTENT_POPULARITY_SQL}) p
UNION ALL SELECT 'genre_trends', CAST(count(*) AS BIGINT) FROM ({GENRE_TRENDS_SQL}) g
UNION ALL SELECT 'training_rows', CAST(count(*) AS BIGINT) FROM ({TRAINING_ROWS_SQL}) t"""


def content_popularity(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Titles ranked by all-time watches, rating and clicks, stamped with ``day``."""
    t = Tables(spark, tables_dir)
    return pop.content_popularity(t.watch, t.clicks, t.ratings, day)


def genre_trends(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Per-genre watches, event rating and audience (counted as watch events)."""
    t = Tables(spark, tables_dir)
    return gn.genre_trends(t.watch, t.ratings, t.catalog, day)


def genre_trends_distinct(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Genre trends counting distinct viewers as the audience."""
    t = Tables(spark, tables_dir)
    return gn.genre_trends(t.watch, t.ratings, t.catalog, day, distinct_users=True)


def popularity_history_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = d.HISTORY_FIRST_DAY,
                                last_day: dt.date = d.HISTORY_LAST_DAY) -> DataFrame:
    """Daily popularity snapshots rebuilt as each day's run would have seen the events."""
    t = Tables(spark, tables_dir)
    return pop.popularity_history(t.watch, t.clicks, t.ratings, first_day, last_day)


def content_performance_trend(spark: SparkSession, tables_dir: str, first_day: dt.date = d.HISTORY_FIRST_DAY,
                              last_day: dt.date = d.HISTORY_LAST_DAY) -> DataFrame:
    """Each title's day-over-day change in watches and rank."""
    return pop.performance_trend(popularity_history_backfill(spark, tables_dir, first_day, last_day))


def genre_history_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = d.HISTORY_FIRST_DAY,
                           last_day: dt.date = d.HISTORY_LAST_DAY) -> DataFrame:
    """Daily genre-trend snapshots rebuilt as each day's run would have seen the events."""
    t = Tables(spark, tables_dir)
    return gn.genre_history(t.watch, t.ratings, t.catalog, first_day, last_day)


def top_content_report(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """The ten most popular titles of ``day`` with catalog names and genres."""
    t = Tables(spark, tables_dir)
    return rp.top_content(content_popularity(spark, tables_dir, day), t.catalog)


def kpi_summary(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Headline figures: watching users, catalog size, watches and mean title rating."""
    t = Tables(spark, tables_dir)
    profiles = pf.build_user_profiles(t.watch, t.ratings)
    return rp.kpi_summary(profiles, t.catalog, content_popularity(spark, tables_dir, day))


def genre_share(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Each genre's share of the day's catalogued watches."""
    return gn.genre_share(genre_trends(spark, tables_dir, day))


def catalog_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per catalog genre."""
    return gn.catalog_genre_counts(Tables(spark, tables_dir).catalog)


def genre_rating_vs_volume(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Per-genre watches against mean rating, with audience size, for one snapshot."""
    return genre_trends(spark, tables_dir, day).select("genre", "total_watches", "avg_rating", "unique_users")


def trending_content(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """Up to 20 titles of the day ranked by trend score."""
    return rp.trending(content_popularity(spark, tables_dir, day), 20)


def approx_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per genre."""
    t = Tables(spark, tables_dir)
    return gn.approx_genre_audience(t.watch, t.catalog)


def approx_kpi_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct watching users."""
    return gn.approx_distinct_users(Tables(spark, tables_dir).watch)


def row_counts(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY,
               now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Row counts of the job outputs and of the training input."""
    t = Tables(spark, tables_dir)
    interactions = ix.build_interactions(t.watch, t.clicks, t.ratings, now)
    outputs = {
        "interactions": interactions,
        "user_profiles": pf.build_user_profiles(t.watch, t.ratings),
        "content_popularity": pop.content_popularity(t.watch, t.clicks, t.ratings, day),
        "genre_trends": gn.genre_trends(t.watch, t.ratings, t.catalog, day),
        "training_rows": ix.training_rows(interactions),
    }
    return rp.row_counts(outputs)
