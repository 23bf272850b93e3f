"""Feature jobs: the interaction matrix, its variants and history, and user profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.times import ts_lit
from cinelytics.operators import incremental as inc
from cinelytics.operators import history as hs
from cinelytics.operators import interactions as ix
from cinelytics.operators import profiles as pf
from cinelytics.plans import defaults as d
from cinelytics.operators.signals import five_signal_scores
from cinelytics.plans.inputs import Tables
from cinelytics.session import new_run_dir

# Event time in SQL: an ISO-8601 date with optional time and offset, as UTC wall time; text without
# an offset is UTC already; anything else is NULL.
EVENT_TIME_SQL = (r"CASE WHEN regexp_matches({col}, '^\d{{4}}-\d{{2}}-\d{{2}}"
                  r"(T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:?\d{{2}})?)?$') "
                  r"THEN CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:?\d{{2}})$') "
                  r"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
                  r"ELSE try_cast({col} AS TIMESTAMP) END END")

# Per-signal aggregates joined by full outer joins: the textbook form of the matrix.
_PAIR_SIGNALS_SQL = """
w AS (SELECT user_id, content_id, count(event_id) AS watch_count, avg(completion_pct) AS avg_completion_pct
      FROM watch_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT user_id, content_id, count(event_id) AS click_count
      FROM click_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT user_id, content_id, avg(rating) AS explicit_rating
      FROM rating_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT coalesce(w.user_id, c.user_id, r.user_id) AS user_id,
             coalesce(w.content_id, c.content_id, r.content_id) AS content_id,
             w.watch_count, w.avg_completion_pct, c.click_count, r.explicit_rating
      FROM w FULL OUTER JOIN c ON w.user_id = c.user_id AND w.content_id = c.content_id
      FULL OUTER JOIN r ON coalesce(w.user_id, c.user_id) = r.user_id
                       AND coalesce(w.content_id, c.content_id) = r.content_id)"""

BUILD_INTERACTIONS_SQL = f"""
WITH {_PAIR_SIGNALS_SQL}
SELECT CAST(user_id AS INT) AS user_id, CAST(content_id AS INT) AS content_id,
       round(2e0 * watch_count + avg_completion_pct / 20e0 + 0.5e0 * click_count
             + coalesce(explicit_rating, 0e0) + 1e-9, 3) AS implicit_score,
       CAST(watch_count AS BIGINT) AS watch_count, avg_completion_pct,
       CAST(click_count AS BIGINT) AS click_count, explicit_rating,
       {d.sql_utc(d.RUN_NOW)} AS last_interaction, {d.sql_utc(d.RUN_NOW)} AS processed_time
FROM p"""

INTERACTIONS_ZERO_FILLED_SQL = f"""
WITH {_PAIR_SIGNALS_SQL}
SELECT CAST(user_id AS INT) AS user_id, CAST(content_id AS INT) AS content_id,
       round(2e0 * coalesce(watch_count, 0) + coalesce(avg_completion_pct, 0e0) / 20e0
             + 0.5e0 * coalesce(click_count, 0) + coalesce(explicit_rating, 0e0) + 1e-9, 3) AS implicit_score,
       CAST(watch_count AS BIGINT) AS watch_count, avg_completion_pct,
       CAST(click_count AS BIGINT) AS click_count, explicit_rating,
       {d.sql_utc(d.RUN_NOW)} AS last_interaction, {d.sql_utc(d.RUN_NOW)} AS processed_time
FROM p"""

INTERACTIONS_WITH_RECENCY_SQL = f"""
WITH {_PAIR_SIGNALS_SQL},
t AS (SELECT user_id, content_id, max({EVENT_TIME_SQL.format(col='timestamp')}) AS last_interaction FROM (
        SELECT user_id, content_id, timestamp FROM watch_events
        UNION ALL SELECT user_id, content_id, timestamp FROM click_events
        UNION ALL SELECT user_id, content_id, timestamp FROM rating_events)
      WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(p.user_id AS INT) AS user_id, CAST(p.content_id AS INT) AS content_id,
       round(2e0 * watch_count + avg_completion_pct / 20e0 + 0.5e0 * click_count
             + coalesce(explicit_rating, 0e0) + 1e-9, 3) AS implicit_score,
       CAST(watch_count AS BIGINT) AS watch_count, avg_completion_pct,
       CAST(click_count AS BIGINT) AS click_count, explicit_rating,
       t.last_interaction, {d.sql_utc(d.RUN_NOW)} AS processed_time
FROM p JOIN t ON p.user_id = t.user_id AND p.content_id = t.content_id"""

_REPLAY_FILTER = (f"ingestion_time >= {d.sql_ts(dt.datetime.combine(d.REPLAY_FIRST_DAY, dt.time(), d.UTC))} "
                  f"AND ingestion_time < {d.sql_ts(dt.datetime.combine(d.REPLAY_LAST_DAY + dt.timedelta(days=1), dt.time(), d.UTC))}")
INTERACTIONS_REPLAY_SQL = (BUILD_INTERACTIONS_SQL
                           .replace("FROM watch_events WHERE", f"FROM watch_events WHERE {_REPLAY_FILTER} AND")
                           .replace("FROM click_events WHERE", f"FROM click_events WHERE {_REPLAY_FILTER} AND")
                           .replace("FROM rating_events WHERE", f"FROM rating_events WHERE {_REPLAY_FILTER} AND"))

TRAINING_ROWS_SQL = f"""
SELECT user_id, content_id, implicit_score FROM ({BUILD_INTERACTIONS_SQL}) m
WHERE implicit_score IS NOT NULL AND NOT isnan(implicit_score) AND implicit_score > 0"""

_PROFILE_BASE_SQL = f"""
u AS (SELECT user_id, CAST(sum(watch_duration_mins) AS DOUBLE) AS total_watch_mins,
             count(content_id) AS total_content_seen, count(DISTINCT content_id) AS distinct_titles,
             max({EVENT_TIME_SQL.format(col='timestamp')}) AS last_active
      FROM watch_events GROUP BY user_id),
dev AS (SELECT user_id, device, count(*) AS n FROM watch_events GROUP BY 1, 2),
fav AS (SELECT user_id, device FROM (
          SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device ASC NULLS LAST) AS rn
          FROM dev) WHERE rn = 1),
r AS (SELECT user_id, avg(rating) AS avg_rating_given FROM rating_events WHERE user_id IS NOT NULL GROUP BY 1)"""

BUILD_USER_PROFILES_SQL = f"""
WITH {_PROFILE_BASE_SQL}
SELECT CAST(u.user_id AS INT) AS user_id, total_watch_mins, CAST(total_content_seen AS BIGINT) AS total_content_seen,
       r.avg_rating_given, CAST(u.user_id AS VARCHAR) AS favourite_genre, fav.device AS favourite_device,
       round(total_watch_mins / 60e0, 2) AS activity_score, last_active
FROM u LEFT JOIN r ON u.user_id = r.user_id LEFT JOIN fav ON u.user_id = fav.user_id"""

USER_PROFILES_DISTINCT_TITLES_SQL = f"""
WITH {_PROFILE_BASE_SQL},
gc AS (SELECT w.user_id, c.genre, count(*) AS n FROM watch_events w JOIN content_catalog c ON w.content_id = c.content_id
       WHERE w.user_id IS NOT NULL GROUP BY 1, 2),
fg AS (SELECT user_id, genre FROM (
         SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre ASC NULLS LAST) AS rn
         FROM gc) WHERE rn = 1)
SELECT CAST(u.user_id AS INT) AS user_id, total_watch_mins, CAST(distinct_titles AS BIGINT) AS total_content_seen,
       r.avg_rating_given, fg.genre AS favourite_genre, fav.device AS favourite_device,
       round(total_watch_mins / 60e0, 2) AS activity_score, last_active
FROM u LEFT JOIN r ON u.user_id = r.user_id LEFT JOIN fav ON u.user_id = fav.user_id
LEFT JOIN fg ON u.user_id = fg.user_id"""

MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_watch_mins DESC NULLS LAST, user_id ASC NULLS LAST) AS INT) AS rank,
       user_id, total_watch_mins, total_content_seen, avg_rating_given, activity_score
FROM ({BUILD_USER_PROFILES_SQL}) p
ORDER BY total_watch_mins DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10"""


def _history_sql() -> str:
    parts = []
    for t in d.REFRESH_TIMES:
        cut = f"ingestion_time <= {d.sql_ts(t)}"
        body = (_PAIR_SIGNALS_SQL.replace("FROM watch_events WHERE", f"FROM watch_events WHERE {cut} AND")
                .replace("FROM click_events WHERE", f"FROM click_events WHERE {cut} AND")
                .replace("FROM rating_events WHERE", f"FROM rating_events WHERE {cut} AND"))
        parts.append(f"""(WITH {body}
SELECT {d.sql_utc(t)} AS snapshot_ts, CAST(user_id AS INT) AS user_id, CAST(content_id AS INT) AS content_id,
       round(2e0 * watch_count + avg_completion_pct / 20e0 + 0.5e0 * click_count
             + coalesce(explicit_rating, 0e0) + 1e-9, 3) AS implicit_score,
       CAST(watch_count AS BIGINT) AS watch_count, avg_completion_pct,
       CAST(click_count AS BIGINT) AS click_count, explicit_rating FROM p)""")
    return "\nUNION ALL\n".join(parts)


INTERACTIONS_HISTORY_BACKFILL_SQL = _history_sql()

INTERACTIONS_AS_OF_SQL = f"""
WITH h AS ({INTERACTIONS_HISTORY_BACKFILL_SQL})
SELECT * FROM h WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM h WHERE snapshot_ts <= {d.sql_utc(d.AS_OF)})"""

TOP_INTERACTIONS_AS_OF_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY implicit_score DESC NULLS LAST, user_id, content_id) AS INT) AS rank,
       user_id, content_id, implicit_score, snapshot_ts
FROM ({INTERACTIONS_AS_OF_SQL}) s
ORDER BY implicit_score DESC NULLS LAST, user_id, content_id LIMIT 20"""


FIVE_SIGNAL_SCORE_SQL = """
WITH x AS (
  SELECT user_id, content_id, 'w' AS k, completion_pct AS a, CAST(watch_duration_mins AS DOUBLE) AS b
  FROM watch_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL
  UNION ALL SELECT user_id, content_id, 'c', NULL, NULL
  FROM click_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL
  UNION ALL SELECT user_id, content_id, 'r', rating, NULL
  FROM rating_events WHERE user_id IS NOT NULL AND content_id IS NOT NULL
  UNION ALL SELECT user_id, clicked_result_id, 's', NULL, NULL
  FROM search_events WHERE user_id IS NOT NULL AND clicked_result_id IS NOT NULL),
p AS (SELECT user_id, content_id, avg(a) FILTER (WHERE k = 'w') AS comp, sum(b) FILTER (WHERE k = 'w') AS mins,
             count(*) FILTER (WHERE k = 'c') AS clicks, avg(a) FILTER (WHERE k = 'r') AS rating,
             count(*) FILTER (WHERE k = 's') AS searches
      FROM x GROUP BY user_id, content_id),
t AS (SELECT max(ln(1 + mins)) AS tm, max(ln(1 + clicks)) AS tc, max(ln(1 + searches)) AS ts FROM p),
s AS (SELECT user_id, content_id,
             least(greatest(coalesce(comp, 0e0) / 100e0, 0e0), 1e0) AS completion_signal,
             least(greatest((coalesce(rating, 1e0) - 1e0) / 4e0, 0e0), 1e0) AS rating_signal,
             CASE WHEN tm > 0 THEN ln(1 + coalesce(mins, 0e0)) / tm ELSE 0e0 END AS duration_signal,
             CASE WHEN tc > 0 THEN ln(1 + coalesce(clicks, 0)) / tc ELSE 0e0 END AS click_signal,
             CASE WHEN ts > 0 THEN ln(1 + coalesce(searches, 0)) / ts ELSE 0e0 END AS search_signal
      FROM p CROSS JOIN t)
SELECT *, round(1.0e0 * completion_signal + 0.9e0 * rating_signal + 0.7e0 * duration_signal
                + 0.4e0 * click_signal + 0.3e0 * search_signal, 6) AS score
FROM s"""


RANKING_FEATURES_SQL = """
WITH e AS (SELECT 'watch' AS kind, event_id, user_id, content_id, ingestion_time, completion_pct, NULL AS rating FROM watch_events
           UNION ALL SELECT 'click', NULL, user_id, content_id, ingestion_time, NULL, NULL FROM click_events
           UNION ALL SELECT 'rating', NULL, user_id, content_id, ingestion_time, NULL, rating FROM rating_events),
f AS (SELECT *, count(*) FILTER (WHERE kind = 'watch') OVER u AS user_watches, avg(completion_pct) OVER u AS user_completion,
             count(*) FILTER (WHERE kind = 'watch') OVER t AS title_watches, avg(completion_pct) OVER t AS title_completion,
             avg(rating) OVER t AS title_rating, count(*) FILTER (WHERE kind = 'click') OVER p AS pair_clicks
      FROM e
      WINDOW u AS (PARTITION BY user_id ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             t AS (PARTITION BY content_id ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             p AS (PARTITION BY user_id, content_id ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT event_id, user_id, content_id, ingestion_time AT TIME ZONE 'UTC' AS ingestion_time, completion_pct, user_watches, user_completion,
       title_watches, title_completion, title_rating, pair_clicks
FROM f WHERE kind = 'watch' AND user_id IS NOT NULL AND content_id IS NOT NULL"""


def ranking_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each watch from what had arrived before it, to train a ranking model without a look at the future."""
    t = Tables(spark, tables_dir)
    return hs.ranking_features(t.watch, t.clicks, t.ratings)


def build_interactions(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Score every user-title pair; NULL unless the pair has both a watch and a click."""
    t = Tables(spark, tables_dir)
    return ix.build_interactions(t.watch, t.clicks, t.ratings, now)


def interactions_zero_filled(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """The interaction matrix scoring absent signals as zero, so every pair scores."""
    t = Tables(spark, tables_dir)
    return ix.build_interactions(t.watch, t.clicks, t.ratings, now, missing="zero")


def interactions_with_recency(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """The interaction matrix with the pair's latest event time as ``last_interaction``."""
    t = Tables(spark, tables_dir)
    return ix.interactions_with_recency(t.watch, t.clicks, t.ratings, now)


def interactions_replay(spark: SparkSession, tables_dir: str, first_day: dt.date = d.REPLAY_FIRST_DAY,
                        last_day: dt.date = d.REPLAY_LAST_DAY, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Rebuild the matrix from the events that arrived on a range of ingestion days."""
    t = Tables(spark, tables_dir)
    return ix.build_interactions(ix.replay_window(t.watch, first_day, last_day),
                                 ix.replay_window(t.clicks, first_day, last_day),
                                 ix.replay_window(t.ratings, first_day, last_day), now)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored pairs the recommender trains on."""
    return ix.training_rows(build_interactions(spark, tables_dir))


def build_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per watching user."""
    t = Tables(spark, tables_dir)
    return pf.build_user_profiles(t.watch, t.ratings)


def user_profiles_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles counting distinct titles, with the favourite genre from the catalog."""
    t = Tables(spark, tables_dir)
    return pf.build_user_profiles(t.watch, t.ratings, catalog=t.catalog, distinct_titles=True)


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most minutes watched."""
    return pf.most_active_users(build_user_profiles(spark, tables_dir))


def interactions_history_backfill(spark: SparkSession, tables_dir: str,
                                  refresh_times: list[dt.datetime] | None = None) -> DataFrame:
    """The interaction matrix at each refresh time, stamped ``snapshot_ts``."""
    t = Tables(spark, tables_dir)
    return ix.interactions_history(t.watch, t.clicks, t.ratings, refresh_times or d.REFRESH_TIMES)


def interactions_as_of(spark: SparkSession, tables_dir: str, ts: dt.datetime = d.AS_OF,
                       refresh_times: list[dt.datetime] | None = None) -> DataFrame:
    """The matrix as it stood at the latest refresh not after ``ts``.

    The refresh is chosen from the refresh schedule, so only that one snapshot
    is built from the raw events (a stored history table is read with
    ``operators.interactions.interactions_as_of`` instead).  When that refresh
    saw no rows, neither did any earlier one, so the result is empty either way.
    """
    times = [t for t in (refresh_times or d.REFRESH_TIMES) if t <= ts]
    t = Tables(spark, tables_dir)
    if not times:
        return ix.interactions_history(t.watch, t.clicks, t.ratings,
                                       [max(refresh_times or d.REFRESH_TIMES)]).where(F.lit(False))
    return ix.interactions_history(t.watch, t.clicks, t.ratings, [max(times)])


def top_interactions_as_of(spark: SparkSession, tables_dir: str, ts: dt.datetime = d.AS_OF) -> DataFrame:
    """The 20 highest-scored pairs of the matrix as it stood at ``ts``."""
    return ix.top_pairs(interactions_as_of(spark, tables_dir, ts), 20)


def interactions_incremental_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = d.MERGE_CUTOFF,
                                   now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Bring the matrix up to date by merging only the rows that landed after ``cutoff``.

    The state kept for earlier rows is built first (as a nightly full build
    would leave it); the merge then reads only the newer rows and upserts their
    per-pair sums.  The returned matrix equals a full rebuild.
    """
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "interaction-state")
    old = F.col("ingestion_time") < ts_lit(cutoff)
    base = inc.write_state(spark, ix.pair_sums(t.watch.where(old), t.clicks.where(old), t.ratings.where(old)),
                           [f"before:{cutoff.isoformat()}"], f"{run}/v0")
    new = ~old
    merged = inc.apply_batch(spark, base, f"{run}/v1", f"from:{cutoff.isoformat()}",
                             t.watch.where(new), t.clicks.where(new), t.ratings.where(new))
    return inc.interactions_from_state(spark, merged, now)


def five_signal_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs scored from normalized completion, rating, duration, click and search signals."""
    t = Tables(spark, tables_dir)
    return five_signal_scores(t.watch, t.clicks, t.ratings, t.searches)
