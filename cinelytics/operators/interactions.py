"""The user-title interaction matrix that feeds the recommender.

Watches, clicks and ratings are tagged and aggregated in one shuffle into
mergeable per-pair sums (``pair_sums``).  Those sums are the state of every
variant: a full rebuild, an incremental merge, a streaming update and a
history of refreshes all add them up and finish them with ``finish_pairs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.scores import implicit_score
from cinelytics.functions.times import event_time, ts_lit

KEYS = ["user_id", "content_id"]
WATCH, CLICK, RATING = 1, 2, 3
SUM_COLUMNS = ["watch_rows", "watch_events", "completion_sum", "completion_n",
               "click_rows", "click_events", "rating_sum", "rating_n"]
INTERACTION_COLUMNS = ["user_id", "content_id", "implicit_score", "watch_count", "avg_completion_pct",
                       "click_count", "explicit_rating", "last_interaction", "processed_time"]


def pair_signals(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                 extra: list[str] | None = None) -> DataFrame:
    """The three event kinds with both keys present, as one narrow tagged frame."""
    extra = list(extra or [])
    keyed = F.col("user_id").isNotNull() & F.col("content_id").isNotNull()
    null_s = F.lit(None).cast("string")
    return (watch.where(keyed).select(*KEYS, F.lit(WATCH).alias("kind"), "event_id",
                                      F.col("completion_pct").alias("value"), *extra)
            .unionByName(clicks.where(keyed).select(*KEYS, F.lit(CLICK).alias("kind"), "event_id",
                                                    F.lit(None).cast("double").alias("value"), *extra))
            .unionByName(ratings.where(keyed).select(*KEYS, F.lit(RATING).alias("kind"), null_s.alias("event_id"),
                                                     F.col("rating").alias("value"), *extra)))


def sum_expressions() -> list[Column]:
    """Aggregates over tagged signals giving the mergeable per-pair sums."""
    kind, value, event = F.col("kind"), F.col("value"), F.col("event_id")
    return [
        F.count(F.when(kind == WATCH, F.lit(1))).alias("watch_rows"),
        F.count(F.when(kind == WATCH, event)).alias("watch_events"),
        F.sum(F.when(kind == WATCH, value)).alias("completion_sum"),
        F.count(F.when(kind == WATCH, value)).alias("completion_n"),
        F.count(F.when(kind == CLICK, F.lit(1))).alias("click_rows"),
        F.count(F.when(kind == CLICK, event)).alias("click_events"),
        F.sum(F.when(kind == RATING, value)).alias("rating_sum"),
        F.count(F.when(kind == RATING, value)).alias("rating_n"),
    ]


def pair_sums(watch: DataFrame, clicks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, title) sums of all three signals, in one aggregation."""
    return pair_signals(watch, clicks, ratings).groupBy(*KEYS).agg(*sum_expressions())


def merge_sums(*parts: DataFrame) -> DataFrame:
    """Add several frames of per-pair sums into one (sums and counts are additive)."""
    union = parts[0].select(*KEYS, *SUM_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*KEYS, *SUM_COLUMNS))
    return union.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def finish_pairs(sums: DataFrame, missing: str = "null") -> DataFrame:
    """Turn per-pair sums into counts, means and the implicit score.

    A signal the pair lacks entirely is NULL, not 0.  ``missing`` chooses
    whether such a pair scores NULL (the default) or counts it as 0.
    """
    watch_count = F.when(F.col("watch_rows") > 0, F.col("watch_events")).cast("bigint")
    click_count = F.when(F.col("click_rows") > 0, F.col("click_events")).cast("bigint")
    completion = F.when(F.col("completion_n") > 0, F.col("completion_sum") / F.col("completion_n"))
    rating = F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n"))
    out = sums.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("content_id").cast("int").alias("content_id"),
        watch_count.alias("watch_count"), completion.alias("avg_completion_pct"),
        click_count.alias("click_count"), rating.alias("explicit_rating"),
        *[c for c in sums.columns if c not in KEYS and c not in SUM_COLUMNS])
    return out.withColumn("implicit_score", implicit_score(
        F.col("watch_count"), F.col("avg_completion_pct"), F.col("click_count"), F.col("explicit_rating"),
        missing=missing))


def build_interactions(watch: DataFrame, clicks: DataFrame, ratings: DataFrame, now: dt.datetime,
                       missing: str = "null") -> DataFrame:
    """Score every user-title pair seen in any of the three event tables.

    Rows with a NULL user or title are dropped; repeated rows count every time.
    ``last_interaction`` and ``processed_time`` are the run clock ``now``.
    """
    now_col = ts_lit(now)
    return (finish_pairs(pair_sums(watch, clicks, ratings), missing)
            .withColumn("last_interaction", now_col).withColumn("processed_time", now_col)
            .select(*INTERACTION_COLUMNS))


def interactions_with_recency(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                              now: dt.datetime) -> DataFrame:
    """The interaction matrix with ``last_interaction`` = the pair's latest parsable event time."""
    signals = pair_signals(watch, clicks, ratings, extra=["timestamp"])
    sums = signals.groupBy(*KEYS).agg(*sum_expressions(),
                                      F.max(event_time(F.col("timestamp"))).alias("last_interaction"))
    return (finish_pairs(sums).withColumn("processed_time", ts_lit(now)).select(*INTERACTION_COLUMNS))


def training_rows(interactions: DataFrame) -> DataFrame:
    """Pairs the recommender trains on: a score that is present, not NaN and above 0."""
    score = F.col("implicit_score")
    return (interactions.select("user_id", "content_id", "implicit_score")
            .where(score.isNotNull() & ~F.isnan(score) & (score > 0))
            .where(F.col("user_id").isNotNull() & F.col("content_id").isNotNull()))


def interactions_history(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                         refresh_times: list[dt.datetime]) -> DataFrame:
    """The matrix as each refresh in ``refresh_times`` would have built it.

    A refresh at t reads the rows that arrived at or before t.  Each row is
    summed once, into the first refresh that sees it; running totals over the
    refreshes then give every snapshot without rescanning the events.
    """
    times = sorted(refresh_times)
    index = None
    for i, t in reversed(list(enumerate(times))):
        index = F.when(F.col("ingestion_time") <= ts_lit(t), F.lit(i)).otherwise(
            index if index is not None else F.lit(None))
    signals = pair_signals(watch, clicks, ratings, extra=["ingestion_time"]).withColumn("snap", index)
    per_snap = signals.where(F.col("snap").isNotNull()).groupBy(*KEYS, "snap").agg(*sum_expressions())
    w = Window.partitionBy(*KEYS).orderBy("snap")
    running = per_snap.select(
        *KEYS, "snap",
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in SUM_COLUMNS],
        F.lead("snap").over(w).alias("_next"))
    last = F.coalesce(F.col("_next") - 1, F.lit(len(times) - 1))
    expanded = running.select(*KEYS, F.explode(F.sequence(F.col("snap"), last)).alias("snap"), *SUM_COLUMNS)
    stamps = F.element_at(F.array(*[ts_lit(t) for t in times]), F.col("snap") + 1)
    finished = finish_pairs(expanded.withColumn("snapshot_ts", stamps).drop("snap"))
    return finished.select("snapshot_ts", "user_id", "content_id", "implicit_score", "watch_count",
                           "avg_completion_pct", "click_count", "explicit_rating")


def interactions_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """History rows of the latest refresh not after ``ts``; none before the first refresh.

    The refresh time is found with a scalar subquery, so on a table
    partitioned by ``snapshot_ts`` only that partition is scanned.
    """
    latest = history.where(F.col("snapshot_ts") <= ts_lit(ts)).select(F.max("snapshot_ts")).scalar()
    return history.where(F.col("snapshot_ts") == latest)


def top_pairs(snapshot: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-scored pairs of one snapshot, NULL scores last, ties by ids."""
    order = [F.col("implicit_score").desc_nulls_last(), F.col("user_id").asc_nulls_last(),
             F.col("content_id").asc_nulls_last()]
    top = snapshot.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "content_id",
                      "implicit_score", "snapshot_ts")


def replay_window(df: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows that arrived on UTC days ``first_day`` to ``last_day``; pushed into the scan."""
    start = dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc)
    end_day = last_day + dt.timedelta(days=1)
    end = dt.datetime(end_day.year, end_day.month, end_day.day, tzinfo=dt.timezone.utc)
    return df.where((F.col("ingestion_time") >= ts_lit(start)) & (F.col("ingestion_time") < ts_lit(end)))
