"""Content popularity: all-time watches, event rating and clicks per title, ranked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.scores import trend_score
from cinelytics.functions.times import day_start, ts_lit, utc_day
from cinelytics.operators.ranking import rank_rows

WATCH, CLICK, RATING = 1, 2, 3

POPULARITY_COLUMNS = ["content_id", "total_watches", "avg_rating", "total_clicks",
                      "popularity_rank", "trend_score", "computed_date"]


def _title_signals(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                   extra: list[Column] | None = None) -> DataFrame:
    """The three event kinds as one narrow frame, so a single shuffle aggregates them."""
    extra = extra or []
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    return (watch.select("content_id", F.lit(WATCH).alias("kind"), "event_id", null_d.alias("rating"), *extra)
            .unionByName(clicks.select("content_id", F.lit(CLICK).alias("kind"), "event_id",
                                       null_d.alias("rating"), *extra))
            .unionByName(ratings.select("content_id", F.lit(RATING).alias("kind"), null_s.alias("event_id"),
                                        "rating", *extra)))


def _partials(signals: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable per-key sums: watch rows and events, rating sum and count, click events."""
    kind = F.col("kind")
    return signals.groupBy(*keys).agg(
        F.count(F.when(kind == WATCH, F.lit(1))).alias("watch_rows"),
        F.count(F.when(kind == WATCH, F.col("event_id"))).alias("watches"),
        F.sum(F.when(kind == RATING, F.col("rating"))).alias("rating_sum"),
        F.count(F.when(kind == RATING, F.col("rating"))).alias("rating_n"),
        F.count(F.when(kind == CLICK, F.col("event_id"))).alias("clicks"))


def _finish(stats: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Fill missing metrics, score, and rank titles by watches, rating and clicks."""
    is_null_title = F.col("content_id").isNull()
    avg = F.when(is_null_title, F.lit(0.0)).otherwise(
        F.coalesce(F.col("rating_sum") / F.col("rating_n"), F.lit(0.0)))
    clicks = F.when(is_null_title, F.lit(0)).otherwise(F.col("clicks")).cast("bigint")
    scored = stats.select(
        *(group_by or []),
        F.col("content_id").cast("int").alias("content_id"),
        F.col("watches").cast("bigint").alias("total_watches"),
        avg.alias("avg_rating"), clicks.alias("total_clicks"))
    scored = scored.withColumn("trend_score", trend_score(F.col("total_watches"), F.col("avg_rating"),
                                                          F.col("total_clicks")))
    # Means equal in exact arithmetic can differ in the last bit with summation order;
    # ranking on the mean to nine places keeps such titles tied, so the id decides.
    order = [F.col("total_watches").desc(), F.round(F.col("avg_rating"), 9).desc(), F.col("total_clicks").desc(),
             F.col("content_id").asc_nulls_last()]
    return rank_rows(scored, order, "popularity_rank", group_by=group_by)


def content_popularity(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                       day: dt.date) -> DataFrame:
    """Rank every watched title by all-time watches, then event rating, then clicks.

    Every watch status counts as a watch and every click action as a click;
    repeated rows count every time.  Titles never watched are absent, and the
    NULL title, when watched, is one row with zero rating and clicks.
    ``trend_score`` is reported beside the rank, not used by it.
    """
    stats = _partials(_title_signals(watch, clicks, ratings), ["content_id"]).where(F.col("watch_rows") > 0)
    ranked = _finish(stats)
    return ranked.withColumn("computed_date", F.lit(day).cast("date")).select(*POPULARITY_COLUMNS)


def popularity_history(watch: DataFrame, clicks: DataFrame, ratings: DataFrame,
                       first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily popularity snapshots from ``first_day`` to ``last_day`` as each day's run saw them.

    The snapshot of day d counts the rows that arrived (by ingestion time)
    before the end of d.  Per-title sums are taken once per arrival day and
    accumulated over days, so all snapshots cost one pass over the events.
    """
    arrival = F.greatest(utc_day(F.col("ingestion_time")), F.lit(first_day).cast("date")).alias("day")
    before_end = F.col("ingestion_time") < ts_lit(day_start(last_day + dt.timedelta(days=1)))
    signals = _title_signals(watch.where(before_end), clicks.where(before_end), ratings.where(before_end),
                             extra=["ingestion_time"])
    daily = _partials(signals.select("content_id", "kind", "event_id", "rating", arrival), ["content_id", "day"])
    snapshots = accumulate_days(daily, ["content_id"], "day", last_day,
                                ["watch_rows", "watches", "rating_sum", "rating_n", "clicks"])
    snapshots = snapshots.where(F.col("watch_rows") > 0).withColumnRenamed("day", "computed_date")
    ranked = _finish(snapshots, group_by=["computed_date"])
    return ranked.select(*POPULARITY_COLUMNS)


def accumulate_days(daily: DataFrame, keys: list[str], day_col: str, last_day: dt.date,
                    sums: list[str]) -> DataFrame:
    """Turn per-day partial sums into running totals for every day up to ``last_day``.

    Each key's window holds one row per day with arrivals, and each running
    total is repeated for the days until the key's next arrival.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    running = daily.select(
        *keys, day_col,
        *[F.sum(s).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(s) for s in sums],
        F.lead(day_col).over(w).alias("_next"))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last_day).cast("date"))
    return running.select(*keys, F.explode(F.sequence(F.col(day_col), last)).alias(day_col), *sums)


def performance_trend(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change in watches and rank of each title across popularity snapshots.

    The previous row is the title's latest earlier snapshot; ``rank_change`` is
    positive when the title rose.
    """
    w = Window.partitionBy("content_id").orderBy("computed_date")
    titled = snapshots.where(F.col("content_id").isNotNull())
    return titled.select(
        "content_id", "computed_date", "total_watches", "popularity_rank",
        (F.col("total_watches") - F.lag("total_watches").over(w)).alias("watches_delta"),
        (F.lag("popularity_rank").over(w) - F.col("popularity_rank")).cast("int").alias("rank_change"))
