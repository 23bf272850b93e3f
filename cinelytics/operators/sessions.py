"""Viewing sessions: a user's watch and click events split by gaps of inactivity.

Events are grouped per (user, time bucket) with buckets no wider than the gap,
so two events of one bucket are never a full gap apart: every bucket is one
piece of a single session.  Its first and last times and counts come from a
hash aggregation with map-side combining; no event is sorted, and a user with
a third of all events is split across buckets and combined before any
shuffle.  The bucket pieces are then ordered per user and merged into
sessions; a user has at most one piece per active bucket, so that step is
bounded by the time range, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.times import event_time


def activity_events(watch: DataFrame, clicks: DataFrame) -> DataFrame:
    """Watch and click rows with a user and a parsable event time, tagged by kind."""
    w = watch.select("user_id", event_time(F.col("timestamp")).alias("t"), F.lit(1).alias("is_watch"))
    c = clicks.select("user_id", event_time(F.col("timestamp")).alias("t"), F.lit(0).alias("is_watch"))
    return w.unionByName(c).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())


def session_pieces(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int | None = None) -> DataFrame:
    """Per (user, time bucket): first and last event time, events and watches.

    Buckets are tumbling windows no wider than the gap.  The aggregation does not
    depend on arrival order, so it also runs as streaming state (with a
    watermark on event time, finished buckets leave the state).
    """
    bucket_minutes = bucket_minutes or gap_minutes
    if bucket_minutes > gap_minutes:
        raise ValueError("buckets must not be wider than the gap")
    return events.groupBy("user_id", F.window("t", f"{bucket_minutes} minutes").alias("_w")).agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum("is_watch").alias("_w_n")).select(
        "user_id", F.col("_w.start").alias("_b"), "_first", "_last", "_n", F.col("_w_n").alias("_w"))


def merge_pieces(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join consecutive bucket pieces of a user into sessions (a gap over the limit splits)."""
    gap_us = F.lit(gap_minutes * 60 * 1_000_000)
    by_user = Window.partitionBy("user_id").orderBy("_b")
    prev_last = F.lag("_last").over(by_user)
    starts = prev_last.isNull() | ((F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > gap_us)
    numbered = pieces.withColumn("_sid", F.sum(starts.cast("int")).over(
        by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_sid").agg(
        F.min("_first").alias("session_start"),
        (F.max("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.sum("_n").cast("bigint").alias("events"),
        F.sum("_w").cast("bigint").alias("watches"),
        (F.sum("_n") - F.sum("_w")).cast("bigint").alias("clicks")).drop("_sid")


def sessionize(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int | None = None) -> DataFrame:
    """One row per session: start, end (last event plus the gap), events, watches, clicks.

    A new session starts when the gap to the user's previous event exceeds
    ``gap_minutes``; a gap of exactly ``gap_minutes`` stays in the session.
    ``bucket_minutes`` (at most the gap) trades piece count against bucket size.
    """
    return merge_pieces(session_pieces(events, gap_minutes, bucket_minutes), gap_minutes)
