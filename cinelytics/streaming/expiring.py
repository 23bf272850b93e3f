"""Each user's most recent watch as expiring streaming state.

Every micro-batch is folded into a state table of one row per user: the
batch's rows are reduced per user by a JVM aggregation (map-side combining,
so a heavy user never gathers in one task), merged with the previous state
version, and users whose last watch arrived an hour or more before the
newest arrival seen are dropped.  Each version is written under its batch id
and recorded in a small version log, so a replayed batch rewrites its own
version and reads the one before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelytics.functions.times import event_time, ts_lit
from cinelytics.sources.tables import read_or_empty

LAST_WATCH = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("et", T.TimestampType()), T.StructField("event_id", T.StringType()),
    T.StructField("content_id", T.IntegerType()), T.StructField("watch_status", T.StringType())])
VERSIONS = T.StructType([T.StructField("batch_id", T.LongType())])
FIELDS = LAST_WATCH.names[1:]


def _latest_per_user(rows: DataFrame) -> DataFrame:
    """Per user, the last row in (arrival, event time, event id, title, status) order, NULL first."""
    last = rows.groupBy("user_id").agg(F.max(F.struct(*FIELDS)).alias("s"))
    return last.select("user_id", *[F.col(f"s.{c}").alias(c) for c in FIELDS])


def latest_version(spark: SparkSession, state_root: str, before: int | None = None) -> int | None:
    versions = read_or_empty(spark, f"{state_root.rstrip('/')}/versions", VERSIONS)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    return versions.select(F.max("batch_id")).first()[0]


def read_last_watch(spark: SparkSession, state_root: str, version: int | None = None) -> DataFrame:
    """The state table as of ``version`` (default: the newest); empty before the first batch."""
    version = latest_version(spark, state_root) if version is None else version
    if version is None:
        return spark.createDataFrame([], LAST_WATCH)
    return read_or_empty(spark, f"{state_root.rstrip('/')}/state/batch_id={version}", LAST_WATCH)


def start_last_watch(spark: SparkSession, watch: DataFrame, now: dt.datetime, state_root: str, checkpoint: str,
                     ttl_seconds: int = 3600, bounded: bool = True) -> StreamingQuery:
    """Keep each user's last watch that arrived at or before ``now``, expiring ``ttl_seconds``
    after arrival on the stream's own arrival clock."""
    root = state_root.rstrip("/")
    rows = watch.where(F.col("user_id").isNotNull() & (F.col("ingestion_time") <= ts_lit(now))).select(
        "user_id", F.col("ingestion_time").alias("arrived_at"), event_time(F.col("timestamp")).alias("et"),
        "event_id", "content_id", "watch_status")

    def fold(batch: DataFrame, batch_id: int) -> None:
        previous = read_last_watch(spark, root, latest_version(spark, root, before=batch_id))
        merged = _latest_per_user(batch.unionByName(previous))
        clock = merged.select(F.max("arrived_at")).scalar()
        alive = merged.where(F.col("arrived_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS") > clock)
        alive.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], VERSIONS).write.mode("append").parquet(f"{root}/versions")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.start()
