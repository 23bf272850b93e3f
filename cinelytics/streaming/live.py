"""Live views kept current as events land: trending counts, last watch, the interaction matrix,
and de-duplication of the incoming message stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelytics.functions.times import event_time, ts_lit
from cinelytics.operators import interactions as ix
from cinelytics.operators.redelivery import drop_redeliveries
from cinelytics.schemas import TOPIC_MESSAGES
from cinelytics.sources.tables import read_or_empty

# How far each topic partition has been read, and the latest time each message value was seen.
REACHED = T.StructType([T.StructField("topic", T.StringType()), T.StructField("topic_partition", T.IntegerType()),
                        T.StructField("newest", T.TimestampType())])
DEDUPE_STATE = T.StructType([T.StructField("topic", T.StringType()), T.StructField("value", T.StringType()),
                             T.StructField("last_time", T.TimestampType())])

WATCH, CLICK = 1, 2


def trending_updates(watch: DataFrame, clicks: DataFrame) -> DataFrame:
    """Running watch and click totals and latest arrival per title (a streaming aggregation)."""
    rows = (watch.select("content_id", F.lit(WATCH).alias("kind"), "event_id", "ingestion_time")
            .unionByName(clicks.select("content_id", F.lit(CLICK).alias("kind"), "event_id", "ingestion_time"))
            .where(F.col("content_id").isNotNull()))
    return rows.groupBy("content_id").agg(
        F.count(F.when(F.col("kind") == WATCH, F.col("event_id"))).alias("watches"),
        F.count(F.when(F.col("kind") == CLICK, F.col("event_id"))).alias("clicks"),
        F.max("ingestion_time").alias("last_arrival"))


def last_watch_updates(watch: DataFrame, now: dt.datetime) -> DataFrame:
    """Per user, the last watch row in (arrival, event time, event id, title, status) order,
    counting rows that arrived at or before ``now``."""
    rows = watch.where(F.col("user_id").isNotNull() & (F.col("ingestion_time") <= ts_lit(now)))
    last = F.max(F.struct(F.col("ingestion_time"), event_time(F.col("timestamp")).alias("et"),
                          "event_id", "content_id", "watch_status"))
    return rows.groupBy("user_id").agg(last.alias("s")).select(
        "user_id", F.col("s.content_id").alias("content_id"), F.col("s.watch_status").alias("watch_status"),
        F.col("s.ingestion_time").alias("arrived_at"))


def live_last_watch(state: DataFrame, now: dt.datetime, ttl_seconds: int = 3600) -> DataFrame:
    """Users whose last watch is still live at ``now`` (expiring ``ttl_seconds`` after arrival)."""
    expires = F.col("arrived_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    return state.select("user_id", "content_id", "watch_status", "arrived_at", expires.alias("expires_at")) \
        .where(F.col("expires_at") > ts_lit(now))


def interaction_updates(watch: DataFrame, clicks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per-pair running sums of the three signals (a streaming aggregation)."""
    return ix.pair_signals(watch, clicks, ratings).groupBy(*ix.KEYS).agg(*ix.sum_expressions())


# Rows the live interaction stream logs for each changed pair.
INTERACTION_ROWS = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("content_id", T.IntegerType()),
    T.StructField("implicit_score", T.DoubleType()), T.StructField("watch_count", T.LongType()),
    T.StructField("avg_completion_pct", T.DoubleType()), T.StructField("click_count", T.LongType()),
    T.StructField("explicit_rating", T.DoubleType()), T.StructField("last_interaction", T.TimestampType()),
    T.StructField("processed_time", T.TimestampType())])


def finish_interaction_updates(batch: DataFrame) -> DataFrame:
    """Changed pairs of one batch as interaction rows stamped with the update time."""
    stamp = F.current_timestamp()
    return (ix.finish_pairs(batch).withColumn("last_interaction", stamp).withColumn("processed_time", stamp)
            .select(*ix.INTERACTION_COLUMNS))


def start_dedupe(spark: SparkSession, messages: DataFrame, output: str, state_root: str, checkpoint: str,
                 horizon_minutes: int = 15, partitions: int = 4, bounded: bool = True) -> StreamingQuery:
    """Drop redelivered copies from the message stream before landing.

    Partitions of a topic may be read at different paces.  A message is therefore settled only once all ``partitions`` of
    its topic have passed its time; until then it waits in the state.  The state also keeps the latest time of every value
    settled within the horizon before that point, and how far each partition has been read.  Each part is versioned by
    batch id, so a replayed batch rewrites its output and state.  Read the result with ``deduped_messages``.
    """
    state_root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen, waiting, reached = dedupe_state(spark, state_root, batch_id - 1)
        store = lambda rows, part: rows.write.mode("overwrite").parquet(f"{state_root}/{part}/batch_id={batch_id}")
        newest = F.max("newest").alias("newest")
        store(reached.unionByName(batch.select("topic", "topic_partition", F.col("msg_time").alias("newest")))
              .groupBy("topic", "topic_partition").agg(newest), "reached")
        passed = (dedupe_state(spark, state_root, batch_id)[2].groupBy("topic")
                  .agg(F.when(F.count(F.lit(1)) >= partitions, F.min("newest")).alias("_passed")))
        rows = waiting.unionByName(batch.select(*waiting.columns)).join(passed, "topic", "left")
        settled = F.coalesce(F.col("msg_time") < F.col("_passed"), F.lit(False))
        store(rows.where(~settled).select(*waiting.columns), "waiting")
        ready = rows.where(settled).select(*waiting.columns)
        with_earlier(ready, seen, horizon_minutes).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
        latest = (seen.unionByName(ready.where(F.col("value").isNotNull()).select("topic", "value", F.col("msg_time").alias("last_time")))
                  .groupBy("topic", "value").agg(F.max("last_time").alias("last_time")))
        store(latest.join(passed, "topic").where(F.col("last_time") >= F.col("_passed") - F.expr(f"INTERVAL {horizon_minutes} MINUTES"))
              .drop("_passed"), "seen")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedupe_state(spark: SparkSession, state_root: str, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The values seen, the messages waiting and the times reached after a batch."""
    parts = {"seen": DEDUPE_STATE, "waiting": TOPIC_MESSAGES, "reached": REACHED}
    return tuple(read_or_empty(spark, f"{state_root}/{part}/batch_id={batch_id}", schema) for part, schema in parts.items())


def with_earlier(messages: DataFrame, seen: DataFrame, horizon_minutes: int) -> DataFrame:
    """The messages that are no copies of each other or of an earlier value in ``seen``."""
    earlier = seen.select("topic", F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("bigint").alias("msg_offset"),
                          F.col("last_time").alias("msg_time"), "value", F.lit(True).alias("_prior"))
    return drop_redeliveries(messages.withColumn("_prior", F.lit(False)).unionByName(earlier), horizon_minutes, prior_flag="_prior")


def deduped_messages(spark: SparkSession, output: str, state_root: str, horizon_minutes: int = 15) -> DataFrame:
    """All messages read so far without copies: the settled ones, and those that wait, judged by what is known now."""
    reached = read_or_empty(spark, f"{state_root.rstrip('/')}/reached", T.StructType([*REACHED.fields, T.StructField("batch_id", T.LongType())]))
    last = reached.agg(F.max("batch_id")).first()[0]
    settled = read_or_empty(spark, output, TOPIC_MESSAGES).select(*TOPIC_MESSAGES.names)
    if last is None:
        return settled
    seen, waiting, _ = dedupe_state(spark, state_root.rstrip("/"), last)
    return settled.unionByName(with_earlier(waiting, seen, horizon_minutes))
