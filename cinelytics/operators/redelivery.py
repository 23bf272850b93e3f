"""Dropping redelivered copies of a message within a time horizon.

A message is a copy when an earlier message of the same topic carries exactly
the same value at most ``horizon`` earlier (whether that one was kept or not).
Messages are grouped per (topic, value, bucket) with buckets no wider than the
horizon: every message of a bucket but its first is within the horizon of
that first one, so only the first can survive, and it survives when the
latest message of the preceding buckets is more than the horizon before it.
Both facts come from hash aggregations, so a value repeated millions of
times is combined on the map side and never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["msg_time", "topic_partition", "msg_offset"]


def drop_redeliveries(messages: DataFrame, horizon_minutes: int = 15, bucket_minutes: int = 1,
                      prior_flag: str | None = None) -> DataFrame:
    """Messages that are not copies, columns unchanged.  NULL values are never dropped.

    With ``prior_flag``, rows where that column is true are earlier messages
    (already handled) that take part in the comparison but are not returned.
    """
    if bucket_minutes > horizon_minutes:
        raise ValueError("buckets must not be wider than the horizon")
    horizon_us = horizon_minutes * 60 * 1_000_000
    span = -(-horizon_minutes // bucket_minutes)
    cols = [c for c in messages.columns if c != prior_flag]
    bucket = F.floor(F.unix_micros(F.col("msg_time")) / F.lit(bucket_minutes * 60 * 1_000_000))
    # Struct ordering puts NULL fields first, so earlier messages carried from a previous
    # batch (with no partition or offset) come before new ones at the same time.
    order_key = F.struct(*[F.col(c) for c in ORDER])
    firsts = (messages.where(F.col("value").isNotNull())
              .groupBy("topic", "value", bucket.alias("_b"))
              .agg(F.min_by(F.struct(*messages.columns), order_key).alias("_first"),
                   F.max("msg_time").alias("_bmax")))
    earlier = Window.partitionBy("topic", "value").orderBy("_b").rangeBetween(-span, -1)
    checked = firsts.withColumn("_earlier_max", F.max("_bmax").over(earlier))
    gap = F.unix_micros(F.col("_first.msg_time")) - F.unix_micros(F.col("_earlier_max"))
    kept = checked.where(F.col("_earlier_max").isNull() | (gap > F.lit(horizon_us))).select("_first.*")
    nulls = messages.where(F.col("value").isNull())
    if prior_flag:
        kept = kept.where(~F.col(prior_flag))
        nulls = nulls.where(~F.col(prior_flag))
    return kept.select(*cols).unionByName(nulls.select(*cols))
