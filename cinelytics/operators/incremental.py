"""Incremental maintenance of the interaction matrix from per-pair sums.

The state is one row of additive sums per (user, title) plus the ids of the
batches already applied.  Merging a batch adds its sums to the state by key
(an upsert), so only new rows are read; a batch whose id is already recorded
is not applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelytics.functions.times import ts_lit
from cinelytics.operators import interactions as ix
from cinelytics.sources.tables import read_or_empty, replace_table

PAIR_STATE = T.StructType(
    [T.StructField("user_id", T.IntegerType()), T.StructField("content_id", T.IntegerType())]
    + [T.StructField(c, T.DoubleType() if c.endswith("_sum") else T.LongType()) for c in ix.SUM_COLUMNS])
APPLIED = T.StructType([T.StructField("batch_id", T.StringType())])


def write_state(spark: SparkSession, sums: DataFrame, applied: list[str], path: str) -> str:
    """Write a state version: the per-pair sums and the ids of the batches they include."""
    replace_table(sums.select(*PAIR_STATE.names), f"{path}/pairs")
    replace_table(spark.createDataFrame([(b,) for b in applied], APPLIED), f"{path}/applied")
    return path


def read_state(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    pairs = read_or_empty(spark, f"{path}/pairs", PAIR_STATE)
    applied = [r["batch_id"] for r in read_or_empty(spark, f"{path}/applied", APPLIED).collect()]
    return pairs, applied


def apply_batch(spark: SparkSession, state_path: str, new_state_path: str, batch_id: str,
                watch: DataFrame, clicks: DataFrame, ratings: DataFrame) -> str:
    """Upsert one batch of newly landed rows into the state, once.

    Writes the merged state to ``new_state_path`` (never over the state being
    read) and returns its path; a batch already applied leaves the state as it
    was and returns ``state_path``.
    """
    pairs, applied = read_state(spark, state_path)
    if batch_id in applied:
        return state_path
    merged = ix.merge_sums(pairs, ix.pair_sums(watch, clicks, ratings))
    return write_state(spark, merged, applied + [batch_id], new_state_path)


def interactions_from_state(spark: SparkSession, state_path: str, now: dt.datetime) -> DataFrame:
    """The interaction matrix finished from a state version, stamped with ``now``."""
    pairs, _ = read_state(spark, state_path)
    now_col = ts_lit(now)
    return (ix.finish_pairs(pairs).withColumn("last_interaction", now_col).withColumn("processed_time", now_col)
            .select(*ix.INTERACTION_COLUMNS))
