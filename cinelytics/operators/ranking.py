"""Positions in a total order without gathering every row into one task.

A window with an ORDER BY but no PARTITION BY makes Spark move all rows to a
single partition.  Here the rows are range-partitioned on the order instead,
each partition is sorted and checkpointed, and a position is its partition's
offset plus its place inside the partition.  Only one row per partition (and
group) is counted and broadcast back, so the broadcast is bounded by the number
of partitions times the number of groups present in each, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import shared_dir


def rank_rows(df: DataFrame, order: list[Column], rank_col: str,
              group_by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so positions are
    repeatable.  With ``group_by`` the position restarts in every group; NULL
    group values form a group of their own.
    """
    spark = df.sparkSession
    group_by = list(group_by or [])
    shared_dir(spark)  # checkpoints go to the cluster's shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group_by] + list(order)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    slices = tagged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    slices = slices.select("_part", *[F.col(g).alias(f"_g_{g}") for g in group_by], "_first", "_before")
    cond = tagged["_part"] == slices["_part"]
    for g in group_by:
        cond = cond & tagged[g].eqNullSafe(slices[f"_g_{g}"])
    joined = tagged.join(F.broadcast(slices), cond, "inner")
    position = (F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("int")
    return joined.select(*[tagged[c] for c in df.columns], position.alias(rank_col))
