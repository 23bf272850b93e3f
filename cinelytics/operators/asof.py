"""As-of lookup: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join.  Joining on the key and filtering on time would emit
every (left, right) pair of a key, which explodes for a hot key.  Here both
sides are tagged and ordered together inside (key, time bucket) windows, and
the latest right row of earlier buckets is carried forward from a small
per-bucket table.  No window partition ever holds more than one bucket of one
key, and the carried table has at most one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_value: Column, right_order: list[str] | None = None,
                bucket_seconds: int = 86_400, value_name: str = "match") -> DataFrame:
    """``left`` plus ``value_name``: ``right_value`` of the latest right row with the same
    ``key`` and ``right_time <= left_time`` (NULL when there is none).

    Right rows are ordered by ``right_time`` then ``right_order`` ascending; the
    last one wins.  Left rows with a NULL key or time get NULL.
    """
    right_order = list(right_order or [])
    lcols = left.columns
    left_type = left.select(F.struct(*lcols).alias("s")).schema["s"].dataType
    value_type = right.select(right_value.alias("v")).schema["v"].dataType
    orders = [f"_o{i}" for i in range(len(right_order))]

    l_tagged = left.select(
        F.struct(*lcols).alias("_left"), F.col(key).alias("_key"), F.col(left_time).alias("_t"),
        F.lit(0).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(o) for c, o in zip(right_order, orders)],
        F.lit(None).cast(value_type).alias("_val"))
    r_tagged = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.lit(None).cast(left_type).alias("_left"), F.col(key).alias("_key"), F.col(right_time).alias("_t"),
        F.lit(1).alias("_side"), *[F.col(c).alias(o) for c, o in zip(right_order, orders)],
        right_value.alias("_val"))
    bucket = F.floor(F.unix_micros(F.col("_t")) / F.lit(bucket_seconds * 1_000_000))
    both = l_tagged.unionByName(r_tagged).withColumn("_b", bucket)

    # At equal times right rows sort first, so a right row at exactly the left time counts.
    order = [F.col("_t").asc_nulls_first(), F.col("_side").desc()] + [F.col(o).asc_nulls_first() for o in orders]
    in_bucket = Window.partitionBy("_key", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = both.withColumn("_here", F.last("_val", ignorenulls=True).over(in_bucket))

    # The last right value of each bucket comes from the windowed rows themselves (already
    # clustered by key and bucket), then is carried to later buckets of the same key.
    last_in_order = F.struct(F.col("_t"), (-F.col("_side")).alias("_s"), *[F.col(o) for o in orders])
    per_bucket = staged.groupBy("_key", "_b").agg(F.max_by("_here", last_in_order).alias("_last"))
    carry = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_key", "_b", F.last("_last", ignorenulls=True).over(carry).alias("_before"))

    found = F.when(F.col("_key").isNotNull() & F.col("_t").isNotNull(),
                   F.coalesce(F.col("_here"), F.col("_before")))
    return (staged.where(F.col("_side") == 0)
            .join(per_bucket, ["_key", "_b"], "left")
            .select(*[F.col(f"_left.{c}").alias(c) for c in lcols], found.alias(value_name)))
