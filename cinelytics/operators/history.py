"""What was known before each event: running totals over earlier arrivals, for training without seeing the future.

Totals are first summed per key and instant, so equal instants never see each other and a burst of events is one row.
They are then added up inside time buckets and carried from bucket to bucket, so no user or title is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def totals_before(events: DataFrame, keys: list[str], measures: list[str], bucket: int = HOUR) -> DataFrame:
    """For each key and instant ``at`` (microseconds) in ``events``: the sums of ``measures`` over strictly earlier instants.

    Rows with a NULL key are left out; NULL measures add nothing.
    """
    known = events.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    instants = (known.groupBy(*keys, "at").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
                .withColumn("_bucket", F.floor(F.col("at") / bucket)))
    before = lambda over, order: Window.partitionBy(*over).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside, across = before([*keys, "_bucket"], "at"), before(keys, "_bucket")
    carried = (instants.groupBy(*keys, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
               .select(*keys, "_bucket", *[F.coalesce(F.sum(m).over(across), F.lit(0)).alias(f"_{m}") for m in measures]))
    return (instants.select(*keys, "at", "_bucket", *[F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(m) for m in measures])
            .join(carried, [*keys, "_bucket"]).select(*keys, "at", *[(F.col(m) + F.col(f"_{m}")).alias(m) for m in measures]))


def ranking_features(watch: DataFrame, clicks: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each watch of a known user and title with what had arrived before it.

    Counts and mean completion of the user's and of the title's earlier watches, the title's mean earlier rating, and the
    user's earlier clicks on the title.  Nothing earlier gives counts of 0 and means of NULL.
    """
    at = F.unix_micros("ingestion_time").alias("at")
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    seen = watch.select("user_id", "content_id", at, one.alias("watches"), "completion_pct",
                        F.col("completion_pct").isNotNull().cast("bigint").alias("completions"))
    rated = ratings.select("content_id", at, "rating", F.col("rating").isNotNull().cast("bigint").alias("ratings"))
    clicked = clicks.select("user_id", "content_id", at, one.alias("clicks"))

    user = totals_before(seen, ["user_id"], ["watches", "completion_pct", "completions"])
    title = totals_before(seen.drop("user_id").unionByName(rated, allowMissingColumns=True), ["content_id"],
                          ["watches", "completion_pct", "completions", "rating", "ratings"])
    pair = totals_before(clicked.unionByName(seen.select("user_id", "content_id", "at", zero.alias("clicks"))),
                         ["user_id", "content_id"], ["clicks"])
    rows = watch.where("user_id IS NOT NULL AND content_id IS NOT NULL").select(
        "event_id", "user_id", "content_id", "ingestion_time", "completion_pct", at)
    return (rows
            .join(user.select("user_id", "at", F.col("watches").alias("user_watches"), mean("completion_pct", "completions").alias("user_completion")),
                  ["user_id", "at"])
            .join(title.select("content_id", "at", F.col("watches").alias("title_watches"), mean("completion_pct", "completions").alias("title_completion"),
                               mean("rating", "ratings").alias("title_rating")), ["content_id", "at"])
            .join(pair.withColumnRenamed("clicks", "pair_clicks"), ["user_id", "content_id", "at"])
            .select("event_id", "user_id", "content_id", "ingestion_time", "completion_pct", "user_watches", "user_completion",
                    "title_watches", "title_completion", "title_rating", "pair_clicks"))


def mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))
