"""A five-signal preference score per user-title pair.

Signals, each normalized to 0..1, and their weights:
completion 1.0 (mean completion percentage / 100, clipped),
rating 0.9 (mean event rating mapped from 1..5, clipped),
duration 0.7 (minutes watched, log-scaled against the largest pair),
click 0.4 (click events, log-scaled against the largest pair),
search 0.3 (searches whose clicked result was the title, log-scaled).
Absent signals count as 0.  The maxima come from one scalar subquery, so the
normalization costs one extra aggregate, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = {"completion": 1.0, "rating": 0.9, "duration": 0.7, "click": 0.4, "search": 0.3}


def _clip(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def five_signal_scores(watch: DataFrame, clicks: DataFrame, ratings: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per (user, title) with any signal: the five signals and their weighted sum."""
    keyed = F.col("user_id").isNotNull() & F.col("content_id").isNotNull()
    null_d = F.lit(None).cast("double")
    rows = (watch.where(keyed).select("user_id", "content_id", F.lit("w").alias("k"),
                                      F.col("completion_pct").alias("a"),
                                      F.col("watch_duration_mins").cast("double").alias("b"))
            .unionByName(clicks.where(keyed).select("user_id", "content_id", F.lit("c").alias("k"),
                                                    null_d.alias("a"), null_d.alias("b")))
            .unionByName(ratings.where(keyed).select("user_id", "content_id", F.lit("r").alias("k"),
                                                     F.col("rating").alias("a"), null_d.alias("b")))
            .unionByName(searches.where(F.col("user_id").isNotNull() & F.col("clicked_result_id").isNotNull())
                         .select("user_id", F.col("clicked_result_id").alias("content_id"), F.lit("s").alias("k"),
                                 null_d.alias("a"), null_d.alias("b"))))
    k = F.col("k")
    pairs = rows.groupBy("user_id", "content_id").agg(
        F.avg(F.when(k == "w", F.col("a"))).alias("_completion"),
        F.sum(F.when(k == "w", F.col("b"))).alias("_minutes"),
        F.count(F.when(k == "c", F.lit(1))).alias("_clicks"),
        F.avg(F.when(k == "r", F.col("a"))).alias("_rating"),
        F.count(F.when(k == "s", F.lit(1))).alias("_searches"))

    # The three maxima come from one aggregate over the pairs, inlined as a scalar subquery.
    tops = pairs.select(F.struct(*[F.max(F.log1p(F.col(c))).alias(c) for c in ["_minutes", "_clicks", "_searches"]])
                        ).scalar()

    def log_scaled(c: str) -> Column:
        top = tops.getField(c)
        return F.when(top > 0, F.log1p(F.coalesce(F.col(c), F.lit(0.0))) / top).otherwise(F.lit(0.0))

    signals = pairs.select(
        "user_id", "content_id",
        _clip(F.coalesce(F.col("_completion"), F.lit(0.0)) / 100.0).alias("completion_signal"),
        _clip((F.coalesce(F.col("_rating"), F.lit(1.0)) - 1.0) / 4.0).alias("rating_signal"),
        log_scaled("_minutes").alias("duration_signal"),
        log_scaled("_clicks").alias("click_signal"),
        log_scaled("_searches").alias("search_signal"))
    score = sum((F.lit(w) * F.col(f"{name}_signal") for name, w in WEIGHTS.items()), F.lit(0.0))
    return signals.withColumn("score", F.round(score, 6))
