"""Genre trends: watches, event rating and audience per catalog genre."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.times import day_start, ts_lit, utc_day
from cinelytics.operators.popularity import accumulate_days

GENRE_COLUMNS = ["genre", "total_watches", "avg_rating", "unique_users", "computed_date"]


def title_genres(catalog: DataFrame) -> DataFrame:
    """(content_id, genre) of the catalog; only these two columns are read from it."""
    return catalog.select(F.col("content_id").cast("int").alias("content_id"), "genre")


def _title_stats(watch: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Per-title sums taken before the catalog join, so the join sees one row per title."""
    null_d = F.lit(None).cast("double")
    w = watch.where(F.col("content_id").isNotNull()).select(
        *keys, F.lit(1).alias("watch_row"), "event_id", "user_id", null_d.alias("rating"))
    r = ratings.where(F.col("content_id").isNotNull()).select(
        *keys, F.lit(0).alias("watch_row"), F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("int").alias("user_id"), "rating")
    return w.unionByName(r).groupBy(*keys).agg(
        F.sum("watch_row").alias("watch_rows"),
        F.count("event_id").alias("watches"),
        F.count("user_id").alias("viewer_events"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"))


def _genre_rows(stats: DataFrame, extra_keys: list[str]) -> DataFrame:
    genre_null = F.col("genre").isNull()
    return stats.where(F.col("watch_rows") > 0).select(
        "genre", *extra_keys,
        F.col("watches").cast("bigint").alias("total_watches"),
        F.when(genre_null, F.lit(0.0)).otherwise(
            F.coalesce(F.col("rating_sum") / F.col("rating_n"), F.lit(0.0))).alias("avg_rating"),
        F.col("viewer_events").cast("bigint").alias("unique_users"))


def genre_trends(watch: DataFrame, ratings: DataFrame, catalog: DataFrame, day: dt.date,
                 distinct_users: bool = False) -> DataFrame:
    """One row per catalog genre with at least one watch.

    Watches and ratings take the genre of their title; NULL or uncatalogued
    titles are dropped and genres compare exactly as stored.  The rating is a
    mean over rating events.  ``unique_users`` counts watch events with a user
    unless ``distinct_users`` asks for distinct viewers.
    """
    per_title = _title_stats(watch, ratings, ["content_id"])
    per_genre = per_title.join(title_genres(catalog), "content_id").groupBy("genre").agg(
        *[F.sum(c).alias(c) for c in ["watch_rows", "watches", "viewer_events", "rating_sum"]],
        F.sum("rating_n").alias("rating_n"))
    out = _genre_rows(per_genre, [])
    if distinct_users:
        viewers = (watch.where(F.col("content_id").isNotNull() & F.col("user_id").isNotNull())
                   .select("content_id", "user_id").distinct()
                   .join(title_genres(catalog), "content_id")
                   .groupBy("genre").agg(F.count_distinct("user_id").alias("_viewers")))
        out = (out.join(viewers, out["genre"].eqNullSafe(viewers["genre"]), "left")
                  .select(out["genre"], "total_watches", "avg_rating",
                          F.coalesce(F.col("_viewers"), F.lit(0)).cast("bigint").alias("unique_users")))
    return out.withColumn("computed_date", F.lit(day).cast("date")).select(*GENRE_COLUMNS)


def genre_history(watch: DataFrame, ratings: DataFrame, catalog: DataFrame,
                  first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily genre-trend snapshots from ``first_day`` to ``last_day``, each over the
    rows that had arrived by the end of that day, against the current catalog."""
    before_end = F.col("ingestion_time") < ts_lit(day_start(last_day + dt.timedelta(days=1)))
    day = F.greatest(utc_day(F.col("ingestion_time")), F.lit(first_day).cast("date"))
    w = watch.where(before_end).withColumn("day", day)
    r = ratings.where(before_end).withColumn("day", day)
    per_title_day = _title_stats(w, r, ["content_id", "day"])
    per_genre_day = per_title_day.join(title_genres(catalog), "content_id").groupBy("genre", "day").agg(
        *[F.sum(c).alias(c) for c in ["watch_rows", "watches", "viewer_events", "rating_sum", "rating_n"]])
    snapshots = accumulate_days(per_genre_day, ["genre"], "day", last_day,
                                ["watch_rows", "watches", "viewer_events", "rating_sum", "rating_n"])
    return _genre_rows(snapshots.withColumnRenamed("day", "computed_date"), ["computed_date"]).select(*GENRE_COLUMNS)


def catalog_genre_counts(catalog: DataFrame) -> DataFrame:
    """Titles per non-NULL genre of the catalog, compared exactly as stored."""
    return (catalog.where(F.col("genre").isNotNull()).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("titles")))


def genre_share(trends: DataFrame) -> DataFrame:
    """Each genre's fraction of all watches in one snapshot; NULL when there are none.

    The total is a scalar subquery, evaluated once and inlined as a value.
    """
    total = trends.select(F.sum("total_watches")).scalar()
    return trends.select(
        "genre", "total_watches",
        F.when(total != 0, F.col("total_watches") / total).alias("share"))


def approx_genre_audience(watch: DataFrame, catalog: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per genre from mergeable HyperLogLog sketches.

    One sketch per title is built with partial aggregation (a hot title never
    gathers its rows in one task), joined to the catalog as one row per title,
    and the title sketches are unioned per genre.  ``lg_config_k=14`` keeps the
    relative error near 1%.
    """
    per_title = (watch.where(F.col("content_id").isNotNull())
                 .groupBy("content_id")
                 .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sketch")))
    return (per_title.join(title_genres(catalog), "content_id")
            .groupBy("genre")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("bigint").alias("viewers")))


def approx_distinct_users(watch: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row: estimated distinct non-NULL watching users (a HyperLogLog sketch)."""
    return watch.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("users"))
