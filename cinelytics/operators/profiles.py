"""User profiles: minutes watched, titles seen, rating given, favourite device and genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.scores import activity_score
from cinelytics.functions.times import event_time
from cinelytics.operators.genres import title_genres

PROFILE_COLUMNS = ["user_id", "total_watch_mins", "total_content_seen", "avg_rating_given",
                   "favourite_genre", "favourite_device", "activity_score", "last_active"]


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate picking the value with the highest count; ties go to the smallest value
    by code point, and a NULL value (which counts like any other) comes last."""
    return F.min_by(value, F.struct((-count).alias("c"), value.isNull().alias("n"), value.alias("v")))


def _favourite(rows: DataFrame, column: str) -> DataFrame:
    """Per user, the ``column`` value on most rows: counted per (user, value), then picked per user."""
    counts = rows.groupBy("user_id", column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("user_id").agg(most_frequent(F.col(column), F.col("_n")).alias(f"favourite_{column}"))


def _ratings_by_user(ratings: DataFrame) -> DataFrame:
    return (ratings.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.avg("rating").alias("avg_rating_given")))


def build_user_profiles(watch: DataFrame, ratings: DataFrame, catalog: DataFrame | None = None,
                        distinct_titles: bool = False) -> DataFrame:
    """One row per distinct ``user_id`` of the watch events (NULL is one group).

    Minutes, titles seen and last activity come from one pass grouped by
    (user, device), which also yields the device counts; the favourite device
    is then picked per user by a second, much smaller aggregation.  Without a
    catalog ``favourite_genre`` is the user id as text; with one it is the
    genre on most of the user's catalogued watches.  ``distinct_titles`` counts
    distinct titles instead of watch events.
    """
    by_device = watch.groupBy("user_id", "device").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("watch_duration_mins").alias("_mins"),
        F.count("content_id").alias("_seen"),
        F.max(event_time(F.col("timestamp"))).alias("_last"))
    users = by_device.groupBy("user_id").agg(
        F.sum("_mins").cast("double").alias("total_watch_mins"),
        F.sum("_seen").cast("bigint").alias("total_content_seen"),
        F.max("_last").alias("last_active"),
        most_frequent(F.col("device"), F.col("_n")).alias("favourite_device"))
    users = users.withColumn("favourite_device",
                             F.when(F.col("user_id").isNotNull(), F.col("favourite_device")))

    if distinct_titles or catalog is not None:
        by_title = (watch.where(F.col("content_id").isNotNull())
                    .groupBy("user_id", "content_id").agg(F.count(F.lit(1)).alias("_n")))
    if distinct_titles:
        seen = by_title.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("_distinct"))
        users = (users.join(seen, users["user_id"].eqNullSafe(seen["user_id"]), "left")
                 .select(users["*"], F.coalesce(F.col("_distinct"), F.lit(0)).cast("bigint").alias("_distinct"))
                 .withColumn("total_content_seen", F.col("_distinct")).drop("_distinct"))
    if catalog is not None:
        genre_counts = (by_title.join(title_genres(catalog), "content_id")
                        .groupBy("user_id", "genre").agg(F.sum("_n").alias("_n")))
        fav = genre_counts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            most_frequent(F.col("genre"), F.col("_n")).alias("favourite_genre"))
        users = users.join(fav, "user_id", "left")
    else:
        users = users.withColumn("favourite_genre", F.col("user_id").cast("string"))

    return (users.join(_ratings_by_user(ratings), "user_id", "left")
            .withColumn("activity_score", activity_score(F.col("total_watch_mins")))
            .select(F.col("user_id").cast("int").alias("user_id"), *PROFILE_COLUMNS[1:]))


def most_active_users(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most minutes watched (NULL minutes last, ties by user id)."""
    order = [F.col("total_watch_mins").desc_nulls_last(), F.col("user_id").asc_nulls_last()]
    top = profiles.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "total_watch_mins", "total_content_seen", "avg_rating_given", "activity_score")
