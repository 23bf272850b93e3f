"""Serving state and look-ups over stored recommendation lists, as table operators.

A look-up service answers one user at a time; these operators answer a whole
frame of requests at once, so they scale with the request log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.times import ts_lit
from cinelytics.operators.asof import asof_latest
from cinelytics.schemas import REC_LIST

DAY_TTL_SECONDS = 86_400


def _ttl(ts: Column, seconds: int) -> Column:
    return ts + F.expr(f"INTERVAL {seconds} SECONDS")


def empty_list() -> Column:
    return F.array().cast(REC_LIST)


def cut_list(recs: Column, n: Column) -> Column:
    """The first ``n`` entries of a list; empty (never NULL) for a missing list or n <= 0."""
    return F.when(recs.isNotNull() & (n > 0), F.slice(recs, 1, F.greatest(n, F.lit(1)))).otherwise(empty_list())


def latest_posts(posts: DataFrame, now: dt.datetime, ttl_seconds: int = DAY_TTL_SECONDS) -> DataFrame:
    """Serving state: each user's latest post at or before ``now`` (by time, then post id).

    The list is kept exactly as posted; a later post replaces an earlier one
    even when it is shorter or empty.
    """
    now_col = ts_lit(now)
    latest = posts.where(F.col("posted_at") <= now_col).groupBy("user_id").agg(
        F.max_by(F.struct("post_id", "recs", "posted_at"), F.struct("posted_at", "post_id")).alias("p"))
    return latest.select(
        "user_id", "p.post_id", "p.recs", "p.posted_at",
        _ttl(F.col("p.posted_at"), ttl_seconds).alias("expires_at"),
        F.size("p.recs").cast("int").alias("entries"),
        (now_col < _ttl(F.col("p.posted_at"), ttl_seconds)).alias("live"))


def publish_lists(current: DataFrame | None, new_lists: DataFrame, now: dt.datetime,
                  ttl_seconds: int = DAY_TTL_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Make freshly generated lists the live entries of their users.

    Returns (published rows of the new lists, the whole new serving state);
    users without a new list keep their earlier entry.
    """
    now_col = ts_lit(now)
    published = new_lists.select(
        "user_id", F.col("recommendations").alias("recs"), now_col.alias("posted_at"),
        _ttl(now_col, ttl_seconds).alias("expires_at"), F.size("recommendations").cast("int").alias("entries"))
    if current is None:
        return published, published
    kept = current.select(*published.columns).join(published.select("user_id"), "user_id", "left_anti")
    return published, kept.unionByName(published)


def _post_as_of(requests: DataFrame, posts: DataFrame) -> DataFrame:
    return asof_latest(requests, posts, key="user_id", left_time="requested_at", right_time="posted_at",
                       right_value=F.struct("recs", "posted_at"), right_order=["post_id"], value_name="post")


def live_posts(requests: DataFrame, posts: DataFrame, ttl_seconds: int = DAY_TTL_SECONDS) -> DataFrame:
    """Each request with the user's latest ``post`` at or before it, and whether that is still ``live``."""
    expires = _ttl(F.col("post.posted_at"), ttl_seconds)
    return _post_as_of(requests, posts).withColumn("live", F.col("post").isNotNull() & (F.col("requested_at") < expires))


def lookup(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Each request answered from the user's latest post at or before it, cut to ``top_n``,
    scores to four places (halves to even); expiry is ignored."""
    found = _post_as_of(requests, posts)
    rounded = F.transform(F.col("post.recs"), lambda e: F.when(e.isNotNull(), F.struct(
        e["content_id"].alias("content_id"), F.bround(e["score"], 4).alias("score"))))
    return found.select("request_id", "user_id", cut_list(rounded, F.col("top_n")).alias("recommendations"))


def popular_fallback(popularity: DataFrame, max_n: Column) -> Column:
    """The most popular titles as one list, as a scalar subquery bounded by ``max_n`` entries."""
    top = popularity.where(F.col("content_id").isNotNull() & (F.col("popularity_rank") <= max_n + 1))
    ordered = F.array_sort(F.collect_list(F.struct("popularity_rank", "content_id", "trend_score")))
    as_recs = F.transform(ordered, lambda e: F.struct(e["content_id"].alias("content_id"),
                                                      e["trend_score"].alias("score")))
    return top.select(F.coalesce(as_recs, empty_list())).scalar()


def serve(requests: DataFrame, posts: DataFrame, popularity: DataFrame,
          ttl_seconds: int = DAY_TTL_SECONDS) -> DataFrame:
    """Serve each request from the live cached list, else from the popular-titles fallback."""
    found, live = live_posts(requests, posts, ttl_seconds), F.col("live")
    fallback = popular_fallback(popularity, requests.select(F.max("top_n")).scalar())
    return found.select(
        "request_id", "user_id",
        F.when(live, F.lit("cache")).otherwise(F.lit("fallback_popular")).alias("source"),
        cut_list(F.when(live, F.col("post.recs")).otherwise(fallback), F.col("top_n")).alias("recommendations"))


def enrich_lists(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per list entry with its 1-based position and the title's catalog fields."""
    entries = posts.select("post_id", "user_id", F.posexplode("recs").alias("pos", "e"))
    names = catalog.select(F.col("content_id").cast("int").alias("_cid"), "content_name", "genre",
                           F.col("avg_rating").alias("catalog_rating"))
    flat = entries.select("post_id", "user_id", (F.col("pos") + 1).cast("int").alias("position"),
                          F.col("e.content_id").alias("content_id"), F.col("e.score").alias("score"))
    return (flat.join(names, flat["content_id"] == names["_cid"], "left")
            .select("post_id", "user_id", "position", "content_id", "score", "content_name", "genre",
                    "catalog_rating"))


def review_lists(lists: DataFrame, catalog: DataFrame, known: DataFrame) -> DataFrame:
    """Generated lists laid out for a look before publishing: one row per entry with the title's name and genre, and whether
    the user has already watched, clicked or rated it (the pairs in ``known``)."""
    flat = lists.select("user_id", F.posexplode("recommendations").alias("pos", "e")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("e.content_id").alias("content_id"), F.col("e.score").alias("score"))
    names = catalog.select(F.col("content_id").cast("int").alias("content_id"), "content_name", "genre")
    pairs = known.select("user_id", "content_id").distinct().withColumn("_known", F.lit(True))
    return (flat.join(pairs, ["user_id", "content_id"], "left").join(names, "content_id", "left").select(
        "user_id", "position", "content_id", "score", "content_name", "genre", F.col("_known").isNotNull().alias("already_seen")))
