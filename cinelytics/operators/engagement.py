"""Engagement reports: how far viewers get into titles, what searches lead to, who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.times import event_time, utc_day
from cinelytics.operators.asof import asof_latest
from cinelytics.operators.cleansing import WATCH_STATUSES
from cinelytics.operators.serving import DAY_TTL_SECONDS, cut_list, live_posts


def completion_funnel(watch: DataFrame) -> DataFrame:
    """Per title: watch events by playback status, viewers, mean completion, and the share of
    starts that reach completion (NULL when nothing started).  Statuses compare exactly."""
    status = F.col("watch_status")
    counts = [F.count(F.when(status == s, F.lit(1))).alias(s) for s in WATCH_STATUSES]
    other = F.count(F.when(~F.coalesce(status.isin(WATCH_STATUSES), F.lit(False)), F.lit(1))).alias("other_status")
    out = watch.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(
        *counts, other, F.count_distinct("user_id").alias("viewers"),
        F.avg("completion_pct").alias("avg_completion_pct"))
    return out.withColumn("completion_rate",
                          F.when(F.col("started") > 0, F.col("completed") / F.col("started")))


def completion_funnel_by_day(watch: DataFrame) -> DataFrame:
    """Per title and UTC day of event time: the funnel's counts, and how many of the viewers who started that day
    completed the title at or after their first start, on whatever day.

    Rows are summed per viewer and day first, so one very active viewer or title is a few rows afterwards.
    """
    status, at = F.col("watch_status"), F.col("event_ts")
    per_viewer = (watch.withColumn("event_ts", event_time(F.col("timestamp")))
                  .where("content_id IS NOT NULL AND event_ts IS NOT NULL")
                  .groupBy("content_id", "user_id", utc_day(at).alias("event_day")).agg(
                      F.count(F.lit(1)).alias("events"),
                      *[F.count(F.when(status == s, F.lit(1))).alias(s) for s in WATCH_STATUSES],
                      F.sum("completion_pct").alias("pct"), F.count("completion_pct").alias("pct_rows"),
                      F.min(F.when(status == "started", at)).alias("first_start"),
                      F.max(F.when(status == "completed", at)).alias("last_end")))
    ended = F.max("last_end").over(Window.partitionBy("content_id", "user_id"))
    known = F.col("user_id").isNotNull()
    return (per_viewer.withColumn("ended", ended).groupBy("content_id", "event_day").agg(
                *[F.sum(c).alias(c) for c in ("events", *WATCH_STATUSES)],
                F.count("user_id").alias("viewers"),
                F.try_divide(F.sum("pct"), F.sum("pct_rows")).alias("avg_completion_pct"),
                F.count_if(known & F.col("first_start").isNotNull()).alias("starters"),
                F.count_if(known & (F.col("ended") >= F.col("first_start"))).alias("finishers"))
            .withColumn("completion_share", F.try_divide("finishers", "starters")))


def normalized_query(query) -> F.Column:
    """Search text lower-cased, trimmed, with inner runs of white space collapsed."""
    return F.lower(F.trim(F.regexp_replace(query, r"\s+", " ")))


def search_click_through(searches: DataFrame) -> DataFrame:
    """Per normalized search text: searches, searches followed by a click on a result,
    click-through rate, searches with no results, and the mean result count."""
    q = normalized_query(F.col("query"))
    return (searches.select(q.alias("query_text"), "clicked_result_id", "results_count")
            .where(F.col("query_text").isNotNull() & (F.col("query_text") != ""))
            .groupBy("query_text").agg(
                F.count(F.lit(1)).alias("searches"),
                F.count("clicked_result_id").alias("clicks"),
                F.count(F.when(F.col("results_count") == 0, F.lit(1))).alias("zero_result_searches"),
                F.avg("results_count").alias("avg_results"))
            .withColumn("click_through", F.col("clicks") / F.col("searches")))


def weekly_retention(watch: DataFrame) -> DataFrame:
    """Weekly cohorts by first watch week (Monday, UTC event time): for each later week,
    how many of the cohort watched again, and the share of the cohort that is."""
    active = (watch.select("user_id", F.to_date(F.date_trunc("week", event_time(F.col("timestamp")))).alias("week"))
              .where(F.col("user_id").isNotNull() & F.col("week").isNotNull())
              .distinct())
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    offsets = (active.join(first, "user_id")
               .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
                       "user_id")
               .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (offsets.join(cohorts, "cohort_week")
            .select("cohort_week", "week_offset", "active_users", "cohort_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def device_mix_daily(watch: DataFrame) -> DataFrame:
    """Per UTC event day and device (lower-cased, trimmed; NULL kept as its own group): watch
    events, minutes watched, and the device's share of the day's minutes."""
    rows = watch.select(F.to_date(event_time(F.col("timestamp"))).alias("day"),
                        F.lower(F.trim(F.col("device"))).alias("device"), "watch_duration_mins")
    per_device = (rows.where(F.col("day").isNotNull()).groupBy("day", "device")
                  .agg(F.count(F.lit(1)).alias("watch_events"),
                       F.sum("watch_duration_mins").cast("bigint").alias("minutes")))
    day_total = F.sum("minutes").over(Window.partitionBy("day"))
    return per_device.withColumn("minute_share", F.when(day_total > 0, F.col("minutes") / day_total))


def device_families(watch: DataFrame, aliases: DataFrame) -> DataFrame:
    """The daily device mix by family: a device text takes the family that the register gives its spelling.

    Texts are compared in lower case without padding.  Of several entries for a spelling the one with the smallest alias_id
    counts; a text that is not registered is its own family, and NULL devices are one group.
    """
    told = lambda column: F.lower(F.trim(F.col(column)))
    families = aliases.groupBy(told("spelling").alias("device")).agg(F.min_by("family", "alias_id").alias("_family"))
    rows = watch.select(F.to_date(event_time(F.col("timestamp"))).alias("event_day"), told("device").alias("device"), "watch_duration_mins")
    # Reduced per day and device text first, so the register meets few rows.
    per_text = rows.where(F.col("event_day").isNotNull()).groupBy("event_day", "device").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("watch_duration_mins"), F.lit(0)).alias("minutes"))
    mix = (per_text.join(families, "device", "left").groupBy("event_day", F.coalesce("_family", "device").alias("family"))
           .agg(F.sum("events").alias("events"), F.sum("minutes").alias("minutes")))
    day = F.sum("minutes").over(Window.partitionBy("event_day"))
    return mix.withColumn("share", F.when(day != 0, F.col("minutes") / day))


def recommendation_conversion(requests: DataFrame, posts: DataFrame, watch: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per day of request: served lists, titles shown, and how many of them the user went on to click or watch.

    An entry is shown from the request until its list expires.  The latest event before that end tells whether one fell
    in between, so an entry counts once however many events match, and no entry is paired with all of a user's events.
    """
    found = live_posts(requests, posts)
    end = F.col("post.posted_at") + F.expr(f"INTERVAL {DAY_TTL_SECONDS} SECONDS")
    served = found.select("request_id", "user_id", "requested_at", "live", end.alias("ends_at"),
                          F.when(F.col("live"), cut_list(F.col("post.recs"), F.col("top_n"))).alias("shown"))
    entries = served.select("user_id", "requested_at", F.explode("shown").alias("entry"),
                            (F.col("ends_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("last_moment"))
    pair = lambda title: F.when(title.isNotNull(), F.struct(F.col("user_id").cast("int").alias("user_id"), title.cast("int").alias("content_id")))
    followed = entries.select("requested_at", "last_moment", pair(F.col("entry.content_id")).alias("pair"))
    for name, events in (("clicked", clicks), ("watched", watch)):
        times = events.where("user_id IS NOT NULL AND content_id IS NOT NULL").select(
            pair(F.col("content_id")).alias("pair"), event_time(F.col("timestamp")).alias("happened_at")).distinct()
        followed = asof_latest(followed, times, key="pair", left_time="last_moment", right_time="happened_at",
                               right_value=F.col("happened_at"), value_name=name)
    day = F.to_date("requested_at").alias("request_day")
    hit = lambda name: F.count(F.when(F.col(name) >= F.col("requested_at"), 1)).alias(name)
    shown = followed.groupBy(day).agg(F.count(F.lit(1)).alias("shown"), hit("clicked"), hit("watched"))
    asked = served.groupBy(day).agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("live"), 1)).alias("served"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (asked.join(shown, "request_day", "left").select("request_day", "requests", "served", count("shown"), count("clicked"), count("watched"))
            .withColumn("watch_rate", F.when(F.col("shown") > 0, F.col("watched") / F.col("shown"))))


def lookup_sources_daily(served: DataFrame, requests: DataFrame, active_users: DataFrame) -> DataFrame:
    """Per UTC request day: look-ups, answers from the cache and from the fallback list, the
    fallback share, and look-ups by users with no events at all."""
    known = active_users.select("user_id").distinct().withColumn("_known", F.lit(True))
    rows = (served.join(requests.select("request_id", "requested_at"), "request_id")
            .join(known, "user_id", "left")
            .select(F.to_date("requested_at").alias("day"), "source", F.col("_known").isNull().alias("_cold")))
    out = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("source") == "cache", F.lit(1))).alias("from_cache"),
        F.count(F.when(F.col("source") == "fallback_popular", F.lit(1))).alias("from_fallback"),
        F.count(F.when(F.col("_cold"), F.lit(1))).alias("from_users_without_events"))
    return out.withColumn("fallback_share", F.col("from_fallback") / F.col("requests"))
