"""Checking stored events against their value domains, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.times import is_full_iso_timestamp

# Allowed values of the enumerated watch fields, compared exactly.
WATCH_STATUSES = ["started", "paused", "resumed", "completed", "dropped"]
DEVICES = ["mobile", "tv", "laptop", "tablet"]


def _with_problems(events: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Collapse exact repeats (NULLs equal) into ``copies`` and list the broken rules in order.

    Repeats are counted by a hash aggregation with map-side combining, so a
    heavily repeated row never gathers its copies in one task.
    """
    cols = events.columns
    grouped = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return grouped.select(*cols, "copies", problems.alias("problems"))


def cleanse_watch_events(watch: DataFrame) -> DataFrame:
    """Distinct watch rows with ``copies`` and ``problems`` (empty when clean)."""
    c = F.col
    rules = [
        ("null_key", c("user_id").isNull() | c("content_id").isNull()),
        ("bad_status", ~F.coalesce(c("watch_status").isin(WATCH_STATUSES), F.lit(False))),
        ("bad_duration", ~F.coalesce(c("total_duration_mins").between(20, 180)
                                     & c("watch_duration_mins").between(F.lit(1), c("total_duration_mins")),
                                     F.lit(False))),
        ("bad_device", c("device").isNotNull() & ~c("device").isin(DEVICES)),
        ("bad_time", ~is_full_iso_timestamp(c("timestamp"))),
    ]
    return _with_problems(watch, rules)


def cleanse_rating_events(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows with ``copies`` and ``problems``; review text is never checked."""
    c = F.col
    tenths = c("rating") * F.lit(10.0)
    on_step = F.abs(tenths - F.round(tenths)) <= F.lit(1e-9)
    rules = [
        ("null_key", c("user_id").isNull() | c("content_id").isNull()),
        ("bad_rating", ~F.coalesce(c("rating").between(1.0, 5.0) & on_step, F.lit(False))),
        ("bad_time", ~is_full_iso_timestamp(c("timestamp"))),
    ]
    return _with_problems(ratings, rules)


def split_clean(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows once each without the check columns, rows with problems)."""
    clean = checked.where(F.size("problems") == 0).drop("copies", "problems")
    return clean, checked.where(F.size("problems") > 0)
