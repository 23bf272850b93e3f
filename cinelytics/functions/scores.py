"""Scores and derived metrics as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance that turns floating-point near-halves into halves before rounding half up.
HALF_NUDGE = 1e-9


def round_half_up(x: Column, places: int) -> Column:
    """Round half up, counting values within 1e-9 of a half as the half."""
    return F.round(x + F.lit(HALF_NUDGE), places)


def implicit_score(watch_count: Column, avg_completion_pct: Column, click_count: Column,
                   explicit_rating: Column, missing: str = "null") -> Column:
    """Preference strength of a user-title pair.

    ``2*watches + completion/20 + 0.5*clicks + rating`` to three places.  With
    ``missing="null"`` a pair lacking a watch, a completion or a click scores
    NULL (only the rating defaults to 0); ``missing="zero"`` counts every absent
    signal as 0 so every pair scores.
    """
    if missing not in ("null", "zero"):
        raise ValueError("missing must be 'null' or 'zero'")
    wc, cp, cc = watch_count.cast("double"), avg_completion_pct, click_count.cast("double")
    if missing == "zero":
        wc, cp, cc = F.coalesce(wc, F.lit(0.0)), F.coalesce(cp, F.lit(0.0)), F.coalesce(cc, F.lit(0.0))
    raw = (F.lit(2.0) * wc + cp / F.lit(20.0) + F.lit(0.5) * cc
           + F.coalesce(explicit_rating, F.lit(0.0)))
    return round_half_up(raw, 3)


def trend_score(total_watches: Column, avg_rating: Column, total_clicks: Column) -> Column:
    """``0.5*watches + 10*rating + 0.3*clicks``, unrounded and with no time decay."""
    return (F.lit(0.5) * total_watches.cast("double") + F.lit(10.0) * avg_rating
            + F.lit(0.3) * total_clicks.cast("double"))


def activity_score(total_watch_mins: Column) -> Column:
    """Hours watched to two places, halves up."""
    return F.round(total_watch_mins / F.lit(60.0), 2)


def completion_pct(watched: Column, total: Column) -> Column:
    """Percentage watched to two places, halves to even; a zero length counts as 1, never capped."""
    return F.bround(watched.cast("double") / F.greatest(total, F.lit(1)).cast("double") * F.lit(100.0), 2)
