"""Distributed operators against brute-force Python on small built rows, including ties,
NULLs, repeated rows and a key that holds most of the rows."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from cinelytics.operators.asof import asof_latest
from cinelytics.operators.ranking import rank_rows
from cinelytics.operators.redelivery import drop_redeliveries
from cinelytics.operators.sessions import sessionize
from cinelytics.schemas import TOPIC_MESSAGES

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def test_rank_rows_is_a_gapless_total_order(spark):
    rng = random.Random(7)
    data = [(i, rng.choice([None, "a", "b", "c"]), rng.randint(0, 5), rng.choice([1.0, 2.0, 2.0000000001]))
            for i in range(500)]
    df = spark.createDataFrame(data, "id int, g string, x int, y double").repartition(7)
    ranked = rank_rows(df, [F.col("x").desc(), F.col("y").desc(), F.col("id").asc()], "r", group_by=["g"],
                       partitions=5).collect()
    by_group = {}
    for row in data:
        by_group.setdefault(row[1], []).append(row)
    expected = {}
    for g, rows in by_group.items():
        for pos, r in enumerate(sorted(rows, key=lambda r: (-r[2], -r[3], r[0])), start=1):
            expected[r[0]] = pos
    assert {r["id"]: r["r"] for r in ranked} == expected


def test_rank_rows_without_groups(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "id int, k int")
    got = {r["id"]: r["r"] for r in rank_rows(df, [F.col("k").asc(), F.col("id").desc()], "r").collect()}
    expected = {r[0]: p for p, r in enumerate(sorted([(i, i % 3) for i in range(100)], key=lambda t: (t[1], -t[0])), 1)}
    assert got == expected


def test_asof_latest_matches_brute_force(spark):
    rng = random.Random(3)
    # Key 1 holds most of the rows on both sides.
    lefts = [(i, rng.choice([1, 1, 1, 2, 3, None]), BASE + dt.timedelta(hours=rng.randint(0, 200)))
             for i in range(300)]
    rights = [(j, rng.choice([1, 1, 2, 4]), BASE + dt.timedelta(hours=rng.randint(0, 200)), rng.randint(0, 99))
              for j in range(150)]
    lefts.append((999, 2, None))
    ldf = spark.createDataFrame(lefts, "rid int, k int, t timestamp")
    rdf = spark.createDataFrame(rights, "pid int, k int, t timestamp, v int")
    got = {r["rid"]: r["match"] for r in asof_latest(ldf, rdf, "k", "t", "t", F.struct("pid", "v"),
                                                      right_order=["pid"], bucket_seconds=7 * 3600).collect()}
    for rid, k, t in lefts:
        cands = [r for r in rights if k is not None and t is not None and r[1] == k and r[2] <= t]
        best = max(cands, key=lambda r: (r[2], r[0])) if cands else None
        assert (None if got[rid] is None else (got[rid]["pid"], got[rid]["v"])) == \
            (None if best is None else (best[0], best[3]))


def _sessions_by_hand(events, gap):
    out = {}
    by_user = {}
    for u, t, w in events:
        by_user.setdefault(u, []).append((t, w))
    for u, evs in by_user.items():
        evs.sort()
        start = prev = None
        for t, w in evs:
            if prev is None or (t - prev) > gap:
                start = t
                out[(u, start)] = [t, 0, 0, 0]
            s = out[(u, start)]
            s[0] = t
            s[1] += 1
            s[2] += w
            s[3] += 1 - w
            prev = t
    return {(u, st): (end + gap, n, w, c) for (u, st), (end, n, w, c) in out.items()}


@pytest.mark.parametrize("bucket_minutes", [30, 7, 1])
def test_sessionize_matches_brute_force(spark, bucket_minutes):
    rng = random.Random(11)
    gap = dt.timedelta(minutes=30)
    events = []
    for u in [1, 1, 1, 2, 3]:
        t = BASE
        for _ in range(120):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]))
            events.append((u, t, rng.randint(0, 1)))
    events += events[:20]  # repeated rows count every time
    df = spark.createDataFrame(events, "user_id int, t timestamp, is_watch int")
    got = {(r["user_id"], r["session_start"]): (r["session_end"], r["events"], r["watches"], r["clicks"])
           for r in sessionize(df, 30, bucket_minutes=bucket_minutes).collect()}
    expected = _sessions_by_hand(events, gap)
    norm = {k: v for k, v in expected.items()}
    assert {(u, s.astimezone(UTC).replace(tzinfo=None)): (e.astimezone(UTC).replace(tzinfo=None), n, w, c)
            for (u, s), (e, n, w, c) in norm.items()} == got


def test_drop_redeliveries_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    t = BASE
    for i in range(400):
        t += dt.timedelta(minutes=rng.choice([0, 1, 3, 7, 15, 16]))
        value = rng.choice(["a", "a", "a", "b", "c", None, "A"])
        rows.append((rng.choice(["watch-events", "click-events"]), rng.randint(0, 3), i, t, value))
    df = spark.createDataFrame(rows, TOPIC_MESSAGES)
    got = sorted(r["msg_offset"] for r in drop_redeliveries(df, 15).collect())
    assert got == sorted(r["msg_offset"] for r in drop_redeliveries(df, 15, bucket_minutes=15).collect())
    kept = []
    ordered = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    for i, r in enumerate(ordered):
        if r[4] is None:
            kept.append(r[2])
            continue
        earlier = [e for e in ordered[:i] if e[0] == r[0] and e[4] == r[4] and r[3] - e[3] <= dt.timedelta(minutes=15)]
        if not earlier:
            kept.append(r[2])
    assert got == sorted(kept)


def test_buckets_wider_than_the_gap_are_refused(spark):
    df = spark.createDataFrame([(1, BASE, 1)], "user_id int, t timestamp, is_watch int")
    with pytest.raises(ValueError):
        sessionize(df, 30, bucket_minutes=60)
