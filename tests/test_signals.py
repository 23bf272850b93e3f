"""The five-signal score against a plain-Python computation of the same definition."""

import math

import duckdb
import pytest

from cinelytics.plans import features as fe


def test_five_signal_score_by_hand(spark, sf001):
    got = {(r["user_id"], r["content_id"]): r for r in fe.five_signal_score(spark, sf001).collect()}
    con = duckdb.connect()
    pairs = {}

    def pair(u, c):
        return pairs.setdefault((u, c), {"comp": [], "mins": 0.0, "w": False, "clicks": 0, "ratings": [], "s": 0})

    for u, c, comp, mins in con.sql(f"SELECT user_id, content_id, completion_pct, watch_duration_mins FROM "
                                    f"'{sf001}/watch_events.parquet' WHERE user_id IS NOT NULL AND content_id IS NOT NULL").fetchall():
        p = pair(u, c)
        p["w"] = True
        if comp is not None:
            p["comp"].append(comp)
        p["mins"] += mins or 0
    for u, c in con.sql(f"SELECT user_id, content_id FROM '{sf001}/click_events.parquet' "
                        "WHERE user_id IS NOT NULL AND content_id IS NOT NULL").fetchall():
        pair(u, c)["clicks"] += 1
    for u, c, r in con.sql(f"SELECT user_id, content_id, rating FROM '{sf001}/rating_events.parquet' "
                           "WHERE user_id IS NOT NULL AND content_id IS NOT NULL").fetchall():
        p = pair(u, c)
        if r is not None:
            p["ratings"].append(r)
    for u, c in con.sql(f"SELECT user_id, clicked_result_id FROM '{sf001}/search_events.parquet' "
                        "WHERE user_id IS NOT NULL AND clicked_result_id IS NOT NULL").fetchall():
        pair(u, c)["s"] += 1
    top_m = max(math.log1p(p["mins"]) for p in pairs.values() if p["w"])
    top_c = max(math.log1p(p["clicks"]) for p in pairs.values())
    top_s = max(math.log1p(p["s"]) for p in pairs.values())
    assert set(got) == set(pairs)
    for key, p in pairs.items():
        comp = min(max((sum(p["comp"]) / len(p["comp"]) if p["comp"] else 0.0) / 100, 0), 1)
        rating = min(max(((sum(p["ratings"]) / len(p["ratings"]) if p["ratings"] else 1.0) - 1) / 4, 0), 1)
        dur = math.log1p(p["mins"]) / top_m if top_m > 0 else 0.0
        clk = math.log1p(p["clicks"]) / top_c if top_c > 0 else 0.0
        srch = math.log1p(p["s"]) / top_s if top_s > 0 else 0.0
        expected = 1.0 * comp + 0.9 * rating + 0.7 * dur + 0.4 * clk + 0.3 * srch
        assert got[key]["score"] == pytest.approx(expected, abs=2e-6)
        assert 0 <= got[key]["score"] <= 3.3
