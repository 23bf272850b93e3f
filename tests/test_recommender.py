"""Recommender invariants: the split, the factors, predictions, lists and metrics."""

import datetime as dt
import math
import random

import pytest

from cinelytics.operators import recommender as rec

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def planted(spark):
    """Two clusters of users who prefer two disjoint sets of titles, plus noise."""
    rng = random.Random(0)
    rows = []
    for u in range(1, 61):
        liked = range(1, 16) if u <= 30 else range(16, 31)
        for c in rng.sample(list(liked), 9):
            rows.append((u, c, float(rng.randint(3, 9))))
    return spark.createDataFrame(rows, "user_id int, content_id int, implicit_score double")


@pytest.fixture(scope="module")
def model(planted):
    return rec.fit_als(planted, seed=42, maxIter=10)


def test_split_is_complete_disjoint_and_repeatable(planted):
    a = rec.split_train_test(planted, 0.8, 42)
    b = rec.split_train_test(planted.repartition(13), 0.8, 42)
    sa = {(r["user_id"], r["content_id"]): r["split"] for r in a.collect()}
    sb = {(r["user_id"], r["content_id"]): r["split"] for r in b.collect()}
    assert sa == sb and len(sa) == planted.count()
    n = len(sa)
    train = sum(1 for v in sa.values() if v == "train")
    assert abs(train - 0.8 * n) <= 3 * math.sqrt(0.16 * n) + 1


def test_factors_and_predictions(model, planted, scratch):
    factors = rec.factors(model).collect()
    assert all(len(r["features"]) == 20 and all(math.isfinite(x) for x in r["features"]) for r in factors)
    assert {r["id"] for r in factors if r["kind"] == "user"} == {r["user_id"] for r in planted.select("user_id").distinct().collect()}
    scored = rec.score_pairs(model, planted).collect()
    uf = {r["id"]: r["features"] for r in model.userFactors.collect()}
    itf = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    for r in scored[:50]:
        assert r["prediction"] == pytest.approx(sum(x * y for x, y in zip(uf[r["user_id"]], itf[r["content_id"]])), rel=1e-6)
    rec.save_model(model, f"{scratch}/m")
    rec.save_model(model, f"{scratch}/m")
    again = rec.score_pairs(rec.load_model(f"{scratch}/m"), planted).collect()
    assert {(r["user_id"], r["content_id"]): r["prediction"] for r in again} == \
        {(r["user_id"], r["content_id"]): r["prediction"] for r in scored}


def test_unseen_ids_are_dropped(model, spark):
    pairs = spark.createDataFrame([(1, 1, 1.0), (999, 1, 1.0), (1, 999, 1.0)], "user_id int, content_id int, implicit_score double")
    assert [(r["user_id"], r["content_id"]) for r in rec.score_pairs(model, pairs).collect()] == [(1, 1)]


def test_rmse_on_fixed_predictions(spark):
    preds = spark.createDataFrame([(1, 1, 2.0, 1.0), (1, 2, 0.0, 2.0)], "user_id int, content_id int, implicit_score double, prediction double")
    row = rec.rmse(preds).first()
    assert row["pairs"] == 2 and row["rmse"] == pytest.approx(math.sqrt(2.5))
    empty = rec.rmse(preds.limit(0)).first()
    assert empty["pairs"] == 0 and empty["rmse"] is None


def test_lists_are_sorted_unique_and_recover_the_clusters(model):
    lists = rec.recommend_all(model, NOW, 10).collect()
    assert len(lists) == 60
    hits = 0
    for r in lists:
        scores = [e["score"] for e in r["recommendations"]]
        ids = [e["content_id"] for e in r["recommendations"]]
        assert scores == sorted(scores, reverse=True) and len(set(ids)) == len(ids) == 10
        liked = set(range(1, 16)) if r["user_id"] <= 30 else set(range(16, 31))
        hits += sum(1 for c in ids[:5] if c in liked)
    assert hits / (60 * 5) > 0.9


def test_unseen_lists_leave_out_seen_titles(model, planted):
    seen = {(r["user_id"], r["content_id"]) for r in planted.collect()}
    lists = rec.recommend_unseen(model, planted, NOW, 10, light_limit=5).collect()
    n_titles = model.itemFactors.count()
    for r in lists:
        ids = [e["content_id"] for e in r["recommendations"]]
        assert not any((r["user_id"], c) in seen for c in ids)
        n_seen = sum(1 for (u, _) in seen if u == r["user_id"])
        assert len(ids) == min(10, n_titles - n_seen)


def test_a_user_who_saw_nearly_everything_deepens_no_list(model, spark, monkeypatch):
    """One user has seen all titles but two; users and titles meet in several parts, none of which lists more than three titles."""
    monkeypatch.setattr(rec, "PART_ROWS", 11)
    titles = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    seen = {(1, c) for c in sorted(titles)[2:]} | {(u, u % 30 + 1) for u in range(2, 61)} | {(999, 1)}
    frame = spark.createDataFrame(sorted(seen) + [(None, 1), (2, None)], "user_id int, content_id int")
    lists = rec.recommend_unseen(model, frame, NOW, 3)
    found = {r["user_id"]: [(e["content_id"], e["score"]) for e in r["recommendations"]] for r in lists.collect()}
    for r in model.userFactors.collect():
        scores = sorted((-sum(x * y for x, y in zip(r["features"], f)), c) for c, f in titles.items() if (r["id"], c) not in seen)[:3]
        assert [c for c, _ in found[r["id"]]] == [c for _, c in scores]
        assert [s for _, s in found[r["id"]]] == pytest.approx([-s for s, _ in scores])
    assert len(found) == 60


def test_effectiveness_by_hand(spark):
    lists = spark.createDataFrame([(1, [(5, 0.9), (6, 0.8), (7, 0.1)]), (2, [(1, 1.0)]), (3, [(9, 1.0)])],
                                  "user_id int, recommendations array<struct<content_id:int,score:double>>")
    relevant = spark.createDataFrame([(1, 6), (1, 8), (2, 2), (4, 1)], "user_id int, content_id int")
    row = rec.effectiveness(lists, relevant, 10).first()
    ndcg1 = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert row["users"] == 2
    assert row["precision_at_10"] == pytest.approx((0.1 + 0.0) / 2)
    assert row["recall_at_10"] == pytest.approx((0.5 + 0.0) / 2)
    assert row["ndcg_at_10"] == pytest.approx(ndcg1 / 2)
