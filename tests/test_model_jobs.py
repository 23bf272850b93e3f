"""Jobs without a reference SQL statement: estimates within their error, model laws, serving state."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import serving as sv
from cinelytics.plans import aggregates as ag
from cinelytics.plans import model
from cinelytics.plans import features as fe

UTC = dt.timezone.utc


def _allowed(exact):
    return 5 if exact < 50 else 0.10 * exact


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximate_audiences_are_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    exact_users = con.sql(f"SELECT count(DISTINCT user_id) FROM '{path}/watch_events.parquet'").fetchall()[0][0]
    got = ag.approx_kpi_users(spark, path).first()["users"]
    assert abs(got - exact_users) <= _allowed(exact_users)
    exact = dict(con.sql(
        f"SELECT c.genre, count(DISTINCT w.user_id) FROM '{path}/watch_events.parquet' w "
        f"JOIN '{path}/content_catalog.parquet' c ON w.content_id = c.content_id GROUP BY c.genre").fetchall())
    estimates = {r["genre"]: r["viewers"] for r in ag.approx_genre_audience(spark, path).collect()}
    assert set(estimates) == set(exact)
    for genre, n in exact.items():
        assert abs(estimates[genre] - n) <= _allowed(n)


def test_full_refit_covers_exactly_the_training_ids(spark, sf001):
    factors = model.train_recommender_full(spark, sf001).collect()
    rows = fe.training_rows(spark, sf001).collect()
    assert {r["id"] for r in factors if r["kind"] == "user"} == {r["user_id"] for r in rows}
    assert {r["id"] for r in factors if r["kind"] == "title"} == {r["content_id"] for r in rows}
    again = {(r["kind"], r["id"]): r["features"] for r in model.train_recommender_full(spark, sf001).collect()}
    assert again == {(r["kind"], r["id"]): r["features"] for r in factors}


def test_one_list_per_trained_user(spark, sf01):
    lists = model.generate_recommendations(spark, sf01)
    split = model.split_train_test(spark, sf01)
    train_users = {r["user_id"] for r in split.where(F.col("split") == "train").select("user_id").distinct().collect()}
    got = [r["user_id"] for r in lists.select("user_id").collect()]
    assert sorted(got) == sorted(train_users)
    report = model.train_recommender(spark, sf01).first()
    assert report["train_rows"] + report["test_rows"] == split.count()
    assert report["scored_rows"] == model.holdout_rmse(spark, sf01).first()["pairs"]


def test_publishing_keeps_users_without_a_new_list(spark):
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    earlier = dt.datetime(2026, 3, 30, tzinfo=UTC)
    schema = "user_id int, recs array<struct<content_id:int,score:double>>, posted_at timestamp, " \
             "expires_at timestamp, entries int"
    current = spark.createDataFrame([(1, [(5, 1.0)], earlier, earlier, 1), (2, [(6, 1.0)], earlier, earlier, 1)], schema)
    new = spark.createDataFrame([(2, [(7, 2.0), (8, 1.0)]), (3, [])],
                                "user_id int, recommendations array<struct<content_id:int,score:double>>")
    published, state = sv.publish_lists(current, new, now)
    assert sorted(r["user_id"] for r in published.collect()) == [2, 3]
    rows = {r["user_id"]: r for r in state.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["recs"][0]["content_id"] == 5
    assert rows[2]["entries"] == 2 and rows[3]["entries"] == 0
    assert rows[2]["expires_at"] == dt.datetime(2026, 4, 2)
