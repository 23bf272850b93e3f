"""Erasing users: exactly their rows go, a stopped run goes on, and a second run finds nothing."""

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import erasure
from cinelytics.plans import features
from cinelytics.plans.maintenance import USER_TABLES, erase_users
from cinelytics.sources.tables import read_table
from helpers import assert_same_rows


def test_only_the_rows_of_the_users_go(spark, odd, scratch):
    got = {r["table_name"]: r for r in erase_users(spark, odd, (3, 1, 1, 987654321), f"{scratch}/a").collect()}
    assert set(got) == {*USER_TABLES, "interactions", "user_profiles"}
    for name in USER_TABLES:
        before = read_table(spark, odd, name)
        kept = before.where("user_id IS NULL OR user_id NOT IN (1, 3)")
        assert_same_rows(read_table(spark, f"{scratch}/a", name).collect(), kept.collect())
        assert tuple(got[name])[1:] == (before.count(), before.count() - kept.count(), kept.count()), name
    pairs = features.build_interactions(spark, odd)
    assert_same_rows(read_table(spark, f"{scratch}/a", "interactions").collect(), pairs.where("user_id NOT IN (1, 3)").collect())
    again = erase_users(spark, f"{scratch}/a", (1, 3), f"{scratch}/b")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0 and again.where("rows_before = rows_after").count() == 8


def test_a_stopped_erasure_goes_on(spark, sf001, scratch, monkeypatch):
    real, calls = erasure.table_path, []

    def stops(root, name):
        calls.append(name)
        if len(calls) == 4:
            raise RuntimeError("stopped for the test")
        return real(root, name)

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "table_path", stops)
        with pytest.raises(RuntimeError):
            erase_users(spark, sf001, (1, 3), scratch)
    assert_same_rows(erase_users(spark, sf001, (1, 3), scratch).collect(), erase_users(spark, sf001, (1, 3), f"{scratch}/whole").collect())
