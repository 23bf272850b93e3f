"""Write-side jobs: quarantine and clean tables, daily partitions, history, declared tables, bucketing."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cinelytics.operators import cleansing as cl
from cinelytics.operators import interactions as ix
from cinelytics.plans import defaults as d
from cinelytics.plans import jobs
from cinelytics.plans.inputs import Tables
from cinelytics.sources.tables import read_table


def test_cleanse_splits_every_distinct_row_once(spark, odd, scratch):
    counts = jobs.cleanse_events(spark, odd, scratch)
    checked = cl.cleanse_watch_events(read_table(spark, odd, "watch_events"))
    assert counts["clean_watch_events"] + counts["quarantine_watch_events"] == checked.count()
    clean = spark.read.parquet(f"{scratch}/clean/watch_events")
    assert clean.count() == clean.distinct().count() == counts["clean_watch_events"]
    assert "problems" not in clean.columns
    quarantined = spark.read.parquet(f"{scratch}/quarantine/watch_events")
    assert quarantined.where(F.size("problems") == 0).count() == 0


def test_intake_quarantines_rejected_and_publishes_accepted(spark, odd, scratch):
    counts = jobs.accept_submissions(spark, odd, scratch)
    published = spark.read.text(f"{scratch}/topics/watch-events")
    assert published.count() == counts["published_watch"] > 0
    assert spark.read.parquet(f"{scratch}/quarantine/watch_submissions").count() == counts["rejected_watch"]
    assert jobs.quarantine_messages(spark, odd, f"{scratch}/bad_messages") > 0


def test_daily_aggregates_rerun_replaces_only_that_day(spark, sf001, scratch):
    jobs.daily_aggregates(spark, sf001, scratch, dt.date(2026, 3, 30))
    first = jobs.daily_aggregates(spark, sf001, scratch, dt.date(2026, 3, 31))
    jobs.daily_aggregates(spark, sf001, scratch, dt.date(2026, 3, 31))
    stored = spark.read.parquet(f"{scratch}/content_popularity")
    per_day = {r["computed_date"]: r["count"] for r in stored.groupBy("computed_date").count().collect()}
    assert per_day == {dt.date(2026, 3, 30): first["content_popularity"],
                       dt.date(2026, 3, 31): first["content_popularity"]}


def test_history_reads_one_partition_as_of(spark, sf001, scratch):
    path = f"{scratch}/history"
    jobs.append_interaction_history(spark, sf001, path)
    history = spark.read.parquet(path)
    snapshot = ix.interactions_as_of(history, d.AS_OF)
    assert {r["snapshot_ts"] for r in snapshot.select("snapshot_ts").distinct().collect()} == {
        dt.datetime(2026, 3, 20)}
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_ts" in plan
    assert ix.interactions_as_of(history, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_bucketed_interactions_join_without_shuffle(spark, sf001, scratch):
    t = Tables(spark, sf001)
    matrix = ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW)
    n = jobs.store_interactions(spark, matrix, "bucketed_interactions_test", f"{scratch}/interactions")
    assert n == matrix.count()
    stored = spark.table("bucketed_interactions_test")
    joined = stored.alias("a").join(stored.alias("b"), "user_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_incremental_batch_is_applied_once(spark, sf001, scratch):
    from cinelytics.operators import incremental as inc
    t = Tables(spark, sf001)
    cutoff = d.MERGE_CUTOFF
    old = F.col("ingestion_time") < F.lit(cutoff)
    base = inc.write_state(spark, ix.pair_sums(t.watch.where(old), t.clicks.where(old), t.ratings.where(old)),
                           ["old"], f"{scratch}/v0")
    v1 = inc.apply_batch(spark, base, f"{scratch}/v1", "new", t.watch.where(~old), t.clicks.where(~old),
                         t.ratings.where(~old))
    v2 = inc.apply_batch(spark, v1, f"{scratch}/v2", "new", t.watch.where(~old), t.clicks.where(~old),
                         t.ratings.where(~old))
    assert v2 == v1
    merged = inc.interactions_from_state(spark, v2, d.RUN_NOW)
    full = ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW)
    from helpers import assert_same_rows
    assert_same_rows(merged.collect(), full.select(*merged.columns).collect())


def test_as_of_before_first_refresh_is_empty(spark, sf001):
    from cinelytics.plans import features as fe
    early = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    assert fe.interactions_as_of(spark, sf001, early).count() == 0
    exact = fe.interactions_as_of(spark, sf001, d.REFRESH_TIMES[0])
    assert {r["snapshot_ts"] for r in exact.select("snapshot_ts").distinct().collect()} == {dt.datetime(2026, 3, 10)}


def test_kpi_from_missing_tables_is_zeros(spark, scratch):
    row = jobs.kpi_from_stored(spark, f"{scratch}/nowhere").first()
    assert tuple(row) == (0, 0, 0, 0.0)


def test_top_content_without_catalog_labels_by_id(spark, sf001, scratch):
    import shutil
    from cinelytics.plans import aggregates as ag
    for name in ["watch_events", "click_events", "rating_events"]:
        shutil.copy(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    report = ag.top_content_report(spark, scratch).collect()
    assert report and all(r["label"] == (str(r["content_id"]) if r["content_id"] is not None else None)
                          for r in report)
    assert all(r["content_name"] is None and r["genre"] is None for r in report)


def test_cache_state_goes_to_a_new_location(spark, sf001, scratch):
    n = jobs.fold_cache_posts(spark, sf001, f"{scratch}/cache_state")
    assert spark.read.parquet(f"{scratch}/cache_state").count() == n > 0


def test_merge_new_rows_replaces_the_matrix_once(spark, sf001, scratch):
    from cinelytics.operators import incremental as inc
    t = Tables(spark, sf001)
    old = F.col("ingestion_time") < F.lit(d.MERGE_CUTOFF)
    inc.write_state(spark, ix.pair_sums(t.watch.where(old), t.clicks.where(old), t.ratings.where(old)),
                    ["old"], f"{scratch}/v0")
    n1 = jobs.merge_new_rows(spark, sf001, f"{scratch}/v0", f"{scratch}/v1", d.MERGE_CUTOFF, f"{scratch}/m1")
    n2 = jobs.merge_new_rows(spark, sf001, f"{scratch}/v1", f"{scratch}/v2", d.MERGE_CUTOFF, f"{scratch}/m2")
    full = ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW)
    assert n1 == n2 == full.count()
    from helpers import assert_same_rows
    assert_same_rows(spark.read.parquet(f"{scratch}/m2").collect(), full.collect())


def test_model_saved_at_callers_path_and_lists_replaced(spark, sf01, scratch):
    path = f"{scratch}/model"
    first = jobs.train_and_save(spark, sf01, path).first()
    again = jobs.train_and_save(spark, sf01, path).first()
    assert first["train_rows"] + first["test_rows"] == fe_training_count(spark, sf01)
    assert first["rmse"] == pytest.approx(again["rmse"])
    n = jobs.store_recommendations(spark, path, f"{scratch}/recs")
    assert n == spark.read.parquet(f"{scratch}/recs").count() == first_train_users(spark, sf01)


def fe_training_count(spark, folder):
    from cinelytics.plans import features as fe
    return fe.training_rows(spark, folder).count()


def first_train_users(spark, folder):
    from cinelytics.plans import model
    split = model.split_train_test(spark, folder)
    return split.where(F.col("split") == "train").select("user_id").distinct().count()
