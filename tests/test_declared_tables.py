"""The declared tables: every job's rows read back by name, and declaring again keeps them."""

from pyspark.sql import functions as F

from cinelytics.operators.recommender import load_model
from cinelytics.plans import aggregates, features, warehouse
from cinelytics.sources.declared import TABLES, DeclaredTables
from cinelytics.sources.tables import read_table
from helpers import assert_same_rows


def test_every_table_is_found_by_name(spark, odd):
    got = {r["table_name"]: r for r in warehouse.create_tables(spark, odd).collect()}
    expected = {f"bronze.{name}": read_table(spark, odd, name) for name in warehouse.RAW}
    expected |= {"silver.user_content_interactions": features.build_interactions(spark, odd), "silver.user_profiles": features.build_user_profiles(spark, odd),
                 "gold.content_popularity": aggregates.content_popularity(spark, odd), "gold.genre_trends": aggregates.genre_trends(spark, odd)}
    assert set(got) == set(TABLES) and got["gold.user_recommendations"]["row_count"] == 0
    for name, rows in expected.items():
        assert got[name]["row_count"] == rows.count(), name
        assert got[name]["column_list"] == [f"{n} {t}" for n, t in rows.dtypes], name


def test_warehouse_keeps_rows_and_layout(spark, sf001, scratch):
    warehouse.fill_warehouse(spark, sf001, scratch)
    before = DeclaredTables(spark, scratch)
    # Another prefix stands for a new session that finds the same files.
    again = DeclaredTables(spark, scratch, "again_")
    again.declare()
    for name in TABLES:
        assert again.read(name).count() == before.read(name).count() > 0, name
    assert_same_rows(again.read("bronze.watch_events").collect(), read_table(spark, sf001, "watch_events").collect())
    warehouse.build(again, read_table(spark, sf001, "content_catalog"), warehouse.d.RUN_DAY, warehouse.d.RUN_NOW)
    assert again.read("gold.content_popularity").count() == aggregates.content_popularity(spark, sf001).count()
    assert load_model(f"{scratch}/models/recommender").userFactors.count() == again.read("gold.user_recommendations").count()
    by_user = again.spark.table("again_silver.user_content_interactions").groupBy("user_id").agg(F.count(F.lit(1)))
    assert "Exchange" not in by_user._jdf.queryExecution().executedPlan().toString()
