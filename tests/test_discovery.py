"""Similar titles with users who watched nearly everything, the review of generated lists, and event times without seconds."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelytics.functions.times import event_time
from cinelytics.operators.serving import review_lists
from cinelytics.operators.similarity import most_similar, similar_titles
from cinelytics.plans.engagement import SIMILAR_TITLES_SQL
from cinelytics.sources.tables import read_table
from helpers import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("broad_titles", [2, 5, 10_000])
def test_broad_users_do_not_change_the_lists(spark, tmp_path, broad_titles):
    rows = [(u, (u * 7 + k * k) % 60) for u in range(10, 90) for k in range(u % 6)]
    rows += [(1, t) for t in range(80)] + [(2, t) for t in range(0, 80, 2)] + [(3, t) for t in range(70, 90)] + [(None, 1), (4, None), (1, 0)]
    watch = spark.createDataFrame(rows, "user_id int, content_id int")
    watch.write.parquet(f"{tmp_path}/w")
    watch.coalesce(1).write.parquet(f"{tmp_path}/watch")
    sql = SIMILAR_TITLES_SQL.replace("FROM watch_events", f"FROM '{tmp_path}/watch/*.parquet'")
    assert_matches_sql(similar_titles(watch, 10, broad_titles), str(tmp_path), sql)


def test_titles_in_several_parts_give_the_same_lists(spark, tmp_path):
    rows = [(u, (u * u + k * 7) % 90) for u in range(200) for k in range(u % 9)] + [(1, t) for t in range(90)]
    spark.createDataFrame(rows, "user_id int, content_id int").coalesce(1).write.parquet(f"{tmp_path}/watch")
    watch = spark.read.parquet(f"{tmp_path}/watch")
    sql = SIMILAR_TITLES_SQL.replace("FROM watch_events", f"FROM '{tmp_path}/watch/*.parquet'")
    assert_matches_sql(similar_titles(watch, 10, part_viewers=400), str(tmp_path), sql)


def test_a_user_with_very_many_titles_brings_no_pairs_to_a_task():
    """Two users who both saw 3,000 titles make nine million pairs, of which a task returns ten per title."""
    titles = pa.table({"content_id": pa.array(range(3000), pa.int32()), "users": pa.array([[1, 2]] * 3000, pa.list_(pa.int32()))})
    found = most_similar(titles, titles, [], 10)
    assert len(found) == 30_000 and set(found["common_viewers"].to_pylist()) == {2}
    assert found["similar_id"].to_pylist()[:10] == list(range(1, 11))


def test_review_of_generated_lists(spark, sf001):
    lists = spark.createDataFrame([(1, [(5, 0.9), (6, 0.5)]), (2, [])], "user_id int, recommendations array<struct<content_id: int, score: double>>")
    catalog = spark.createDataFrame([(5, "Dawn ", None)], "content_id long, content_name string, genre string")
    known = spark.createDataFrame([(1, 6), (1, 6), (2, 5)], "user_id int, content_id int")
    assert_same_rows(review_lists(lists, catalog, known).collect(), [(1, 1, 5, 0.9, "Dawn ", None, False), (1, 2, 6, 0.5, None, None, True)])


def test_event_times_without_seconds(spark):
    utc = dt.timezone.utc
    cases = {"2026-03-01T10:00Z": 10, "2026-03-01T10:00+05:30": 4.5, "2026-03-01T10:00": 10, "2026-03-01": 0, "2026-03-01T10:00:00-01:00": 11,
             "2026-03-01T10Z": None, "2026-02-30T10:00Z": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", F.unix_micros(event_time(F.col("t"))).alias("at")).collect()
    start = dt.datetime(2026, 3, 1, tzinfo=utc).timestamp()
    assert {r["t"]: None if r["at"] is None else (r["at"] / 1e6 - start) / 3600 for r in rows} == cases
