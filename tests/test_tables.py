"""Table sinks and sources: partition overwrite, schema growth, CSV round trip, compaction."""

import datetime as dt

from pyspark.sql import functions as F

from cinelytics.operators.popularity import content_popularity
from cinelytics.schemas import CONTENT_CATALOG
from cinelytics.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from cinelytics.sources.compaction import compact_table, expected_max_files, file_counts, stored_bytes
from cinelytics.sources.tables import overwrite_partitions, read_merged, read_or_empty, read_table, write_by_day
from helpers import assert_same_rows


def test_overwrite_replaces_only_the_day(spark, sf001, scratch):
    w, c, r = (read_table(spark, sf001, n) for n in ["watch_events", "click_events", "rating_events"])
    path = f"{scratch}/popularity"
    day1, day2 = dt.date(2026, 3, 30), dt.date(2026, 3, 31)
    overwrite_partitions(content_popularity(w, c, r, day1), path, "computed_date")
    overwrite_partitions(content_popularity(w, c, r, day2), path, "computed_date")
    overwrite_partitions(content_popularity(w, c, r, day2), path, "computed_date")
    days = {row["computed_date"]: row["count"] for row in spark.read.parquet(path).groupBy("computed_date").count().collect()}
    n = content_popularity(w, c, r, day1).count()
    assert days == {day1: n, day2: n}


def test_added_columns_are_accepted(spark, sf001, scratch):
    w, c, r = (read_table(spark, sf001, n) for n in ["watch_events", "click_events", "rating_events"])
    path = f"{scratch}/popularity"
    overwrite_partitions(content_popularity(w, c, r, dt.date(2026, 3, 30)), path, "computed_date")
    wider = content_popularity(w, c, r, dt.date(2026, 3, 31)).withColumn("note", F.lit("x"))
    overwrite_partitions(wider, path, "computed_date")
    merged = read_merged(spark, path)
    assert "note" in merged.columns
    assert merged.where(F.col("note").isNull()).count() == content_popularity(w, c, r, dt.date(2026, 3, 30)).count()


def test_missing_table_reads_as_empty(spark, scratch):
    assert read_or_empty(spark, f"{scratch}/nothing", CONTENT_CATALOG).count() == 0


def test_catalog_csv_round_trip_keeps_values(spark, scratch):
    # Made-up titles with commas, quotes, padding, newlines and non-ASCII text.
    rows = [(1, 'Dawn, "Part" 2', "Drama ", "Hindi", "Movie", 2020, 7.5, 100, "A B, C D", "Dir"),
            (2, "  Été à Paris  ", None, "Tamil", "Series", None, None, 40, "X, Y", None),
            (3, "", "Comedy", "Telugu", "Short", 2015, 3.0, 20, "P, Q", "Line\nbreak"),
            (4, "தமிழ் படம்", "Action", "Tamil", "Movie", 2026, 9.5, 180, "M, N", "D")]
    catalog = spark.createDataFrame(rows, CONTENT_CATALOG)
    write_catalog_csv(catalog, f"{scratch}/catalog")
    back = read_catalog_csv(spark, f"{scratch}/catalog")
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(back.collect(), expected)


def test_header_only_csv_gives_no_rows(spark, scratch):
    write_catalog_csv(spark.createDataFrame([], CONTENT_CATALOG), f"{scratch}/empty")
    assert read_catalog_csv(spark, f"{scratch}/empty").count() == 0


def test_compaction_keeps_rows_and_cuts_files(spark, sf01, scratch):
    watch = read_table(spark, sf01, "watch_events")
    src = f"{scratch}/fragmented"
    write_by_day(watch.repartition(40), src, mode="overwrite")
    target_bytes = 64 * 1024
    compact_table(spark, src, f"{scratch}/compacted", target_file_bytes=target_bytes)
    back = spark.read.parquet(f"{scratch}/compacted")
    assert_same_rows(back.drop("ingestion_date").collect(), watch.collect())
    assert back.where(F.col("ingestion_date") != F.to_date("ingestion_time")).count() == 0
    before = {r["ingestion_date"]: r["files"] for r in file_counts(spark, src).collect()}
    after = {r["ingestion_date"]: r["files"] for r in file_counts(spark, f"{scratch}/compacted").collect()}
    day_bytes = stored_bytes(spark, src) / max(1, len(before))
    assert sum(after.values()) < sum(before.values())
    assert all(n <= expected_max_files(int(day_bytes * 3), target_bytes) for n in after.values())


def test_compaction_sizes_each_day_by_its_own_bytes(spark, scratch):
    narrow, wide = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.lit(narrow)).otherwise(F.lit(wide)).alias("day"),
                                    F.when(F.col("id") % 2 == 1, F.concat(F.sha2(F.col("id").cast("string"), 512), F.sha2(F.hex("id"), 512))).alias("pad"))
    rows.repartition(6).write.partitionBy("day").parquet(f"{scratch}/source")
    target = 256 * 1024
    from cinelytics.sources.compaction import stored_bytes_by_partition
    sizes = stored_bytes_by_partition(spark, f"{scratch}/source", "day")
    compact_table(spark, f"{scratch}/source", f"{scratch}/packed", "day", target)
    counts = {str(r["day"]): r["files"] for r in file_counts(spark, f"{scratch}/packed", "day").collect()}
    assert all(counts[day] <= expected_max_files(sizes[day], target) for day in sizes)
    assert counts[str(narrow)] == 1 and counts[str(wide)] > 1
