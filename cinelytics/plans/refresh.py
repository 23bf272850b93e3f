"""The whole refresh as one entry point: land the backlog, rebuild features and daily
aggregates, train, recommend, and compact the raw tables.

A warehouse folder holds every table:

    raw/<table>/history   batch-loaded events, partitioned by ingestion_date
    raw/<table>/landed    the ingest stream's sink (its own commit log), same layout
    catalog               the title catalog
    features/interactions, features/user_profiles
    aggregates/content_popularity, aggregates/genre_trends   (partitioned by computed_date)
    models/als, serving/user_recommendations, compacted/<table>/<run>
    checkpoints/...

Steps run in order and the first failure stops the run.  A rerun lands
nothing twice (stream checkpoints) and replaces only the run day's partitions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics import schemas
from cinelytics.operators import genres as gn
from cinelytics.operators import interactions as ix
from cinelytics.operators import popularity as pop
from cinelytics.operators import profiles as pf
from cinelytics.operators import recommender as rec
from cinelytics.session import use_utc
from cinelytics.sources.compaction import DEFAULT_TARGET_BYTES, compact_rows, stored_bytes
from cinelytics.sources.tables import (overwrite_partitions, read_or_empty, replace_table, with_ingestion_date,
                                       write_bucketed, write_by_day)
from cinelytics.streaming.ingest import ingest_all

RAW_TABLES = ["watch_events", "click_events", "rating_events", "search_events"]

# Pointer versions of a raw table: where each day moved out of the bulk history is packed, and the
# newest landed arrival (epoch microseconds) folded into the history.
POINTER = T.StructType([T.StructField("version", T.LongType()), T.StructField("ingestion_date", T.DateType()),
                        T.StructField("location", T.StringType()), T.StructField("landed_after_us", T.LongType())])


class Warehouse:
    """Paths and readers of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        use_utc(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def pointer(self, table: str) -> tuple[dict[dt.date, str], int | None]:
        """The newest compaction pointer of a raw table: the packed location of every day moved
        out of the bulk history, and the newest landed arrival folded in (epoch microseconds).

        One row per moved day, so it is collected; ({}, None) before any compaction.
        """
        versions = read_or_empty(self.spark, self.path("pointers", table), POINTER)
        latest = versions.select(F.max("version")).first()[0]
        if latest is None:
            return {}, None
        rows = versions.where(F.col("version") == latest).collect()
        return {r["ingestion_date"]: r["location"] for r in rows}, rows[0]["landed_after_us"]

    def _history(self, table: str, days: list[dt.date] | None = None) -> DataFrame:
        """History rows (with ``ingestion_date``): bulk-loaded days not moved, plus moved days read
        from their packed locations.  ``days`` restricts both to those days."""
        schema = schemas.TABLE_SCHEMAS[table]
        moved, _ = self.pointer(table)
        bulk = read_or_empty(self.spark, self.path("raw", table, "history"), with_day(schema))
        if moved:
            bulk = bulk.where(~F.col("ingestion_date").isin(list(moved)))
        if days is not None:
            bulk = bulk.where(F.col("ingestion_date").isin(days))
        wanted = [loc for day, loc in moved.items() if days is None or day in days]
        if not wanted:
            return bulk.select(*schema.names, "ingestion_date")
        packed = with_ingestion_date(self.spark.read.schema(schema).parquet(*wanted).select(*schema.names))
        return bulk.select(*schema.names, "ingestion_date").unionByName(packed)

    def _landed(self, table: str) -> DataFrame:
        """Landed rows (with ``ingestion_date``) not yet folded into the history."""
        schema = schemas.TABLE_SCHEMAS[table]
        landed = read_or_empty(self.spark, self.path("raw", table, "landed"), with_day(schema))
        _, after = self.pointer(table)
        if after is not None:
            landed = landed.where(F.unix_micros("ingestion_time") > F.lit(after))
        return landed.select(*schema.names, "ingestion_date")

    def raw(self, table: str) -> DataFrame:
        """All rows of a raw table: its history (bulk or packed by day) plus the rows landed since."""
        names = schemas.TABLE_SCHEMAS[table].names
        return self._history(table).select(*names).unionByName(self._landed(table).select(*names))

    def raw_days(self, table: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """Rows of a raw table that arrived on UTC days ``first_day`` to ``last_day``.

        Bulk history and the sink are filtered on their partition column and packed days are
        chosen by the pointer, so only those days' files are listed and read.
        """
        names = schemas.TABLE_SCHEMAS[table].names
        days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
        in_range = F.col("ingestion_date").between(F.lit(first_day), F.lit(last_day))
        return (self._history(table, days).where(in_range).select(*names)
                .unionByName(self._landed(table).where(in_range).select(*names)))

    def compact_raw(self, table: str, target_file_bytes: int = DEFAULT_TARGET_BYTES) -> list[dt.date]:
        """Fold newly landed rows into the history, rewriting only the days they arrived on.

        Each touched day (its earlier history rows plus its new landed rows) is packed into a new
        location, and a new pointer version switches readers to it; other days are not touched and
        the stream sink's folder is only read.  The cutoff (newest landed arrival folded) is fixed
        once, so rows landing meanwhile stay with the sink.  Returns the rewritten days.
        """
        moved, after = self.pointer(table)
        landed = self._landed(table)
        newest = landed.select(F.max(F.unix_micros("ingestion_time"))).first()[0]
        if newest is None:
            return []
        fresh = landed.where(F.unix_micros("ingestion_time") <= F.lit(newest))
        days = sorted(r[0] for r in fresh.select("ingestion_date").distinct().collect())
        rows = self._history(table, days).unionByName(fresh)
        target = self.path("compacted", table, uuid.uuid4().hex[:12])
        compact_rows(self.spark, rows, target, bytes_per_row=self._bytes_per_row(table),
                     target_file_bytes=target_file_bytes)
        moved.update({day: f"{target}/ingestion_date={day.isoformat()}" for day in days})
        version = time.time_ns()
        self.spark.createDataFrame([(version, day, loc, newest) for day, loc in moved.items()], POINTER) \
            .write.mode("append").parquet(self.path("pointers", table))
        return days

    def _bytes_per_row(self, table: str) -> float:
        """Average stored bytes of a landed row (the sink's file listing and row count); small
        sink files compress less well, so this errs toward more, smaller packed files."""
        landed = self.path("raw", table, "landed")
        rows = read_or_empty(self.spark, landed, with_day(schemas.TABLE_SCHEMAS[table])).count()
        return stored_bytes(self.spark, landed) / rows if rows else 0.0

    def load_history(self, table: str, rows: DataFrame) -> None:
        """Append batch-loaded events to a raw table's history part."""
        write_by_day(rows.select(*schemas.TABLE_SCHEMAS[table].names), self.path("raw", table, "history"))

    def catalog(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("catalog"), schemas.CONTENT_CATALOG)


def with_day(schema: T.StructType) -> T.StructType:
    """A raw table's schema with its ``ingestion_date`` partition column."""
    return T.StructType(list(schema.fields) + [T.StructField("ingestion_date", T.DateType())])


def replay_interactions(spark: SparkSession, warehouse_root: str, first_day: dt.date, last_day: dt.date,
                        now: dt.datetime) -> DataFrame:
    """Rebuild the interaction matrix from the events that arrived on a range of ingestion days,
    reading only those days' partitions of the raw tables."""
    wh = Warehouse(spark, warehouse_root)
    return ix.build_interactions(wh.raw_days("watch_events", first_day, last_day),
                                 wh.raw_days("click_events", first_day, last_day),
                                 wh.raw_days("rating_events", first_day, last_day), now)


def refresh_all(spark: SparkSession, warehouse_root: str, messages: DataFrame, day: dt.date,
                now: dt.datetime, seed: int = 42) -> DataFrame:
    """Run every step of the refresh and report the row count of each written table."""
    wh = Warehouse(spark, warehouse_root)
    counts: dict[str, int] = {}

    # 1. Land the backlog of the four topics (bounded; resumes from checkpoints).
    ingest_all(spark, messages, wh.path("raw"), wh.path("checkpoints", "ingest"),
               target_pattern="{root}/{table}/landed")
    for table in RAW_TABLES:
        counts[table] = int(wh.raw(table).select(F.count(F.lit(1))).first()[0])

    watch, clicks, ratings = wh.raw("watch_events"), wh.raw("click_events"), wh.raw("rating_events")
    catalog = wh.catalog()

    # 2. Features and daily aggregates.
    interactions = ix.build_interactions(watch, clicks, ratings, now)
    table = f"interactions_{hashlib.sha1(wh.root.encode()).hexdigest()[:12]}"
    write_bucketed(interactions, spark, table, wh.path("features", "interactions"), "user_id", 20)
    replace_table(pf.build_user_profiles(watch, ratings), wh.path("features", "user_profiles"))
    overwrite_partitions(pop.content_popularity(watch, clicks, ratings, day),
                         wh.path("aggregates", "content_popularity"), "computed_date")
    overwrite_partitions(gn.genre_trends(watch, ratings, catalog, day), wh.path("aggregates", "genre_trends"),
                         "computed_date")
    # Row counts are read back from the stored tables (Parquet footers), not recomputed.
    counts["interactions"] = spark.read.parquet(wh.path("features", "interactions")).count()
    counts["user_profiles"] = spark.read.parquet(wh.path("features", "user_profiles")).count()
    for name in ["content_popularity", "genre_trends"]:
        stored = spark.read.option("mergeSchema", "true").parquet(wh.path("aggregates", name))
        counts[name] = int(stored.select(F.count(F.lit(1))).first()[0])

    # 3. Train on the stored matrix, save the model, and replace the recommendation table.
    stored = spark.read.parquet(wh.path("features", "interactions"))
    split = rec.split_train_test(ix.training_rows(stored), 0.8, seed)
    model = rec.fit_als(split.where(F.col("split") == "train"), seed=seed)
    rec.save_model(model, wh.path("models", "als"))
    replace_table(rec.recommend_all(rec.load_model(wh.path("models", "als")), now, 10),
                  wh.path("serving", "user_recommendations"))

    # 4. Compact the raw tables last: each is packed into a new history location and readers
    #    switch to it through the table's pointer; the stream sinks' folders are never rewritten.
    for table in RAW_TABLES:
        wh.compact_raw(table)

    order = RAW_TABLES + ["interactions", "user_profiles", "content_popularity", "genre_trends"]
    return spark.createDataFrame([(k, counts[k]) for k in order], "output string, rows bigint")
