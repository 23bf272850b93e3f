"""Write-side jobs: each computes a result and stores it where later jobs and readers expect it.

Every function returns the row counts it wrote, read back from what was stored (Parquet answers
a count from file footers), so no output is computed twice just to be counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics import schemas
from cinelytics.functions.times import ts_lit
from cinelytics.operators import cleansing as cl
from cinelytics.operators import genres as gn
from cinelytics.operators import incremental as inc
from cinelytics.operators import interactions as ix
from cinelytics.operators import messages as msg
from cinelytics.operators import popularity as pop
from cinelytics.operators import recommender as rec
from cinelytics.operators import reports as rp
from cinelytics.operators import serving as sv
from cinelytics.operators.popularity import POPULARITY_COLUMNS
from cinelytics.operators import submissions as sub
from cinelytics.plans import defaults as d
from cinelytics.plans.inputs import Tables
from cinelytics.sources.tables import overwrite_partitions, read_or_empty, replace_table, write_bucketed

PROFILES_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("total_watch_mins", T.DoubleType()),
    T.StructField("total_content_seen", T.LongType()), T.StructField("avg_rating_given", T.DoubleType()),
    T.StructField("favourite_genre", T.StringType()), T.StructField("favourite_device", T.StringType()),
    T.StructField("activity_score", T.DoubleType()), T.StructField("last_active", T.TimestampType())])
POPULARITY_SCHEMA = T.StructType([
    T.StructField("content_id", T.IntegerType()), T.StructField("total_watches", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()), T.StructField("total_clicks", T.LongType()),
    T.StructField("popularity_rank", T.IntegerType()), T.StructField("trend_score", T.DoubleType()),
    T.StructField("computed_date", T.DateType())])


def written(df: DataFrame, write, stored) -> int:
    """Run ``write(df)``, then count the rows ``stored()`` reads back from where they were written."""
    write(df)
    return stored().count()


def cleanse_events(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, int]:
    """Split stored watch and rating events into clean tables (each distinct row once) and
    quarantine tables (with their problems)."""
    t = Tables(spark, tables_dir)
    counts = {}
    for name, checked in [("watch_events", cl.cleanse_watch_events(t.watch)),
                          ("rating_events", cl.cleanse_rating_events(t.ratings))]:
        checked = checked.persist()
        clean, quarantined = cl.split_clean(checked)
        clean_path, quarantine_path = f"{out_root}/clean/{name}", f"{out_root}/quarantine/{name}"
        counts[f"clean_{name}"] = written(clean, lambda df: replace_table(df, clean_path),
                                          lambda: spark.read.parquet(clean_path))
        counts[f"quarantine_{name}"] = written(quarantined, lambda df: replace_table(df, quarantine_path),
                                               lambda: spark.read.parquet(quarantine_path))
        checked.unpersist()
    return counts


def quarantine_messages(spark: SparkSession, tables_dir: str, out_path: str) -> int:
    """Store the backlog messages that do not decode cleanly, with their reasons."""
    bad = msg.undecodable_messages(Tables(spark, tables_dir).messages)
    return written(bad, lambda df: replace_table(df, out_path), lambda: spark.read.parquet(out_path))


def accept_submissions(spark: SparkSession, tables_dir: str, out_root: str) -> dict[str, int]:
    """Validate posted bodies, quarantine rejected requests and publish accepted ones as messages."""
    requests = Tables(spark, tables_dir).table("api_submissions")
    counts = {}
    for kind, validate, encode in [("watch", sub.validate_watch_submissions, sub.encode_watch_submissions),
                                   ("rating", sub.validate_rating_submissions, sub.encode_rating_submissions)]:
        validated = validate(requests).persist()
        rejected_path = f"{out_root}/quarantine/{kind}_submissions"
        counts[f"rejected_{kind}"] = written(
            validated.where(~F.col("accepted")).select("request_id", "received_at", "errors"),
            lambda df: replace_table(df, rejected_path), lambda: spark.read.parquet(rejected_path))
        encoded = encode(validated)
        counts[f"published_{kind}"] = written(
            encoded, lambda df, k=kind: sub.publish(df, f"{out_root}/topics/{k}-events"), lambda: encoded)
        validated.unpersist()
    return counts


def daily_aggregates(spark: SparkSession, tables_dir: str, out_root: str, day: dt.date = d.RUN_DAY) -> dict[str, int]:
    """Write the day's popularity and genre partitions, replacing only that day."""
    t = Tables(spark, tables_dir)
    counts = {}
    for name, df in [("content_popularity", pop.content_popularity(t.watch, t.clicks, t.ratings, day)),
                     ("genre_trends", gn.genre_trends(t.watch, t.ratings, t.catalog, day))]:
        path = f"{out_root}/{name}"
        counts[name] = written(df, lambda frame, p=path: overwrite_partitions(frame, p, "computed_date"),
                               lambda p=path: spark.read.parquet(p).where(F.col("computed_date") == F.lit(day)))
    return counts


def backfill_daily_aggregates(spark: SparkSession, tables_dir: str, out_root: str,
                              first_day: dt.date = d.HISTORY_FIRST_DAY,
                              last_day: dt.date = d.HISTORY_LAST_DAY) -> dict[str, int]:
    """Rebuild every day's popularity and genre partitions in the range, in one pass each."""
    t = Tables(spark, tables_dir)
    in_range = F.col("computed_date").between(F.lit(first_day), F.lit(last_day))
    counts = {}
    for name, df in [("content_popularity", pop.popularity_history(t.watch, t.clicks, t.ratings, first_day, last_day)),
                     ("genre_trends", gn.genre_history(t.watch, t.ratings, t.catalog, first_day, last_day))]:
        path = f"{out_root}/{name}"
        counts[name] = written(df, lambda frame, p=path: overwrite_partitions(frame, p, "computed_date"),
                               lambda p=path: spark.read.parquet(p).where(in_range))
    return counts


def append_interaction_history(spark: SparkSession, tables_dir: str, history_path: str,
                               refresh_times: list[dt.datetime] | None = None) -> int:
    """Store the matrix of each refresh as its own ``snapshot_ts`` partition of the history table."""
    t = Tables(spark, tables_dir)
    times = refresh_times or d.REFRESH_TIMES
    history = ix.interactions_history(t.watch, t.clicks, t.ratings, times)
    return written(history, lambda df: overwrite_partitions(df, history_path, "snapshot_ts"),
                   lambda: spark.read.parquet(history_path).where(F.col("snapshot_ts").isin([ts_lit(x) for x in times])))


def store_interactions(spark: SparkSession, interactions: DataFrame, table: str, path: str) -> int:
    """Replace the interaction table, hash-bucketed by user into 20 buckets."""
    return written(interactions, lambda df: write_bucketed(df, spark, table, path, key="user_id", buckets=20),
                   lambda: spark.table(table))


def kpi_from_stored(spark: SparkSession, warehouse_root: str, day: dt.date = d.RUN_DAY) -> DataFrame:
    """The headline row from the stored profiles, popularity and catalog of a warehouse.

    A table that does not exist yet reads as empty and gives zeros.
    """
    root = warehouse_root.rstrip("/")
    profiles = read_or_empty(spark, f"{root}/features/user_profiles", PROFILES_SCHEMA)
    popularity = read_or_empty(spark, f"{root}/aggregates/content_popularity", POPULARITY_SCHEMA)
    catalog = read_or_empty(spark, f"{root}/catalog", schemas.CONTENT_CATALOG)
    return rp.kpi_summary(profiles, catalog, popularity.where(F.col("computed_date") == F.lit(day))
                          .select(*POPULARITY_COLUMNS))


def fold_cache_posts(spark: SparkSession, tables_dir: str, out_path: str, now: dt.datetime = d.CACHE_NOW) -> int:
    """Write the serving state folded from posted lists to ``out_path`` (a new location)."""
    state = sv.latest_posts(Tables(spark, tables_dir).table("cache_posts"), now)
    return written(state, lambda df: replace_table(df, out_path), lambda: spark.read.parquet(out_path))


def merge_new_rows(spark: SparkSession, tables_dir: str, state_path: str, new_state_path: str, since: dt.datetime,
                   interactions_path: str, now: dt.datetime = d.RUN_NOW) -> int:
    """Upsert the rows that landed at or after ``since`` into the per-pair state and replace the
    interaction table with the merged matrix.  A batch already applied is not counted again."""
    t = Tables(spark, tables_dir)
    new = F.col("ingestion_time") >= ts_lit(since)
    current = inc.apply_batch(spark, state_path, new_state_path, f"from:{since.isoformat()}",
                              t.watch.where(new), t.clicks.where(new), t.ratings.where(new))
    return written(inc.interactions_from_state(spark, current, now), lambda df: replace_table(df, interactions_path),
                   lambda: spark.read.parquet(interactions_path))


def train_and_save(spark: SparkSession, tables_dir: str, model_path: str, seed: int = d.SEED) -> DataFrame:
    """Fit the recommender on the 'train' part, save it at ``model_path`` (replacing an earlier
    model), and report part sizes and the hold-out error of the saved model."""
    t = Tables(spark, tables_dir)
    split = rec.split_train_test(ix.training_rows(ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW)),
                                 0.8, seed)
    rec.save_model(rec.fit_als(split.where(F.col("split") == "train"), seed=seed), model_path)
    test = split.where(F.col("split") == "test").select("user_id", "content_id", "implicit_score")
    scored = rec.rmse(rec.score_pairs(rec.load_model(model_path), test))
    sizes = split.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                      F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    return sizes.select("train_rows", "test_rows", scored.select("pairs").scalar().alias("scored_rows"),
                        scored.select("rmse").scalar().alias("rmse"))


def store_recommendations(spark: SparkSession, model_path: str, table_path: str,
                          now: dt.datetime = d.RUN_NOW, n: int = 10) -> int:
    """Replace the recommendation table with every trained user's top ``n`` list from the saved model."""
    return written(rec.recommend_all(rec.load_model(model_path), now, n), lambda df: replace_table(df, table_path),
                   lambda: spark.read.parquet(table_path))
