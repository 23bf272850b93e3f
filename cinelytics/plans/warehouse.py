"""Jobs over the declared tables: fill them from landed events, and report what they hold."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import genres as gn
from cinelytics.operators import interactions as ix
from cinelytics.operators import popularity as pop
from cinelytics.operators import profiles as pf
from cinelytics.operators import recommender as rec
from cinelytics.plans import defaults as d
from cinelytics.plans.inputs import Tables
from cinelytics.session import new_run_dir
from cinelytics.sources.declared import TABLES, DeclaredTables

RAW = ["watch_events", "click_events", "rating_events", "search_events"]


def land(tables: DeclaredTables, source: Tables) -> None:
    """Append the events of a tables folder to the raw tables."""
    for name in RAW:
        tables.append(f"bronze.{name}", source.table(name))


def build(tables: DeclaredTables, catalog: DataFrame, day: dt.date, now: dt.datetime) -> None:
    """Run the feature and aggregate jobs from the stored raw tables, each into its own table."""
    watch, clicks, ratings = (tables.read(f"bronze.{name}") for name in RAW[:3])
    tables.replace("silver.user_content_interactions", ix.build_interactions(watch, clicks, ratings, now))
    tables.replace("silver.user_profiles", pf.build_user_profiles(watch, ratings))
    tables.replace("gold.content_popularity", pop.content_popularity(watch, clicks, ratings, day))
    tables.replace("gold.genre_trends", gn.genre_trends(watch, ratings, catalog, day))


def recommend(tables: DeclaredTables, model_path: str, now: dt.datetime) -> None:
    """Train on the stored interactions, save the model at ``model_path`` and store each user's ten best titles."""
    rows = ix.training_rows(tables.read("silver.user_content_interactions"))
    rec.save_model(rec.fit_als(rows, seed=d.SEED), model_path)
    tables.replace("gold.user_recommendations", rec.recommend_all(rec.load_model(model_path), now, 10))


def contents(tables: DeclaredTables) -> DataFrame:
    """One row per declared table: its columns and how many rows it holds."""
    counts = None
    for name, columns in TABLES.items():
        one = tables.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}".lower()) for f in columns]).alias("column_list"),
            "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def create_tables(spark: SparkSession, tables_dir: str, day: dt.date = d.RUN_DAY, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Declare the tables in a new warehouse, fill them from a tables folder and list what readers find under each name."""
    tables = DeclaredTables(spark, new_run_dir(spark, "declared"), f"w{uuid.uuid4().hex[:10]}_")
    source = Tables(spark, tables_dir)
    tables.declare()
    land(tables, source)
    build(tables, source.catalog, day, now)
    tables.declare()
    return contents(tables)


def fill_warehouse(spark: SparkSession, tables_dir: str, root: str, day: dt.date = d.RUN_DAY, now: dt.datetime = d.RUN_NOW) -> DataFrame:
    """Fill all nine tables of the warehouse at ``root``: land the events, build features and aggregates, train, recommend.

    Events are landed once per call; the other tables are rebuilt from all that has landed.  The model is saved at
    ``root/models/recommender``.
    """
    tables, source = DeclaredTables(spark, root), Tables(spark, tables_dir)
    tables.declare()
    land(tables, source)
    build(tables, source.catalog, day, now)
    recommend(tables, f"{root.rstrip('/')}/models/recommender", now)
    return contents(tables)
