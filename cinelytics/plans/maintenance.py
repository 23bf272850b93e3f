"""Table maintenance jobs: the catalog's CSV form, and the removal of users who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import erasure
from cinelytics.operators import interactions as ix
from cinelytics.operators import profiles as pf
from cinelytics.plans import defaults as d
from cinelytics.plans.inputs import Tables
from cinelytics.session import new_run_dir
from cinelytics.sources.catalog_csv import read_catalog_csv, write_catalog_csv

# The catalog as it reads back from CSV: empty text and NULL both read as NULL.
CATALOG_CSV_LOAD_SQL = """
SELECT content_id, nullif(content_name, '') AS content_name, nullif(genre, '') AS genre,
       nullif(language, '') AS language, nullif(content_type, '') AS content_type, release_year, avg_rating,
       duration_mins, nullif("cast", '') AS "cast", nullif(director, '') AS director
FROM content_catalog"""

USER_TABLES = ["watch_events", "click_events", "rating_events", "search_events", "rec_requests", "cache_posts"]


def erase_users(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (1, 3), root: str | None = None) -> DataFrame:
    """Store the event, feature and serving tables without the rows of ``users``, and report what was removed.

    Without a ``root`` a new folder is taken; with one, a run that was stopped can be taken up again.
    """
    t = Tables(spark, tables_dir)
    tables = {name: t.table(name) for name in USER_TABLES}
    tables["interactions"] = ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW)
    tables["user_profiles"] = pf.build_user_profiles(t.watch, t.ratings)
    return erasure.erase_users(spark, tables, list(users), root or new_run_dir(spark, "erased"))


def catalog_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog as headed CSV and load it back with the declared schema."""
    path = f"{new_run_dir(spark, 'catalog-csv')}/content_catalog"
    write_catalog_csv(Tables(spark, tables_dir).catalog, path)
    return read_catalog_csv(spark, path)
