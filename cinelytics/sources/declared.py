"""The declared tables: one place that says where each stored table lies, and the only way in and out of it.

Jobs write to a table by its name and readers find it by its name.  Raw tables are partitioned by UTC ingestion day,
daily aggregates by ``computed_date``, and the interactions are bucketed by user, so later joins on the user need no
shuffle.  New partitions are registered with the write that adds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics import schemas
from cinelytics.functions.times import utc_day

BUCKETS = 20
BY_DAY = "ingestion_date"
TABLES = {
    "bronze.watch_events": schemas.WATCH_EVENTS,
    "bronze.click_events": schemas.CLICK_EVENTS,
    "bronze.rating_events": schemas.RATING_EVENTS,
    "bronze.search_events": schemas.SEARCH_EVENTS,
    "silver.user_content_interactions": schemas.INTERACTIONS,
    "silver.user_profiles": schemas.USER_PROFILES,
    "gold.user_recommendations": schemas.USER_RECOMMENDATIONS,
    "gold.content_popularity": schemas.CONTENT_POPULARITY,
    "gold.genre_trends": schemas.GENRE_TRENDS,
}
DAILY = {"gold.content_popularity", "gold.genre_trends"}
BY_USER = "silver.user_content_interactions"


@dataclass(frozen=True)
class DeclaredTables:
    """The nine tables below ``root``.  ``prefix`` sets the namespaces of several warehouses of one session apart."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def declare(self) -> list[str]:
        """Create what is missing; tables that exist, or whose files do, keep their rows.  Returns the names."""
        for name, columns in TABLES.items():
            space, table = name.split(".")
            place = f"{self.root.rstrip('/')}/{space}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{space} LOCATION '{place}'")
            listed = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in columns])
            by = BY_DAY if space == "bronze" else "computed_date" if name in DAILY else None
            layout = (f"PARTITIONED BY ({by})" if by else
                      f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {BUCKETS} BUCKETS" if name == BY_USER else "")
            extra = f", {BY_DAY} DATE" if space == "bronze" else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.prefix}{name} ({listed}{extra}) USING parquet {layout} LOCATION '{place}/{table}'")
            if by:  # a new session finds the days that an earlier one stored; adding no rows makes sure the folder is there
                self.spark.table(self.prefix + name).limit(0).write.mode("append").partitionBy(by).parquet(f"{place}/{table}")
                self.spark.sql(f"ALTER TABLE {self.prefix}{name} RECOVER PARTITIONS")
        return list(TABLES)

    def read(self, name: str) -> DataFrame:
        """The rows of a table, without a column that only serves partitioning."""
        return self.spark.table(self.prefix + name).select(*TABLES[name].names)

    def append(self, name: str, events: DataFrame) -> None:
        """Add landed events to a raw table."""
        events.select(*TABLES[name].names, utc_day(F.col("ingestion_time")).alias(BY_DAY)).write.insertInto(self.prefix + name)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Store a job's result: a daily aggregate replaces its own days, any other table is replaced whole."""
        rows = rows.select(*TABLES[name].names)
        if name == BY_USER:
            rows = rows.repartition(BUCKETS, "user_id")  # so each task writes one bucket
        (rows.write.option("partitionOverwriteMode", "dynamic" if name in DAILY else "static")
         .insertInto(self.prefix + name, overwrite=True))
