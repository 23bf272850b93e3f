"""Loading the service's tables from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinelytics import schemas
from cinelytics.session import use_utc
from cinelytics.sources.tables import read_or_empty, read_table, table_path


@dataclass
class Tables:
    """Lazy handles on the tables of one folder; nothing is read until a plan runs."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, schemas.TABLE_SCHEMAS.get(name))

    @property
    def watch(self) -> DataFrame:
        return self.table("watch_events")

    @property
    def clicks(self) -> DataFrame:
        return self.table("click_events")

    @property
    def ratings(self) -> DataFrame:
        return self.table("rating_events")

    @property
    def searches(self) -> DataFrame:
        return self.table("search_events")

    @property
    def catalog(self) -> DataFrame:
        """The title catalog; a missing catalog reads as an empty one."""
        return read_or_empty(self.spark, table_path(self.root, "content_catalog"), schemas.CONTENT_CATALOG)

    @property
    def messages(self) -> DataFrame:
        return self.table("topic_messages")
