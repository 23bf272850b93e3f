"""Report operators over the daily aggregates and profiles; results stay DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_content(popularity: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Titles ranked 1 to ``n`` with catalog name and genre; the label falls back to the id.

    The rating shown is the event mean from popularity, not the catalog's score.
    """
    names = catalog.select(F.col("content_id").cast("int").alias("_cid"), "content_name", "genre")
    top = popularity.where(F.col("popularity_rank") <= n)
    return (top.join(names, top["content_id"] == names["_cid"], "left")
            .select("popularity_rank", "content_id",
                    F.coalesce(F.col("content_name"), F.col("content_id").cast("string")).alias("label"),
                    "content_name", "genre", "total_watches", "avg_rating", "total_clicks", "trend_score"))


def kpi_summary(profiles: DataFrame, catalog: DataFrame, popularity: DataFrame) -> DataFrame:
    """One headline row.  Each figure is its own distributed aggregate (a scalar subquery)."""
    catalog_size = catalog.select(F.count(F.lit(1))).scalar()
    day = popularity.select(F.struct(
        F.coalesce(F.sum("total_watches"), F.lit(0)).cast("bigint").alias("watches"),
        F.coalesce(F.avg("avg_rating"), F.lit(0.0)).alias("mean"))).scalar()
    return profiles.agg(F.count_distinct("user_id").cast("bigint").alias("users")).select(
        "users", catalog_size.cast("bigint").alias("catalog_size"), day.getField("watches").alias("total_watches"),
        day.getField("mean").alias("mean_rating"))


def trending(popularity: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` titles by trend score, ties by id, ranked 1 to ``n``."""
    order = [F.col("trend_score").desc(), F.col("content_id").asc()]
    top = popularity.where(F.col("content_id").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "content_id", "trend_score", "popularity_rank")


def row_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per named output with its row count, as a union of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, parts)
