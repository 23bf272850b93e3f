"""Removing users from stored tables, to answer deletion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.sources.tables import read_or_empty, table_path

LEDGER = T.StructType([T.StructField("table_name", T.StringType())] + [
    T.StructField(name, T.LongType()) for name in ("rows_before", "rows_removed", "rows_after")])


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], users: list[int], root: str) -> DataFrame:
    """Store every table below ``root`` without the rows of ``users``; returns what was removed from each.

    All other rows stay as they are, those without a user too.  A table is entered in the ledger once it is stored, and a run
    that was stopped goes on with the tables that are not.  Readers switch to ``root`` as their tables folder; the tables read
    are left to the caller, who deletes them once nothing reads them.
    """
    ledger = f"{root.rstrip('/')}/erased"
    finished = {r["table_name"] for r in read_or_empty(spark, ledger, LEDGER).select("table_name").collect()}
    gone = F.coalesce(F.col("user_id").isin(sorted(set(users))), F.lit(False))
    for name, rows in tables.items():
        if name in finished:
            continue
        path = table_path(root, name)
        rows.where(~gone).write.mode("overwrite").parquet(path)
        kept = spark.read.parquet(path).agg(F.count(F.lit(1))).scalar()
        (rows.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(gone).alias("rows_removed"))
         .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed", kept.alias("rows_after"))
         .coalesce(1).write.mode("append").parquet(ledger))
    return read_or_empty(spark, ledger, LEDGER)
