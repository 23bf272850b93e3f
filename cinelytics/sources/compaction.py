"""Packing a partitioned table's small files into fewer large ones, rows unchanged.

The compacted copy goes to a new location; readers switch to it afterwards,
so a table is never rewritten while it is read, and a stream sink's own
folder is only ever read (through its commit log), never rewritten.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path``, from the file listing (contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    return int(files.select(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def stored_bytes_by_partition(spark: SparkSession, path: str, partition_col: str) -> dict[str, int]:
    """Size of the Parquet files of each partition value, as its folder names it, from the file listing."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    value = F.regexp_extract("path", f"/{partition_col}=([^/]+)/", 1).alias("value")
    return {r["value"]: r["bytes"] for r in files.groupBy(value).agg(F.sum("length").alias("bytes")).collect()}


def compact_table(spark: SparkSession, source: str, target: str, partition_col: str = "ingestion_date",
                  target_file_bytes: int = DEFAULT_TARGET_BYTES) -> str:
    """Rewrite ``source`` at ``target`` with about ``target_file_bytes`` per file.

    Each partition value is spread over ceil(its own bytes / target)
    write tasks by a hash salt, so a huge day is split across tasks rather than
    written by one, and no partition ends with more files than its size needs
    plus one.  The per-value plan has one row per partition value (days), so it
    is collected and broadcast.  Returns ``target`` for readers to switch to.
    """
    return compact_rows(spark, spark.read.parquet(source), target, bytes_of=stored_bytes_by_partition(spark, source, partition_col),
                        partition_col=partition_col, target_file_bytes=target_file_bytes)


def compact_rows(spark: SparkSession, table: DataFrame, target: str, bytes_of: dict[str, int] | None = None,
                 bytes_per_row: float | None = None, partition_col: str = "ingestion_date",
                 target_file_bytes: int = DEFAULT_TARGET_BYTES) -> str:
    """Write ``table`` at ``target`` in files of about ``target_file_bytes``, partitioned by
    ``partition_col``; a partition's size comes from ``bytes_of`` (by folder name) or from ``bytes_per_row``."""
    # One small row per partition value: its row count, which sizes its share of the bytes.
    rows = {r[partition_col]: r["_rows"] for r in
            table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("_rows")).collect()}
    sizes = {v: (bytes_of or {}).get("__HIVE_DEFAULT_PARTITION__" if v is None else str(v), n * (bytes_per_row or 0.0))
             for v, n in rows.items()}
    files = {v: max(1, math.ceil(size / target_file_bytes)) for v, size in sizes.items()}
    plan = spark.createDataFrame(list(files.items()), [partition_col, "_files"]) if files else None
    if plan is None:
        table.write.mode("overwrite").partitionBy(partition_col).parquet(target)
        return target
    salted = (table.join(F.broadcast(plan), table[partition_col].eqNullSafe(plan[partition_col]))
              .drop(plan[partition_col])
              .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in table.columns]), F.col("_files"))))
    (salted.repartition(sum(files.values()), partition_col, "_salt").drop("_salt", "_files")
     .write.mode("overwrite").partitionBy(partition_col).parquet(target))
    return target


def file_counts(spark: SparkSession, path: str, partition_col: str = "ingestion_date") -> DataFrame:
    """Data files per partition value of a table (from the file listing)."""
    return (spark.read.parquet(path).select(partition_col, F.input_file_name().alias("_f")).distinct()
            .groupBy(partition_col).agg(F.count(F.lit(1)).alias("files")))


def expected_max_files(partition_bytes: int, target_file_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """The most files a compacted partition of ``partition_bytes`` may hold."""
    return math.ceil(partition_bytes / target_file_bytes) + 1
