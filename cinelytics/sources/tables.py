"""Reading and writing the service's tables as Parquet.

Raw tables are append-only and partitioned by UTC ingestion day; feature
tables are replaced on each run; daily aggregates are partitioned by
``computed_date`` and only the run's partitions are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cinelytics.functions.times import utc_day


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of single-file or folder Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of one table; a declared schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table, or an empty frame of ``schema`` when the table does not exist.

    Only a missing path reads as empty; any other failure propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def with_ingestion_date(df: DataFrame, column: str = "ingestion_time") -> DataFrame:
    """Add ``ingestion_date``, the UTC day of ``column``, used to partition raw tables."""
    return df.withColumn("ingestion_date", utc_day(F.col(column)))


def write_by_day(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write raw events partitioned by UTC ingestion day."""
    with_ingestion_date(df).write.mode(mode).partitionBy("ingestion_date").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Later writes may add columns; readers pass ``mergeSchema`` to see them.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table.  Never target a path the frame reads from."""
    df.write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, spark: SparkSession, table: str, path: str,
                   key: str = "user_id", buckets: int = 20) -> None:
    """Replace a catalog table hash-bucketed by ``key`` so later joins on it need no shuffle."""
    (df.write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose writes may have added columns over time."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def count_rows(df: DataFrame) -> int:
    """Row count as one aggregate job (no rows are brought to the driver)."""
    return int(df.select(F.count(F.lit(1)).alias("n")).first()["n"])
