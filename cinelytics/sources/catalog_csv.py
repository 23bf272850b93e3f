"""The title catalog as a headed CSV file.

Values are written exactly (no trimming), quoted when they hold a comma or a
quote, with quotes doubled as in RFC 4180.  Reading uses the declared catalog
schema, so there is no type-inference pass over the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.schemas import CONTENT_CATALOG

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the catalog as headed CSV; an empty string is written like NULL."""
    (catalog.select(*CONTENT_CATALOG.names).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("emptyValue", "").option("nullValue", "").csv(path))


def read_catalog_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read a headed catalog CSV; empty fields read as NULL.

    The declared schema is the default and needs no pass over the file;
    ``infer_schema`` reads an unfamiliar file by sampling its values instead.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "PERMISSIVE")
    if infer_schema:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(CONTENT_CATALOG).csv(path)
