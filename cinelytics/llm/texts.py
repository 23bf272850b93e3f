"""Words of a text, shared by the corpus operators.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D.  Texts travel to
Python as binary columns: ``bytes.split()`` cuts at exactly these characters, ``bytes.lower()`` changes
A-Z alone, and no byte sequence is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text; a null text is empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def word_count(column: str = "text") -> Column:
    """Number of words of a text, counted inside the JVM; a null text has none.

    Splitting at one plain space takes half as long as splitting at a pattern.
    """
    spaced = F.translate(F.col(column), "".join(map(chr, range(0x09, 0x0E))), " " * 5)
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def fold(key: str = "doc_id") -> Column:
    """A stable number per row, from the CRC-32 of its id as text, to hold rows out of training."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))


def sample_per_group(rows: DataFrame, group: str, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows of each value of ``group``, the same ones in every run.

    Rows are drawn by a hash of ``key``.  A first filter, set from the group's count, leaves about twice
    ``size`` rows, so the exact cut never orders a whole group.
    """
    draw = (F.xxhash64(F.lit("sample"), F.col(key)) / F.lit(2.0 ** 64) + F.lit(0.5)).alias("_draw")
    counts = rows.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    likely = (rows.select("*", draw).join(counts, F.col(group).eqNullSafe(F.col("_group")))
              .where(F.col("_draw") * F.col("_rows") < F.lit(2.0 * size + 20)))
    order = Window.partitionBy(group).orderBy("_draw", key)
    return (likely.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size)
            .select(*rows.columns))
