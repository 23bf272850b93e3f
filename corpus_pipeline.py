"""The corpus pipeline: from raw documents to token ids, one operator per stage.

Each stage takes (spark, docs, folder of tables) and works on all documents that the stage before it kept.  ``run``
writes each stage's result as Parquet under the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import bpe, exact, jobs, language, mixing, simhash
from cinelytics.llm.texts import fold
from cinelytics.session import new_run_dir
from cinelytics.sources.tables import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, as ids may be missing or repeat.

    They are written out, so that a row has the same number wherever it is read.
    """
    path = new_run_dir(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def by_row(rows: DataFrame) -> DataFrame:
    """Numbered documents under their row numbers instead of their ids."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def one_of_each(rows: DataFrame, groups: DataFrame, rank: Column) -> DataFrame:
    """Of each group of numbered documents the one with the smallest ``rank``; ``groups`` has ``_row`` and ``group``."""
    stays = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), rank, "_row")).alias("first")).select("first._row"))
    return rows.join(stays, "_row", "left_semi").drop("_row")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told apart."""
    known = language.fit_dictionaries(docs.where(fold() % 5 != 0))
    return docs.where(language.identify(F.col("text"), known)["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    rows = numbered(spark, docs)
    groups = exact.duplicate_groups(by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, F.bitwise_not("doc_id")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of close fingerprints."""
    rows = numbered(spark, docs)
    groups = simhash.near_duplicate_groups(by_row(rows), shingle_words=4, radius=4)
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    return one_of_each(rows, groups, F.col("doc_id")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    rows = numbered(spark, docs)
    copies = (mixing.mix_sources(rows, weights=(3, 1, 2), share=1.5, most=2.0, carry=("_row",)).where("copies > 0")
              .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy")))
    return rows.join(copies, "_row").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, jobs.rank_file())


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs, folder = read_table(spark, root, "documents"), new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
