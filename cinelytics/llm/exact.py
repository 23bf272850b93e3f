"""Exact duplicates by a tree of merges over sorted digest runs.

Every partition starts as one run of text digests.  In each round, runs that differ in one digit of their place
exchange rows, so that after the last round a place holds one range of digests, merged from all partitions.
Each level merges the runs it receives in digest order and keeps, per digest, one identifier and a count.
A digest shared by a third of all rows therefore arrives as one row per run, never as all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.session import shared_dir

RUN = "digest binary, keep_id long, group_size long"


def merge_sorted(choose: np.ufunc):
    """Merge adjacent rows of equal digest; the last row of a batch waits for the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch.cast(held.schema)])
            digest = rows.column(0)
            changed = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.flatnonzero(changed) + 1])
            merged = pa.RecordBatch.from_arrays(
                [digest.take(pa.array(first)), pa.array(choose.reduceat(rows.column(1).to_numpy(), first)),
                 pa.array(np.add.reduceat(rows.column(2).to_numpy(), first))],
                names=["digest", "keep_id", "group_size"])
            yield merged[:-1]
            held = merged[-1:]
        if held is not None:
            yield held
    return run


def duplicate_groups(docs: DataFrame, keep: str = "largest", rounds: int = 2) -> DataFrame:
    """Find documents with identical texts and the one of each group that stays.

    Reads ``doc_id`` and ``text``; returns one row per document: ``doc_id``, ``keep_id`` (doc_id of the row that
    stays: the ``largest`` or ``smallest`` of its group), ``group_size``, ``kept``, ``text_sha256``.  A null text
    counts as empty.  Rows without doc_id count in ``group_size``; they stay only where no row of their group has
    an id.

    A digest is the SHA-256 of the text followed by an independent 64-bit hash of it, so that rows merge at each
    level only when both agree.  ``rounds`` sets how many exchanges the runs take, not the result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    choose, nobody = (np.maximum, -2 ** 63) if keep == "largest" else (np.minimum, 2 ** 63 - 1)
    text = F.coalesce("text", F.lit(""))
    check = F.unhex(F.lpad(F.hex(F.xxhash64(text)), 16, "0"))
    digests = docs.select("doc_id", F.concat(F.unhex(F.sha2(text, 256)), check).alias("digest")).checkpoint()
    fan_in = int(np.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) ** (1 / rounds)))
    places = fan_in ** rounds
    runs = digests.select("digest", F.coalesce("doc_id", F.lit(nobody)).alias("keep_id"),
                          F.lit(1).cast("long").alias("group_size"))
    runs = runs.sortWithinPartitions("digest").mapInArrow(merge_sorted(choose), RUN)
    target = F.pmod(F.xxhash64("digest"), F.lit(places))
    for level in range(1, rounds + 1):  # the place takes over one more digit of the digest's own place
        step = fan_in ** level
        place = target % step + F.floor(F.pmod(F.spark_partition_id(), F.lit(places)) / step) * step
        runs = (runs.withColumn("place", place.cast("int"))
                .repartitionById(places, F.col("place")).drop("place")
                .sortWithinPartitions("digest").mapInArrow(merge_sorted(choose), RUN))
    repeated = runs.where("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).when(
        F.col("keep_id") != nobody, F.col("keep_id"))
    return digests.join(repeated, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"))
