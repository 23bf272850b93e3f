"""Titles that share most of their viewers.

Titles are dealt into parts, and every part meets every part in a task of its own.  There the viewers that two titles share
are counted block by block, and each title keeps its best few, so neither a task's memory nor what is shuffled grows with the
number of pairs.  The few users with the most titles would pair nearly all titles: each title carries a bit for each of
them, and their overlap is counted from the bits.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.blocks import BLOCK, contenders, every_part, first_of_each, part_of
from cinelytics.session import new_run_dir

BROAD_USERS = 8  # one bit each
BROAD_TITLES = 200
PART_VIEWERS = 3_000_000  # pairs of a title and a viewer in one part


def similar_titles(watch: DataFrame, n: int = 10, broad_titles: int = BROAD_TITLES, part_viewers: int = PART_VIEWERS) -> DataFrame:
    """Per watched title the ``n`` titles with the largest share of common viewers, ties by id.

    ``similarity`` is the number of users who watched both over the number who watched at least one.  ``broad_titles`` is how
    many titles a user must have seen to be counted by bits.
    """
    spark, folder = watch.sparkSession, new_run_dir(watch.sparkSession, "viewers")
    watch.where("user_id IS NOT NULL AND content_id IS NOT NULL").select("user_id", "content_id").distinct().write.parquet(f"{folder}/viewers")
    viewers = spark.read.parquet(f"{folder}/viewers")
    broad = [r["user_id"] for r in viewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("titles")).where(F.col("titles") >= broad_titles)
             .orderBy(F.desc("titles"), "user_id").limit(BROAD_USERS).collect()]
    parts = max(1, math.ceil(viewers.count() / part_viewers))

    # A title's viewers come in a few lists, so that a very popular title is not one long row.
    lists = viewers.groupBy("content_id", F.pmod("user_id", F.lit(8)).alias("piece")).agg(F.collect_list("user_id").alias("users"))
    keys, tasks = ["part", "other_part"], 2 * parts * parts
    own = lists.select(part_of("content_id", parts).alias("part"), every_part(parts).alias("other_part"), "content_id", "users")
    others = lists.select(every_part(parts).alias("part"), part_of("content_id", parts).alias("other_part"), "content_id", "users")
    kind = viewers.schema["content_id"].dataType.simpleString()
    found = (own.repartition(tasks, *keys).groupBy(*keys).cogroup(others.repartition(tasks, *keys).groupBy(*keys))
             .applyInArrow(lambda left, right: most_similar(left, right, broad, n),
                           f"content_id {kind}, similar_id {kind}, common_viewers long, similarity double"))
    best = Window.partitionBy("content_id").orderBy(F.desc("similarity"), "similar_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("content_id", "rank", "similar_id", "common_viewers", "similarity"))


class Viewers:
    """Titles of one part in the order of their ids: viewers of each, bits of the broad users, and the other viewers."""

    def __init__(self, table: pa.Table, broad: list[int]):
        lists = table["users"].combine_chunks()
        user = lists.flatten().to_numpy()
        self.ids, title = np.unique(np.repeat(table["content_id"].to_numpy(), pc.list_value_length(lists).to_numpy()), return_inverse=True)
        self.count, self.bits = np.bincount(title, minlength=len(self.ids)), np.zeros(len(self.ids), np.uint8)
        for place, one in enumerate(broad):
            self.bits[title[user == one]] |= 1 << place
        narrow = ~np.isin(user, broad)
        self.user, self.title = user[narrow], title[narrow]


def most_similar(left: pa.Table, right: pa.Table, broad: list[int], n: int) -> pa.Table:
    """The ``n`` titles of ``right`` that are most similar to each title of ``left``."""
    own, other = Viewers(left, broad) if len(left) else None, Viewers(right, broad) if len(right) else None
    found = []
    if own and other:
        order = np.argsort(other.user, kind="stable")
        users, first, many = np.unique(other.user[order], return_index=True, return_counts=True)
        seen = other.title[order]
        met = np.isin(own.user, users)
        title, place = own.title[met], np.searchsorted(users, own.user[met])
        order = np.argsort(title, kind="stable")
        title, first, many = title[order], first[place[order]], many[place[order]]
        step = max(1, BLOCK // len(other.ids))
        for at in range(0, len(own.ids), step):
            part, (start, stop) = slice(at, at + step), np.searchsorted(title, [at, at + step])
            shared = np.bitwise_count(other.bits[:, None] & own.bits[part]).astype(np.int64)
            for some in runs(many, start, stop):
                times = many[some]
                listed = np.arange(times.sum()) + np.repeat(first[some] - np.cumsum(times) + times, times)
                pair = seen[listed] * shared.shape[1] + np.repeat(title[some] - at, times)
                shared += np.bincount(pair, minlength=shared.size).reshape(shared.shape)
            similarity = shared / (other.count[:, None] + own.count[part] - shared)
            similarity[(shared == 0) | (other.ids[:, None] == own.ids[part])] = -np.inf
            row, column = contenders(similarity, n)
            kept = first_of_each(column, similarity[row, column], row, n)
            row, column = row[kept], column[kept]
            found.append((own.ids[part][column], other.ids[row], shared[row, column], similarity[row, column]))
    ids = left["content_id"].to_numpy()[:0]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [ids, ids, np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(["content_id", "similar_id", "common_viewers", "similarity"], columns)))


def runs(sizes: np.ndarray, start: int, stop: int) -> Iterator[slice]:
    """Cut the places from ``start`` to ``stop`` into runs whose sizes add up to about ``BLOCK``."""
    ends = np.cumsum(sizes[start:stop])
    at = 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK, side="right")))
        yield slice(start + at, start + upto)
        at = upto
