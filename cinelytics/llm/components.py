"""Connected components of a link table, on Spark and inside one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; rows with a null end and self-links are ignored.
    Returns ``node``, ``component`` for each node that is not itself the smallest of its component.

    Alternates large-star and small-star steps: each re-hangs a node's neighbours on the smallest one, by
    a map-side combined minimum and an equi-join, so a hub never gathers its neighbours in one task.
    Each round is checkpointed to the shared folder; it ends when a round changes nothing.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")
    edges = links.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
        before = state
        smallest = edges.groupBy(F.col("v").alias("u")).agg(F.min("u").alias("m"))
        edges = (edges.join(smallest, "u", "left")
                 .select("v", F.coalesce("m", "u").alias("u")).distinct())
        smallest = edges.groupBy("v").agg(F.min("u").alias("m"))
        hung = edges.join(smallest, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = hung.union(smallest.select("v", F.col("m").alias("u"))).distinct().checkpoint()


class Groups:
    """Union-find over the rows 0..n-1 of one block; whole arrays of pairs are merged at once."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            live = ra != rb
            if not live.any():
                return
            a, b, ra, rb = a[live], b[live], ra[live], rb[live]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
