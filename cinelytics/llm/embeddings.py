"""Near-duplicate vectors by tiled comparison in PCA order.

Vectors are rotated onto the principal axes of all vectors, largest first.  The product of two unit vectors is at
most the product over the leading axes plus the product of the two remaining norms, so most pairs are ruled out by
one matrix product over the leading part; only pairs that can still reach the threshold get a full cosine, in double
precision over the original components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import Groups, connected_components
from cinelytics.session import shared_dir

TILE_ROWS = 8192
STRIP = 512
PAIRS = 65536
SLACK = 1e-4  # single precision of the bounds


def as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the components of unit vectors, for vectors of one length per output row."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column("size").to_numpy()
        for size in np.unique(lengths):
            rows = as_matrix(batch.column("embedding").filter(pa.array(lengths == size)))
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            sums[size] = sums.get(size, 0) + unit.T @ unit
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size * size, size, dtype=np.int32)), pa.array(np.arange(size * size, dtype=np.int32)),
             pa.array(total.ravel())], names=["size", "cell", "total"])


def principal_axes(vectors: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """For each vector length: the axes, largest first, and how many of them hold half of the squared norm.

    Only the sums, of the square of a vector length, reach the place that started the job.
    """
    cells = (vectors.select("size", "embedding").mapInArrow(products, "size int, cell int, total double")
             .groupBy("size", "cell").agg(F.sum("total").alias("total")).orderBy("size", "cell").toPandas())
    found = {}
    for size, rows in cells.groupby("size"):
        energy, axes = np.linalg.eigh(rows["total"].to_numpy().reshape(size, size))
        energy, axes = energy[::-1], axes[:, ::-1]
        lead = int(np.searchsorted(np.cumsum(energy), energy.sum() / 2)) + 1
        found[int(size)] = (np.ascontiguousarray(axes), min(lead, int(size)))
    return found


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, lead: int, threshold: float,
                same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with cosine of at least ``threshold``; of one block, each pair once."""
    def bounds(unit: np.ndarray) -> np.ndarray:
        turned = unit @ axes
        rest = np.linalg.norm(turned[:, lead:], axis=1, keepdims=True)
        return np.concatenate([turned[:, :lead], rest], axis=1).astype(np.float32)

    reach = bounds(right)
    for start in range(0, len(left), STRIP):
        first = start if same else 0
        open_pairs = bounds(left[start:start + STRIP]) @ reach[first:].T >= threshold - SLACK
        rows, columns = np.nonzero(open_pairs)
        rows, columns = rows + start, columns + first
        if same:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for at in range(0, len(rows), PAIRS):
            a, b = rows[at:at + PAIRS], columns[at:at + PAIRS]
            near = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            yield a[near], b[near]


def compare_tiles(basis: dict[int, tuple[np.ndarray, int]], threshold: float):
    """Compare the one or two blocks of each tile; per linked vector its links and another vector of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, blocks in zip(batch.column("size").to_pylist(), batch.column("blocks")):
                blocks = [b["members"].values for b in blocks]
                sides = [(b.field("node").to_numpy(), b.field("copies").to_numpy(), as_matrix(b.field("embedding")))
                         for b in blocks]
                sides = [(n, c, v / np.linalg.norm(v, axis=1, keepdims=True)) for n, c, v in sides]
                same = len(sides) == 1
                (nodes, copies, left), (_, _, right) = sides[0], sides[-1]
                shift = 0 if same else len(nodes)
                if not same:
                    nodes, copies = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
                groups, links = Groups(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
                for a, b in close_pairs(left, right, *basis[size], threshold, same):
                    np.add.at(links, a, copies[b + shift])
                    np.add.at(links, b + shift, copies[a])
                    groups.merge(a, b + shift)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[groups.root[linked]])],
                    names=["a", "links", "b"])
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold`` and group them.

    Reads ``vec_id`` and ``embedding``; returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable, itself included), ``kept`` (it is that one).  Vectors that
    are null, empty or zero, or hold a null, NaN or infinite component, link with nothing; vectors of different
    length do not either.  Equal vectors are compared once and counted with their copies.  A row without vec_id is
    returned with the links of its vector and never names a group; a group without any vec_id has no component_id.

    The comparison is exact and takes time with the square of the number of different vectors: blocks of
    ``TILE_ROWS`` rows meet pair by pair, each pair in a task of its own.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("mark"), F.size("embedding").alias("size"))
    infinite = float("inf")
    sound = (F.col("size") > 0) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < infinite, F.lit(False)))
    usable = rows.where(F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    different = usable.groupBy("size", "mark", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()  # ids may be missing or repeat
    basis = principal_axes(different)
    counts = different.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"))
    member = F.struct("node", "copies", "embedding")
    blocks = (different.join(F.broadcast(counts), "size")
              .groupBy("size", "blocks", F.pmod(F.xxhash64("mark"), "blocks").alias("block"))
              .agg(F.collect_list(member).alias("members")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tiles = (blocks.select("size", "block", "members", other)
             .groupBy("size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.array_sort(F.collect_list(F.struct("block", "members"))).alias("blocks")).select("size", "blocks"))
    found = tiles.mapInArrow(compare_tiles(basis, threshold), "a long, links long, b long").checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = (different.select("embedding", "mark", "first", "node", "copies").join(links, "node", "left")
              .join(connected_components(found), "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select(
        "mark", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["mark", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
