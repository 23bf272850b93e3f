"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Anchors are dealt into clusters of similar direction.  For a cluster, a block of candidates is sorted once by an upper
bound of what it can score with any member: its length times the cosine of its angle to the cluster's centre, less the
cluster's widest angle.  Every member walks that one list and stops for certain where the bound falls below what it
still needs.  Results equal those of comparing every anchor with every candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.texts import sample_per_group
from cinelytics.session import new_run_dir

BLOCK = 16384  # candidates in a list
MEMBERS = 1024  # anchors that walk a list together
STEP = 512  # candidates looked at between two tests of the bound
NEVER = np.iinfo(np.int64).min


def whole_vector(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or holds a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as zero."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors.to_pylist()):
        row[:len(vector)] = vector
    return out


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(length, 1e-300)[:, None], length


def centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centre directions of ``count`` clusters of the rows."""
    rows = directions(rows)[0]
    found = rows[np.random.default_rng(3).permutation(len(rows))[:count]]
    for _ in range(rounds):
        nearest = np.argmax(rows @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        found = np.where(np.bincount(nearest, minlength=len(found))[:, None] > 0, directions(sums)[0], found)
    return found


def walk(members: np.ndarray, usable, low: np.ndarray, high: np.ndarray, block: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows of the block for each member, with scores from ``low`` to ``high``; of equal scores the first rows.

    ``usable(members, rows)`` says which pairs count.  Returns the member, the row and the score of each hit.
    """
    unit, length = directions(members)
    centre = directions(unit.sum(axis=0, keepdims=True))[0][0]
    widest = np.arccos(np.clip(unit @ centre, -1, 1)).max(initial=0)
    own, size = directions(block)
    reach = size * np.cos(np.maximum(np.arccos(np.clip(own @ centre, -1, 1)) - widest, 0)) + 1e-6 * size
    order = np.argsort(-reach, kind="stable")
    best = np.full((len(members), most), NEVER)  # a score and, below it, the row counted from the end
    for start in range(0, len(block), STEP):
        needed = np.maximum(low, best.min(axis=1) // BLOCK)
        live = np.flatnonzero(reach[order[start]] * length >= needed)
        if not len(live):
            break
        rows = order[start:start + STEP]
        scores = np.rint(members[live] @ block[rows].T).astype(np.int64)
        fits = (scores >= needed[live, None]) & (scores <= high[live, None]) & usable(live, rows)
        some = fits.any(axis=1)
        keys = np.where(fits[some], scores[some] * BLOCK + (BLOCK - 1 - rows), NEVER)
        both = np.concatenate([best[live[some]], keys], axis=1)
        best[live[some]] = np.partition(both, -most, axis=1)[:, -most:]
    member, place = np.nonzero(best != NEVER)
    found = best[member, place]
    return member, BLOCK - 1 - found % BLOCK, found // BLOCK


def search(anchors: DataFrame, lists: DataFrame, blocks: int, teams: int, same_label: bool, most: int) -> DataFrame:
    """For each anchor row the ``most`` best candidates of the same, or of another, label over all lists.

    ``anchors`` has ``anchor_id``, ``positive_id``, ``label``, ``vector``, ``low``, ``high`` and ``team``.  Each team meets each
    list once, so a task holds one team and one list.
    """
    def meet(team: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        width = max([len(v) for t in (team, block) for v in t.column("vector")], default=0)
        ids, label = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        anchor, own = team.column("anchor_id").to_numpy(), team.column("label").to_numpy()
        usable = lambda m, r: ((own[m, None] == label[r]) == same_label) & (anchor[m, None] != ids[r])
        member, row, score = walk(matrix(team.column("vector"), width), usable, team.column("low").to_numpy(),
                                  team.column("high").to_numpy(), matrix(block.column("vector"), width), most)
        return pa.table({"anchor_id": anchor[member], "positive_id": team.column("positive_id").take(pa.array(member)),
                         "vec_id": ids[row], "score": score})

    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = lists.withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(teams - 1))))
    hits = left.groupBy("team", "block").cogroup(right.groupBy("team", "block")).applyInArrow(
        meet, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def teams_of(anchors: DataFrame, sample: int = 4096) -> tuple[DataFrame, int]:
    """Deal anchors into teams of similar direction and at most about ``MEMBERS`` rows; adds ``team``, returns their number.

    Centres come from at most ``sample`` anchors.  They set how early walks end, not what is found.
    """
    total = anchors.count()
    drawn = sample_per_group(anchors.withColumn("all", F.lit(1)), "all", sample, "anchor_id").select("vector").toArrow()
    width = max([len(v) for v in drawn.column("vector")], default=0)
    middle = centres(matrix(drawn.column("vector"), width), min(256, -(-total // (MEMBERS // 4)))) if total else np.zeros((1, 0))

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors, max([width, *[len(v) for v in vectors]]))
        return pa.array(np.argmax(rows[:, :width] @ middle.T, axis=1).astype(np.int32))

    near = anchors.withColumn("near", nearest("vector"))
    first, parts, teams = [], [], 0
    sizes = {r["near"]: r["count"] for r in near.groupBy("near").count().collect()}
    for cluster in range(len(middle)):
        first.append(teams)
        parts.append(-(-sizes.get(cluster, 0) // MEMBERS) or 1)
        teams += parts[-1]
    of = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("near") + 1)
    return near.withColumn("team", (of(first) + F.pmod(F.xxhash64("anchor_id"), of(parts))).cast("int")).drop("near"), teams


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a band below the positive's score.

    Reads ``vec_id``, ``label`` and ``vector`` (whole numbers).  A score is the inner product with the anchor, exact below
    2**48; higher scores come first, then smaller ids.  Positives share the anchor's label, negatives do not and score
    ``least`` to ``most`` hundredths of the positive.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and
    both scores.

    Rows with a null take no part.  Shorter vectors count as ending in zeros.  Of rows that share an id, the one with the
    smallest label and vector counts.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "hard-negatives")
    stored = lambda part: spark.read.parquet(f"{folder}/{part}")
    whole = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    (whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r"))
     .select("vec_id", "r.label", "r.vector").write.parquet(f"{folder}/rows"))
    blocks = -(-stored("rows").count() // BLOCK) or 1
    lists = stored("rows").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors, teams = teams_of(stored("rows").where(is_anchor).withColumnRenamed("vec_id", "anchor_id"))
    anchors.write.parquet(f"{folder}/anchors")

    none, every = F.lit(-2 ** 48).cast("long"), F.lit(2 ** 48).cast("long")
    near = search(stored("anchors").select("*", F.lit(None).cast("long").alias("positive_id"), none.alias("low"), every.alias("high")),
                  lists, blocks, teams, True, positives)
    (near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
     .write.parquet(f"{folder}/positives"))
    banded = stored("anchors").join(stored("positives"), "anchor_id").select(
        "anchor_id", "label", "vector", "team", "positive_id", F.expr(f"({least} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{most} * positive_score div 100").alias("high"))
    hard = search(banded, lists, blocks, teams, False, negatives)
    return hard.join(stored("positives"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
