"""Resharding by minimum-cost flow: even out shard sizes while moving the fewest bytes.

Rows belong to blocks, a fixed number per old shard, set by a hash of the row's id.  The sizes of the old shards and
the capacities of the new ones give a transport problem, solved over shards; whole blocks then move as the flow says,
and only shards whose rows change are written.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.texts import text_bytes

BLOCKS = 4096


def cheapest_transfers(sizes: dict[int, int], capacities: dict[int, int], cost=lambda old, new: 1) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, at the least total cost; staying is free.

    Successive shortest paths: each round sends as much as fits along the cheapest route from a shard that still
    has bytes to one that still has room, where a route may also take back what an earlier round sent.  Capacities
    must add up to the sizes at least.
    """
    left, room = dict(sizes), dict(capacities)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    price = {(i, j): 0 if i == j else cost(i, j) for i in sizes for j in capacities}
    while any(left.values()):
        far = {("old", i): (0, None) for i, rest in left.items() if rest}
        changed = True
        while changed:
            changed = False
            for (i, j), step in price.items():
                for a, b, add in ((("old", i), ("new", j), step), (("new", j), ("old", i), -step)):
                    if a in far and (a[0] == "old" or flow[i, j]) and (b not in far or far[a][0] + add < far[b][0]):
                        far[b], changed = (far[a][0] + add, a), True
        end = min((node for node in far if node[0] == "new" and room[node[1]]), key=lambda node: (far[node][0], node[1]))
        route = [end]
        while far[route[-1]][1] is not None:
            route.append(far[route[-1]][1])
        route.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(route, route[1:]) if a[0] == "new"]
        amount = min(left[route[0][1]], room[end[1]], *back)
        for a, b in zip(route, route[1:]):
            pair, sign = ((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1)
            flow[pair] += sign * amount
        left[route[0][1]] -= amount
        room[end[1]] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block, bytes) so that the shards' bytes come out nearly equal.

    Large blocks are dealt first, each to the transfer out of its old shard with the most bytes still to send, so
    the rounding left over is that of the smallest blocks.
    """
    sizes: dict[int, int] = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    total = sum(sizes.values())
    capacities = {s: total // shards + (s < total % shards) for s in range(shards)}
    due = cheapest_transfers(sizes, capacities)
    placed, load = {}, dict.fromkeys(range(shards), 0)
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        options = [new for (of, new), amount in due.items() if of == old and amount >= size]
        options = options or [new for new in range(shards)]
        new = max(options, key=lambda s: (due.get((old, s), 0) if len(options) < shards else capacities[s] - load[s], -s))
        placed[old, block] = new
        load[new] += size
        if (old, new) in due:
            due[old, new] -= size
    return placed


def in_blocks(rows: DataFrame, old_shard: str) -> DataFrame:
    """Rows with their size, old shard and block."""
    return rows.select("doc_id", "text", F.coalesce(F.col(old_shard).cast("int"), F.lit(0)).alias("old"),
                       F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
                       (F.octet_length(text_bytes()) + 1).cast("long").alias("size"))


def reshard(rows: DataFrame, folder: str, shards: int, old_shard: str = "shard") -> DataFrame:
    """Move ``rows`` from their ``old_shard`` to ``shards`` shards of nearly equal bytes and write those that change.

    Reads ``doc_id``, ``text`` and the integer column ``old_shard``; a row's size is its UTF-8 bytes plus 1, and a null
    text has none.  Rows without an old shard count as shard 0, those without doc_id share one block, as do repeated rows.
    An empty table gives an empty placement.  Writes ``doc_id``, ``text``, ``size``, ``block`` and ``slot_base`` below ``folder`` as ``shard=N/``, for the shards that gain or lose a
    block; returns the placement: ``old``, ``block``, ``shard``, ``changed``, ``slot_base``.  ``slot_base`` is the number of
    rows in the blocks before this one in its shard.

    Only the sums of the blocks, at most ``BLOCKS`` rows per old shard, leave the cluster, whatever the size of the data.
    """
    spark = rows.sparkSession
    sized = in_blocks(rows, old_shard)
    found = sized.groupBy("old", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    placed = place_blocks([(r["old"], r["block"], r["size"]) for r in found], shards)
    changed = {s for (old, _), new in placed.items() if old != new for s in (old, new)}
    before: dict[int, int] = defaultdict(int)
    plan = []
    for r in sorted(found, key=lambda r: (r["old"], r["block"])):
        new = placed[r["old"], r["block"]]
        plan.append((r["old"], r["block"], new, new in changed, before[new]))
        before[new] += r["rows"]
    moves = spark.createDataFrame(plan, "old int, block int, shard int, changed boolean, slot_base long")
    (sized.join(F.broadcast(moves), ["old", "block"]).where("changed")
     .select("doc_id", "text", "size", "old", "block", "slot_base", "shard")
     .hint("rebalance", "shard").write.partitionBy("shard").parquet(folder))
    return moves


def whole_layout(rows: DataFrame, moves: DataFrame, folder: str, old_shard: str = "shard") -> DataFrame:
    """All rows after ``reshard(rows, folder)``: those written below ``folder``, and those of shards that did not change,
    which stay where ``rows`` has them.  Adds ``slot``, a row's number in its shard without gaps."""
    written = rows.sparkSession.read.schema(
        "doc_id long, text string, size long, old int, block int, slot_base long, shard int").parquet(folder)
    stayed = in_blocks(rows, old_shard).join(F.broadcast(moves.where("NOT changed")), ["old", "block"])
    inside = Window.partitionBy("old", "block").orderBy("doc_id")
    return (written.unionByName(stayed.select(*written.columns))
            .withColumn("slot", F.col("slot_base") + F.row_number().over(inside) - 1))
