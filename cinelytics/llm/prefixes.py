"""A prefix trie over conversations that share heads, built from fingerprints instead of rebuilt texts.

A sequence of turns has a fingerprint in a monoid: a pair (power, sum), where joining two sequences multiplies the powers
and carries the first sum along, modulo a prime.  So the fingerprint of a shared head joined to the own turns of a
conversation comes from two numbers of each, and taking the last turn off gives the parent's.  Turns are referred to by a
hash; the texts behind equal hashes, and the turns behind equal fingerprints, are compared, so groups are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.texts import word_count
from cinelytics.session import new_run_dir

PRIME = 2 ** 61 - 1
BASE = 1_000_003
HEAVY = 1000  # a node whose children are more than this part of all nodes is looked up by broadcast
RUN = 65536  # ids joined to one string at a time


def times(a: Column, b: Column) -> Column:
    """A product modulo the prime."""
    wide = a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
    return F.pmod(wide, F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def plus(a: Column, b: Column) -> Column:
    return F.pmod(a + b, F.lit(PRIME))


def running_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place of each turn in its conversation, and the fingerprints of the turns up to it, whole and without the head.

    Reads turns in order of conversation and place, so it holds one conversation's running numbers and no texts.
    """
    conversation, place = None, 0
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [])
        for conv_id, skipped, turn in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "skipped", "turn_hash"))):
            if conv_id != conversation:
                conversation, place, whole, power, tail = conv_id, 0, 0, 1, 0
            place += 1
            whole = (whole * BASE + turn) % PRIME
            if place > skipped:
                power, tail = power * BASE % PRIME, (tail * BASE + turn) % PRIME
            for column, value in zip(out, (place, whole, power, tail)):
                column.append(value)
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(column, type=pa.int64()) for column in out)],
                                         names=[*batch.schema.names, "place", "whole", "power", "tail"])


def id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, in order, to strings of at most ``RUN`` ids."""
    for batch in batches:
        rows = list(zip(*(batch.column(name).to_pylist() for name in ("depth", "node", "conv_id"))))
        starts = [k for k, r in enumerate(rows) if k == 0 or r[:2] != rows[k - 1][:2] or k % RUN == 0]
        runs = [rows[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        columns = [[r[0][k] for r in runs] for k in range(3)] + [[",".join([str(row[2]) for row in r]) for r in runs]]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                                         names=["depth", "node", "first", "ids"])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, joined by commas; reads the runs in order and holds one."""
    node, state = None, None
    for batch in batches:
        done = []
        for depth, number, ids in zip(*(batch.column(name).to_pylist() for name in ("depth", "node", "ids"))):
            if (depth, number) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (depth, number), hashlib.sha256(ids.encode())
        yield digest_rows(done)
    yield digest_rows([(*node, state.hexdigest())] if node else [])


def digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.string()))],
                                      names=["depth", "node", "ends_sha256"])


def conversation_trie(turns: DataFrame, family: int = 20, most_shared: int = 4, seeds: int = 8) -> DataFrame:
    """The trie of all conversations, each rebuilt from a shared head and its own later turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation takes its first CRC-32(conv_id) % ``most_shared`` turns from
    the first conversation of its family, the one whose id is the last multiple of ``family``.  Returns one row per different
    sequence of first turns: ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that need not be read again, over the subtree) and ``ends_sha256`` (of the ids that end here).

    Null roles and texts are empty.  Turns come in order of turn (null first), then role and text; repeated rows are turns of
    their own.  Rows without conv_id are left out; an empty table has no trie.  Should two different turns or sequences ever
    share a hash, all is hashed anew with the next seed.
    """
    for seed in range(seeds):
        found = build_trie(turns, family, most_shared, seed)
        if found is not None:
            return found
    raise RuntimeError(f"different turns shared a hash under each of {seeds} seeds")


def build_trie(turns: DataFrame, family: int, most_shared: int, seed: int) -> DataFrame | None:
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.pmod(F.xxhash64(F.lit(seed), role, text), F.lit(PRIME)).alias("turn_hash"))
    if not said.groupBy("turn_hash").agg(F.min(F.struct("role", "text")).alias("a"), F.max(F.struct("role", "text")).alias("b")).where("a <> b").isEmpty():
        return None
    skipped = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most_shared).cast("int")
    own = stored(said.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
                 .select("conv_id", skipped.alias("skipped"), "turn_hash", word_count().alias("words"))
                 .mapInArrow(running_products, "conv_id long, skipped int, turn_hash long, words long, place long, whole long, power long, tail long"),
                 "turns")

    # Heads have fewer than most_shared turns; a family has at most `family` conversations.
    heads = (own.where((F.col("conv_id") % family == 0) & (F.col("place") < most_shared)).groupBy(F.col("conv_id").alias("base"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "whole", "turn_hash", "words"))).alias("head")))
    lengths = own.groupBy("conv_id", "skipped").agg(F.max("place").alias("turns"))
    head = F.slice(F.coalesce("head", F.array().cast("array<struct<place:long,whole:long,turn_hash:long,words:long>>")), F.lit(1), F.col("skipped"))
    rebuilt = stored(lengths.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(heads, "base", "left").select(
        "conv_id", "skipped", "turns", head.alias("head")), "heads")
    length = (F.size("head") + F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))).cast("int")

    joined = own.where("place > skipped").join(rebuilt.select(
        "conv_id", F.size("head").alias("shared"), F.coalesce(F.get("head", F.size("head") - 1)["whole"], F.lit(0)).alias("before"), length.alias("length")), "conv_id")
    tails = joined.select("conv_id", (F.col("shared") + F.col("place") - F.col("skipped")).cast("int").alias("depth"),
                          plus(times(F.col("before"), F.col("power")), F.col("tail")).alias("node"), "turn_hash", "words", "length")
    shared = rebuilt.select("conv_id", F.explode("head").alias("h"), length.alias("length")).select(
        "conv_id", F.col("h.place").cast("int").alias("depth"), F.col("h.whole").alias("node"), "h.turn_hash", "h.words", "length")
    root = rebuilt.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("node"), F.lit(0).cast("long").alias("turn_hash"),
                          F.lit(0).cast("long").alias("words"), length.alias("length"))
    members = stored(tails.unionByName(shared).unionByName(root), "members")

    above = times(plus(F.col("node"), PRIME - F.col("turn_hash")), F.lit(pow(BASE, -1, PRIME)))
    grouped = stored(members.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.min("turn_hash").alias("turn_hash"), F.max("turn_hash").alias("other")).withColumn("above", above), "groups")
    # Equal last turns under equal fingerprints leave equal fingerprints above, so whole sequences are equal.
    if not grouped.where("turn_hash <> other").isEmpty():
        return None
    children = (grouped.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("node"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(grouped.join(children, ["depth", "node"], "left").select(
        "depth", "node", "conv_id", "above", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "nodes")

    # A node's smallest member carries its figures; summed from a depth on, and over the members there, they cover the subtree.
    carried = members.select("conv_id", "depth", "node").join(
        nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), "saved"), ["conv_id", "depth"], "left")
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    subtrees = (carried.select("depth", "node", F.sum(F.coalesce("leaf", F.lit(0))).over(onward).alias("leaf"), F.sum(F.coalesce("saved", F.lit(0))).over(onward).alias("saved"))
                .groupBy("depth", "node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    order = ["depth", "node", "conv_id"]
    runs = (members.where("depth = length").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(id_runs, "depth int, node long, first long, ids string"))
    ends = (runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "first")
            .mapInArrow(digests, "depth int, node long, ends_sha256 string"))

    total = nodes.count()
    parent = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"),
                          (F.col("n_children") * HEAVY > total).alias("heavy"))
    # Fewer than HEAVY nodes can have more than 1/HEAVY of all nodes as children.
    first = nodes.join(F.broadcast(parent.where("heavy").drop("heavy")), ["depth", "above"], "left")
    rest = first.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parent.where("NOT heavy").drop("heavy"), ["depth", "above"], "left")
    named = first.where("parent_conv_id IS NOT NULL").unionByName(rest)
    return (named.join(subtrees, ["depth", "node"]).join(ends, ["depth", "node"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
