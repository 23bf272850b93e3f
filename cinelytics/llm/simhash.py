"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Each text gets a 64-bit fingerprint of its word shingles.  Texts whose fingerprints differ in few bits are
linked, and the links' connected components are the groups.

Candidates: the fingerprint is cut into ``radius + 1`` bands; two fingerprints within the radius agree on one
band at least.  Fingerprints that share a band meet in one bucket, and a bucket is compared as a whole:
fingerprints are stored as 64 vertical bit planes, so one machine word holds one bit of 64 of them, and their
distances to a strip of queries are counted together by carry-save counters.  Blocks in which every distance
has passed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import Groups, connected_components
from cinelytics.llm.texts import text_bytes
from cinelytics.session import shared_dir

HASH_SEED = 42
BUCKET_ROWS = 8192  # larger buckets are compared in tiles of about this many rows twice
STRIP = 64
FULL = np.uint64(2 ** 64 - 1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text, as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 65536):
        hashes = b"".join([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + 65536], ends[at:at + 65536])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprints of a binary column of texts."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], type=pa.int64())
    return simhash(text)


def close_pairs(marks: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints at most ``radius`` bits apart, one strip of queries at a time."""
    n = len(marks)
    bits = np.unpackbits(marks.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    padded = np.zeros((64, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1).view(np.uint64)
    levels = (radius + 1).bit_length()
    preset = 2 ** levels - radius - 1  # the counter overflows exactly when the radius is passed
    for start in range(0, n, STRIP):
        masks = bits[start:start + STRIP].astype(np.uint64) * FULL
        live = np.arange(start // 64, planes.shape[1])
        shape = (len(masks), len(live))
        counters = [np.full(shape, FULL if preset >> k & 1 else 0, dtype=np.uint64) for k in range(levels)]
        passed = np.zeros(shape, dtype=np.uint64)
        rows = planes[:, live]
        for bit in range(64):
            carry = rows[bit] ^ masks[:, bit:bit + 1]
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            passed |= carry
            if bit % 8 == 7 and bit > 16:
                keep = (passed != FULL).any(axis=0)
                if not keep.any():
                    break
                if 2 * keep.sum() < len(keep):
                    live, rows, passed = live[keep], rows[:, keep], passed[:, keep]
                    counters = [c[:, keep] for c in counters]
        else:
            query, word = np.nonzero(passed != FULL)
            near = np.unpackbits((~passed[query, word]).view(np.uint8).reshape(-1, 8), axis=1)
            at, lane = np.nonzero(near)
            left, right = start + query[at], live[word[at]] * 64 + lane
            wanted = (left < right) & (right < n)
            yield left[wanted], right[wanted]


def links_in_buckets(radius: int):
    """For each bucket, links that connect every group found in it, as ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for bucket in batch.column("members"):
                members = bucket.values
                nodes = members.field("node").to_numpy()
                marks = members.field("mark").to_numpy().view(np.uint64)
                groups = Groups(len(nodes))
                for a, b in close_pairs(marks, radius):
                    groups.merge(a, b)
                hung = np.flatnonzero(groups.root != np.arange(len(nodes)))
                left.append(nodes[hung])
                right.append(nodes[groups.root[hung]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])
    return run


def band_keys(mark: Column, radius: int, spare: int) -> Column:
    """Keys of which two fingerprints within ``radius`` share one: every choice of ``spare`` bands out of
    ``radius + spare``, with the bits in them."""
    bands = radius + spare
    edges = [64 * k // bands for k in range(bands + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(bands), spare)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - 2 ** 64 if mask >= 2 ** 63 else mask
        keys.append(F.struct(F.lit(table).alias("table"), mark.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, spare_bands: int = 1) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text``; returns one row per document: ``doc_id``, ``mark`` (the fingerprint),
    ``component_id`` (smallest doc_id reachable, itself included).  A null text is empty; texts without words
    have fingerprint 0 and are linked like any other.  A row without doc_id is returned with the group of its
    fingerprint and never names one.  Equal fingerprints are compared once, however many documents share them.

    ``spare_bands`` sets the number of buckets, never the result: 1 gives 13-bit buckets, which suits up to
    about 100 million different texts; 2 gives 21 bits, 3 gives 27, for more shuffled keys per text.
    """
    shared_dir(docs.sparkSession)
    marks = docs.select("doc_id", fingerprint_column(text_bytes(), shingle_words).alias("mark")).checkpoint()
    nodes = marks.where("doc_id IS NOT NULL").groupBy("mark").agg(F.min("doc_id").alias("node"))
    keyed = nodes.select("node", "mark", F.explode(band_keys(F.col("mark"), radius, spare_bands)).alias("key"))
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > BUCKET_ROWS)
             .select("key", F.ceil(F.col("rows") / BUCKET_ROWS).alias("parts")))
    own = F.pmod(F.xxhash64("mark", F.lit("part")), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: part != own)
    pairs = F.transform(others, lambda part: F.struct(F.least(part, own).alias("i"), F.greatest(part, own).alias("j")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    tiles = keyed.join(large, "key", "left").select(
        "key", "node", "mark", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)).alias("tile"))
    buckets = (tiles.groupBy("key", "tile").agg(F.collect_list(F.struct("node", "mark")).alias("members"))
               .where(F.size("members") > 1).select("members"))
    groups = connected_components(buckets.mapInArrow(links_in_buckets(radius), "a long, b long"))
    named = nodes.join(groups, "node", "left").select("mark", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "mark", "left").select("doc_id", "mark", "component_id")
