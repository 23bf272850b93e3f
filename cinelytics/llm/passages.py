"""Passages that earlier documents already hold, found by repeated phrases and removed word by word.

Any two equal windows of ``window`` words select the same short phrase in them, the one with the smallest hash, so it is
enough to count selected phrases: those that occur in several documents recur.  Documents with such phrases stream
through Aho-Corasick automata over word numbers.  An automaton holds the recurring phrases of the documents it reads and
no others, so automata stay small and every document is read by one of them, however many phrases recur in the corpus.
Of each window around the phrases located, the document with the smallest id keeps its words.  Windows count as equal when
the hashes of the phrase and of the whole window both are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bpe import in_pieces
from cinelytics.llm.texts import text_bytes
from cinelytics.session import new_run_dir

PHRASE = 8
PARTS = 8  # tasks that share the surroundings of one phrase, at least
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return of(BASE), of(pow(BASE, -1, 2 ** 64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), dtype=">u8").astype(np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words that depends on the words and their order alone."""
    up, down = powers(1 << max(len(words), 4096).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])
    runs = (sums[length:] - sums[:-length]) * down[:len(sums) - length]
    runs ^= runs >> np.uint64(31)
    return runs * np.uint64(BASE)


def selected_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all phrases, and for each window the place of its phrase with the smallest hash."""
    phrases = run_hashes(words, PHRASE)
    width, parts = window - PHRASE + 1, []
    for at in range(0, len(phrases) - width + 1, 65536):  # bounds the memory that long texts take
        part = phrases[at:at + 65536 + width - 1]
        view = sliding_window_view(part, width)
        parts.append(view.argmin(axis=1) + np.arange(at, at + len(view)))
    return phrases, np.concatenate(parts)


def phrase_places(window: int):
    """The selected phrases of every document of ``window`` words or more, each with one place where it stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, phrases, places = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = text.as_py().split()
                if len(words) >= window:
                    found, chosen = selected_phrases(word_hashes(words), window)
                    at = np.unique(chosen)
                    at = at[np.unique(found[at], return_index=True)[1]]  # the automaton finds the other places
                    ids.append(np.full(len(at), doc_id))
                    phrases.append(found[at].view(np.int64))
                    places.append(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids) if ids else [], type=pa.int64()), pa.array(np.concatenate(phrases)),
                 pa.array(np.concatenate(places))], names=["doc_id", "phrase", "place"])
    return run


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text, as whole texts are what a shuffle mostly carries."""
    small = zstandard.ZstdCompressor(level=3, write_checksum=False)
    for batch in batches:
        texts = pa.array([small.compress(t.as_buffer()) for t in batch.column("text")], type=pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], names=["doc_id", "packed"])


def unpacked_words(packed: pa.Array) -> Iterator[list[bytes]]:
    whole = zstandard.ZstdDecompressor()
    for text in packed:
        yield whole.decompress(text.as_buffer()).split()


def located_windows(window: int):
    """Windows around recurring phrases: per phrase located, the hashes of the windows that select it, from ``first`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for piece in in_pieces(batch.column("packed"), most=2_000_000):
                ids = batch.column("doc_id")[done:done + len(piece)].to_pylist()
                recurring = batch.column("places")[done:done + len(piece)]
                done += len(piece)
                texts = [word_hashes(words) for words in unpacked_words(piece)]
                numbers = [(t & np.uint64(0xFFFFFFFF)).tolist() for t in texts]
                automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
                for words, places in zip(numbers, recurring):
                    for at in places.as_py():
                        automaton.add_word(tuple(words[at:at + PHRASE]), PHRASE)
                automaton.make_automaton()
                out: tuple[list, ...] = ([], [], [], [])
                for doc_id, words, number in zip(ids, texts, numbers):
                    located = np.zeros(len(words), dtype=bool)
                    located[[end - length + 1 for end, length in automaton.iter(tuple(number))]] = True
                    phrases, chosen = selected_phrases(words, window)
                    hashes = run_hashes(words, window).view(np.int64)
                    edges = np.flatnonzero(np.diff(chosen, prepend=-1, append=-1))
                    for first, last in zip(edges[:-1], edges[1:]):
                        if located[chosen[first]]:
                            for column, value in zip(out, (doc_id, phrases.view(np.int64)[chosen[first]], first, hashes[first:last])):
                                column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())))],
                    names=["doc_id", "phrase", "first", "windows"])
    return run


def keep_first(window: int):
    """Cut the repeated windows, given as runs of words that they start at, out of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept, ranges = [], [], [], []
            for words, starts in zip(unpacked_words(batch.column("packed")), batch.column("starts")):
                cut = None
                total.append(len(words))
                if starts.is_valid:
                    at = np.unique(np.concatenate([np.arange(run["first"], run["first"] + run["count"]) for run in starts.as_py()]))
                    gaps = np.flatnonzero(np.diff(at) > window)
                    cut = [{"start": start, "stop": stop} for start, stop in zip(
                        at[np.append(0, gaps + 1)].tolist(), (at[np.append(gaps, -1)] + window).tolist())]
                    keep = np.ones(len(words), dtype=bool)
                    for r in cut:
                        keep[r["start"]:r["stop"]] = False
                    words = [words[k] for k in np.flatnonzero(keep)]
                ranges.append(cut)
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, type=pa.int64()), pa.array(removed, type=pa.int64()), pa.array(kept, type=pa.binary()),
                 pa.array(ranges, type=pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
                names=["doc_id", "n_words", "n_removed", "kept", "ranges"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove words inside any run of ``window`` words that a document with a smaller id also holds.

    Reads ``doc_id`` and ``text``; returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one space, as UTF-8 bytes) and ``ranges`` (removed words as ``start``, ``stop``; null if none).
    Windows are judged on the input.  A null text has no words.  Rows without doc_id neither lose words nor take any from
    others; rows that share an id never take words from each other.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", text_bytes().alias("text"))
    places = stored(texts.where("doc_id IS NOT NULL").mapInArrow(phrase_places(window), "doc_id long, phrase long, place int"), "places")
    recurring = (places.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                 .where("low < high").select("phrase"))
    by_document = places.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    packed = texts.mapInArrow(pack, "doc_id long, packed binary")
    regions = stored(packed.join(by_document, "doc_id").select("doc_id", "packed", "places").mapInArrow(
        located_windows(window), "doc_id long, phrase long, first int, windows array<long>").select("*", F.size("windows").alias("count"), F.xxhash64("windows").alias("content")), "regions")

    # All windows around a phrase are often shared at once: then one row stands for them.
    contents = stored(regions.groupBy("phrase", "content").agg(F.min("doc_id").alias("owner")), "contents")
    held = regions.join(contents, ["phrase", "content"])
    copied = held.where("owner < doc_id").select("doc_id", F.struct("first", "count").alias("run"))
    # Where a phrase stands in different surroundings, single windows are compared between the first holders of each.
    several = contents.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("phrase")
    # A phrase may stand in very many surroundings, so its rows are dealt over several tasks.
    parts = several.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    first_held = held.where("owner = doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", "first"), F.lit(PARTS)).cast("int"))
    single = stored(first_held.join(parts, ["part", "phrase"]).select(
        "doc_id", "phrase", "first", F.posexplode("windows").alias("at", "hash")), "windows")
    owners = (single.groupBy("hash", "phrase").agg(F.min("doc_id").alias("before"), F.max("doc_id").alias("last"))
              .where("before < last").select("phrase", "hash", "before"))
    shared = single.join(owners, ["hash", "phrase"]).where("before < doc_id").select(
        "doc_id", F.struct((F.col("first") + F.col("at")).alias("first"), F.lit(1).alias("count")).alias("run"))
    repeated = copied.unionByName(shared).groupBy("doc_id").agg(F.collect_list("run").alias("starts"))
    return packed.join(repeated, "doc_id", "left").select("doc_id", "packed", "starts").mapInArrow(
        keep_first(window), "doc_id long, n_words long, n_removed long, kept binary, ranges array<struct<start: int, stop: int>>")
