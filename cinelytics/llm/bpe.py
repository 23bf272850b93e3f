"""Byte-level BPE encoding and decoding with the vocabulary of a public rank file.

A rank file holds one base64 token and its rank per line; the rank is the token's id.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.texts import text_bytes

CACHED_SPANS = 400_000
PART = 100_000  # characters of a text encoded together
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"""
# A space between two characters that are not white space always starts a new piece of the split pattern.
INNER_SPACE = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
# So does the last white space before a word.
LAST_WHITE = regex.compile(r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})")
RARE_WHITE = re.compile(r"[^\S\t-\r ]")


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Encoder:
    """Encoder of one rank file.

    Texts are encoded span by span, cut where a word begins or ends and no token can cross.  Spans seen
    before come from a bounded cache, so the tokenizer library only meets the new ones.  Long texts are taken part by
    part, so their spans are never held together.
    """

    def __init__(self, rank_file: bytes):
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ranks(rank_file), special_tokens={})
        self.cache: dict[bytes, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, special tokens read as plain text."""
        return np.concatenate([self.encode_together([part])[0] for part in self.parts(text)])

    def encode_together(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each of several short texts; a span that they share is looked up once."""
        spans, firsts = self.spans(texts)
        spans = spans.dictionary_encode()
        distinct = spans.dictionary.to_pylist()
        new = [span for span in distinct if span not in self.cache]
        if len(self.cache) + len(new) > CACHED_SPANS:
            self.cache.clear()
            new = distinct
        for span in new:
            self.cache[span] = self.encode_span(span.decode())
        found = [self.cache[span] for span in distinct]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), dtype=np.int32)).take(spans.indices)
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[firsts[1:]])

    def encode_span(self, span: str) -> bytes:
        # The split pattern runs out of stack in very long white space, unless that ends the text.
        pieces = LAST_WHITE.split(span) if len(span) > PART else [span]
        return b"".join([array("i", self.tokenizer.encode_ordinary(piece)).tobytes() for piece in pieces])

    @staticmethod
    def spans(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The UTF-8 bytes of all texts, cut before inner spaces and behind ASCII words, and the number of each text's first span."""
        encoded = [text.encode() for text in texts]
        starts = np.cumsum([0, *map(len, encoded)])
        # White space outside ASCII becomes as many tabs as it has bytes, so that one byte tells what is white.
        shown = RARE_WHITE.sub(lambda found: "\t" * len(found[0].encode()), "".join(texts)).encode()
        shown = np.frombuffer(shown, dtype=np.uint8)
        space = shown == 0x20
        solid = ~(space | (shown - np.uint8(9) < 5))
        cut = np.zeros(len(shown) + 1, dtype=bool)
        cut[1:-2] = space[1:-1] & solid[:-2] & solid[2:]
        letter = (shown | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        cut[1:-1] |= letter[:-1] & ~letter[1:] & (shown[1:] < 0x80)
        cut[starts] = True
        edges = np.flatnonzero(cut).astype(np.int32)
        spans = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(b"".join(encoded))])
        return spans, np.searchsorted(edges, starts[:-1])

    @staticmethod
    def parts(text: str) -> Iterator[str]:
        """Cut a text at inner spaces into parts of about ``PART`` characters."""
        start = 0
        while cut := INNER_SPACE.search(text, start + PART):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]


class Decoder:
    """The bytes of each token of a rank file."""

    def __init__(self, rank_file: bytes):
        ranks = token_ranks(rank_file)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact bytes of a token sequence; characters split over tokens come together again."""
        return b"".join([self.tokens[i] for i in ids.tolist()])

    def offsets(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """For each token, the character of the text in which its first byte lies."""
        starts = np.cumsum(np.concatenate([[0], self.lengths[ids]]))[:-1].astype(np.int64)
        character = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80) - 1
        return character[starts].astype(np.int32)


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder per worker process: building it takes over a second."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def in_pieces(column: pa.Array, most: int = 4_000_000) -> Iterator[pa.Array]:
    """Cut a binary column into runs of rows with about ``most`` bytes, to bound what Python objects take."""
    sizes = np.cumsum([len(v.as_buffer()) if v.is_valid else 0 for v in column])
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield column[start:stop]
        start = stop


def encode(docs: DataFrame, rank_file: str, with_offsets: bool = False, with_decoded: bool = False) -> DataFrame:
    """Encode whole texts; returns ``doc_id``, ``ids`` and, if asked for, ``offsets`` (a token's first character) and ``decoded``
    (the bytes that the ids stand for, to compare with the text).

    ``rank_file`` is read where the job is started and sent to the tasks.  Null and empty texts have no ids; bytes
    that are no UTF-8 are read as U+FFFD.  Every row is encoded by itself, so repeated rows give repeated results.
    """
    vocabulary = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, back = encoder(vocabulary), decoder(vocabulary) if with_offsets or with_decoded else None
        for batch in batches:
            done = 0
            for piece in in_pieces(batch.column("text")):
                texts = [t.as_py().decode("utf-8", "replace") for t in piece]
                ids = made.encode_together(texts) if len(texts) > 1 else [made.encode(texts[0])]
                columns = {"doc_id": batch.column("doc_id")[done:done + len(piece)], "ids": number_lists(ids)}
                if with_offsets:
                    columns["offsets"] = number_lists([back.offsets(t.encode(), i) for t, i in zip(texts, ids)])
                if with_decoded:
                    columns["decoded"] = pa.array([back.decode(i) for i in ids], type=pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
                done += len(piece)

    rows = docs.select("doc_id", text_bytes().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", offsets array<int>" * with_offsets + ", decoded binary" * with_decoded)


def number_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(rows))


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""
    vocabulary = Path(rank_file).read_bytes()

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        made = decoder(vocabulary)
        return pa.array([made.decode(r.values.to_numpy()) if r.is_valid else None for r in rows], type=pa.binary())
    return decoded(ids)
