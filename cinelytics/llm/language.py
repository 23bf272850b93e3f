"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample texts.  A text belongs to the language whose
dictionary compresses it best; where two languages compress it about equally well, it is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.texts import sample_per_group

UNDETERMINED = "und"
BLOCK_BYTES = 4096
LEVEL = 6
# Capitals, digits and ASCII punctuation say little about the language and would cost matches with the dictionaries.
DELETED = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalpha())


def fit_dictionaries(rows: DataFrame, texts: int = 128, text_bytes: int = 1024) -> tuple[tuple[str, bytes], ...]:
    """Sample ``texts`` training texts of each ``lang`` and join ``text_bytes`` of each into a dictionary.

    A text gives a run of bytes from a place drawn by its id, so an opening that all texts share does not fill the
    dictionaries.  Rows without doc_id, text or lang are passed over; repeated rows are texts of their own.  The sample bounds
    the dictionaries at texts x text_bytes bytes.
    """
    known = rows.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    chosen = sample_per_group(known.select("doc_id", "lang"), "lang", texts).withColumnRenamed("lang", "of")
    whole = F.lower("text").cast("binary")
    start = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.greatest(F.octet_length(whole) - text_bytes, F.lit(0)) + 1).cast("int")
    part = F.substring(whole, start + 1, F.lit(text_bytes)).alias("part")
    sample = known.select("doc_id", part).join(F.broadcast(chosen), "doc_id")  # texts x languages rows
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("of", "doc_id").collect():
        found.setdefault(row["of"], []).append(bytes(row["part"]).translate(None, DELETED))
    return tuple((lang, b"\n".join(parts)) for lang, parts in found.items())


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False))
    return made


def compressed_sizes(text: bytes, dictionaries: tuple[tuple[str, bytes], ...]) -> list[int]:
    """Compressed size of a whole text under each dictionary, block by block so that the text itself never
    grows into the better dictionary."""
    blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
    return [sum([len(c.compress(block)) for block in blocks]) for c in compressors(dictionaries)]


def identify(text: Column, dictionaries: tuple[tuple[str, bytes], ...], least_margin: float = 0.005) -> Column:
    """Language of each text as a struct of ``lang``, ``score`` and ``accepted``.

    ``score`` (0 to 1) grows with the margin, the part by which the best dictionary beats the second.  A text is
    accepted if the margin is at least ``least_margin``.  A null text, one without a letter, and any text when no
    language was learned, is ``und`` with score 0, not accepted.  Of equal sizes the first language in order wins.
    """
    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def best(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            if not (text.is_valid and dictionaries):
                out.append({"lang": UNDETERMINED, "score": 0.0, "accepted": False})
                continue
            sizes = compressed_sizes(text.as_py().translate(None, DELETED), dictionaries)
            first, second = (sorted(sizes) * 2)[:2] if len(sizes) > 1 else (sizes[0], 2 * sizes[0])
            margin = (second - first) / second
            out.append({"lang": dictionaries[sizes.index(first)][0], "score": margin / (margin + least_margin),
                        "accepted": margin >= least_margin})
        return pa.array(out, type=pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))
    return best(F.when(text.rlike(r"\p{L}"), F.lower(text).cast("binary")))
