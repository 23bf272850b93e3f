"""Log-likelihood of whole documents under a unigram and a recurrent language model.

Word counts cover all training documents and stay on the cluster.  A bounded list of frequent words travels to the
tasks; the counts of all other words reach the documents that use them by a join.  The recurrent model learns from every
training document: each task fits a copy on its own texts, and the copies are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bpe import in_pieces
from cinelytics.llm.recurrent import GatedModel
from cinelytics.llm.texts import text_bytes
from cinelytics.session import new_run_dir

END = b""  # no word is empty
GROUP = 16_000_000


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts in lower case, and the place of the text that each comes from."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    text, words = pc.list_parent_indices(words), words.flatten().view(pa.binary())
    real = pc.greater(pc.binary_length(words), 0)
    return text.filter(real).to_numpy(), words.filter(real)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each run of texts, the end of a text counted as a word."""
    for batch in batches:
        for piece in in_pieces(batch.column("text")):
            counts = pc.value_counts(split_words(piece)[1])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([counts.field(0), pa.array([END])]),
                                              pa.concat_arrays([counts.field(1), pa.array([len(piece)])])], names=["word", "count"])


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The most frequent words and their counts, most frequent first: about ``most`` or fewer, and always the end.

    A histogram of the counts tells where to cut, so no more rows than are wanted reach the driver.
    """
    size = F.floor(F.log2("count") * 16)
    cut, taken = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        taken += r["words"]
        if taken > most:
            break
        cut = r["size"]
    rows = counts.where((F.col("word") == F.lit(END)) | (size >= F.lit(cut))).collect()
    return {bytes(r["word"]): r["count"] for r in sorted(rows, key=lambda r: (-r["count"], r["word"]))}


class Numbering:
    """Numbers of the frequent words; the model knows the first ones, all others are one word to it."""

    def __init__(self, listed: dict[bytes, int], known: int):
        self.words, self.known = pa.array(list(listed), type=pa.binary()), known
        self.end = list(listed).index(END) if END in listed else -1
        self.start = int(self.to_model(np.array(self.end)))

    def to_model(self, numbers: np.ndarray) -> np.ndarray:
        return np.where((numbers < 0) | (numbers >= self.known), self.known, numbers).astype(np.int32)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Where each text starts in the row of all numbers, these numbers (-1: not listed) with an end after each text,
        and the text and word of every word that is not listed."""
        text, words = split_words(texts)
        found = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        starts = np.cumsum([0, *(np.bincount(text, minlength=len(texts)) + 1)])
        numbers = np.full(starts[-1], self.end)
        numbers[np.arange(len(words)) + text] = found
        return starts, numbers, text[found < 0], words.filter(pa.array(found < 0))


def fit_model(model: GatedModel, training: DataFrame, numbering: Numbering, rounds: int) -> None:
    """Fit the recurrent model on all texts, each read once, in one of ``rounds`` parts.

    A task starts from the common weights and fits them on its texts; then the weights are averaged, by the number of
    words behind them, in a grouped sum.
    """
    size, columns = len(model.flat()), [f"weight{k}" for k in range(16)]  # in a row, which costs less than a row for each
    for part in range(rounds):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def pieces() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for piece in in_pieces(batch.column("text")):
                        starts, numbers, *_ = numbering.read(piece)
                        fresh = np.zeros(len(numbers), dtype=bool)
                        fresh[starts[:-1]] = True
                        yield numbering.to_model(numbers), fresh
            words = model.fit(pieces(), numbering.start)
            if words:
                weights = np.resize(model.flat().astype(np.float64) * words, (-(-size // len(columns)), len(columns)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(np.full(len(weights), words)),
                                                  *map(pa.array, weights.T.copy())], names=["place", "words", *columns])

        own = training.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(rounds)) == part)
        mean = (own.select(text_bytes().alias("text"))
                .mapInArrow(run, ", ".join(["place int", "words long", *(f"{c} double" for c in columns)]))
                .groupBy("place").agg(*((F.sum(c) / F.sum("words")).alias(c) for c in columns)).toArrow().sort_by("place"))
        if mean.num_rows:
            model.set_flat(np.column_stack([mean[c].to_numpy() for c in columns]).ravel()[:size])


def score_texts(batches: Iterator[pa.RecordBatch], model: GatedModel, numbering: Numbering, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Score of each text by the recurrent model, sums over its listed words, and its other words with their counts.

    ``logs`` holds the unigram share of each listed word.  The recurrent model reads many texts side by side, step by
    step, so it gets up to ``GROUP`` bytes of them at once: then the longest does not run on almost alone.
    """
    for batch in batches:
        done = 0
        for group in in_pieces(batch.column("text"), GROUP):
            texts, found = [], []
            for piece in in_pieces(group):
                starts, numbers, text, words = numbering.read(piece)
                per_text = lambda values: np.add.reduceat(values, starts[:-1])
                known = numbering.to_model(numbers)
                other = known == model.other
                words = words.dictionary_encode()
                distinct_words = max(len(words.dictionary), 1)
                rare, times = np.unique(text * distinct_words + words.indices.to_numpy(), return_counts=True)
                edges = pa.array(rare.searchsorted(np.arange(len(piece) + 1) * distinct_words), type=pa.int32())
                texts += np.split(known, starts[1:-1])
                found.append([
                    pa.array(np.diff(starts)), pa.array(per_text((numbers >= 0).astype(np.int64))),
                    pa.array(per_text(logs[numbers])), pa.array(per_text(logs[numbers] * other)), pa.array(per_text(other.astype(np.int64))),
                    pa.ListArray.from_arrays(edges, words.dictionary.take(pa.array(rare % distinct_words))),
                    pa.ListArray.from_arrays(edges, pa.array(times, type=pa.int32()))])
            scores = pa.array(model.score(texts, numbering.start) / log(10))
            at = 0
            for columns in found:
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[done:done + size], *columns, scores[at:at + size]],
                    names=["doc_id", "n_tokens", "listed", "listed_logs", "other_logs", "n_other", "rare", "times", "state_score"])
                done, at = done + size, at + size


def score_documents(docs: DataFrame, training: DataFrame, listed_words: int = 65536, rounds: int = 2) -> DataFrame:
    """Score whole texts by two models learned from ``training``.

    Reads ``doc_id`` and ``text`` of both; returns one row per document: ``doc_id``, ``n_tokens`` (words in lower case and
    one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (recurrent
    model), both as log10 probabilities.  Null and empty texts are one end.  Repeated rows are scored one by one.

    Both models learn from all training texts, whole.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    counted = training.select(text_bytes().alias("text")).mapInArrow(count_words, "word binary, count long")
    counted.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    listed = frequent_words(counts, listed_words)

    model = GatedModel()
    numbering = Numbering(listed, model.other)
    frequent = list(listed.values())[:model.other]
    others = total - sum(frequent) + distinct - len(frequent) + 1
    model.start_from_counts(np.array([*frequent, *[0] * (model.other - len(frequent)), others], dtype=float))
    fit_model(model, training, numbering, rounds)
    logs = np.log10(np.array([*listed.values(), 0]) + 1.0)  # the last one is for words that are not listed

    first = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        lambda batches: score_texts(batches, model, numbering, logs),
        "doc_id long, n_tokens long, listed long, listed_logs double, other_logs double, n_other long, "
        "rare array<binary>, times array<int>, state_score double")
    first.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    used = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    seen = (used.join(counts, F.col("rare") == F.col("word")).groupBy("row")
            .agg(F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("logs")))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.drop("rare", "times").join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("listed") + known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("listed_logs") + logs - F.col("n_tokens") * np.log10(total + distinct + 1).item()).alias("base_score"),
        (F.col("state_score") + F.col("other_logs") + logs - F.col("n_other") * np.log10(others).item()).alias("score"))
