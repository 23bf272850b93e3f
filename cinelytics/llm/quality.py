"""Document quality from learned vectors of hashed words and character n-grams, averaged over each text.

Every word stands for itself, for the character n-grams in it, and, where it repeats the word before it, for one more
feature that says so.  Their vectors are averaged over the text and a softmax over the average gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bpe import in_pieces
from cinelytics.llm.texts import sample_per_group, text_bytes

GRAMS = (2, 3, 4)
BITS = 18  # of a bucket number
AGAIN = 0  # the bucket of a word that repeats the one before


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that their high bits can number buckets."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of the n-grams in them; returns the word's place and the bucket of each feature."""
    framed = pc.binary_join_element_wise(pa.scalar("<"), words, pa.scalar(">"), pa.scalar(""))
    sizes = pc.binary_length(framed).to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.cumsum(sizes)
    letters = np.frombuffer(b"".join([w.as_buffer() for w in framed]), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(letters))  # letters from here to the end of the word
    whole = np.add.reduceat(mixed(letters + (left.astype(np.uint64) << np.uint64(8))), ends - sizes)
    owners, hashes = [np.arange(len(sizes))], [whole]
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        gram = np.full(len(at), n, dtype=np.uint64)
        for step in range(n):
            gram = (gram << np.uint64(8)) | letters[at + step]
        owners.append(owner[at])
        hashes.append(gram)
    return np.concatenate(owners), (mixed(np.concatenate(hashes)) >> np.uint64(64 - BITS)).astype(np.int64)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The words of a column of texts: the text and the number of each word, the different words, and whether a word
    repeats the one before it."""
    split = pc.ascii_split_whitespace(texts.view(pa.string()))
    text, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    some = pc.greater(pc.binary_length(words), 0)
    text, words = text[some.to_numpy(zero_copy_only=False)], words.filter(some).dictionary_encode()
    number = words.indices.to_numpy().astype(np.int64)
    again = np.zeros(len(number), dtype=bool)
    again[1:] = (number[1:] == number[:-1]) & (text[1:] == text[:-1])
    return text, number, words.dictionary, again


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each bucket, as two packed arrays."""
    for batch in batches:
        for place, label in enumerate(batch.column("label").to_pylist()):
            _, number, different, again = text_words(batch.column("text")[place:place + 1])
            owner, bucket = word_features(different)
            found, at = np.unique(np.append(bucket, AGAIN), return_inverse=True)
            counts = np.bincount(at, np.append(np.bincount(number, minlength=len(different))[owner], again.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[place:place + 1], pa.array([label], type=pa.int32()),
                 pa.array([found.astype(np.int32).tobytes()], type=pa.binary()),
                 pa.array([counts.astype(np.int32).tobytes()], type=pa.binary())],
                names=["doc_id", "label", "buckets", "counts"])


def descend(examples: list[tuple[int, np.ndarray, np.ndarray]], width: int, rounds: int, rate: float) -> np.ndarray:
    """Fit bucket vectors and the softmax by stochastic gradient descent; returns what a bucket adds to the log odds.

    A bucket's step follows the square root of its share of the text, so that rare features learn as well.
    """
    draw = np.random.default_rng(11)
    vectors = (draw.random((1 << BITS, width), dtype=np.float32) - 0.5) / width
    output = np.zeros((width, 2), dtype=np.float32)
    steps, done = rounds * len(examples), 0
    for _ in range(rounds):
        for place in draw.permutation(len(examples)):
            label, buckets, shares = examples[place]
            own = vectors[buckets]
            mean = shares @ own
            odds = np.exp(np.clip(mean @ output, -30, 30))
            error = odds / odds.sum()
            error[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            done += 1
            vectors[buckets] = own - np.outer(np.sqrt(shares), step * (output @ error))
            output -= step * np.outer(mean, error)
    return vectors @ (output[:, 1] - output[:, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000, width: int = 16, rounds: int = 5,
                rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Learn from at most ``per_label`` documents of each quality; returns bucket weights and the log odds of good texts.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are passed over.  The sample bounds what the
    fit takes, as its whole texts are reduced to bucket counts on the cluster.  The odds come from all of ``labels``.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = F.broadcast(sample_per_group(labels, "label", per_label))  # two labels of per_label rows at most
    counted = docs.select("doc_id", text_bytes().alias("text")).join(chosen, "doc_id").select("doc_id", "label", "text").mapInArrow(
        feature_counts, "doc_id long, label int, buckets binary, counts binary")
    examples = []
    for _, label, buckets, counts in sorted(counted.toPandas().itertuples(index=False), key=lambda r: (r[0], r[2])):
        counts = np.frombuffer(counts, dtype=np.int32)
        if counts.any():
            examples.append((label, np.frombuffer(buckets, dtype=np.int32), (counts / counts.sum()).astype(np.float32)))
    weights = descend(examples, width, rounds, rate) if examples else np.zeros(1 << BITS)
    return weights.astype(np.float32), float(np.log((rows.get(1, 0) + 1) / (rows.get(0, 0) + 1)))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Score whole texts; returns ``doc_id`` and ``score``, the chance (0 to 1) that the text is good.

    Null texts and texts without words get the share of good labels.  Repeated rows are scored one by one.
    """
    weights, odds = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for piece in in_pieces(batch.column("text"), most=1_000_000):
                text, number, different, again = text_words(piece)
                owner, bucket = word_features(different)
                sums = np.bincount(owner, weights[bucket], minlength=len(different))
                sizes = np.bincount(owner, minlength=len(different))
                total = np.bincount(text, sums[number] + again * weights[AGAIN], minlength=len(piece))
                features = np.bincount(text, sizes[number] + again, minlength=len(piece))
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(features, 1) + odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], type=pa.float64())],
                                             names=["doc_id", "score"])
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id long, score double")
