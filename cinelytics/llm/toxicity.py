"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine over a block-max inverted index.

Terms are words and word beginnings.  All terms of the examples count, each by how rare it is and by how clearly its
rates in toxic and clean examples differ, so a few telling words weigh more than a shared subject.  The index holds the
examples in blocks, with the highest weight of each term per block, so a search passes over the blocks that cannot hold
a nearer example; the neighbours found are exactly the nearest ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bpe import in_pieces
from cinelytics.llm.texts import sample_per_group, text_bytes
from cinelytics.session import shared_dir

STEM = 4
EDGES = b".,;:!?\"'()[]<>*#%&$|-"
BLOCK = 2048
COMMON = 1024  # terms whose lists are kept as whole rows


def terms(text: bytes) -> Counter:
    """Words in lower case without punctuation around them, and the first ``STEM`` bytes of longer ones."""
    found: Counter = Counter()
    for word, count in Counter(text.lower().split()).items():
        word = word.strip(EDGES)
        if word:
            found[word] += count
            if len(word) > STEM:
                found[word[:STEM] + b"*"] += count
    return found


class Vocabulary:
    """Terms in a fixed order; looks them up for whole columns of texts at once."""

    def __init__(self, terms: pa.Array):
        self.terms = terms
        begun = np.array([term.endswith(b"*") for term in terms.to_pylist()], dtype=bool)
        self.whole, self.begun = np.flatnonzero(~begun), np.flatnonzero(begun)

    def __len__(self) -> int:
        return len(self.terms)

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """What ``terms`` would find, for one run of texts after the other: where each text starts, numbers of the
        terms it has, and how often."""
        whole = self.terms.take(pa.array(self.whole))
        begun = pc.binary_slice(self.terms.take(pa.array(self.begun)), 0, -1)

        def numbers(words: pa.Array, wanted: pa.Array, own: np.ndarray) -> np.ndarray:
            return np.append(own, -1)[pc.fill_null(pc.index_in(words, value_set=wanted), -1).to_numpy()]

        for piece in in_pieces(texts):
            words = pc.ascii_split_whitespace(pc.ascii_lower(piece.view(pa.string())))
            text = pc.list_parent_indices(words).to_numpy()
            words = pc.ascii_trim(words.flatten(), characters=EDGES.decode()).view(pa.binary())
            long = pc.greater(pc.binary_length(words), STEM).to_numpy(zero_copy_only=False)
            stems = np.where(long, numbers(pc.binary_slice(words, 0, STEM), begun, self.begun), -1)
            found = np.concatenate([numbers(words, whole, self.whole), stems])
            hit = found >= 0
            keys, counts = np.unique(np.concatenate([text, text])[hit] * len(self) + found[hit], return_counts=True)
            yield keys.searchsorted(np.arange(len(piece) + 1) * len(self)), keys % max(len(self), 1), counts


class ExampleIndex:
    """Labelled examples as an inverted index with block maxima.

    ``starts``, ``numbers`` and ``counts`` give the terms of the examples as ``Vocabulary.counts`` does.
    """

    def __init__(self, vocabulary: Vocabulary, term_weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray, starts: np.ndarray,
                 numbers: np.ndarray, counts: np.ndarray, class_weight: tuple[float, float], rate: float, neighbours: int = 7):
        self.vocabulary, self.term_weight = vocabulary, term_weight
        self.class_weight, self.rate, self.neighbours = np.array(class_weight), rate, neighbours
        weights = np.concatenate([np.empty(0), *(self.weigh(numbers[s:e], counts[s:e]) for s, e in zip(starts, starts[1:]))])
        # Examples with the same strongest term lie together, so few blocks have high maxima for a query.
        strongest = [numbers[s + np.argmax(weights[s:e])] if s < e else len(vocabulary) for s, e in zip(starts, starts[1:])]
        order = np.lexsort((ids, strongest))
        self.ids, self.toxic = ids[order], toxic[order]
        place = np.repeat(np.argsort(order), np.diff(starts))
        blocks = -(-len(ids) // BLOCK)
        highest = np.zeros(blocks * len(vocabulary))
        np.maximum.at(highest, place // BLOCK * len(vocabulary) + numbers, weights)
        self.highest = highest.reshape(blocks, len(vocabulary)).astype(np.float32)
        # The longest lists are kept as rows over all places of a block, the others as places and weights.
        common = np.argsort(-np.bincount(numbers, minlength=len(vocabulary)), kind="stable")[:COMMON]
        self.row = np.full(len(vocabulary), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((blocks, len(common), BLOCK), np.float32)
        long = self.row[numbers] >= 0
        self.rows[place[long] // BLOCK, self.row[numbers[long]], place[long] % BLOCK] = weights[long]
        place, numbers, weights = place[~long], numbers[~long], weights[~long]
        key = place // BLOCK * len(vocabulary) + numbers
        by_block = np.lexsort((place, key))
        self.at, self.weight = (place[by_block] % BLOCK).astype(np.int32), weights[by_block].astype(np.float32)
        # Postings of term t in block b: first[b, t] up to first[b, t + 1]
        self.first = key[by_block].searchsorted(np.arange(blocks)[:, None] * len(vocabulary) + np.arange(len(vocabulary) + 1))

    def weigh(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.term_weight[numbers]
        return weights / max(np.sqrt(weights @ weights), 1e-12)

    def nearest(self, starts: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the nearest examples with a cosine above 0 and their cosines; of equal ones the first in the index."""
        terms = [numbers[s:e] for s, e in zip(starts, starts[1:])]
        weights = [self.weigh(t, counts[s:e]) for t, s, e in zip(terms, starts, starts[1:])]
        bounds = np.array([self.highest[:, t] @ w for t, w in zip(terms, weights)]).reshape(len(terms), len(self.rows))
        common = np.zeros((len(terms), self.rows.shape[1]), np.float32)
        rare = []
        for k, (t, w) in enumerate(zip(terms, weights)):
            row = self.row[t]
            common[k, row[row >= 0]] = w[row >= 0]
            rare.append((t[row < 0], w[row < 0]))
        found = [(np.empty(0, dtype=np.int64), np.empty(0))] * len(terms)
        least = np.zeros(len(terms))  # what an example must reach to be among the nearest
        for block, rows in enumerate(self.rows):
            open_texts = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] + 1e-5 >= least))
            for k, cosine in zip(open_texts.tolist(), common[open_texts] @ rows):
                t, w = rare[k]
                start = self.first[block, t]
                length = self.first[block, t + 1] - start
                posting = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                cosine = cosine + np.bincount(self.at[posting], np.repeat(w, length) * self.weight[posting], minlength=BLOCK)
                floor = max(least[k], np.partition(cosine, -self.neighbours)[-self.neighbours])
                hit = np.flatnonzero(cosine > floor)
                if floor > 0:  # of the examples that tie for the last places, the first ones are enough
                    hit = np.concatenate([hit, np.flatnonzero(cosine == floor)[:self.neighbours]])
                at, best = np.concatenate([found[k][0], hit + block * BLOCK]), np.concatenate([found[k][1], cosine[hit]])
                order = np.lexsort((at, -best))[:self.neighbours]
                found[k] = at[order], best[order]
                if len(order) == self.neighbours:
                    least[k] = best[order[-1]]
        return found

    def score(self, starts: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each text the share of toxic votes, each weighted by its cosine and the weight of its class; one tenth of a
        vote at the overall rate decides texts without neighbours.  Also gives the evidence: the ids of the nearest
        examples and their cosines."""
        for at, cosine in self.nearest(starts, numbers, counts):
            toxic, prior = self.toxic[at], 0.1
            votes = cosine * self.class_weight[toxic]
            yield float((votes @ toxic + prior * self.rate) / (votes.sum() + prior)), self.ids[at], cosine


def document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place, text in enumerate(batch.column("text")):
            found = list(terms(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), batch.column("toxic")[place].as_py(), np.int32)),
                                              pa.array(found, type=pa.binary())], names=["toxic", "term"])


def fit_examples(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ExampleIndex:
    """Build the index from at most ``per_label`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null are passed over).  The bound keeps the index at a size
    that every task can hold.  A term weighs its IDF, counted over all of ``docs``, times the number of standard errors
    between its rates in the two classes.  Where a class has fewer examples, its votes count more, by the square root of
    the ratio.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = sample_per_group(labels, "toxic", per_label)
    examples = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id").checkpoint()
    taken = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = max(taken.get(0, 0), 1), max(taken.get(1, 0), 1)
    found = (examples.mapInArrow(document_terms, "toxic int, term binary").groupBy("term")
             .agg(F.sum("toxic").alias("toxic_docs"), F.count(F.lit(1)).alias("docs")).toArrow().sort_by("term"))
    vocabulary = Vocabulary(found["term"].combine_chunks())
    in_toxic, in_both = (found[c].to_numpy().astype(float) for c in ("toxic_docs", "docs"))
    rate = (in_both + 1) / (toxic + clean + 2)
    errors = np.abs(in_toxic / toxic - (in_both - in_toxic) / clean) / np.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean))

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for _, numbers, _ in vocabulary.counts(batch.column("text")):
                counts += np.bincount(numbers, minlength=len(counts))
            counts[-1] += batch.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["term", "docs"])

    counted = (docs.select(text_bytes().alias("text")).mapInArrow(document_counts, "term long, docs long")
               .groupBy("term").agg(F.sum("docs").alias("docs")).toArrow())
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 1e-3

    def example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for starts, numbers, counts in vocabulary.counts(batch.column("text")):
                own, starts = batch.slice(done, len(starts) - 1), pa.array(starts, type=pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("toxic"), pa.ListArray.from_arrays(starts, pa.array(numbers, type=pa.int32())),
                     pa.ListArray.from_arrays(starts, pa.array(counts, type=pa.int32()))], names=["doc_id", "toxic", "terms", "counts"])
                done += own.num_rows

    held = examples.mapInArrow(example_counts, "doc_id long, toxic int, terms array<int>, counts array<int>").toArrow()
    starts = np.cumsum([0, *pc.list_value_length(held["terms"]).to_pylist()])
    numbers, counts = (pc.list_flatten(held[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
    return ExampleIndex(vocabulary, idf * (errors + 1e-3), held["doc_id"].to_numpy(), held["toxic"].to_numpy(), starts, numbers, counts,
                        (max(toxic / clean, 1) ** 0.5, max(clean / toxic, 1) ** 0.5), rows.get(1, 0) / max(sum(rows.values()), 1))


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score whole texts; returns ``doc_id``, ``score`` (0 to 1) and ``evidence`` (nearest examples and cosines).

    Texts that are null, empty or share no term with the examples get the overall toxic rate and no evidence.  Repeated
    rows are scored one by one, all alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found in index.vocabulary.counts(batch.column("text")):
                scores, ids, cosines = zip(*index.score(*found))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                evidence = pa.StructArray.from_arrays([np.concatenate(ids), np.concatenate(cosines)], names=["doc_id", "cosine"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[done:done + len(ids)], pa.array(scores), pa.ListArray.from_arrays(ends, evidence)],
                    names=["doc_id", "score", "evidence"])
                done += len(ids)
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double>>")
