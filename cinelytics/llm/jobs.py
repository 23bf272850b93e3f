"""Corpus jobs over a tables folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (bpe, embeddings, exact, language, mixing, negatives, passages, prefixes, quality, scoring, sharding, simhash, toxicity)
from cinelytics.llm.texts import fold, text_bytes
from cinelytics.session import new_run_dir
from cinelytics.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest id."""
    return exact.duplicate_groups(read_table(spark, root, "documents"), keep="largest")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ids = F.col("ids")
    return bpe.encode(read_table(spark, root, "documents"), rank_file(), with_decoded=True).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Grow a layout of six shards to eight of equal bytes; returns every document with its place in the new layout."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(6)).alias("shard"))
    folder = new_run_dir(spark, "shards")
    placed = sharding.whole_layout(docs, sharding.reshard(docs, folder, shards=8), folder)
    return placed.select(
        "doc_id", "size", F.crc32(text_bytes()).alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector, at a cosine of 0.9."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"), threshold=0.9)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix takes that weighs the sources 3, 1, 2 and so on."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    known = language.fit_dictionaries(docs.where(fold() % 5 != 0))
    found = docs.select("doc_id", (fold() % 5 == 0).alias("held_out"), language.identify(F.col("text"), known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    index = toxicity.fit_examples(docs, labels.where(fold() % 5 != 0))
    scored = toxicity.score_toxicity(docs, index)
    return scored.select("doc_id", (fold() % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    scored = scoring.score_documents(docs, docs.where(fold() % 7 != 2))
    return scored.select("doc_id", (fold() % 7 == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 50 words or more that an earlier one holds."""
    cut = passages.remove_repeated_passages(read_table(spark, root, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.where(fold() % 5 != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold() % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh vector's label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").select(
        "vec_id", moved.alias("label"), negatives.whole_vector(F.col("embedding"), 256).alias("vector"))
    return negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt from the heads that families of twenty share."""
    return prefixes.conversation_trie(read_table(spark, root, "conversations"), family=20, most_shared=4)
