"""Tokens, mixes, shards, vectors, languages, toxicity and likelihoods on small made-up tables."""

import base64
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from corpus_rows import ODD_TEXTS, documents, odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cinelytics.llm import bpe, embeddings, jobs, language, mixing, scoring, sharding, toxicity
from cinelytics.llm.recurrent import GatedModel

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_equal_another_library_and_decode_exactly(spark):
    path = jobs.rank_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD_TEXTS] + ["<|endoftext|> á    x \r\n\t y", "I'll   we've 1234 ٣٤", "\U0001F469‍\U0001F680 ok"]
    texts += ["x" + chr(c) + " " + chr(c) + "1 " + chr(c) * 2 for c in [*range(1, 0x3000, 7), 0x85, 0x180E, 0xFEFF, 0x1D7D8]]
    rows = bpe.encode(documents(spark, enumerate(texts)), path, with_offsets=True)
    for r in rows.select("*", bpe.decode(F.col("ids"), path).alias("back")).collect():
        text = texts[r["doc_id"]]
        assert r["ids"] == reference.encode_ordinary(text), repr(text)
        assert bytes(r["back"]) == text.encode()
        assert len(r["offsets"]) == len(r["ids"]) and all(0 <= at < len(text) for at in r["offsets"])
    assert bpe.encode(odd_documents(spark), path).count() == len(ODD_TEXTS) + 2


def test_tokens_of_long_texts_in_bounded_memory(spark, monkeypatch):
    path = jobs.rank_file()
    draw = np.random.default_rng(1)
    words = ["".join(map(chr, draw.integers(97, 123, 6))) for _ in range(4000)]
    text = " ".join(words) + "  \n " + "z" * 3000 + " end"
    with open(path, "rb") as file:
        vocabulary = file.read()
    whole = bpe.Encoder(vocabulary)
    monkeypatch.setattr(bpe, "PART", 500)
    monkeypatch.setattr(bpe, "CACHED_SPANS", 300)
    small = bpe.Encoder(vocabulary)
    assert len(list(small.parts(text))) > 20
    assert small.encode(text).tolist() == whole.encode(text).tolist() and len(small.cache) <= 300
    assert bpe.Decoder(vocabulary).decode(small.encode(text)) == text.encode()
    got = bpe.encode(documents(spark, [(1, text), (2, None)]), path, with_decoded=True).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in got} == {1: text.encode(), 2: b""}


def test_words_are_encoded_once_whatever_follows_them():
    with open(jobs.rank_file(), "rb") as file:
        encoder = bpe.Encoder(file.read())
    texts = ["see words, words. words! words", "", "see"]
    assert [i.tolist() for i in encoder.encode_together(texts)] == [encoder.tokenizer.encode_ordinary(t) for t in texts]
    assert set(encoder.cache) == {b"see", b" words", b",", b".", b"!"}


def test_tokens_equal_a_library_with_merge_rules(monkeypatch):
    with open(jobs.rank_file(), "rb") as file:
        encoder = bpe.Encoder(file.read())
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    letters = [chr(b) if b in shown else chr(next(others)) for b in range(256)]
    ranks = {"".join(letters[b] for b in encoder.tokenizer.decode_single_token_bytes(k)): k for k in range(encoder.tokenizer.n_vocab)}
    merges = [(t[:cut], t[cut:]) for t, rank in ranks.items() for cut in range(1, len(t))
              if max(ranks.get(t[:cut], rank), ranks.get(t[cut:], rank)) < rank]
    reference = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    monkeypatch.setattr(bpe, "PART", 20)
    draw = np.random.default_rng(2)
    texts = ["".join(draw.choice(list(" \n\t  ab1'.s é中\u3000\xa0\x85\x1c\x0b!٣"), n)) for n in draw.integers(0, 60, 2000)]
    expected = [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in encoder.encode_together(texts)] == expected == [encoder.encode(t).tolist() for t in texts]


def test_tokens_of_very_long_white_space():
    with open(jobs.rank_file(), "rb") as file:
        vocabulary = file.read()
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_200_000
    assert bpe.Decoder(vocabulary).decode(bpe.Encoder(vocabulary).encode(text)) == text.encode()


def test_mix_meets_targets(spark):
    sources = ["a", "b", "c", "d", None]
    rows = [(k, "w " * (k % 17), "en", sources[min(k % 9, 4)]) for k in range(900)]
    got = mixing.mix_sources(documents(spark, rows)).toPandas()
    size = {s: sum(k % 17 for k in range(900) if sources[min(k % 9, 4)] == s) for s in sources}
    weight = dict(zip(sources, (3, 1, 2, 3, 1)))
    target, full = {}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        target = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in sources if o not in full) for s in sources}
        over = {s for s in sources if target[s] > 2 * size[s] + 1e-9}
        if not over:
            break
        full |= over
    got["source"] = [sources[min(k % 9, 4)] for k in got.doc_id]
    assert sorted(got.doc_id) == list(range(900)) and (got.taken <= 2 * got["size"]).all()
    for source in sources:
        own = got[got.source.isna() if source is None else got.source == source]
        assert np.allclose(own.target, target[source]) and (own.source_size == size[source]).all()
        assert abs(own.taken.sum() - target[source]) <= 16
    again = mixing.mix_sources(documents(spark, rows).repartition(5)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(got.doc_id, got.taken))


def test_mix_of_odd_rows(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    got = mixing.mix_sources(odd_documents(spark)).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    sizes = {k: len((t or "").encode().split()) for k, t in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["size"] for r in got if r["doc_id"] is not None} == sizes


def test_flow_moves_the_fewest_bytes():
    assert sharding.cheapest_transfers({0: 50, 1: 10}, {0: 20, 1: 20, 2: 20}) == {(0, 0): 20, (0, 1): 10, (0, 2): 20, (1, 1): 10}
    costly = lambda old, new: 9 if (old, new) == (0, 2) else 1
    flow = sharding.cheapest_transfers({0: 30, 1: 30}, {0: 20, 1: 20, 2: 20}, costly)
    assert sum(amount * (0 if i == j else costly(i, j)) for (i, j), amount in flow.items()) == 30  # 10 through shard 1


def test_reshard_writes_only_changed_shards(spark, scratch):
    rows = documents(spark, [(k, "é" * (k % 50)) for k in range(2000)] + [(None, None)])
    rows = rows.withColumn("shard", F.when(F.col("doc_id") % 2 == 0, 0).when(F.col("doc_id") % 4 == 1, 1))
    got = sharding.whole_layout(rows, sharding.reshard(rows, scratch + "/a", shards=4), scratch + "/a").toPandas()
    assert len(got) == 2001 and sorted(got.doc_id.dropna()) == list(range(2000))
    assert got.groupby("shard")["size"].sum().agg(lambda s: s.max() - s.min()) <= 101
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    again = got[["doc_id", "text", "shard"]].copy()
    moves = sharding.reshard(spark.createDataFrame(again, "doc_id double, text string, shard int"), scratch + "/b", shards=4)
    assert moves.where("changed").count() < moves.count() or moves.where("old <> shard").count() <= 8


@pytest.mark.parametrize("count", [0, 1, 8, 5000])
def test_every_document_has_a_place(spark, tmp_path, count):
    texts = {k: None if k % 50 == 3 else "é" * (k % 40) for k in range(count)}
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.resharded_documents(spark, str(tmp_path)).collect()
    size = {k: len((t or "").encode()) + 1 for k, t in texts.items()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {k: (size[k], zlib.crc32((t or "").encode())) for k, t in texts.items()}
    assert len(got) == count and all(r["law"] == "bytes" and 0 <= r["shard"] < 8 for r in got)
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert all(sorted(slot for slot, _ in held) == list(range(len(held))) for held in shards.values())
    loads = [sum(s for _, s in shards.get(k, [])) for k in range(8)]
    assert max(loads) - min(loads) <= 2 * max(size.values(), default=0)


def test_vectors_against_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 40)
    draw = np.random.default_rng(5)
    base = draw.standard_normal((200, 16))
    base[100:150] = base[:50] + 0.25 * draw.standard_normal((50, 16))
    base[150:160] = base[0]
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(200, dtype=bool)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*base.tolist(), *odd])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component_id", F.lit("x"))).collect()}
    root = np.arange(200)
    for _ in range(200):
        root = np.minimum(root, np.where(near, root[None, :], 999).min(axis=1))
    assert [got[k]["n_links"] for k in range(200)] == near.sum(axis=1).tolist()
    assert [got[k]["component_id"] for k in range(200)] == root.tolist()
    assert all((got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True) for k in range(200, 207))
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_without_id_keep_groups_apart(spark):
    rows = [(None, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.1]), (None, [0.0, 1.0, 0.0]), (8, [0.1, 1.0, 0.0]),
            (None, [0.0, 0.0, 1.0]), (None, [0.0, 0.1, 1.0])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 1, 0, True), (0, 1, 0, True), (0, 1, 8, False), (0, 2, 3, False), (3, 2, 3, True), (5, 2, 3, False), (8, 1, 8, True)]


def test_language_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = jobs.document_languages(spark, sf01).join(docs, "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() > 0.95 * got.count()
    known = language.fit_dictionaries(docs)
    rows = odd_documents(spark).select("text", language.identify(F.col("text"), known).alias("l")).collect()
    assert all((r["l"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in rows)
    assert language.fit_dictionaries(documents(spark, [])) == ()


def test_language_behind_a_shared_opening(spark, sf01, tmp_path):
    opening = " ".join(f"notice{k} terms" for k in range(90)) + "\n"
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) > 600").withColumn("text", F.concat(F.lit(opening), "text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_languages(spark, str(tmp_path)).join(docs, "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() > 0.95 * got.count() > 50


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    monkeypatch.setattr(toxicity, "COMMON", 9)
    draw = np.random.default_rng(5)
    terms = [np.sort(draw.choice(30, size=draw.integers(0, 6), replace=False)) for _ in range(900)]
    starts, numbers = np.cumsum([0, *map(len, terms)]), np.concatenate(terms)
    counts = draw.integers(1, 4, len(numbers))
    vocabulary = toxicity.Vocabulary(pa.array([b"t%02d" % k for k in range(30)]))
    index = toxicity.ExampleIndex(vocabulary, draw.random(30) + 0.1, np.arange(900), np.arange(900) % 2, starts, numbers, counts, (1.0, 1.0), 0.5)
    dense = np.zeros((900, 30))
    for k, t in enumerate(terms):
        dense[k, t] = index.weigh(t, counts[starts[k]:starts[k + 1]])
    for k, (at, cosine) in enumerate(index.nearest(starts, numbers, counts)):
        expected = np.sort(dense @ dense[k])[::-1][:index.neighbours]
        assert np.allclose(cosine, expected[expected > 0], atol=1e-6)
        assert np.allclose(dense[index.ids[at]] @ dense[k], cosine, atol=1e-6)


def test_vocabulary_counts_what_terms_finds():
    texts = [(t or "").encode() for t in ODD_TEXTS] + [b"Trash, trash trashy (bin) a*b tras* ab* abcde"]
    wanted = sorted({term for t in texts for term in toxicity.terms(t)})
    vocabulary = toxicity.Vocabulary(pa.array(wanted, type=pa.binary()))
    got = [dict(zip((wanted[n] for n in numbers[s:e]), counts[s:e].tolist()))
           for starts, numbers, counts in vocabulary.counts(pa.array(texts, type=pa.binary())) for s, e in zip(starts, starts[1:])]
    assert got == [dict(toxicity.terms(t)) for t in texts]


def test_toxic_words_are_learned(spark):
    # Made-up training rows: "vile" marks the toxic ones.
    rows = [(k, f"calm words number{k} here" + (" vile" if k % 4 == 0 else "")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(151, None), (None, 1)], "doc_id long, toxic int")
    index = toxicity.fit_examples(documents(spark, rows), labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents(spark, rows), index).collect()}
    assert all((got[k]["score"] >= 0.5) == (k % 4 == 0) for k in range(200))
    odd = toxicity.score_toxicity(odd_documents(spark), index).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(0 <= r["score"] < 0.5 for r in odd)
    empty = toxicity.fit_examples(documents(spark, []), labels.limit(0))
    assert toxicity.score_toxicity(odd_documents(spark), empty).where("score = 0").count() == len(ODD_TEXTS) + 2


def test_toxic_words_in_few_texts_each(spark):
    # Made-up rows: 200 different words mark the toxic texts, each in five of them.
    draw = np.random.default_rng(3)
    chance = 1 / np.arange(1, 3001)
    rows = []
    for k in range(2500):
        words = [f"w{w}" for w in draw.choice(3000, 60, p=chance / chance.sum())]
        rows.append((k, " ".join(words + ([f"bad{k % 200}x"] if k < 1000 else []))))
    held_out = lambda k: zlib.crc32(str(k).encode()) % 5 == 0
    labels = spark.createDataFrame([(k, int(k < 1000)) for k in range(2500) if not held_out(k)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect() if held_out(r["doc_id"])}
    assert np.mean([scores[k] >= 0.5 for k in scores if k < 1000]) > 0.9
    assert np.mean([scores[k] >= 0.5 for k in scores if k >= 1000]) < 0.1


def test_recurrent_slopes_and_batching():
    model = GatedModel(classes=2, size=3, hidden=4)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    draw = np.random.default_rng(0)
    words, before = draw.integers(0, 7, (5, 3)), draw.integers(0, 7, (5, 3))
    fresh = draw.random((5, 3)) < 0.3
    loss = lambda: -model.word_log_probability(model.steps(before, fresh, np.zeros((3, 4)))[0].astype(np.float64).reshape(-1, 4), words.reshape(-1)).mean()
    slopes = model.slopes(before, fresh, words, *model.steps(before, fresh, np.zeros((3, 4))))
    for name, values in model.p.items():
        at = np.unravel_index(int(np.argmax(np.abs(slopes[name]))), values.shape)
        values[at] += 1e-2
        up = loss()
        values[at] -= 2e-2
        down = loss()
        values[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(slopes[name][at], rel=0.02, abs=1e-5)
    texts = [draw.integers(0, 7, n).astype(np.int32) for n in (1, 90, 3, 40, 7)]
    together = model.score(texts, start=0, lanes=2)
    assert np.allclose(together, [model.score([t], start=0)[0] for t in texts], atol=1e-3)
    assert math.isclose(sum(math.exp(model.word_log_probability(np.zeros((1, 4)), np.array([w]))[0]) for w in range(7)), 1, rel_tol=1e-5)


def test_likelihoods(spark):
    rows = [(k, "red Green blue " * (k % 5) + f"only{k}") for k in range(60)]
    training = documents(spark, rows[:50])
    got = {r["doc_id"]: r for r in scoring.score_documents(documents(spark, rows), training, listed_words=6).collect()}
    words = [w for _, t in rows[:50] for w in [*t.lower().split(), ""]]
    counts = {w: words.count(w) for w in words}
    for k, text in rows:
        tokens = [*text.lower().split(), ""]
        base = sum(math.log10((counts.get(w, 0) + 1) / (len(words) + len(counts) + 1)) for w in tokens)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), len(words))
        assert got[k]["base_score"] == pytest.approx(base) and got[k]["score"] < 0
    assert scoring.score_documents(odd_documents(spark), documents(spark, [])).where("score IS NOT NULL").count() == len(ODD_TEXTS) + 2


def test_long_text_is_scored_beside_the_others():
    # Made-up texts, 6 MB: one is a hundred times as long as each of the others.
    texts = [b"red green blue only " * (10_000 if k == 7 else 100) for k in range(2900)]
    model = GatedModel(classes=1, size=2, hidden=4)
    numbering = scoring.Numbering({b"red": 5, b"": 4, b"blue": 3}, model.other)
    lengths, steps = [], model.steps
    model.steps = lambda before, *rest: lengths.append(len(before)) or steps(before, *rest)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    got = pa.Table.from_batches(scoring.score_texts(iter([batch]), model, numbering, np.zeros(4)))
    assert sum(lengths) == 40_001  # those of the long text
    assert got["doc_id"].to_pylist() == list(range(len(texts))) and got["n_tokens"].to_pylist() == [len(t.split()) + 1 for t in texts]
    alone = model.score([numbering.to_model(numbering.read(pa.array([texts[0]]))[1])], numbering.start)[0] / math.log(10)
    assert np.allclose(np.delete(got["state_score"].to_numpy(), 7), alone, rtol=1e-4)


def test_pipeline_keeps_columns(spark, sf001):
    import corpus_pipeline as pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= 2 * docs.count()
    assert pipeline.run(spark, sf001).where("size(ids) > 0").count() > 150
    assert os.path.exists(jobs.rank_file()) and zlib.crc32(b"1") % 5 == docs.where("doc_id = 1").select(jobs.fold() % 5).first()[0]


def test_pipeline_stages_with_missing_and_repeated_ids(spark):
    import corpus_pipeline as pipeline
    texts = lambda docs: sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    rows = documents(spark, [(None, "a b"), (None, "c d"), (1, "e f"), (1, "e f"), (1, "g h"), (2, "g h"), (3, "i j"), (None, "i j")])
    assert texts(pipeline.drop_exact_copies(spark, rows, "")) == [(0, "a b"), (0, "c d"), (1, "e f"), (2, "g h"), (3, "i j")]
    assert texts(pipeline.drop_near_copies(spark, rows, "")) == [(0, "a b"), (0, "c d"), (1, "e f"), (1, "g h"), (3, "i j")]
    same = documents(spark, [(7, "one two", "en", "s")] * 40 + [(None, f"no id{k}", "en", "s") for k in range(40)])
    mixed = texts(pipeline.mix(spark, same, ""))
    assert abs(len(mixed) - 1.5 * 80) <= 1 and {i for i, _ in mixed} == {0, 7}
    assert len({t for i, t in mixed if i == 0}) == 40
