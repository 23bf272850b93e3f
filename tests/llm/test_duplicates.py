"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import ODD_TEXTS, documents, odd_documents

from cinelytics.llm import exact, passages, simhash
from cinelytics.llm.components import connected_components


def components(n, linked):
    root = list(range(n))
    for a, b in linked:
        ra, rb = root[a], root[b]
        root = [min(ra, rb) if r in (ra, rb) else r for r in root]
    return root


def made_up_texts(count, seed=3):
    draw = random.Random(seed)
    vocabulary = ["w%d" % k for k in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 200))) for _ in range(count)]
    for k in range(0, count, 3):  # near copies, exact copies and shared passages
        words = texts[k].split()
        words[draw.randrange(len(words))] = "changed"
        texts[(k + 1) % count] = " ".join(words)
    texts[5] = texts[9]
    texts[7] += " " + " ".join(texts[20].split()[:55])
    return texts


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 90), (90, 90), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, 100: 90}


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_groups(spark, keep):
    got = {r["doc_id"]: r for r in exact.duplicate_groups(odd_documents(spark).where("doc_id IS NOT NULL"), keep).collect()}
    groups = defaultdict(list)
    for k, text in enumerate(ODD_TEXTS):
        groups[text or ""].append(k)
    for text, ids in groups.items():
        stays = max(ids) if keep == "largest" else min(ids)
        for k in ids:
            assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (stays, len(ids), k == stays)
            assert got[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_rows_without_id(spark):
    rows = exact.duplicate_groups(documents(spark, [(None, "a"), (4, "a"), (None, "b")])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in rows) == [
        ("4", "4", 2, True), ("None", "4", 2, False), ("None", "None", 1, True)]


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts():
    for text in ODD_TEXTS:
        got = simhash.fingerprint((text or "").encode(), 4)
        assert got % 2 ** 64 == plain_fingerprint(text or "")


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_planes_find_every_close_pair(radius):
    draw = np.random.default_rng(radius)
    marks = draw.integers(0, 2 ** 63, 300, dtype=np.uint64)
    for k in range(0, 200, 2):
        changed = sum(1 << int(bit) for bit in draw.choice(64, size=k % 10, replace=False))
        marks[k + 1] = marks[k] ^ np.uint64(changed)
    distance = np.bitwise_count(marks[:, None] ^ marks[None, :])
    expected = {(a, b) for a, b in zip(*np.nonzero(distance <= radius)) if a < b}
    got = {(int(a), int(b)) for left, right in simhash.close_pairs(marks, radius) for a, b in zip(left, right)}
    assert got == expected


@pytest.mark.parametrize("spare_bands, bucket_rows", [(1, 8192), (2, 8192), (1, 3)])
def test_near_duplicate_groups(spark, monkeypatch, spare_bands, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    texts = made_up_texts(60) + [t or "" for t in ODD_TEXTS]
    marks = [plain_fingerprint(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 4]
    rows = simhash.near_duplicate_groups(documents(spark, enumerate(texts)), spare_bands=spare_bands).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(components(len(texts), linked)))


def test_repeated_passages(spark):
    texts = [t or "" for t in ODD_TEXTS] + made_up_texts(60)
    owner, expected = {}, {}
    for k, text in enumerate(texts):
        words = text.encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 49):
            if owner.setdefault(tuple(words[at:at + 50]), k) < k:
                keep[at:at + 50] = [False] * 50
        expected[k] = (len(words), b" ".join(w for w, stays in zip(words, keep) if stays))
    assert sum(len(t.split()) - len(e[1].split()) for t, e in zip(texts, expected.values())) > 1000
    rows = passages.remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {r["doc_id"]: (r["n_words"], bytes(r["kept"])) for r in rows} == expected


def test_no_task_gathers_the_windows_of_a_phrase(spark):
    # Made-up texts: all hold one short line, each between words of its own.
    line = " ".join("line%d" % k for k in range(8))
    texts = [" ".join([*(f"a{k}x{n}" for n in range(45)), line, *(f"b{k}x{n}" for n in range(45))]) for k in range(50)]
    cut = passages.remove_repeated_passages(documents(spark, enumerate([*texts, texts[0]])))
    assert {r["doc_id"]: r["n_removed"] for r in cut.collect()} == {**dict.fromkeys(range(50), 0), 50: 98}
    assert "hashpartitioning(phrase" not in cut._jdf.queryExecution().executedPlan().toString()


def test_tables_without_rows_and_rows_without_id(spark):
    for operator in (exact.duplicate_groups, simhash.near_duplicate_groups, passages.remove_repeated_passages):
        assert operator(documents(spark, [])).count() == 0
        assert operator(odd_documents(spark)).count() == len(ODD_TEXTS) + 2
