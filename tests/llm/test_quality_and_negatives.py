"""Text quality on held-out texts and hard negatives against brute force, on small made-up tables."""

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import ODD_TEXTS, documents, odd_documents
from pyspark.sql import functions as F

from cinelytics.llm import jobs, negatives, quality

VECTORS = "vec_id long, label int, embedding array<double>, score string, rank string"


def test_quality_of_held_out_texts(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = jobs.document_quality(spark, sf01).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = got[got.quality == 1], got[got.quality == 0]
    assert (good.predicted == 1).mean() > 0.95 and np.mean([[g > b for b in bad.score] for g in good.score]) > 0.95


def test_quality_of_odd_texts(spark):
    # Made-up training rows: shouting and repeated words mark the bad ones.
    rows = [(k, f"calm words number {k} here and there" if k % 2 else f"BUY{k} NOW NOW NOW") for k in range(300)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(201, None), (None, 1), (5000, 0)], "doc_id long, quality int")
    model = quality.fit_quality(documents(spark, rows), labels)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(documents(spark, rows), model).collect()}
    assert all((got[k] > 0.5) == (k % 2 == 1) for k in range(300))
    odd = quality.score_quality(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(0 <= r["score"] <= 1 for r in odd)
    nothing = quality.fit_quality(documents(spark, []), labels.limit(0))
    assert quality.score_quality(odd_documents(spark), nothing).where("score = 0.5").count() == len(odd)
    assert quality.score_quality(documents(spark, []), model).count() == 0


def test_features_of_a_word_do_not_depend_on_its_neighbours():
    words = ["a", "abc", "é中", "x" * 5000]
    owner, bucket = quality.word_features(pa.array(words))
    for k, word in enumerate(words):
        alone = quality.word_features(pa.array([word]))[1]
        assert sorted(bucket[owner == k]) == sorted(alone)
        assert len(alone) == 1 + sum(max(len(word.encode()) + 3 - n, 0) for n in quality.GRAMS)


def expected_negatives(rows):
    rows = sorted((i, (l + 1) % 10 if i % 7 == 0 else l, [int(np.floor(256 * x)) for x in v]) for i, l, v, *_ in rows
                  if None not in (i, l, v) and None not in v and np.isfinite(v).all())
    out = []
    for i, label, vector in rows:
        if i % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, l) for j, l, v in rows if j != i)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
                out += [(i, positive, rank + 1, s[1], -score, -s[0]) for rank, s in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("block, members, step", [(64, 4, 16), (16384, 1024, 512)])
def test_negatives_equal_brute_force(spark, tmp_path, monkeypatch, block, members, step):
    for name, value in (("BLOCK", block), ("MEMBERS", members), ("STEP", step)):
        monkeypatch.setattr(negatives, name, value)
    draw = np.random.default_rng(8)
    centre = draw.standard_normal((10, 6))
    rows = [(k, int(k % 10 if draw.random() < 0.7 else draw.integers(10)), (centre[k % 10] + 0.5 * draw.standard_normal(6)).tolist())
            for k in range(700)]
    rows[300:340] = [(k, k % 3, rows[0][2]) for k in range(300, 340)]  # equal vectors tie
    rows += [(800, None, [1.0] * 6), (900, 1, None), (1000, 1, [float("nan")] * 6), (1100, 1, [None] * 6), (1200, 1, [float("inf")] * 6),
             (1300, 2, []), (1400, 3, [1.0, 2.0]), (1500, 4, [0.0] * 6), (None, 1, [1.0] * 6)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, jobs.hard_negatives(spark, str(tmp_path)).collect())) == expected_negatives(rows)


def test_negatives_of_repeated_ids_and_of_nothing(spark):
    rows = spark.createDataFrame([(0, 1, [4.0]), (0, 1, [4.0]), (1, 1, [4.0]), (2, 2, [3.0]), (2, 2, [3.0])], "vec_id long, label int, vector array<double>")
    assert [tuple(r) for r in negatives.mine_hard_negatives(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 16, 12)]
    assert negatives.mine_hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.mine_hard_negatives(rows, F.col("vec_id") == 7).count() == 0
