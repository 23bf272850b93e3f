"""Implicit-feedback recommender: split, ALS fit, hold-out scoring, top-N lists, metrics.

The factor model is MLlib's alternating least squares with implicit
preferences (Hu, Koren and Volinsky, 2008).  Everything around it is plain
DataFrame work: the split is a key hash, so it does not depend on how the
input is partitioned, and predictions are dot products of the saved factors.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.times import ts_lit
from cinelytics.operators.blocks import BLOCK, contenders, every_part, first_of_each, part_of
from cinelytics.session import shared_dir

ALS_PARAMS = {"rank": 20, "maxIter": 15, "regParam": 0.1, "alpha": 1.0}
# Factor blocks of users and of titles.  The block count enters the random start of the factors, so it is fixed: the
# same rows and seed then give the same model on any cluster.  Raise it for models of billions of pairs.
ALS_BLOCKS = 8
PART_ROWS = 50_000  # users, or titles, that meet in one task


def split_train_test(rows: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'test' from a seeded hash of its key.

    Membership is pseudo-random, independent of the values, and the same for
    the same input, fraction and seed however the data is partitioned.
    """
    h = F.xxhash64(F.col("user_id"), F.col("content_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    return rows.withColumn("split", F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test")))


def fit_als(train: DataFrame, seed: int = 42, **params) -> ALSModel:
    """Fit implicit ALS on (user_id, content_id, implicit_score) rows.

    ``blocks`` sets the number of user and title blocks.  Long runs checkpoint
    their factor lineage to the cluster's shared folder.
    """
    shared_dir(train.sparkSession)
    rows = train.select("user_id", "content_id", "implicit_score")
    blocks = params.pop("blocks", ALS_BLOCKS)
    settings = {"numUserBlocks": blocks, "numItemBlocks": blocks, **ALS_PARAMS, **params}
    als = ALS(userCol="user_id", itemCol="content_id", ratingCol="implicit_score", implicitPrefs=True,
              coldStartStrategy="drop", nonnegative=False, seed=seed, checkpointInterval=10, **settings)
    return als.fit(rows)


def save_model(model: ALSModel, path: str) -> None:
    """Save the model at ``path``, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length float arrays, as a double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` = user factors . title factors; pairs with an unseen id are dropped."""
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    items = model.itemFactors.select(F.col("id").alias("content_id"), F.col("features").alias("_if"))
    return (pairs.join(users, "user_id").join(items, "content_id")
            .select(*pairs.columns, dot(F.col("_uf"), F.col("_if")).alias("prediction")))


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: the number of scored pairs and the root mean squared error (NULL when none)."""
    err = F.pow(F.col("prediction") - F.col("implicit_score"), 2)
    return predictions.agg(F.count(F.lit(1)).alias("pairs"), F.sqrt(F.avg(err)).alias("rmse"))


def factors(model: ALSModel) -> DataFrame:
    """Every user and title factor vector, tagged by kind."""
    return (model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"), "features")
            .unionByName(model.itemFactors.select(F.lit("title").alias("kind"), F.col("id").cast("int").alias("id"),
                                                  "features")))


def _as_list(recs: Column) -> Column:
    return F.transform(recs, lambda e: F.struct(e["content_id"].cast("int").alias("content_id"),
                                                e["rating"].cast("double").alias("score")))


def recommend_all(model: ALSModel, now: dt.datetime, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring titles for every trained user, best first."""
    recs = model.recommendForAllUsers(n)
    return recs.select(F.col("user_id").cast("int").alias("user_id"),
                       _as_list(F.col("recommendations")).alias("recommendations"),
                       ts_lit(now).alias("generated_at"))


def recommend_unseen(model: ALSModel, seen: DataFrame, now: dt.datetime, n: int = 10,
                     light_limit: int | None = None) -> DataFrame:
    """The ``n`` best titles per trained user among titles the user has no interaction with.

    Exact for every user.  Users and titles meet part by part; the titles that a user has seen are struck out there, so no
    list is ever longer than ``n``, however much the user has seen.  ``light_limit`` has no effect: all users are
    handled alike.  It is kept for callers that still pass it.
    """
    users, titles = model.userFactors, model.itemFactors
    user_parts, title_parts = (max(1, math.ceil(f.count() / PART_ROWS)) for f in (users, titles))
    struck = (seen.where("content_id IS NOT NULL").groupBy("user_id", part_of("content_id", title_parts).alias("title_part"))
              .agg(F.collect_list("content_id").alias("seen")))
    people = users.select(part_of("id", user_parts).alias("user_part"), every_part(title_parts).alias("title_part"),
                          F.col("id").alias("user_id"), "features").join(struck, ["user_id", "title_part"], "left")
    offered = titles.select(every_part(user_parts).alias("user_part"), part_of("id", title_parts).alias("title_part"), "id", "features")
    keys, tasks = ["user_part", "title_part"], 2 * user_parts * title_parts
    best = (people.repartition(tasks, *keys).groupBy(*keys)
            .cogroup(offered.repartition(tasks, *keys).groupBy(*keys))
            .applyInArrow(lambda left, right: best_unseen(left, right, n), "user_id int, best array<struct<below: double, content_id: int>>"))
    merged = best.groupBy("user_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, n).alias("best"))
    return merged.select("user_id", F.transform("best", lambda e: F.struct(
        e["content_id"].alias("content_id"), (-e["below"]).alias("score"))).alias("recommendations"), ts_lit(now).alias("generated_at"))


def best_unseen(people: pa.Table, titles: pa.Table, n: int) -> pa.Table:
    """The ``n`` best titles of each user in ``people``, apart from those in the user's ``seen``.

    Scores are compared in single precision first; those that may enter a list are computed again in double precision.
    """
    titles = titles.sort_by("id")
    user_ids, title_ids = people["user_id"].to_numpy(), titles["id"].to_numpy()
    lists = people["seen"].combine_chunks()
    user = np.repeat(np.arange(len(user_ids)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    title = lists.flatten().to_numpy()
    known = np.isin(title, title_ids)
    user, title = user[known], np.searchsorted(title_ids, title[known])

    tastes, traits = factor_rows(people["features"]), factor_rows(titles["features"])
    lengths = [np.sqrt((f.astype(np.float64) ** 2).sum(axis=1)) for f in (tastes, traits)]
    slack = 1e-5 * lengths[0] * lengths[1].max(initial=0)
    found = []
    step = max(1, BLOCK // max(1, len(title_ids)))
    for at in range(0, len(user_ids) if len(title_ids) else 0, step):
        scores = traits @ tastes[at:at + step].T
        own = slice(*np.searchsorted(user, [at, at + step]))
        scores[title[own], user[own] - at] = -np.inf
        row, column = contenders(scores, n, slack[at:at + step].astype(np.float32))
        exact = np.einsum("ij,ij->i", traits[row].astype(np.float64), tastes[column + at].astype(np.float64))
        kept = first_of_each(column, exact, row, n)
        found.append((column[kept] + at, row[kept], exact[kept]))
    owner, row, exact = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    edges = np.searchsorted(owner, np.arange(len(user_ids) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(-exact), pa.array(title_ids[row], type=pa.int32())], names=["below", "content_id"])
    return pa.table({"user_id": pa.array(user_ids, type=pa.int32()), "best": pa.ListArray.from_arrays(pa.array(edges), entries)})


def factor_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Factor vectors of equal length as a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.float32)


def effectiveness(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision, recall and NDCG at ``k`` of stored lists against held-out titles.

    Users count when they have a list and at least one relevant title.
    """
    rel = relevant.select("user_id", "content_id").distinct()
    rel_n = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    entries = lists.select("user_id", F.posexplode("recommendations").alias("pos", "e")).select(
        "user_id", (F.col("pos") + 1).alias("p"), F.col("e.content_id").alias("content_id"))
    hits = (entries.where(F.col("p") <= k).join(rel, ["user_id", "content_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"),
                                    F.sum(F.lit(1.0) / F.log2(F.col("p") + 1)).alias("dcg")))
    users = lists.select("user_id").distinct().join(rel_n, "user_id")
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_rel"))), F.lit(0.0),
                        lambda acc, p: acc + F.lit(1.0) / F.log2(p + 1))
    per_user = users.join(hits, "user_id", "left").select(
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(k))).alias("precision"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_rel")).alias("recall"),
        (F.coalesce(F.col("dcg"), F.lit(0.0)) / ideal).alias("ndcg"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("precision").alias("precision_at_10"),
                        F.avg("recall").alias("recall_at_10"), F.avg("ndcg").alias("ndcg_at_10"))
