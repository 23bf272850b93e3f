"""Model jobs: split, train, evaluate, recommend, measure and publish.

Training writes the split once, fits on what it wrote and saves the model.  Jobs
that use a model take the path of a saved one; without a path they train on the
tables as they are now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import interactions as ix
from cinelytics.operators import recommender as rec
from cinelytics.operators import serving as sv
from cinelytics.plans import defaults as d
from cinelytics.plans.inputs import Tables
from cinelytics.session import new_run_dir
from cinelytics.sources.tables import replace_table

def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ix.training_rows(ix.build_interactions(t.watch, t.clicks, t.ratings, d.RUN_NOW))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.split_train_test(_training_rows(spark, tables_dir), 0.8, d.SEED)


def train(spark: SparkSession, tables_dir: str, part: str = "train") -> tuple[ALSModel, DataFrame]:
    """Fit a model on the 'train' part (or on all rows with ``part='all'``); returns it with the stored split."""
    run = new_run_dir(spark, f"als-{part}")
    _split(spark, tables_dir).write.parquet(f"{run}/split")
    split = spark.read.parquet(f"{run}/split")
    rows = split if part == "all" else split.where(F.col("split") == "train")
    rec.save_model(rec.fit_als(rows, seed=d.SEED), f"{run}/model")
    return rec.load_model(f"{run}/model"), split


def _model(spark: SparkSession, tables_dir: str, model_path: str | None) -> tuple[ALSModel, DataFrame]:
    if model_path is None:
        return train(spark, tables_dir)
    return rec.load_model(model_path), _split(spark, tables_dir)


def _holdout(model: ALSModel, split: DataFrame) -> DataFrame:
    test = split.where(F.col("split") == "test").select("user_id", "content_id", "implicit_score")
    return rec.score_pairs(model, test)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows tagged 'train' (80%) or 'test' by a seeded key hash."""
    return _split(spark, tables_dir)


def score_holdout_pairs(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out pairs with the model's prediction; unseen ids dropped."""
    return _holdout(*_model(spark, tables_dir, model_path))


def holdout_rmse(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of scored held-out pairs and their root mean squared error."""
    return rec.rmse(score_holdout_pairs(spark, tables_dir, model_path))


def train_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the model, and report part sizes and hold-out error in one row."""
    model, split = train(spark, tables_dir)
    sizes = split.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                      F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    scored = rec.rmse(_holdout(model, split))
    return sizes.select("train_rows", "test_rows",
                        scored.select("pairs").scalar().alias("scored_rows"),
                        scored.select("rmse").scalar().alias("rmse"))


def train_recommender_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit on every training row and list the saved user and title factors."""
    model, _ = train(spark, tables_dir, part="all")
    return rec.factors(model)


def generate_recommendations(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW,
                             model_path: str | None = None) -> DataFrame:
    """Each trained user's ten best titles by predicted preference."""
    model, _ = _model(spark, tables_dir, model_path)
    return rec.recommend_all(model, now, 10)


def recommendation_review(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW,
                          model_path: str | None = None) -> DataFrame:
    """The generated lists with names, genres and what each user already knows, for a look before they are published."""
    t = Tables(spark, tables_dir)
    known = t.watch.select("user_id", "content_id").unionByName(t.clicks.select("user_id", "content_id")).unionByName(
        t.ratings.select("user_id", "content_id"))
    return sv.review_lists(generate_recommendations(spark, tables_dir, now, model_path), t.catalog, known)


def recommend_unseen(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW,
                     model_path: str | None = None) -> DataFrame:
    """Each trained user's ten best titles among those the user never watched, clicked or rated."""
    model, _ = _model(spark, tables_dir, model_path)
    t = Tables(spark, tables_dir)
    seen = ix.build_interactions(t.watch, t.clicks, t.ratings, now).select("user_id", "content_id")
    return rec.recommend_unseen(model, seen, now, 10)


def recommendation_effectiveness(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Precision, recall and NDCG at 10 of the generated lists on the held-out titles."""
    model, split = _model(spark, tables_dir, model_path)
    return rec.effectiveness(rec.recommend_all(model, d.RUN_NOW, 10), split.where(F.col("split") == "test"), 10)


def publish_model_recommendations(spark: SparkSession, tables_dir: str, now: dt.datetime = d.RUN_NOW,
                                  state_path: str | None = None) -> DataFrame:
    """Make the generated lists the live cache entries, valid for 24 hours.

    The new serving state (earlier entries of users without a new list, plus
    the new ones) is written to a new location; the rows of the new lists are
    returned.
    """
    t = Tables(spark, tables_dir)
    current = sv.latest_posts(t.table("cache_posts"), now).select("user_id", "recs", "posted_at", "expires_at",
                                                                  "entries")
    published, state = sv.publish_lists(current, generate_recommendations(spark, tables_dir, now), now)
    replace_table(state, state_path or new_run_dir(spark, "serving-state"))
    return published
