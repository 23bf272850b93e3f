"""Posted events from request to raw table, with runs stopped after each step, and the way back from rows to messages."""

import pytest
from pyspark.sql import functions as F

from cinelytics import schemas
from cinelytics.operators import submissions as sub
from cinelytics.plans import intake as checks


def expected_rows(spark, folder):
    watch, rating = checks.encode_watch_submissions(spark, folder), checks.encode_rating_submissions(spark, folder)
    rows = watch.withColumn("topic", F.lit("watch-events")).unionByName(rating.withColumn("topic", F.lit("rating-events")), allowMissingColumns=True)
    return rows


def test_whole_numbers_with_exponents_are_integers(spark):
    cases = {"1e7": 10_000_000, "1.0e7": 10_000_000, "1e2": 100, "12.0": 12, "1.5": None, "15e-1": None, "1e10": None, '"7"': 7, '"1e2"': None}
    rows = [(k, sub.RATING_ENDPOINT, None, f'{{"user_id": {v}, "content_id": 1, "rating": 1, "timestamp": "t"}}') for k, v in enumerate(cases)]
    got = {r["request_id"]: r["user_id"] for r in sub.validate_rating_submissions(spark.createDataFrame(rows, schemas.API_SUBMISSIONS)).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())
