"""Request validation and encoding agree with a row-by-row statement of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import submissions as sub
from cinelytics.sources.tables import read_table
from bruteforce import validate_request

# Made-up request bodies covering each validation rule.
CRAFTED = [
    ("/events/watch", '{"user_id": "12", "content_id": 3.0, "watch_status": "x", "watch_duration_mins": 0,'
                      ' "total_duration_mins": -5, "timestamp": "t"}'),
    ("/events/watch", '{"user_id": 1, "content_id": 2, "watch_status": "paused", "watch_duration_mins": 1.5,'
                      ' "total_duration_mins": 9, "device": null, "timestamp": 1700000000}'),
    ("/events/watch", '{"user_id": 3000000000, "content_id": 2, "watch_status": 5, "watch_duration_mins": 2,'
                      ' "total_duration_mins": 9, "device": 7, "timestamp": "t"}'),
    ("/events/watch", '[{"user_id": 1}]'),
    ("/events/watch", ''),
    ("/events/watch", '{"user_id": 1, "content_id": 2'),
    ("/events/rating", '{"user_id": "+4", "content_id": 1, "rating": "4.5", "timestamp": "t", "review_text": null}'),
    ("/events/rating", '{"user_id": 4, "content_id": 1, "rating": "NaN", "timestamp": "t", "review_text": 3}'),
    ("/events/rating", '{"user_id": 4, "content_id": 1, "rating": true, "timestamp": "t"}'),
    ("/events/rating", '{"user_id": 4, "content_id": 1, "rating": 50, "timestamp": "t", "review_text": "  ok  "}'),
]


def _requests(spark, folder):
    base = read_table(spark, folder, "api_submissions")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    crafted = spark.createDataFrame([(10**12 + i, e, t, b) for i, (e, b) in enumerate(CRAFTED)], base.schema)
    return base.unionByName(crafted)


@pytest.mark.parametrize("kind", ["watch", "rating"])
def test_validation_matches_rules(spark, odd, kind):
    requests = _requests(spark, odd)
    validate = sub.validate_watch_submissions if kind == "watch" else sub.validate_rating_submissions
    spec = sub.WATCH_SPEC if kind == "watch" else sub.RATING_SPEC
    bodies = {r["request_id"]: r["body"] for r in requests.where(F.col("endpoint") == f"/events/{kind}").collect()}
    got = validate(requests).collect()
    assert len(got) == len(bodies)
    for row in got:
        errors, values = validate_request(bodies[row["request_id"]], spec)
        assert list(row["errors"]) == errors, bodies[row["request_id"]]
        assert row["accepted"] == (not errors)
        assert {n: row[n] for n, _, _ in spec} == values, bodies[row["request_id"]]


def test_encoded_watch_messages(spark, odd):
    requests = _requests(spark, odd)
    validated = sub.validate_watch_submissions(requests)
    encoded = sub.encode_watch_submissions(validated).collect()
    assert len(encoded) == validated.where("accepted").count()
    for row in encoded:
        expected = round(row["watch_duration_mins"] / max(row["total_duration_mins"], 1) * 100, 2)
        assert row["completion_pct"] == pytest.approx(expected, abs=1e-9)
        assert row["event_id"].startswith("WE")
    again = {r["request_id"]: r["event_id"] for r in sub.encode_watch_submissions(validated).collect()}
    assert again == {r["request_id"]: r["event_id"] for r in encoded}


def test_event_ids_depend_only_on_fields(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    body = '{"user_id": 1, "content_id": 2, "rating": 4.5, "timestamp": "t"}'
    other = '{"user_id": 1, "content_id": 2, "rating": 4.6, "timestamp": "t"}'
    df = spark.createDataFrame([(1, "/events/rating", t, body), (2, "/events/rating", t, body),
                                (3, "/events/rating", t, other)], "request_id bigint, endpoint string, "
                               "received_at timestamp, body string")
    ids = {r["request_id"]: r["event_id"] for r in sub.encode_rating_submissions(sub.validate_rating_submissions(df)).collect()}
    assert ids[1] == ids[2] != ids[3]


def test_published_messages_keep_nulls(spark, scratch):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    body = '{"user_id": 1, "content_id": 2, "watch_status": "paused", "watch_duration_mins": 3,' \
           ' "total_duration_mins": 9, "device": null, "timestamp": "t"}'
    df = spark.createDataFrame([(1, "/events/watch", t, body)], "request_id bigint, endpoint string, "
                               "received_at timestamp, body string")
    encoded = sub.encode_watch_submissions(sub.validate_watch_submissions(df))
    sub.publish(encoded, f"{scratch}/watch-events")
    text = spark.read.text(f"{scratch}/watch-events").first()["value"]
    assert '"device":null' in text and "request_id" not in text


def test_only_whole_numbers_and_single_objects_pass(spark):
    # Made-up bodies around the edges of an integer field.
    body = '{"user_id": %s, "content_id": 1, "watch_status": "started", "watch_duration_mins": 1, ' \
           '"total_duration_mins": 2, "timestamp": "2026-03-01T10:00:00+00:00"}'
    cases = {"5": 5, "5.0": 5, "5.0000001": None, "0.0000001": None, '"42"': 42, '"42\\n"': None, "1e2": 100}
    bodies = [body % text for text in cases] + [body % 5 + " xyz", body % 5 + body % 5, body % 5 + "," + body % 5]
    rows = spark.createDataFrame([(k, sub.WATCH_ENDPOINT, None, b) for k, b in enumerate(bodies)],
                                 "request_id long, endpoint string, received_at timestamp, body string")
    got = [(r["user_id"], r["errors"]) for r in sub.validate_watch_submissions(rows).orderBy("request_id").collect()]
    assert got == [(v, [] if v is not None else ["user_id"]) for v in cases.values()] + [(None, ["body"])] * 3
