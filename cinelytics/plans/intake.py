"""Intake and data-quality jobs: request validation and encoding, message quarantine,
cleansing of stored events, and the last-watch state kept by the intake service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import cleansing as cl
from cinelytics.operators import messages as msg
from cinelytics.operators import submissions as sub
from cinelytics.plans import defaults as d
from cinelytics.plans.inputs import Tables
from cinelytics.schemas import TOPIC_FIELDS

# Strict ISO-8601 date, time and offset check in SQL.
_FULL_ISO_SQL = (r"coalesce(regexp_matches({col}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?"
                 r"(Z|[+-]\d{{2}}:\d{{2}})$') AND try_cast({col} AS TIMESTAMPTZ) IS NOT NULL, false)")

CLEANSE_WATCH_EVENTS_SQL = f"""
SELECT event_id, user_id, content_id, watch_status, watch_duration_mins, total_duration_mins, completion_pct,
       device, timestamp, ingestion_time AT TIME ZONE 'UTC' AS ingestion_time, count(*) AS copies,
       list_filter([
         CASE WHEN user_id IS NULL OR content_id IS NULL THEN 'null_key' END,
         CASE WHEN NOT coalesce(watch_status IN ('started', 'paused', 'resumed', 'completed', 'dropped'), false)
              THEN 'bad_status' END,
         CASE WHEN NOT coalesce(total_duration_mins BETWEEN 20 AND 180
                                AND watch_duration_mins BETWEEN 1 AND total_duration_mins, false)
              THEN 'bad_duration' END,
         CASE WHEN device IS NOT NULL AND device NOT IN ('mobile', 'tv', 'laptop', 'tablet') THEN 'bad_device' END,
         CASE WHEN NOT {_FULL_ISO_SQL.format(col='timestamp')} THEN 'bad_time' END], lambda x: x IS NOT NULL) AS problems
FROM watch_events
GROUP BY ALL"""

CLEANSE_RATING_EVENTS_SQL = f"""
SELECT event_id, user_id, content_id, rating, review_text, timestamp, ingestion_time AT TIME ZONE 'UTC' AS ingestion_time,
       count(*) AS copies,
       list_filter([
         CASE WHEN user_id IS NULL OR content_id IS NULL THEN 'null_key' END,
         CASE WHEN NOT coalesce(rating BETWEEN 1.0 AND 5.0 AND abs(rating * 10e0 - round(rating * 10e0)) <= 1e-9, false)
              THEN 'bad_rating' END,
         CASE WHEN NOT {_FULL_ISO_SQL.format(col='timestamp')} THEN 'bad_time' END], lambda x: x IS NOT NULL) AS problems
FROM rating_events
GROUP BY ALL"""


def _sql_int(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    v = f"json_extract_string(j, '$.{field}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CASE WHEN try_cast({v} AS DOUBLE) = floor(try_cast({v} AS DOUBLE)) "
            f"AND try_cast({v} AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(try_cast({v} AS DOUBLE) AS INTEGER) END "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({v}, '^[+-]?[0-9]+$') THEN try_cast({v} AS INTEGER) END")


def _sql_number(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    v = f"json_extract_string(j, '$.{field}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({v} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches(trim({v}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN try_cast({v} AS DOUBLE) END")


def _sql_string(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _validation_sql(endpoint: str, spec: list[tuple[str, str, str]]) -> str:
    values, errors = [], []
    for name, kind, presence in spec:
        expr = {"int": _sql_int, "number": _sql_number, "string": _sql_string}[kind](name)
        t = f"json_type(j, '$.{name}')"
        if presence == "required":
            bad = f"({t} IS NULL OR {t} = 'NULL' OR ({expr}) IS NULL)"
            value = expr
        else:
            bad = f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({expr}) IS NULL)"
            default = f"'{presence.split(':', 1)[1]}'" if presence.startswith("optional_default:") else "NULL"
            value = f"CASE WHEN {t} IS NULL THEN {default} WHEN {t} = 'NULL' THEN NULL ELSE {expr} END"
        values.append(f"{value} AS {name}")
        errors.append(f"CASE WHEN {bad} THEN '{name}' END")
    names = [n for n, _, _ in spec]
    return f"""
WITH s AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS b FROM api_submissions
           WHERE endpoint = '{endpoint}'),
o AS (SELECT request_id, CASE WHEN json_type(b) = 'OBJECT' THEN CAST(b AS JSON) END AS j FROM s),
v AS (SELECT request_id, j,
             CASE WHEN j IS NULL THEN ['body']
                  ELSE list_filter([{', '.join(errors)}], lambda x: x IS NOT NULL) END AS errors,
             {', '.join(values)}
      FROM o)
SELECT request_id, len(errors) = 0 AS accepted, errors,
       {', '.join(f'CASE WHEN len(errors) = 0 THEN {n} END AS {n}' for n in names)}
FROM v"""


VALIDATE_WATCH_SUBMISSIONS_SQL = _validation_sql(sub.WATCH_ENDPOINT, sub.WATCH_SPEC)
VALIDATE_RATING_SUBMISSIONS_SQL = _validation_sql(sub.RATING_ENDPOINT, sub.RATING_SPEC)

LAST_WATCH_FROM_SUBMISSIONS_SQL = f"""
WITH v AS ({VALIDATE_WATCH_SUBMISSIONS_SQL}),
a AS (SELECT v.*, s.received_at FROM v JOIN api_submissions s USING (request_id)
      WHERE accepted AND s.received_at <= {d.sql_ts(d.INTAKE_NOW)}),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, request_id DESC) AS rn FROM a)
SELECT user_id, content_id, watch_status, request_id, (received_at + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS expires_at
FROM l WHERE rn = 1 AND received_at + INTERVAL 1 HOUR > {d.sql_ts(d.INTAKE_NOW)}"""


def _reasons_sql(fields) -> str:
    missing, wrong = [], []
    for f in fields.fields:
        t = f"json_type(j, '$.{f.name}')"
        missing.append(f"CASE WHEN {t} IS NULL THEN 'missing:{f.name}' END")
        if f.dataType.simpleString() == "int":
            ok = (f"({t} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.{f.name}') AS HUGEINT) "
                  f"BETWEEN -2147483648 AND 2147483647)")
        elif f.dataType.simpleString() == "double":
            ok = f"{t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
        else:
            continue
        wrong.append(f"CASE WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok} THEN 'wrong_type:{f.name}' END")
    return f"list_filter([{', '.join(missing + wrong)}], lambda x: x IS NOT NULL)"


UNDECODABLE_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, topic_partition, msg_offset, regexp_replace(value, '^\\x{{FEFF}}', '') AS v
           FROM topic_messages WHERE topic IN ({', '.join(f"'{t}'" for t in TOPIC_FIELDS)})),
o AS (SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END END AS j FROM m),
r AS (SELECT topic, topic_partition, msg_offset,
             CASE WHEN j IS NULL THEN ['not_json']
                  {' '.join(f"WHEN topic = '{t}' THEN {_reasons_sql(f)}" for t, f in TOPIC_FIELDS.items())} END AS reasons
      FROM o)
SELECT topic, topic_partition, msg_offset, reasons FROM r WHERE len(reasons) > 0"""


def cleanse_watch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored watch rows with their copies and broken rules."""
    return cl.cleanse_watch_events(Tables(spark, tables_dir).watch)


def cleanse_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored rating rows with their copies and broken rules."""
    return cl.cleanse_rating_events(Tables(spark, tables_dir).ratings)


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog messages that do not decode cleanly, with the reasons."""
    return msg.undecodable_messages(Tables(spark, tables_dir).messages)


_WATCH_COLUMNS = ["request_id", "accepted", "errors"] + [n for n, _, _ in sub.WATCH_SPEC]
_RATING_COLUMNS = ["request_id", "accepted", "errors"] + [n for n, _, _ in sub.RATING_SPEC]


def validate_watch_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted watch bodies split into accepted and rejected requests."""
    return sub.validate_watch_submissions(Tables(spark, tables_dir).table("api_submissions")).select(*_WATCH_COLUMNS)


def validate_rating_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted rating bodies split into accepted and rejected requests."""
    return sub.validate_rating_submissions(Tables(spark, tables_dir).table("api_submissions")).select(*_RATING_COLUMNS)


def encode_watch_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted watch submissions as watch messages."""
    return sub.encode_watch_submissions(sub.validate_watch_submissions(Tables(spark, tables_dir).table("api_submissions")))


def encode_rating_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rating submissions as rating messages."""
    return sub.encode_rating_submissions(sub.validate_rating_submissions(Tables(spark, tables_dir).table("api_submissions")))


def last_watch_from_submissions(spark: SparkSession, tables_dir: str, now: dt.datetime = d.INTAKE_NOW) -> DataFrame:
    """Each user's last accepted watch submission, live for an hour after receipt."""
    validated = sub.validate_watch_submissions(Tables(spark, tables_dir).table("api_submissions"))
    return sub.last_accepted_watch(validated, now)
