"""Validating and encoding event bodies posted to the intake endpoints.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type, so presence, JSON null and type can be told apart per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.scores import completion_pct
from cinelytics.functions.times import ts_lit

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_DIGITS = r"^[+-]?[0-9]+\z"
_WHOLE = r"^-?[0-9]+(\.0*)?\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

WATCH_ENDPOINT = "/events/watch"
RATING_ENDPOINT = "/events/rating"


def _field(body: Column, name: str) -> Column:
    return F.try_variant_get(body, f"$.{name}", "variant")


def _type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(value: Column) -> Column:
    t = _type(value)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def _integer(value: Column) -> Column:
    """INT value of a JSON integer, a number with zero fraction, or a string of digits
    with an optional sign; NULL when it is none of these or does not fit INT."""
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    whole = F.when(_type(value).isin("DOUBLE", "FLOAT"), number == F.floor(number)).otherwise(text.rlike(_WHOLE))
    from_number = F.when(_is_number(value) & number.between(INT_MIN, INT_MAX) & whole, number.cast("int"))
    from_text = F.when((_type(value) == "STRING") & text.rlike(_DIGITS), text.try_cast("int"))
    return F.coalesce(from_number, from_text)


def _number(value: Column) -> Column:
    """DOUBLE value of a JSON number or of a string holding a finite decimal number."""
    from_number = F.when(_is_number(value), F.try_variant_get(value, "$", "double"))
    text = F.try_variant_get(value, "$", "string")
    from_text = F.when((_type(value) == "STRING") & F.trim(text).rlike(_DECIMAL_TEXT), text.try_cast("double"))
    out = F.coalesce(from_number, from_text)
    return F.when(~F.isnan(out) & (F.abs(out) != F.lit(float("inf"))), out)


def _string(value: Column) -> Column:
    return F.when(_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _validate(requests: DataFrame, endpoint: str, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Shared validation: ``spec`` lists (field, kind, presence) in output column order.

    kind is int, number or string; presence is required, optional_null (absent
    or null gives NULL) or optional_default:<value> (absent gives the value,
    JSON null gives NULL).
    """
    bodies = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))  # text after the object is no JSON array
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}"))).isNotNull()  # nor text that closes the array itself
    body = F.when(F.try_variant_get(bodies, "$[1]", "variant").isNull() & alone, F.try_variant_get(bodies, "$[0]", "variant"))
    is_object = F.coalesce(_type(body).startswith("OBJECT"), F.lit(False))
    parsed, errors = [], []
    for name, kind, presence in spec:
        raw = _field(body, name)
        value = {"int": _integer, "number": _number, "string": _string}[kind](raw)
        absent, json_null = raw.isNull(), F.is_variant_null(raw)
        if presence == "required":
            bad = absent | json_null | value.isNull()
            result = value
        else:
            bad = ~absent & ~json_null & value.isNull()
            default = (F.lit(presence.split(":", 1)[1]) if presence.startswith("optional_default:")
                       else F.lit(None).cast("string"))
            result = F.when(absent, default).when(json_null, F.lit(None)).otherwise(value)
        parsed.append((name, result))
        errors.append(F.when(bad, F.lit(name)))
    error_list = F.when(is_object, F.array_compact(F.array(*errors))).otherwise(F.array(F.lit("body")))
    staged = requests.where(F.col("endpoint") == endpoint).select(
        "request_id", "received_at", error_list.alias("errors"), *[c.alias(n) for n, c in parsed])
    accepted = F.size("errors") == 0
    return staged.select("request_id", "received_at", accepted.alias("accepted"), "errors",
                         *[F.when(accepted, F.col(n)).alias(n) for n, _, _ in spec])


WATCH_SPEC = [("user_id", "int", "required"), ("content_id", "int", "required"),
              ("watch_status", "string", "required"), ("watch_duration_mins", "int", "required"),
              ("total_duration_mins", "int", "required"), ("device", "string", "optional_default:mobile"),
              ("timestamp", "string", "required")]
RATING_SPEC = [("user_id", "int", "required"), ("content_id", "int", "required"),
               ("rating", "number", "required"), ("review_text", "string", "optional_null"),
               ("timestamp", "string", "required")]


def validate_watch_submissions(requests: DataFrame) -> DataFrame:
    """Watch bodies checked for presence and type; ``device`` defaults to mobile when absent.

    No range or enum check is made.  Keeps ``received_at`` for callers that order requests.
    """
    return _validate(requests, WATCH_ENDPOINT, WATCH_SPEC)


def validate_rating_submissions(requests: DataFrame) -> DataFrame:
    """Rating bodies checked for presence and type; any rating value passes."""
    return _validate(requests, RATING_ENDPOINT, RATING_SPEC)


def _event_id(prefix: str, fields: list[str]) -> Column:
    """A stable id from the decoded fields: equal submissions and retries get the same id."""
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.concat(F.lit(prefix), F.sha2(payload, 256))


def encode_watch_submissions(validated: DataFrame) -> DataFrame:
    """Accepted watch submissions as watch messages with an id and completion percentage."""
    fields = [n for n, _, _ in WATCH_SPEC]
    return validated.where("accepted").select(
        "request_id", _event_id("WE", fields).alias("event_id"), "user_id", "content_id", "watch_status",
        "watch_duration_mins", "total_duration_mins",
        completion_pct(F.col("watch_duration_mins"), F.col("total_duration_mins")).alias("completion_pct"),
        "device", "timestamp")


def encode_rating_submissions(validated: DataFrame) -> DataFrame:
    """Accepted rating submissions as rating messages with a stable id."""
    fields = [n for n, _, _ in RATING_SPEC]
    return validated.where("accepted").select(
        "request_id", _event_id("RE", fields).alias("event_id"), "user_id", "content_id", "rating",
        "review_text", "timestamp")


def as_messages(encoded: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per row with every field but ``request_id``, nulls included."""
    fields = [c for c in encoded.columns if c != "request_id"]
    return encoded.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def publish(encoded: DataFrame, target: str, topic: str | None = None, fmt: str = "text",
            options: dict[str, str] | None = None) -> None:
    """Append the messages to a topic: a ``kafka`` sink where the connector is installed,
    else a folder of text files standing in for the topic."""
    writer = as_messages(encoded).write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", topic).save()
    else:
        writer.mode("append").text(target)


def last_accepted_updates(validated: DataFrame, now) -> DataFrame:
    """Per user, the last accepted watch request received at or before ``now`` (ordered by
    receipt, then request id).  An aggregation, so it also runs as streaming state."""
    now_col = ts_lit(now)
    rows = validated.where(F.col("accepted") & (F.col("received_at") <= now_col))
    last = rows.groupBy("user_id").agg(F.max_by(
        F.struct("content_id", "watch_status", "request_id", "received_at"),
        F.struct("received_at", "request_id")).alias("s"))
    return last.select("user_id", "s.content_id", "s.watch_status", "s.request_id", "s.received_at")


def live_accepted_watch(last: DataFrame, now, ttl_seconds: int = 3600) -> DataFrame:
    """Users whose last accepted watch is still live at ``now`` (``ttl_seconds`` after receipt)."""
    expires = F.col("received_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    return (last.select("user_id", "content_id", "watch_status", "request_id", expires.alias("expires_at"))
            .where(F.col("expires_at") > ts_lit(now)))


def last_accepted_watch(validated: DataFrame, now, ttl_seconds: int = 3600) -> DataFrame:
    """Per user, the last accepted watch request received at or before ``now``, live for
    ``ttl_seconds`` after receipt."""
    return live_accepted_watch(last_accepted_updates(validated, now), now, ttl_seconds)
