"""Declared schemas of the raw event tables, the catalog and the message backlog."""

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Fields carried by each event message, in message order (ingestion_time is added on landing).
WATCH_FIELDS = _struct(
    ("event_id", _S), ("user_id", _I), ("content_id", _I), ("watch_status", _S),
    ("watch_duration_mins", _I), ("total_duration_mins", _I), ("completion_pct", _D),
    ("device", _S), ("timestamp", _S))
CLICK_FIELDS = _struct(
    ("event_id", _S), ("user_id", _I), ("content_id", _I), ("action", _S),
    ("source_page", _S), ("session_id", _S), ("timestamp", _S))
RATING_FIELDS = _struct(
    ("event_id", _S), ("user_id", _I), ("content_id", _I), ("rating", _D),
    ("review_text", _S), ("timestamp", _S))
SEARCH_FIELDS = _struct(
    ("event_id", _S), ("user_id", _I), ("query", _S), ("results_count", _I),
    ("clicked_result_id", _I), ("timestamp", _S))


def with_ingestion_time(fields: T.StructType) -> T.StructType:
    return T.StructType(list(fields.fields) + [T.StructField("ingestion_time", _TS, True)])


WATCH_EVENTS = with_ingestion_time(WATCH_FIELDS)
CLICK_EVENTS = with_ingestion_time(CLICK_FIELDS)
RATING_EVENTS = with_ingestion_time(RATING_FIELDS)
SEARCH_EVENTS = with_ingestion_time(SEARCH_FIELDS)

# Message topics and the schema each one carries.
TOPIC_FIELDS = {
    "watch-events": WATCH_FIELDS,
    "click-events": CLICK_FIELDS,
    "rating-events": RATING_FIELDS,
    "search-events": SEARCH_FIELDS,
}
# Raw table landed from each topic.
TOPIC_TABLES = {
    "watch-events": "watch_events",
    "click-events": "click_events",
    "rating-events": "rating_events",
    "search-events": "search_events",
}

CONTENT_CATALOG = T.StructType([
    T.StructField("content_id", _L, False),
    T.StructField("content_name", _S), T.StructField("genre", _S), T.StructField("language", _S),
    T.StructField("content_type", _S), T.StructField("release_year", _I),
    T.StructField("avg_rating", _D), T.StructField("duration_mins", _I),
    T.StructField("cast", _S), T.StructField("director", _S),
])

TOPIC_MESSAGES = _struct(("topic", _S), ("topic_partition", _I), ("msg_offset", _L),
                         ("msg_time", _TS), ("value", _S))

REC_ENTRY = T.StructType([T.StructField("content_id", _I), T.StructField("score", _D)])
REC_LIST = T.ArrayType(REC_ENTRY)

# Stored results of the feature, aggregate and recommendation jobs.
INTERACTIONS = _struct(
    ("user_id", _I), ("content_id", _I), ("implicit_score", _D), ("watch_count", _L), ("avg_completion_pct", _D),
    ("click_count", _L), ("explicit_rating", _D), ("last_interaction", _TS), ("processed_time", _TS))
USER_PROFILES = _struct(
    ("user_id", _I), ("total_watch_mins", _D), ("total_content_seen", _L), ("avg_rating_given", _D),
    ("favourite_genre", _S), ("favourite_device", _S), ("activity_score", _D), ("last_active", _TS))
USER_RECOMMENDATIONS = _struct(("user_id", _I), ("recommendations", REC_LIST), ("generated_at", _TS))
CONTENT_POPULARITY = _struct(
    ("content_id", _I), ("total_watches", _L), ("avg_rating", _D), ("total_clicks", _L), ("popularity_rank", _I),
    ("trend_score", _D), ("computed_date", T.DateType()))
GENRE_TRENDS = _struct(
    ("genre", _S), ("total_watches", _L), ("avg_rating", _D), ("unique_users", _L), ("computed_date", T.DateType()))

API_SUBMISSIONS = T.StructType([
    T.StructField("request_id", _L), T.StructField("endpoint", _S), T.StructField("received_at", _TS),
    T.StructField("body", _S)])

TABLE_SCHEMAS = {
    "api_submissions": API_SUBMISSIONS,
    "watch_events": WATCH_EVENTS,
    "click_events": CLICK_EVENTS,
    "rating_events": RATING_EVENTS,
    "search_events": SEARCH_EVENTS,
    "content_catalog": CONTENT_CATALOG,
    "topic_messages": TOPIC_MESSAGES,
}
