"""Time expressions.  Event time arrives as ISO-8601 text; ingestion time is a timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 shapes accepted as event time: a date, an optional time, an optional offset.
ISO_DATE_OPTIONAL_TIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?\z"
)
# The full shape a stored event must have: date, time and offset.
ISO_DATE_TIME_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def event_time(text: Column) -> Column:
    """Parse ISO-8601 event time to a UTC instant; NULL when it is malformed or impossible.

    Text without an offset is read as UTC (the session time zone must be UTC).
    Shapes Spark would also accept, such as a bare year, are rejected first.
    """
    with_seconds = F.regexp_replace(text, r"^(.{16})(Z|[+-].*)$", "$1:00$2")  # Spark wants seconds before an offset
    return F.when(text.rlike(ISO_DATE_OPTIONAL_TIME), F.try_to_timestamp(with_seconds))


def is_full_iso_timestamp(text: Column) -> Column:
    """True when text is an ISO-8601 date, time and offset that denote a real instant."""
    return F.coalesce(text.rlike(ISO_DATE_TIME_OFFSET) & F.try_to_timestamp(text).isNotNull(),
                      F.lit(False))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
