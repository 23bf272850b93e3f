"""Posted events all the way: checked, published, remembered as the user's last watch, and landed in the raw tables.

Requests are read as a stream, and the number of the micro-batch is the ledger: everything that a batch writes goes into
folders of that number and replaces what is there.  A run that stops after any step does the whole batch again on restart,
so nothing is lost and nothing comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelytics.operators import submissions as sub
from cinelytics.schemas import TABLE_SCHEMAS, TOPIC_TABLES
from cinelytics.sources.tables import read_or_empty
from cinelytics.streaming.ingest import landed_rows

LAST_WATCH = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("content_id", T.IntegerType()), T.StructField("watch_status", T.StringType()),
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType())])
MESSAGE = T.StructType([T.StructField("value", T.StringType())])
REJECTED = ["request_id", "received_at", "errors"]
KINDS = {"watch-events": (sub.validate_watch_submissions, sub.encode_watch_submissions),
         "rating-events": (sub.validate_rating_submissions, sub.encode_rating_submissions)}


def start_intake(spark: SparkSession, requests: DataFrame, root: str, checkpoint: str, ttl_seconds: int = 3600,
                 bounded: bool = True) -> StreamingQuery:
    """Take the stream of posted requests in.  Below ``root`` it writes ``topics``, ``quarantine``, ``last_watch`` and ``raw``.

    The last-watch state has one row per user, and drops users whose last watch expired before the newest request.
    """
    root = root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = f"batch_id={batch_id}"
        for topic, (validate, encode) in KINDS.items():
            checked = validate(batch)
            checked.where(~F.col("accepted")).select(*REJECTED).write.mode("overwrite").parquet(f"{root}/quarantine/{topic}/{at}")
            sub.as_messages(encode(checked)).write.mode("overwrite").parquet(f"{root}/topics/{topic}/{at}")
        update_last_watch(sub.validate_watch_submissions(batch), batch_id)
        for topic in KINDS:  # what lands is what was published
            published = spark.read.schema(MESSAGE).parquet(f"{root}/topics/{topic}/{at}").withColumn("topic", F.lit(topic))
            landed_rows(published, topic).write.mode("overwrite").parquet(f"{root}/raw/{TOPIC_TABLES[topic]}/{at}")

    def update_last_watch(checked: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, f"{root}/last_watch/batch_id={batch_id - 1}", LAST_WATCH)
        rows = before.unionByName(checked.where("accepted").select(*LAST_WATCH.names))
        last = rows.groupBy("user_id").agg(F.max_by(F.struct(*LAST_WATCH.names[1:]), F.struct("received_at", "request_id")).alias("w"))
        newest = rows.agg(F.max("received_at")).scalar()
        (last.select("user_id", "w.*").where(F.col("received_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS") > newest)
         .write.mode("overwrite").parquet(f"{root}/last_watch/batch_id={batch_id}"))

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if bounded:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows of both topics under one set of columns; fields that a topic does not have are NULL."""
    watch, rating = (read_or_empty(spark, f"{root.rstrip('/')}/raw/{TOPIC_TABLES[topic]}", TABLE_SCHEMAS[TOPIC_TABLES[topic]])
                     .withColumn("topic", F.lit(topic)) for topic in KINDS)
    return watch.unionByName(rating, allowMissingColumns=True).select(
        "topic", "event_id", "user_id", "content_id", "watch_status", "watch_duration_mins", "total_duration_mins", "completion_pct",
        "device", "rating", "review_text", "timestamp", "ingestion_time")
