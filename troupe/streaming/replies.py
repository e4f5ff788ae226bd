"""Stream job: pair each mention with the mentioned account's first answer, however late it comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from troupe.plans.mentions import first_deliveries, first_replies, mention_events
from troupe.streaming.jobs import read_latest, start_query


def run_mention_replies(posts: DataFrame, output: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Follow ``posts``, any streaming DataFrame of messages; ``read_replies`` gives the pairs found so far.

    ``output/messages`` keeps what later batches need of every message: its time, author and
    mentions. A batch looks again at the pairs of accounts that it brings something new for,
    over their whole history, and adds to ``output/replies`` only pairs that are new or got
    an earlier answer from a late message. Both are written in a folder for each batch, which
    a retried batch replaces, so a restart from the checkpoint loses and repeats nothing.

    The history is read once a batch, so choose a longer trigger interval as it grows.
    """
    root = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = first_deliveries(batch)
        earlier = [spark.read.parquet(f"{root}/{name}").where(f"batch_id < {batch_id}") for name in ("messages", "replies")] if batch_id else []
        if earlier:
            new = new.join(earlier[0].select("msg_id"), "msg_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{root}/messages/batch_id={batch_id}")
        new = spark.read.schema(new.schema).parquet(f"{root}/messages/batch_id={batch_id}")
        events = mention_events(new)
        if earlier:
            touched = events.select("low", "high").distinct()
            events = events.unionByName(mention_events(earlier[0]).join(touched, ["low", "high"], "left_semi"))
        found = first_replies(events)
        if earlier:
            found = found.join(earlier[1], found.columns, "left_anti")
        found.write.mode("overwrite").parquet(f"{root}/replies/batch_id={batch_id}")

    return start_query(posts.writeStream.foreachBatch(write), checkpoint, trigger, None)


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """The answered mentions so far: ``msg_id, handle, reply_id, reply_seconds``."""
    return read_latest(spark, f"{output.rstrip('/')}/replies", ["msg_id", "handle"])
