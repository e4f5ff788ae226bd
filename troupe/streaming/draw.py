"""Prize draw among the accounts that posted all required keywords, in an order that anyone can compute again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troupe.sources.tables import read_table
from troupe.streaming import messages as msg
from troupe.streaming.jobs import run_tracked_posts


def places_of(entries: DataFrame, seed: str = "1") -> DataFrame:
    """``place, user_id, ticket, msg_id``: each account once, by the SHA-256 digest of seed and account.

    ``entries`` are the posts that count; those without text or account do not. Digests are
    spread evenly, so their first four digits cut the accounts into blocks that are ordered in
    parallel; a block's places start after the accounts of all blocks before it.
    """
    valid = entries.where("text is not null and user.id is not null").select(F.col("user.id").alias("user_id"), "created_at", "msg_id")
    first = valid.groupBy("user_id").agg(F.min(F.struct("created_at", "msg_id"))["msg_id"].alias("msg_id"))
    ticket = F.sha2(F.concat_ws(":", F.lit(seed), F.col("user_id").cast("string")), 256)
    tickets = first.withColumn("ticket", ticket).withColumn("_block", F.substring("ticket", 1, 4))

    before = Window.partitionBy(F.substring("_block", 1, 0)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tickets.groupBy("_block").agg(F.count("*").alias("_n"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy("ticket"))
    placed = tickets.withColumn("_within", within).join(blocks, "_block")
    return placed.select((F.col("_before") + F.col("_within")).alias("place"), "user_id", "ticket", "msg_id")


def prize_draw(spark: SparkSession, base_dir: str, list_name: str = "launch", seed: str = "1") -> DataFrame:
    """The draw over all posts that hold every keyword of one tracking list. Place 1 wins, the others are reserves."""
    keywords = msg.load_keywords(spark, base_dir, list_name)
    return places_of(msg.match_all(read_table(spark, base_dir, "posts"), keywords), seed)


def run_prize_draw(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, keywords: Iterable[str], seed: str = "1",
    max_files_per_trigger: int | None = None,
) -> None:
    """Job: add the new entries of a feed to ``output/entries``, then draw among all of them into ``output/places``."""
    entries = f"{output.rstrip('/')}/entries"
    run_tracked_posts(spark, source, entries, checkpoint, keywords, every=True, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    places_of(spark.read.parquet(entries), seed).write.mode("overwrite").parquet(f"{output.rstrip('/')}/places")
