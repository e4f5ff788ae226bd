"""Words that spread suddenly: each five minutes of the feed compared with the hour before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from troupe.functions.text import normalized_words
from troupe.operators.ranking import top_k_per_group
from troupe.plans.feed import earliest_deliveries
from troupe.sources.tables import read_table
from troupe.streaming import jobs

SECONDS = 300  # length of a window
PAST = 12  # windows in the hour before


def rising_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per window its ``k`` words with the largest rise: ``past_start, window_start, rank, word, n, expected, rise``.

    ``n`` messages hold the word, where its share of the messages in the hour from ``past_start``
    on lets ``expected`` ones do so. A message counts once, as first delivered, if it has a text.
    Messages are counted by window before the counts are added to the windows of the next hour.
    """
    first = earliest_deliveries(posts.select("msg_id", "received_at", "created_at", "text")).where("text is not null")
    placed = first.select(F.floor(F.unix_seconds("created_at") / SECONDS).alias("_slot"), F.array_distinct(normalized_words("text")).alias("_words"))

    def over_windows(rows: DataFrame, keys: list[str], now: str, past: str) -> DataFrame:
        counts = rows.groupBy("_slot", *keys).count()
        spread = counts.select("*", F.explode(F.sequence(F.col("_slot"), F.col("_slot") + PAST)).alias("_window"))
        own = F.col("_window") == F.col("_slot")
        sums = [F.sum(F.when(test, F.col("count")).otherwise(0)).alias(name) for test, name in ((own, now), (~own, past))]
        return spread.groupBy("_window", *keys).agg(*sums).where(F.col(now) > 0)

    words = over_windows(placed.select("_slot", F.explode("_words").alias("word")), ["word"], "n", "_before")
    messages = over_windows(placed.select("_slot"), [], "_messages", "_all_before").where("_all_before > 0")
    expected = F.col("_messages") * (F.col("_before") / F.col("_all_before"))
    rises = words.join(messages, "_window").withColumn("expected", expected)
    rises = rises.withColumn("rise", (F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
    start = F.col("_window") * SECONDS
    return top_k_per_group(rises, "_window", k, ["rise"], ["word"]).select(
        F.timestamp_seconds(start - PAST * SECONDS).alias("past_start"), F.timestamp_seconds(start).alias("window_start"),
        "rank", "word", "n", "expected", "rise",
    )


def rising_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each five minutes that rose most against the hour before."""
    return rising_of(read_table(spark, base_dir, "posts")).drop("past_start")


def run_rising_words(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Rising words of a feed, written again when a late message changes them; ``read_rising_words`` gives the current ones.

    One query keeps the first delivery of each message in ``output/posts``, a second one reads
    these and writes the windows below ``output/words``.
    """
    posts, words = f"{output.rstrip('/')}/posts", f"{output.rstrip('/')}/words"
    stream = jobs.read_posts_stream(spark, source, max_files_per_trigger)
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(f"{posts}/batch_id=-1")  # a stream needs its folder
    unique = jobs.run_deduplicated_posts(spark, stream, posts, f"{checkpoint}/posts", trigger)
    if trigger == "available_now":
        unique.awaitTermination()
    windows = jobs.run_windows(
        jobs.read_posts_stream(spark, posts), words, f"{checkpoint}/words", rising_of, f"{(PAST + 1) * SECONDS} seconds", f"{SECONDS} seconds",
        lambda batch: batch.select("msg_id", "received_at", "created_at", "text"), trigger, "past_start",
    )
    return [unique, windows]


def read_rising_words(spark: SparkSession, output: str) -> DataFrame:
    """The windows that ``run_rising_words`` wrote, as they are now."""
    return jobs.read_windows(spark, f"{output.rstrip('/')}/words", "past_start").drop("past_start")
