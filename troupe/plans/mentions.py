"""Who mentions whom in the message feed: influence of accounts, and how quickly they answer.

An account's handle is its screen name. Handles compare lower-cased, and mentions of oneself
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from troupe.functions.text import mentions
from troupe.operators.influence import page_rank
from troupe.sources.tables import read_table


def mention_rows(posts: DataFrame, *keep: str) -> DataFrame:
    """``author, handle`` and the columns in ``keep``: a row for each other account that a message mentions."""
    rows = posts.select(*keep, F.lower("user.screen_name").alias("author"), F.explode(mentions("text")).alias("handle"))
    return rows.where(F.col("author") != F.col("handle"))


def mention_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of the accounts over who mentions whom: ``handle, mentioned_by, influence``.

    However often an account mentions another, it counts once.
    """
    links = mention_rows(read_table(spark, base_dir, "posts")).distinct()
    ranked = page_rank(links, "author", "handle")
    return ranked.select(F.col("node").alias("handle"), F.col("linked_by").alias("mentioned_by"), F.col("rank").alias("influence"))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Of each message id the row delivered first, reduced to ``msg_id, received_at, at, author, handles``."""
    handles = F.filter(mentions("text"), lambda h: h != F.lower("user.screen_name"))
    row = F.struct("received_at", F.unix_micros("created_at").alias("at"), F.lower("user.screen_name").alias("author"), handles.alias("handles"))
    return posts.groupBy("msg_id").agg(F.min(row).alias("_row")).select("msg_id", "_row.*")


def mention_events(messages: DataFrame) -> DataFrame:
    """One row per message and mentioned handle, keyed by the two accounts in order: ``low, high, upward, at, msg_id``."""
    rows = messages.select("msg_id", "at", "author", F.explode("handles").alias("handle")).where("author is not null")
    return rows.select(
        F.least("author", "handle").alias("low"), F.greatest("author", "handle").alias("high"),
        (F.col("author") < F.col("handle")).alias("upward"), "at", "msg_id",
    )


MINUTE = 60_000_000


def first_replies(events: DataFrame) -> DataFrame:
    """``msg_id, handle, reply_id, reply_seconds``: the first later message of the mentioned account that mentions the author.

    An as-of join of the mention events of two accounts with those in the other direction.
    Minutes are searched on their own; a message without an answer in its minute takes the
    first one of the next minute that has any. So two accounts that write much of the feed are
    spread over many tasks, and only one row per minute follows their whole history.
    """
    events = events.withColumns({"_minute": F.floor(F.col("at") / MINUTE), "_event": F.struct("at", "msg_id")})
    up, down = F.when(F.col("upward"), F.col("_event")), F.when(~F.col("upward"), F.col("_event"))
    later = Window.partitionBy("low", "high", "_minute").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("_reply", F.when(F.col("upward"), F.min(down).over(later)).otherwise(F.min(up).over(later)))
    minutes = events.groupBy("low", "high", "_minute").agg(F.min(up).alias("_up"), F.min(down).alias("_down"))
    after = Window.partitionBy("low", "high").orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("low", "high", "_minute", F.min("_up").over(after).alias("_up"), F.min("_down").over(after).alias("_down"))
    joined = near.join(minutes, ["low", "high", "_minute"])
    reply = F.coalesce("_reply", F.when(F.col("upward"), F.col("_down")).otherwise(F.col("_up")))
    found = joined.withColumn("_reply", reply).where("_reply is not null")
    return found.select(
        "msg_id", F.when(F.col("upward"), F.col("high")).otherwise(F.col("low")).alias("handle"),
        F.col("_reply.msg_id").alias("reply_id"), ((F.col("_reply.at") - F.col("at")) / 1e6).alias("reply_seconds"),
    )


def mention_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mention that was answered, with the first answer and the seconds it took.

    The stream job ``troupe.streaming.replies.run_mention_replies`` reaches the same result.
    """
    return first_replies(mention_events(first_deliveries(read_table(spark, base_dir, "posts"))))
