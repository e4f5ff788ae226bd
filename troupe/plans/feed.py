"""Message-feed results over the whole ``posts`` table.

Each function states the final result that the matching stream job (see
``troupe.streaming.jobs``) reaches once every row has arrived; both run the same
transforms from ``troupe.streaming.messages``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.functions.text import hashtags, matched_keywords, mentions, white_space_words
from troupe.operators import ranking, sketches
from troupe.operators.sessions import sessionize
from troupe.sources.tables import read_table
from troupe.streaming import messages as msg

LATE_POST_REPORT_SQL = """
SELECT msg_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM posts WHERE epoch_us(received_at) - epoch_us(created_at) > 60000000
"""

AUTHOR_MINUTE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 minute, created_at) AS minute_start, "user".id AS user_id,
       count(*) AS messages, CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS chars
FROM posts GROUP BY 1, 2
"""

AUTHOR_POSTING_TOTALS_SQL = """
SELECT "user".id AS user_id, count(*) AS messages, CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS chars,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM posts GROUP BY 1
"""

NEW_AUTHORS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 minute, first_at) AS minute_start, count(*) AS new_authors
FROM (SELECT "user".id, min(created_at) AS first_at FROM posts GROUP BY 1) GROUP BY 1
"""

APPROX_DISTINCT_AUTHORS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 minute, created_at) AS minute_start, count(DISTINCT "user".id) AS authors
FROM posts GROUP BY 1
"""

DEDUPLICATED_POSTS_SQL = """
SELECT msg_id, created_at, received_at, "user", text, lang FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS r FROM posts) WHERE r = 1
"""

AUTHOR_SESSIONS_SQL = """
WITH ordered AS (
  SELECT "user".id AS user_id, created_at,
         lag(created_at) OVER (PARTITION BY "user".id ORDER BY created_at) AS prev FROM posts),
flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR created_at >= prev + INTERVAL 30 second THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS s FROM ordered)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 second AS session_end,
       count(*) AS messages
FROM flagged GROUP BY user_id, s
"""

REDELIVERY_REPORT_SQL = """
SELECT msg_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000.0 AS spread_seconds
FROM posts GROUP BY msg_id HAVING count(*) > 1
"""

ARRIVAL_DELAY_ROWS_SQL = """
SELECT time_bucket(INTERVAL 1 minute, created_at) AS minute_start, count(*) AS rows FROM posts GROUP BY 1
"""


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def post_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message as ``msg_id, ts, author, text`` with lower-cased text."""
    return msg.message_log(posts(spark, base_dir))


def tracked_posts(spark: SparkSession, base_dir: str, list_name: str | None = None) -> DataFrame:
    """Messages mentioning any tracked keyword (of one list or all), ignoring case."""
    keywords = msg.load_keywords(spark, base_dir, list_name)
    return msg.track(posts(spark, base_dir), keywords)


def posts_matching_all_terms(spark: SparkSession, base_dir: str, list_name: str = "launch") -> DataFrame:
    """Messages containing every keyword of one tracking list, ignoring case."""
    keywords = msg.load_keywords(spark, base_dir, list_name)
    return msg.match_all(posts(spark, base_dir), keywords)


def scores_in_windows(
    spark: SparkSession, base_dir: str, key: str, keywords: Iterable[str] = (), length: str = "30 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """``window_scores`` of all messages, whose number (from the files' metadata) sets that of the tasks."""
    p = posts(spark, base_dir)
    return msg.window_scores(msg.author_texts(p, key, keywords), key, length, slide, p.count())


def author_window_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sliding 30 s window (2 s slide) and display name: the joined texts' length."""
    scores = scores_in_windows(spark, base_dir, "author")
    return scores.select("window_start", "window_end", "author", "score")


def author_window_message_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sliding 30 s window and display name: the number of messages."""
    scores = scores_in_windows(spark, base_dir, "author")
    return scores.select("window_start", "window_end", "author", "n")


def author_window_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sliding 30 s window and display name: the lower-cased texts in time order, spaced."""
    return msg.window_texts(msg.author_texts(posts(spark, base_dir)), "author")


def author_activity(spark: SparkSession, base_dir: str, keywords: tuple[str, ...] = ()) -> DataFrame:
    """Authors ranked by characters posted in each sliding 30 s window.

    ``window_start, window_end, author, score, rank``; with keywords, only messages
    holding one of them count.
    """
    return rank_authors(scores_in_windows(spark, base_dir, "author", [k.strip() for k in keywords if k.strip()]))


def rank_authors(scores: DataFrame) -> DataFrame:
    ranked = ranking.rank_within(scores, msg.window_groups(scores), desc=["score"], asc=["author"])
    return ranked.select("window_start", "window_end", "author", "score", "rank")


def window_top_authors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the highest character score in each sliding 30 s window."""
    return top_authors(scores_in_windows(spark, base_dir, "author"), k)


def top_authors(scores: DataFrame, k: int) -> DataFrame:
    top = ranking.top_k_per_group(scores, msg.window_groups(scores), k, desc=["score"], asc=["author"])
    return top.select("window_start", "rank", "author", "score")


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts (user ids, not names) ranked by characters in each sliding 30 s window."""
    return rank_accounts(scores_in_windows(spark, base_dir, "user_id"))


def rank_accounts(scores: DataFrame) -> DataFrame:
    ranked = ranking.rank_within(scores, msg.window_groups(scores), desc=["score"], asc=["user_id"])
    return ranked.select("window_start", "user_id", "score", "rank")


def tumbling_author_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 30 s tumbling window and display name: joined length and message count."""
    scores = scores_in_windows(spark, base_dir, "author", length="30 seconds", slide="30 seconds")
    return scores.select("window_start", "author", "score", "n")


def author_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and characters per account and UTC minute; null text counts 0 characters."""
    return author_minute_counts_of(posts(spark, base_dir))


def author_minute_counts_of(p: DataFrame) -> DataFrame:
    """Per UTC minute and account: ``messages`` and ``chars`` (batch or stream)."""
    counts = p.groupBy(msg.minute_window(), F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("chars"),
    )
    return counts.select(F.col("_w.start").alias("minute_start"), "user_id", "messages", "chars")


def author_posting_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: messages, characters, first and last posting time."""
    return author_posting_totals_of(posts(spark, base_dir))


def author_posting_totals_of(p: DataFrame) -> DataFrame:
    """Per account: messages, characters, first and last posting time (batch or stream)."""
    return p.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("chars"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def author_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Per account, sessions separated by ``gap_seconds`` of silence."""
    p = posts(spark, base_dir).select(F.col("user.id").alias("user_id"), "created_at")
    return sessionize(p, "user_id", "created_at", gap_seconds)


def deduplicated_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message id: its earliest delivery, columns unchanged."""
    return earliest_deliveries(posts(spark, base_dir))


def earliest_deliveries(p: DataFrame) -> DataFrame:
    """Of each message id the row delivered first.

    ``min_by`` is an ordinary aggregate, so copies are reduced inside each task before
    the shuffle on the id.
    """
    first = p.groupBy("msg_id").agg(F.min_by(F.struct(*p.columns), "received_at").alias("_row"))
    return first.select("_row.*")


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered more than once: how often, and how far apart the deliveries were.

    ``msg_id, deliveries, first_received_at, last_received_at, spread_seconds``; identical
    copies count as deliveries too. One aggregation keyed by message id, combined map-side.
    """
    p = posts(spark, base_dir)
    per_id = p.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    spread = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1_000_000.0)
    return per_id.where(F.col("deliveries") > 1).withColumn("spread_seconds", spread)


def late_post_report(spark: SparkSession, base_dir: str, max_delay_seconds: float = 60.0) -> DataFrame:
    """Deliveries more than ``max_delay_seconds`` after posting, with the delay in seconds."""
    return late_posts_of(posts(spark, base_dir), max_delay_seconds)


def late_posts_of(p: DataFrame, max_delay_seconds: float = 60.0) -> DataFrame:
    """Rows delivered more than ``max_delay_seconds`` after posting (batch or stream)."""
    late = p.select("msg_id", "created_at", "received_at", msg.delay_seconds().alias("delay_seconds"))
    return late.where(F.col("delay_seconds") > F.lit(float(max_delay_seconds)))


def term_hits_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC minute and tracked keyword, the messages mentioning it (once per message)."""
    return term_hits_of(posts(spark, base_dir), msg.load_keywords(spark, base_dir))


def term_hits_of(p: DataFrame, keywords: list[str]) -> DataFrame:
    """Per UTC minute and keyword, the rows whose lower-cased text holds it (batch or stream)."""
    hits = p.select("created_at", F.explode(matched_keywords("text", keywords)).alias("term"))
    counts = hits.groupBy(msg.minute_window(), "term").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(F.col("_w.start").alias("minute_start"), "term", "hits")


def hashtag_trends(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags in each 5-minute tumbling window."""
    return top_hashtags(hashtag_counts_of(posts(spark, base_dir)), k)


def hashtag_counts_of(p: DataFrame) -> DataFrame:
    """Per 5-minute window and tag, the rows using it, once per row (batch or stream)."""
    tags = p.select("created_at", F.explode(hashtags("text")).alias("tag"))
    counts = tags.groupBy(F.window("created_at", "5 minutes").alias("_w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("_w.start").alias("window_start"), "tag", "n")


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each window, ties by tag."""
    return ranking.top_k_per_group(counts, "window_start", k, desc=["n"], asc=["tag"]).select(
        "window_start", "rank", "tag", "n"
    )


def mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and mentioned handle, the messages naming it (once per message)."""
    return mention_counts_of(posts(spark, base_dir))


def mention_counts_of(p: DataFrame) -> DataFrame:
    """Per account and handle, the rows mentioning it, once per row (batch or stream)."""
    handles = p.select(F.col("user.id").alias("user_id"), F.explode(mentions("text")).alias("handle"))
    return handles.groupBy("user_id", "handle").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_authors_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC minute, a Theta-sketch count of distinct accounts (exact below 16,384)."""
    return distinct_authors_of(posts(spark, base_dir))


def distinct_authors_of(p: DataFrame) -> DataFrame:
    """Per UTC minute, a Theta-sketch count of distinct accounts (batch or stream)."""
    counts = p.groupBy(msg.minute_window()).agg(
        sketches.distinct_estimate(F.col("user.id"), 14).cast("bigint").alias("authors")
    )
    return counts.select(F.col("_w.start").alias("minute_start"), "authors")


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each lower-cased, white-space-separated word over all messages."""
    return word_counts_of(posts(spark, base_dir))


def word_counts_of(p: DataFrame) -> DataFrame:
    """Running counts of lower-cased white-space-separated words (batch or stream)."""
    words = p.select(F.explode(white_space_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def new_authors_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC minute, accounts whose earliest message falls in it."""
    return new_authors_from_first_posts(first_posts_of(posts(spark, base_dir)))


def first_posts_of(p: DataFrame) -> DataFrame:
    """Each account's earliest posting time: ``user_id, first_at``."""
    return p.groupBy(F.col("user.id").alias("user_id")).agg(F.min("created_at").alias("first_at"))


def new_authors_from_first_posts(first: DataFrame) -> DataFrame:
    """Accounts counted in the UTC minute of their first post: ``minute_start, new_authors``."""
    return first.groupBy(msg.minute_start("first_at").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("new_authors")
    )


def arrival_delay_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per UTC minute: exact row count and approximate p50, p95, p99 of delivery delay.

    ``percentile_approx`` keeps a mergeable quantile summary per task; each value is an
    actual delay whose rank is within ``n / accuracy`` of the exact rank.
    """
    return delay_percentiles_of(posts(spark, base_dir), accuracy)


def delay_percentiles_of(p: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC minute, row count and approximate delivery-delay percentiles (batch or stream)."""
    q = F.percentile_approx(msg.delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    agg = p.groupBy(msg.minute_window()).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        F.col("_w.start").alias("minute_start"), "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )
