"""Gap-based sessions per key that stay parallel when one key holds most of the rows.

A row joins the current session when it comes less than ``gap`` after the key's previous
row; otherwise it starts a new session. A single key's rows are not sorted in one task:
they are cut into time chunks, each chunk finds its own session starts, and only one
summary row per (key, chunk) is ordered per key to carry sessions across chunk edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    rows: DataFrame, key: str, ts: str, gap_seconds: int = 30, chunk_seconds: int = 3600
) -> DataFrame:
    """Sessions ``key, session_start, session_end, messages`` (end = last row + gap)."""
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    base = rows.select(F.col(key).alias("_k"), t.alias("_t")).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * 1_000_000)).cast("long")
    )
    in_chunk = Window.partitionBy("_k", "_chunk").orderBy("_t")
    flagged = base.withColumn("_prev", F.lag("_t").over(in_chunk))
    # One summary row per (key, chunk): the chunk's last time.
    chunks = flagged.groupBy("_k", "_chunk").agg(F.max("_t").alias("_last"))
    by_chunk = Window.partitionBy("_k").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_chunk_last", F.lag("_last").over(by_chunk))
    joined = flagged.join(chunks.select("_k", "_chunk", "_prev_chunk_last"), ["_k", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))
    starts = joined.withColumn("_is_start", prev.isNull() | (F.col("_t") >= prev + F.lit(gap_us)))
    running = Window.partitionBy("_k", "_chunk").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_start_in_chunk", F.max(F.when(F.col("_is_start"), F.col("_t"))).over(running))
    # The session still open at the start of each chunk comes from earlier chunks.
    last_starts = starts.groupBy("_k", "_chunk").agg(F.max(F.when(F.col("_is_start"), F.col("_t"))).alias("_last_start"))
    carried_window = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    last_starts = last_starts.withColumn("_carried", F.max("_last_start").over(carried_window))
    located = starts.join(last_starts.select("_k", "_chunk", "_carried"), ["_k", "_chunk"])
    session = located.withColumn("_session", F.coalesce("_start_in_chunk", "_carried"))
    sessions = session.groupBy("_k", "_session").agg(
        F.count(F.lit(1)).alias("messages"), F.max("_t").alias("_end")
    )
    return sessions.select(
        F.col("_k").alias(key),
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap_us)).alias("session_end"),
        "messages",
    )


def merge_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """The sessions of all rows, from those of ``sessionize`` over parts of the rows.

    Sessions of one key that overlap hold rows less than the gap apart, so they are one.
    """
    in_order = Window.partitionBy(key).orderBy("session_start")
    open_until = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(open_until.isNull() | (F.col("session_start") >= open_until), F.col("session_start"))
    placed = sessions.withColumn("_opens", starts).withColumn(
        "_first", F.max("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = placed.groupBy(key, "_first").agg(F.max("session_end").alias("session_end"), F.sum("messages").alias("messages"))
    return merged.select(key, F.col("_first").alias("session_start"), "session_end", "messages")
