"""Message-feed transforms that accept batch and streaming DataFrames alike.

Event time is ``created_at``. Text is lower-cased with Spark's full Unicode case mapping
and measured in code points. Windows follow Spark's ``window`` rule: ``start <= t < end``,
starts at multiples of the slide since the epoch.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.functions.text import code_points, contains_all, contains_any, normalize_keywords
from troupe.sources.tables import read_table

STRETCH_LENGTHS = 4  # window lengths whose messages are gathered together
TASK_ROWS = 1 << 21  # rows of panes, copied to their windows, that a task sums and ranks at most on average


def load_keywords(spark: SparkSession, base_dir: str, list_name: str | None = None) -> list[str]:
    """Tracked keywords of one list (or all lists), trimmed and lower-cased, empty ones and repeats dropped."""
    terms = read_table(spark, base_dir, "track_terms")
    if list_name is not None:
        terms = terms.where(F.col("list_name") == list_name)
    return normalize_keywords(r.term for r in terms.select(F.lower("term").alias("term")).distinct().collect())


def message_log(posts: DataFrame) -> DataFrame:
    """Every message as ``msg_id, ts, author, text`` with lower-cased text; nothing filtered."""
    return posts.select(
        "msg_id",
        F.col("created_at").alias("ts"),
        F.col("user.name").alias("author"),
        F.lower("text").alias("text"),
    )


def track(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Messages whose lower-cased text holds any keyword; no keywords keeps every row."""
    return posts.where(contains_any("text", list(keywords)))


def match_all(posts: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Messages whose lower-cased text holds every keyword; no keywords keeps every row."""
    return posts.where(contains_all("text", list(keywords)))


def author_texts(posts: DataFrame, key: str = "author", keywords: Iterable[str] = ()) -> DataFrame:
    """Scored messages: ``created_at, msg_id, received_at, <key>, text, chars``.

    ``key='author'`` keys by display name and drops rows without one; ``key='user_id'``
    keys by account. Rows with null text are dropped; keywords, when given, filter first.
    """
    rows = track(posts, keywords) if keywords else posts
    rows = rows.where(F.col("text").isNotNull())
    if key == "author":
        key_col = F.col("user.name")
        rows = rows.where(key_col.isNotNull())
    elif key == "user_id":
        key_col = F.col("user.id")
    else:
        raise ValueError(f"unknown key {key!r}")
    lowered = F.lower("text")
    return rows.select(
        "created_at", "msg_id", "received_at", key_col.alias(key),
        lowered.alias("text"), code_points(lowered).alias("chars"),
    )


def _micros(seconds: int) -> int:
    return int(seconds) * 1_000_000


def seconds_of(duration: str) -> int:
    number, unit = duration.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(number) * factor


def pane_sums(texts: DataFrame, key: str, slide: str = "2 seconds") -> DataFrame:
    """Messages and characters of each key in each slide-sized pane: ``created_at`` (its start), ``<key>, n, chars``."""
    slide_us = _micros(seconds_of(slide))
    panes = texts.groupBy(_pane(slide_us).alias("_pane"), key).agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
    return panes.select(F.timestamp_micros(F.col("_pane") * F.lit(slide_us)).alias("created_at"), key, "n", "chars")


def scores_of_panes(
    panes: DataFrame, key: str, length: str = "30 seconds", slide: str = "2 seconds", at_most: int = 0
) -> DataFrame:
    """Per window and key, ``n`` and ``score`` from the sums of its panes; a pane may come in several rows.

    ``at_most`` bounds the rows of ``panes``, if known; tasks then grow in number with them, not in size.
    The column ``_place`` is then added if windows overlap: it tells which of them share a task.
    """
    length_us, slide_us = _micros(seconds_of(length)), _micros(seconds_of(slide))
    if length_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    sizes = panes.select(_pane(slide_us).alias("_pane"), key, "n", (F.col("chars") + F.col("n")).alias("_size"))
    spread = (_deal if at_most and length_us > slide_us else _spread)(sizes, length_us, slide_us, [key, "n", "_size"], at_most)
    groups = window_groups(spread)
    windows = spread.groupBy(*groups, key).agg(F.sum("n").alias("n"), F.sum("_size").alias("_size"))
    return windows.select(*groups, _window_end(length_us), key, "n", (F.col("_size") - 1).alias("score"))


def window_groups(scores: DataFrame) -> list[str]:
    """The columns to group scores by, so that a ranking within windows needs no other shuffle."""
    return [c for c in ("_place", "window_start") if c in scores.columns]


def window_scores(
    texts: DataFrame, key: str, length: str = "30 seconds", slide: str | None = "2 seconds", at_most: int = 0
) -> DataFrame:
    """Per window and key: ``n`` messages and ``score`` = total chars + n - 1.

    The score is the code-point length of the key's window texts joined by single spaces,
    computed without building the string. Messages are first summed into slide-sized panes
    and each pane is then spread over the windows covering it, so each message crosses the
    shuffle once instead of once per window. ``at_most`` bounds the number of messages, if known.
    """
    slide = slide or length
    return scores_of_panes(pane_sums(texts, key, slide), key, length, slide, at_most)


def _pane(slide_us: int) -> Column:
    """Index of the slide-sized pane holding ``created_at`` (exact integer arithmetic)."""
    micros = F.unix_micros("created_at")
    return ((micros - F.pmod(micros, F.lit(slide_us))) / F.lit(slide_us)).cast("long")


def _spread(panes: DataFrame, length_us: int, slide_us: int, cols: list[str], at_most: int = 0) -> DataFrame:
    """Copy each pane row to every window covering it, hash-partitioned by window start.

    Rows of one window from different panes sit in different partitions, so a map-side
    partial sum would merge nothing; one exchange on ``window_start`` instead serves both
    the per-window sums and any later ranking within windows. Adaptive execution would merge its
    partitions into about one for each core, so many rows (``at_most`` before copying) get a fixed number.
    """
    per_window = length_us // slide_us
    first = F.col("_pane") - F.lit(per_window - 1)
    spread = panes.select(F.explode(F.sequence(first, F.col("_pane"))).alias("_w"), *cols)
    spread = spread.select(F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_start"), *cols)
    tasks = ceil(at_most * per_window / TASK_ROWS)
    if tasks > panes.sparkSession.sparkContext.defaultParallelism:
        return spread.repartition(tasks, "window_start")
    return spread.repartition("window_start")


def _deal(panes: DataFrame, length_us: int, slide_us: int, cols: list[str], at_most: int) -> DataFrame:
    """As ``_spread``, but rows cross the exchange before they are copied to their windows.

    It deals out stretches of as many windows as cover a pane, so a row crosses it at most twice.
    Stretches go in turn to a number of tasks set by ``at_most``; those that fit one task are left
    to adaptive execution. Sums and rankings need no other exchange if they group by ``_place`` too.
    """
    per_window = length_us // slide_us
    pane, stretch = F.col("_pane"), F.col("_stretch")
    first = pane - F.lit(per_window - 1)
    stretches = F.sequence(F.floor(first / per_window), F.floor(pane / per_window))
    dealt = panes.select(F.explode(stretches).alias("_stretch"), "_pane", *cols)
    tasks = ceil(at_most * per_window / TASK_ROWS)
    if tasks > 1:
        tasks = max(tasks, panes.sparkSession.sparkContext.defaultParallelism)
        dealt = dealt.withColumn("_place", F.pmod(stretch, F.lit(tasks)).cast("int")).repartitionById(tasks, "_place")
    else:
        dealt = dealt.withColumn("_place", stretch).repartition("_place")
    covering = F.sequence(F.greatest(first, stretch * per_window), F.least(pane, stretch * per_window + (per_window - 1)))
    spread = dealt.select("_place", F.explode(covering).alias("_w"), *cols)
    return spread.select("_place", F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_start"), *cols)


def _window_end(length_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_us)).alias("window_end")


def window_texts(texts: DataFrame, key: str = "author", length: str = "30 seconds", slide: str = "2 seconds") -> DataFrame:
    """Per window and key, the texts ordered by (created_at, msg_id, received_at), joined by spaces.

    Messages are gathered for stretches of several windows, so that few cross the shuffle
    twice; the windows of a stretch are then cut from its sorted messages in place.
    """
    length_us, slide_us = _micros(seconds_of(length)), _micros(seconds_of(slide))
    per_window = length_us // slide_us
    stretch = STRETCH_LENGTHS * per_window
    first = F.col("_pane") - F.lit(per_window - 1)
    stretches = F.sequence(F.floor(first / stretch), F.floor(F.col("_pane") / stretch))
    message = F.struct("created_at", "msg_id", "received_at", "text", "_pane").alias("_message")
    rows = texts.withColumn("_pane", _pane(slide_us)).select(key, message, F.explode(stretches).alias("_stretch"))
    gathered = rows.groupBy("_stretch", key).agg(F.array_sort(F.collect_list("_message")).alias("_messages"))

    def covering(pane: Column) -> Column:
        start = F.col("_stretch") * stretch
        return F.sequence(F.greatest(pane - (per_window - 1), start), F.least(pane, start + (stretch - 1)))

    panes = F.array_distinct(F.transform("_messages", lambda m: m["_pane"]))
    windows = gathered.select(key, "_messages", F.explode(F.array_distinct(F.flatten(F.transform(panes, covering)))).alias("_w"))
    inside = F.filter("_messages", lambda m: m["_pane"].between(F.col("_w"), F.col("_w") + (per_window - 1)))
    windows = windows.select(
        F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_start"), key,
        F.array_join(F.transform(inside, lambda m: m["text"]), " ").alias("text"),
    )
    return windows.select("window_start", _window_end(length_us), key, "text")


def minute_start(ts: str | Column = "created_at") -> Column:
    """Start of the UTC minute holding ``ts`` (Spark's tumbling ``window``, so streams accept it)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, "1 minute").start


def minute_window(ts: str = "created_at") -> Column:
    """The UTC-minute tumbling window of ``ts`` as grouping column ``_w`` (keeps stream watermarks)."""
    return F.window(ts, "1 minute").alias("_w")


def delay_seconds() -> Column:
    """``received_at - created_at`` in seconds, with microsecond precision."""
    return (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
