"""Checkpointed Structured Streaming jobs over the message feed.

Every job reads posts as a stream with the fixed schema, keeps its progress and state in a
checkpoint folder, and writes so that a retried or restarted micro-batch never duplicates
output:

* ``write_batches`` writes each micro-batch into its own ``batch_id=N`` folder with
  overwrite, so a retried batch replaces exactly its own earlier attempt;
* windows are written as soon as they have rows, and again whenever a late row changes
  them; ``read_windows`` gives the last version of each;
* filtered rows use append mode, where each row is emitted once;
* running totals use update mode and record each batch's changed keys; ``read_latest``
  gives the current table (the last value of every key);
* sessions are written for each batch's rows alone; ``read_sessions`` joins them.

Triggers: ``"available_now"`` processes what is there and stops (replays, tests, backfills);
any interval such as ``"2 seconds"`` runs micro-batches on that clock until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from troupe.operators.sessions import merge_sessions, sessionize
from troupe.plans import feed
from troupe.session import ensure_checkpoint_dir
from troupe.sources.tables import POSTS, TABLE_FORMAT_KEY
from troupe.streaming import messages as msg

BatchWriter = Callable[[DataFrame, int], None]


def read_posts_stream(
    spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None, fmt: str | None = None
) -> DataFrame:
    """Posts as a stream: ``source`` itself if it is a streaming DataFrame, else the posts files below that folder.

    Files are read with the fixed schema, in the order they arrive (oldest first), Parquet by
    default or JSON Lines when ``fmt`` (or the session setting ``troupe.table.format``) is "json".
    """
    if isinstance(source, DataFrame):
        return source
    fmt = fmt or spark.conf.get(TABLE_FORMAT_KEY, "parquet")
    reader = spark.readStream.schema(POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "json":
        return reader.json(source)
    return reader.parquet(source)


def start_query(writer, checkpoint: str, trigger: str, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def batch_folder_writer(output: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """A ``foreachBatch`` function writing each batch to ``output/batch_id=N`` with overwrite."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return write


def write_batches(
    df: DataFrame, output: str, checkpoint: str, trigger: str = "available_now", output_mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None,
) -> StreamingQuery:
    """Start a query whose micro-batches land in per-batch folders under ``output``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(batch_folder_writer(output, transform))
    return start_query(writer, checkpoint, trigger, name)


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Everything written by ``write_batches``, without the batch column."""
    return spark.read.parquet(output).drop("batch_id")


def read_latest(spark: SparkSession, output: str, keys: Iterable[str], snapshot: str | None = None) -> DataFrame:
    """The current value of every key of a changelog written in update mode.

    Each batch holds the keys it changed; the latest batch's row wins per key. With
    ``snapshot`` (written by ``snapshot_changelog``), only batches after the snapshot's
    batch are read (the batch folders are pruned by their ``batch_id``), so reading stays
    cheap however long the stream has run.
    """
    keys = list(keys)
    changes = spark.read.parquet(output)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.select(F.max("batch_id")).first()[0]
        if upto is not None:
            changes = changes.where(F.col("batch_id") > F.lit(upto)).unionByName(base)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


def snapshot_changelog(
    spark: SparkSession, output: str, keys: Iterable[str], snapshot: str, previous: str | None = None
) -> None:
    """Write the latest value of every key, tagged with the newest batch id, to ``snapshot``.

    Builds on an earlier snapshot when ``previous`` is given. Nothing is deleted: the batch
    folders already folded into the snapshot can be removed by whoever manages the storage.
    """
    keys = list(keys)
    changes = spark.read.parquet(output)
    newest = changes.select(F.max("batch_id")).first()[0]
    latest = read_latest(spark, output, keys, previous)
    latest.withColumn("batch_id", F.lit(newest).cast(changes.schema["batch_id"].dataType)).write.mode(
        "errorifexists"
    ).parquet(snapshot)


def _sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def run_post_log(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Message log: every message as author and lower-cased text, one folder per batch."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return write_batches(msg.message_log(stream), output, checkpoint, trigger)


def run_windows(
    posts: DataFrame, output: str, checkpoint: str, build: Callable[[DataFrame], DataFrame], length: str, slide: str | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None, trigger: str = "available_now", window: str = "window_start",
) -> StreamingQuery:
    """Write the windows of ``build`` and write them again when a late row changes them; ``read_windows`` gives the current ones.

    ``build`` makes windows of ``length``, one every ``slide``, from rows with ``created_at``;
    the column ``window`` holds their start. ``output/_rows`` keeps the rows it needs, reduced
    by ``keep``, in folders by hour. Each batch builds the windows that its rows fall into from
    all rows kept for them, however late these are, and writes them to a folder of its own.
    A retried batch replaces its folders, so a restart loses and repeats nothing.
    """
    root = output.rstrip("/")
    step = msg.seconds_of(slide or length) * 1_000_000
    covered = msg.seconds_of(length) * 1_000_000 // step - 1  # windows that start before a pane and hold it

    def pane(time: str) -> Column:
        return F.floor(F.unix_micros(time) / step)

    def around(panes: DataFrame, before: int, after: int) -> DataFrame:
        return panes.select(F.explode(F.sequence(F.col("_pane") - before, F.col("_pane") + after)).alias("_pane")).distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = keep(batch) if keep else batch
        placed = rows.withColumns({"hour": F.floor(F.unix_seconds("created_at") / 3600), "batch_id": F.lit(batch_id)})
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(f"{root}/_rows")
        panes = rows.select(pane("created_at").alias("_pane")).distinct().checkpoint()
        near = around(panes, covered, covered)
        hours = near.select(F.floor(F.col("_pane") * step / 3_600_000_000)).distinct().collect()
        if not hours:
            return
        folders = f"{root}/_rows/hour={{{','.join(str(h[0]) for h in hours)}}}"
        kept = batch.sparkSession.read.schema(placed.schema).option("basePath", f"{root}/_rows").parquet(folders)
        kept = kept.where(F.col("batch_id") <= batch_id).select("*", pane("created_at").alias("_pane"))
        built = build(kept.join(near, "_pane", "left_semi").drop("_pane", "hour", "batch_id"))
        changed = built.withColumn("_pane", pane(window)).join(around(panes, covered, 0), "_pane", "left_semi").drop("_pane")
        changed.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    ensure_checkpoint_dir(posts.sparkSession)
    return start_query(posts.writeStream.foreachBatch(write), checkpoint, trigger, None)


def read_windows(spark: SparkSession, output: str, window: str = "window_start") -> DataFrame:
    """Each window as ``run_windows`` wrote it last."""
    written = spark.read.parquet(output)
    last = written.groupBy(window).agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, [window, "batch_id"], "left_semi").drop("batch_id")


def run_author_activity(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, keywords: Iterable[str] = (),
    trigger: str = "available_now", max_files_per_trigger: int | None = None, top: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Rank authors by characters in sliding 30 s windows; also write the message log.

    Two queries with their own checkpoints: ``ranking``, to be read with ``read_windows``, and ``messages``.
    """
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    words = [k.strip() for k in keywords if k.strip()]
    ranking_query = run_window_scores(
        spark, stream, _sub(output, "ranking"), _sub(checkpoint, "ranking"), keywords=words, trigger=trigger,
        finish=(lambda scores: feed.top_authors(scores, top)) if top else feed.rank_authors,
    )
    log_query = write_batches(
        msg.message_log(stream), _sub(output, "messages"), _sub(checkpoint, "messages"), trigger
    )
    return ranking_query, log_query


def run_window_scores(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, key: str = "author",
    length: str = "30 seconds", slide: str | None = "2 seconds", keywords: Iterable[str] = (),
    finish: Callable[[DataFrame], DataFrame] | None = None, trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per window and key, message count and joined-text length, shaped by ``finish``. Only sums for each pane are kept."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    words, slide = list(keywords), slide or length

    def scores(panes: DataFrame) -> DataFrame:
        found = msg.scores_of_panes(panes, key, length, slide)
        return finish(found) if finish else found

    keep = lambda batch: msg.pane_sums(msg.author_texts(batch, key, words), key, slide)
    return run_windows(stream, output, checkpoint, scores, length, slide, keep, trigger)


def run_window_texts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
    trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per sliding 30 s window and author, the texts in time order."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return run_windows(stream, output, checkpoint, msg.window_texts, "30 seconds", "2 seconds", msg.author_texts, trigger)


def run_tracked_posts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, keywords: Iterable[str],
    every: bool = False, trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Messages mentioning any keyword, or with ``every`` all of them, appended to a Parquet table (exactly once via its log)."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    writer = (msg.match_all if every else msg.track)(stream, list(keywords)).writeStream.format("parquet").option("path", output)
    return start_query(writer.outputMode("append"), checkpoint, trigger, None)


def run_deduplicated_posts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
    trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One row per message id, its earliest delivery, written once in the folder of its batch.

    Ids written by earlier batches are left out, however long ago that was. A retried batch
    replaces its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        first = feed.earliest_deliveries(batch)
        if batch_id:
            written = batch.sparkSession.read.parquet(output).where(F.col("batch_id") < batch_id)
            first = first.join(written.select("msg_id"), "msg_id", "left_anti").select(*batch.columns)
        first.write.mode("overwrite").parquet(_sub(output, f"batch_id={batch_id}"))

    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(write), checkpoint, trigger, None)


def run_late_post_report(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, max_delay_seconds: float = 60.0,
    trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Split each batch: on-time rows to ``output/posts``, late rows to ``output/quarantine``."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    late = msg.delay_seconds() > F.lit(float(max_delay_seconds))

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", late)
        flagged.where(~F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            _sub(output, f"posts/batch_id={batch_id}")
        )
        flagged.where(F.col("_late")).select(
            "msg_id", "created_at", "received_at", msg.delay_seconds().alias("delay_seconds")
        ).write.mode("overwrite").parquet(_sub(output, f"quarantine/batch_id={batch_id}"))

    return start_query(stream.writeStream.foreachBatch(write), checkpoint, trigger, None)


def run_stream_word_counts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word counts in checkpointed state; each batch records the words it changed."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return write_batches(feed.word_counts_of(stream), output, checkpoint, trigger, "update")


def run_mention_counts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts of who mentions whom; each batch records the pairs it changed."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return write_batches(feed.mention_counts_of(stream), output, checkpoint, trigger, "update")


def run_author_posting_totals(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-account totals; each batch upserts the accounts it changed."""
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return write_batches(feed.author_posting_totals_of(stream), output, checkpoint, trigger, "update")


def run_minute_aggregate(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, build: Callable[[DataFrame], DataFrame],
    length: str = "1 minute", window: str = "minute_start", trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """A result for each minute of event time, or each ``length`` from ``window`` on, built by one of the feed transforms.

    For example ``feed.term_hits_of``, ``feed.distinct_authors_of``, ``feed.delay_percentiles_of`` or ``feed.author_minute_counts_of``.
    """
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return run_windows(stream, output, checkpoint, build, length, trigger=trigger, window=window)


def run_first_posts(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each account's earliest posting time, kept in checkpointed state.

    Each batch records the accounts whose earliest time changed (late rows can move it
    earlier); ``feed.new_authors_from_first_posts(read_latest(spark, output, ["user_id"]))``
    gives the new accounts per minute at any point.
    """
    stream = read_posts_stream(spark, source, max_files_per_trigger)
    return write_batches(feed.first_posts_of(stream), output, checkpoint, trigger, "update")


def run_author_sessions(
    spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, gap: str = "30 seconds",
    trigger: str = "available_now", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per account, the sessions among each batch's messages, to be read with ``read_sessions``.

    Sessions of different batches that belong together overlap, so reading joins them. No
    message is too late, and none waits for a later one.
    """
    stream = read_posts_stream(spark, source, max_files_per_trigger).select(F.col("user.id").alias("user_id"), "created_at")
    found = lambda batch: sessionize(batch, "user_id", "created_at", msg.seconds_of(gap))
    return write_batches(stream, output, checkpoint, trigger, transform=found)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions of all messages that ``run_author_sessions`` has read so far."""
    return merge_sessions(read_batches(spark, output), "user_id")
