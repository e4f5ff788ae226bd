"""Stream jobs replayed over posts files in delivery order: replay equals batch, restarts add nothing twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import feed_dir, sf_dir
from troupe.plans import feed
from troupe.streaming import jobs
from troupe.streaming import messages as msg


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_post_log_restart_writes_each_row_once(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 2)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_post_log(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    feed_dir(spark, chunks, 4, src)
    jobs.run_post_log(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_batches(spark, out), feed.post_log(spark, base))


def test_running_totals_equal_batch(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_stream_word_counts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_latest(spark, out, ["word"]), feed.stream_word_counts(spark, base))
    out2, ckpt2 = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_author_posting_totals(spark, src, out2, ckpt2, max_files_per_trigger=2).awaitTermination()
    _same(jobs.read_latest(spark, out2, ["user_id"]), feed.author_posting_totals(spark, base))


def test_author_activity_in_two_runs(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 2)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    for q in jobs.run_author_activity(spark, src, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    feed_dir(spark, chunks, 4, src)
    for q in jobs.run_author_activity(spark, src, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    _same(jobs.read_windows(spark, f"{out}/ranking"), feed.author_activity(spark, base))
    _same(jobs.read_batches(spark, f"{out}/messages"), feed.post_log(spark, base))


def test_tracked_and_deduplicated_streams(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    from troupe.streaming.messages import load_keywords

    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_tracked_posts(spark, src, out, ckpt, load_keywords(spark, base), max_files_per_trigger=1).awaitTermination()
    _same(spark.read.parquet(out), feed.tracked_posts(spark, base))
    out2, ckpt2 = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_deduplicated_posts(spark, src, out2, ckpt2, max_files_per_trigger=1).awaitTermination()
    unique = jobs.read_batches(spark, out2)
    assert unique.count() == unique.select("msg_id").distinct().count()
    _same(unique, feed.deduplicated_posts(spark, base))


def test_deduplication_restart_writes_no_id_twice(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 2)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_deduplicated_posts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    feed_dir(spark, chunks, 4, src)
    jobs.run_deduplicated_posts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    unique = jobs.read_batches(spark, out)
    assert unique.count() == unique.select("msg_id").distinct().count()
    _same(unique, feed.deduplicated_posts(spark, base))


def test_minute_aggregate_and_late_split(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_minute_aggregate(
        spark, src, out, ckpt, lambda p: feed.top_hashtags(feed.hashtag_counts_of(p)), "5 minutes", "window_start", max_files_per_trigger=1
    ).awaitTermination()
    _same(jobs.read_windows(spark, out), feed.hashtag_trends(spark, base))
    out2, ckpt2 = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_late_post_report(spark, src, out2, ckpt2, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_batches(spark, f"{out2}/quarantine"), feed.late_post_report(spark, base))
    total = jobs.read_batches(spark, f"{out2}/posts").count() + jobs.read_batches(spark, f"{out2}/quarantine").count()
    assert total == feed.posts(spark, base).count()


def test_first_posts_and_sessions_streams(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_first_posts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    latest = jobs.read_latest(spark, out, ["user_id"])
    _same(feed.new_authors_from_first_posts(latest), feed.new_authors_per_minute(spark, base))
    out2, ckpt2 = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_author_sessions(spark, src, out2, ckpt2, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_sessions(spark, out2), feed.author_sessions(spark, base))


def test_messages_a_gap_apart_start_a_new_session(spark, tmp_dir):
    # Invented messages: 29 s and then exactly 30 s apart, and a much later one.
    seconds = [0, 29, 59, 10_000]
    rows = [(i, f"2026-03-02T{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}Z") for i, s in enumerate(seconds)]
    posts = spark.createDataFrame(rows, "msg_id long, at string").selectExpr(
        "msg_id", "timestamp(at) created_at", "timestamp(at) received_at",
        "named_struct('id', 1L, 'name', 'a', 'screen_name', 'a') user", "'x' text", "'en' lang",
    )
    posts.write.parquet(f"{tmp_dir}/posts")
    jobs.run_author_sessions(spark, f"{tmp_dir}/posts", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    found = jobs.read_sessions(spark, f"{tmp_dir}/out").selectExpr("unix_seconds(session_end) - unix_seconds(session_start) s", "messages")
    assert sorted(tuple(r) for r in found.collect()) == [(30, 1), (30, 1), (59, 2)]


def test_a_late_message_joins_two_sessions(spark, tmp_dir):
    # Invented messages: the second file comes hours later and fills the gap between two sessions of the first.
    for name, seconds in (("a", [0, 50]), ("b", [9_000, 25])):
        spark.createDataFrame([(s,) for s in seconds], "s long").selectExpr(
            "s msg_id", "timestamp_seconds(s) created_at", "timestamp_seconds(s) received_at",
            "named_struct('id', 1L, 'name', 'a', 'screen_name', 'a') user", "'x' text", "'en' lang",
        ).write.mode("append").parquet(f"{tmp_dir}/posts")
        jobs.run_author_sessions(spark, f"{tmp_dir}/posts", f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    found = jobs.read_sessions(spark, f"{tmp_dir}/out").selectExpr("unix_seconds(session_start)", "unix_seconds(session_end)", "messages")
    assert sorted(tuple(r) for r in found.collect()) == [(0, 80, 3), (9_000, 9_030, 1)]


@pytest.mark.parametrize("key,slide", [("user_id", "2 seconds"), ("author", None)])
def test_window_score_streams(spark, feed_files, key, slide):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_window_scores(spark, src, out, ckpt, key=key, slide=slide, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_windows(spark, out), msg.window_scores(msg.author_texts(feed.posts(spark, base), key), key, "30 seconds", slide))


def test_window_text_stream(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_window_texts(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _same(jobs.read_windows(spark, out), feed.author_window_text(spark, base))


def test_a_late_row_changes_only_its_windows(spark, tmp_dir):
    # Invented messages: one is delivered two hours late, one falls on the hour, and the last batch brings only a redelivery.
    def row(i, second, text):
        at = f"2026-03-02T{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}Z"
        return (i, at, ("a", "b")[i % 2], text)

    batches = [[row(i, 60 * i + 3590, "x" * i) for i in range(120)], [row(200, 3598, "late"), row(201, 11_000, "new")], [row(201, 11_000, "new")]]
    everything = []
    for rows in batches:
        posts = spark.createDataFrame(rows, "msg_id long, at string, name string, text string").selectExpr(
            "msg_id", "timestamp(at) created_at", "timestamp(at) received_at",
            "named_struct('id', 1L, 'name', name, 'screen_name', name) user", "text", "'en' lang",
        )
        everything.append(posts)
        posts.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/posts")
        jobs.run_author_activity(spark, f"{tmp_dir}/posts", f"{tmp_dir}/out", f"{tmp_dir}/ck")[0].awaitTermination()
    whole = everything[0].unionByName(everything[1]).unionByName(everything[2])
    _same(jobs.read_windows(spark, f"{tmp_dir}/out/ranking"), feed.rank_authors(msg.window_scores(msg.author_texts(whole), "author")))
    second = spark.read.parquet(f"{tmp_dir}/out/ranking").where("batch_id = 1")
    assert second.select("window_start").distinct().count() == 30


def test_json_lines_feed(spark, feed_files, tmp_dir):
    base, _ = feed_files
    src = f"{tmp_dir}/feed_json"
    # JSON timestamps keep milliseconds unless a pattern says otherwise.
    feed.posts(spark, base).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(src)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    from troupe.streaming.messages import message_log

    jobs.write_batches(message_log(jobs.read_posts_stream(spark, src, fmt="json")), out, ckpt).awaitTermination()
    _same(jobs.read_batches(spark, out), feed.post_log(spark, base))


@pytest.mark.parametrize("build,name", [
    (feed.author_minute_counts_of, "author_minute_counts"),
    (feed.distinct_authors_of, "approx_distinct_authors_per_minute"),
    (feed.delay_percentiles_of, "arrival_delay_percentiles"),
    ("term_hits", "term_hits_per_minute"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_minute_streams_equal_batch(spark, feed_files, build, name):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 4)
    if build == "term_hits":
        from troupe.streaming.messages import load_keywords

        words = load_keywords(spark, base)

        def build(p):
            return feed.term_hits_of(p, words)

    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_minute_aggregate(spark, src, out, ckpt, build, max_files_per_trigger=1).awaitTermination()
    streamed = jobs.read_windows(spark, out, "minute_start")
    batch = getattr(feed, name)(spark, base)
    if name == "arrival_delay_percentiles":
        streamed, batch = streamed.select("minute_start", "rows"), batch.select("minute_start", "rows")
    _same(streamed, batch)


def test_changelog_snapshot_then_more_batches(spark, feed_files):
    base, chunks = feed_files
    src = feed_dir(spark, chunks, 2)
    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    jobs.run_author_posting_totals(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    snap = tempfile.mkdtemp(prefix="troupe-snap-") + "/totals"
    jobs.snapshot_changelog(spark, out, ["user_id"], snap)
    feed_dir(spark, chunks, 4, src)
    jobs.run_author_posting_totals(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    from_snapshot = jobs.read_latest(spark, out, ["user_id"], snapshot=snap)
    _same(from_snapshot, jobs.read_latest(spark, out, ["user_id"]))
    _same(from_snapshot, feed.author_posting_totals(spark, base))
