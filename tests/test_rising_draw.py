"""Rising words and the prize draw against plain loops, and as streams that are restarted."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import feed_dir
from troupe.cli import main
from troupe.functions.text import contains_all, contains_any, matched_keywords, normalized_words
from troupe.streaming import draw, messages, rising


def test_many_keywords_match_a_plain_search(spark):
    pick = random.Random(7)
    terms = ["".join(pick.choices("abc é", k=pick.randint(3, 9))) for _ in range(50_000)] + [" Launch ", "", None]
    texts = ["".join(pick.choices("abcABC É", k=40)) for _ in range(30)] + ["the LAUNCH", "", None]
    words = {t.strip().lower() for t in terms if t and t.strip()}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", matched_keywords("text", terms).alias("found"))
    for text, found in rows.collect():
        assert found == (None if text is None else sorted(w for w in words if w in text.lower()))
    few = spark.createDataFrame([("A b",), ("b",), (None,)], "text string")
    tests = few.select(contains_any("text", ["a", "B"]), contains_all("text", ["a", "B", "b "]), contains_all("text", [" "]))
    assert [tuple(r) for r in tests.collect()] == [(True, True, True), (True, False, True), (False, False, True)]


def test_rising_words_match_a_plain_loop(spark, feed_files):
    base, chunks = feed_files
    posts = spark.read.parquet(f"{base}/posts.parquet")
    first = {}
    columns = posts.select("msg_id", F.unix_micros("received_at").alias("at"), F.unix_seconds("created_at").alias("s"), "text", normalized_words("text").alias("w"))
    for r in columns.collect():
        if r.msg_id not in first or r.at < first[r.msg_id].at:
            first[r.msg_id] = r
    messages_in, holding = collections.Counter(), collections.defaultdict(collections.Counter)
    for r in first.values():
        if r.text is not None:
            messages_in[r.s // 300] += 1
            holding[r.s // 300].update(set(r.w))
    want = {}
    for slot, total in messages_in.items():
        past = sum(messages_in[slot - k] for k in range(1, 13))
        if past:
            rises = []
            for word, n in holding[slot].items():
                expected = total * (sum(holding[slot - k][word] for k in range(1, 13)) / past)
                rises.append((-(n - expected) / math.sqrt(expected + 1), word, n))
            want |= {(slot * 300, rank): row for rank, row in enumerate(sorted(rises)[:10], 1)}

    out, ckpt = tempfile.mkdtemp(prefix="troupe-out-"), tempfile.mkdtemp(prefix="troupe-ck-")
    source = feed_dir(spark, chunks, 2)
    for upto in (2, 4):
        feed_dir(spark, chunks, upto, source)
        for query in rising.run_rising_words(spark, source, out, ckpt, max_files_per_trigger=1):
            query.awaitTermination()
    for found in (rising.rising_words(spark, base), rising.read_rising_words(spark, out)):
        rows = found.withColumn("s", F.unix_seconds("window_start")).collect()
        assert len(rows) == len(want) > 0
        for r in rows:
            rise, word, n = want[r.s, r["rank"]]
            assert (r.word, r.n) == (word, n) and r.rise == pytest.approx(-rise)


def test_prize_draw_can_be_checked(spark, feed_files):
    base, chunks = feed_files
    keywords = messages.load_keywords(spark, base, "launch")
    first = {}
    for r in spark.read.parquet(f"{base}/posts.parquet").select("msg_id", "created_at", "text", "user.id").collect():
        if r.text is not None and r.id is not None and all(k in r.text.lower() for k in keywords):
            first[r.id] = min(first.get(r.id, (r.created_at, r.msg_id)), (r.created_at, r.msg_id))
    tickets = sorted((hashlib.sha256(f"1:{user}".encode()).hexdigest(), user) for user in first)
    want = {(place, user, ticket, first[user][1]) for place, (ticket, user) in enumerate(tickets, 1)}
    assert {tuple(r) for r in draw.prize_draw(spark, base).collect()} == want and want

    out, source = tempfile.mkdtemp(prefix="troupe-out-"), feed_dir(spark, chunks, 2)
    for upto in (2, 4):
        feed_dir(spark, chunks, upto, source)
        options = [part for k in keywords for part in ("--keyword", k)]
        assert main(["prize_draw", "--input", source, "--output", out, *options]) == 0
    assert {tuple(r) for r in spark.read.parquet(f"{out}/places").collect()} == want
