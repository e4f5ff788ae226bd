"""Message-feed results against DuckDB where it states them, else against brute force in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from tests.conftest import assert_same_as_sql, duck, sf_dir
from troupe.plans import feed
from troupe.streaming import messages

ORACLE_CASES = [
    (feed.late_post_report, feed.LATE_POST_REPORT_SQL),
    (feed.author_minute_counts, feed.AUTHOR_MINUTE_COUNTS_SQL),
    (feed.author_posting_totals, feed.AUTHOR_POSTING_TOTALS_SQL),
    (feed.new_authors_per_minute, feed.NEW_AUTHORS_PER_MINUTE_SQL),
    (feed.approx_distinct_authors_per_minute, feed.APPROX_DISTINCT_AUTHORS_PER_MINUTE_SQL),
    (feed.deduplicated_posts, feed.DEDUPLICATED_POSTS_SQL),
    (feed.author_sessions, feed.AUTHOR_SESSIONS_SQL),
    (feed.redelivery_report, feed.REDELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, scale, query, sql):
    base = sf_dir(scale)
    assert_same_as_sql(query(spark, base), base, sql)


def _posts(base: str) -> pd.DataFrame:
    df = duck(
        base,
        'SELECT msg_id, epoch_us(created_at) AS t, epoch_us(received_at) AS r, "user".id AS uid, '
        '"user".name AS author, text FROM posts',
    )
    return df.astype(object).where(df.notna(), None)


def _us(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return ts.value // 1000


def _brute_windows(base: str, key: str, length_s: int, slide_s: int):
    rows = _posts(base)
    out: dict[tuple, list] = defaultdict(list)
    for m in rows.itertuples(index=False):
        if m.text is None or (key == "author" and m.author is None):
            continue
        k = m.author if key == "author" else m.uid
        slide, length = slide_s * 1_000_000, length_s * 1_000_000
        last = (m.t // slide) * slide
        start = last
        while start > m.t - length:
            out[(start, k)].append((m.t, m.msg_id, m.r, m.text.lower()))
            start -= slide
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_text_chars_counts_and_ranks(spark, scale):
    base = sf_dir(scale)
    want = _brute_windows(base, "author", 30, 2)
    texts = {(_us(r.window_start), r.author): r.text for r in feed.author_window_text(spark, base).collect()}
    assert len(texts) == len(want)
    for key, items in want.items():
        assert texts[key] == " ".join(x[3] for x in sorted(items))
    ranked = feed.author_activity(spark, base).collect()
    assert len(ranked) == len(want)
    by_window = defaultdict(list)
    for r in ranked:
        key = (_us(r.window_start), r.author)
        assert r.score == len(texts[key])
        assert _us(r.window_end) - _us(r.window_start) == 30_000_000
        by_window[key[0]].append(r)
    for rows in by_window.values():
        order = sorted(rows, key=lambda r: (-r.score, r.author))
        assert [r.rank for r in order] == list(range(1, len(rows) + 1))
    counts = {(_us(r.window_start), r.author): r.n for r in feed.author_window_message_count(spark, base).collect()}
    assert counts == {k: len(v) for k, v in want.items()}
    top = feed.window_top_authors(spark, base).collect()
    assert {(_us(r.window_start), r.rank, r.author) for r in top} == {
        (key[0], r.rank, r.author) for key_rows in by_window.values() for r in key_rows if r.rank <= 10
        for key in [(_us(r.window_start), r.author)]
    }


def test_account_and_tumbling_windows(spark):
    base = sf_dir("sf0.01")
    want = _brute_windows(base, "user_id", 30, 2)
    got = {(_us(r.window_start), r.user_id): r.score for r in feed.account_activity(spark, base).collect()}
    assert got == {k: sum(len(x[3]) for x in v) + len(v) - 1 for k, v in want.items()}
    tumbling = _brute_windows(base, "author", 30, 30)
    got_t = {(_us(r.window_start), r.author): (r.score, r.n) for r in feed.tumbling_author_chars(spark, base).collect()}
    assert got_t == {k: (sum(len(x[3]) for x in v) + len(v) - 1, len(v)) for k, v in tumbling.items()}


def test_more_messages_are_ranked_by_more_tasks(spark, tmp_path, monkeypatch):
    # Made up for the test: 40 accounts with a message each second.
    made = spark.range(4_000).selectExpr(
        "id AS msg_id", "timestamp_seconds(id div 40) AS created_at", "timestamp_seconds(id) AS received_at",
        "named_struct('id', id % 40, 'name', 'a') AS user", "repeat('x', int(id % 7)) AS text", "'en' AS lang",
    )
    made.write.parquet(f"{tmp_path}/posts.parquet")
    want = sorted(feed.account_activity(spark, str(tmp_path)).collect())
    monkeypatch.setattr(messages, "TASK_ROWS", 1_000)
    found = feed.account_activity(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 60 and sorted(found.collect()) == want


@pytest.mark.parametrize("key", ["author", "user_id"])
def test_scores_do_not_depend_on_how_windows_are_dealt_out(spark, monkeypatch, key):
    # Made up for the test: times on both sides of 1970 and far off, repeated messages, missing names, ids and texts.
    posts = spark.range(600).selectExpr(
        "id div 2 AS msg_id", "timestamp_millis((id div 2) * 1700 - 200000 + if(id % 50 = 0, 90000000000000, 0)) AS created_at",
        "timestamp_seconds(id) AS received_at", "named_struct('id', nullif(id % 5, 3), 'name', nullif(char(97 + id % 4), 'b')) AS user",
        "nullif(repeat('x', int(id % 7)), 'xx') AS text",
    )
    texts = messages.author_texts(posts, key)
    want = sorted(messages.window_scores(texts, key).collect(), key=str)
    for task_rows in (messages.TASK_ROWS, 1_000):
        monkeypatch.setattr(messages, "TASK_ROWS", task_rows)
        found = messages.window_scores(texts, key, at_most=600)
        assert sorted(found.drop("_place").collect(), key=str) == want


def test_tags_mentions_and_words(spark):
    base = sf_dir("sf0.01")
    rows = _posts(base)
    tag_re = regex.compile(r"#([\p{L}\p{Nd}_]+)")
    mention_re = regex.compile(r"@([\p{L}\p{Nd}_]+)")
    tag_counts: Counter = Counter()
    mention_n: Counter = Counter()
    words: Counter = Counter()
    for m in rows.itertuples(index=False):
        if m.text is None:
            continue
        window = (m.t // 300_000_000) * 300_000_000
        for tag in {t.lower() for t in tag_re.findall(m.text)}:
            tag_counts[(window, tag)] += 1
        for handle in {h.lower() for h in mention_re.findall(m.text)}:
            mention_n[(m.uid, handle)] += 1
        for w in regex.split(r"[\p{White_Space}]+", m.text.lower()):
            if w:
                words[w] += 1
    got_m = {(r.user_id, r.handle): r.n for r in feed.mention_counts(spark, base).collect()}
    assert got_m == dict(mention_n)
    got_w = {r.word: r.n for r in feed.stream_word_counts(spark, base).collect()}
    assert got_w == dict(words)
    per_window = defaultdict(list)
    for (w, tag), n in tag_counts.items():
        per_window[w].append((-n, tag))
    want_top = {(w, i + 1, tag) for w, items in per_window.items() for i, (_, tag) in enumerate(sorted(items)[:10])}
    got_top = {(_us(r.window_start), r.rank, r.tag) for r in feed.hashtag_trends(spark, base).collect()}
    assert got_top == want_top


def test_keyword_filters_and_term_hits(spark):
    base = sf_dir("sf0.01")
    rows = _posts(base)
    terms = duck(base, "SELECT term, list_name FROM track_terms")
    keys = {t.strip().lower() for t in terms.term if t.strip()}
    launch = {t.strip().lower() for t, l in zip(terms.term, terms.list_name) if l == "launch" and t.strip()}
    any_ids = Counter(m.msg_id for m in rows.itertuples() if m.text and any(k in m.text.lower() for k in keys))
    all_ids = Counter(m.msg_id for m in rows.itertuples() if m.text and all(k in m.text.lower() for k in launch))
    assert Counter(r.msg_id for r in feed.tracked_posts(spark, base).collect()) == any_ids
    assert Counter(r.msg_id for r in feed.posts_matching_all_terms(spark, base).collect()) == all_ids
    hits: Counter = Counter()
    for m in rows.itertuples():
        if m.text:
            for k in keys:
                if k in m.text.lower():
                    hits[((m.t // 60_000_000) * 60_000_000, k)] += 1
    got = {(_us(r.minute_start), r.term): r.hits for r in feed.term_hits_per_minute(spark, base).collect()}
    assert got == dict(hits)


def test_delay_percentiles_rank_bounds(spark):
    base = sf_dir("sf0.01")
    rows = _posts(base)
    per_minute = defaultdict(list)
    for m in rows.itertuples():
        per_minute[(m.t // 60_000_000) * 60_000_000].append((m.r - m.t) / 1e6)
    got = feed.arrival_delay_percentiles(spark, base).collect()
    assert len(got) == len(per_minute)
    for r in got:
        delays = sorted(per_minute[_us(r.minute_start)])
        n = len(delays)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - v) < 1e-9]
            assert ranks, (v, q)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_post_log_keeps_every_row(spark):
    base = sf_dir("sf0.01")
    log = feed.post_log(spark, base)
    assert log.columns == ["msg_id", "ts", "author", "text"]
    assert log.count() == len(_posts(base))


def test_window_texts_shuffle_messages_once(spark):
    # Made up for the test: one author's messages, a second apart, over several stretches of windows.
    rows = [(i, f"2024-01-01 00:{i // 60:02}:{i % 60:02}", f"m{i}") for i in range(400)]
    texts = spark.createDataFrame(rows, "msg_id long, at string, text string").selectExpr(
        "timestamp(at) AS created_at", "msg_id", "timestamp(at) AS received_at", "'a' AS author", "text"
    )
    windows = messages.window_texts(texts)
    start = 1_704_067_200
    found = {int(r.s): r.text for r in windows.selectExpr("unix_seconds(window_start) AS s", "text").collect()}
    assert found == {start + w: " ".join(f"m{i}" for i in range(max(0, w), min(400, w + 30))) for w in range(-28, 400, 2)}
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Repartition" not in plan
