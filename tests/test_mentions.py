"""Influence and replies: a dense solution, a plain loop over all messages, and a stream in parts."""

from __future__ import annotations

import collections
import re
import tempfile

import numpy as np
import pytest

from tests.conftest import feed_dir, sf_dir
from troupe import cli
from troupe.operators.influence import page_rank
from troupe.plans import mentions
from troupe.sources.tables import POSTS, read_table
from troupe.streaming.replies import read_replies, run_mention_replies

HANDLE = re.compile(r"@(\w+)")


def solved(links):
    nodes = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in set(links):
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(nodes))
    rank = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, rank))


@pytest.mark.parametrize(
    "links",
    [
        [("a", "b"), ("b", "a"), ("c", "a")],  # goes to and fro forever
        [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")],  # ends in a node without links
        [(f"n{i}", "hub") for i in range(50)] + [("hub", "n1"), ("x", "y")],
    ],
)
def test_page_rank_equals_the_dense_solution(spark, links):
    found = page_rank(spark.createDataFrame(links, "a string, b string"), "a", "b", tolerance=1e-4)
    rank = {r.node: r["rank"] for r in found.collect()}
    assert rank == pytest.approx(solved(links), rel=1e-4)


def test_influence_of_accounts(spark):
    base = sf_dir("sf0.001")
    links = {
        (r.user.screen_name.lower(), h.lower())
        for r in read_table(spark, base, "posts").collect() if r.text and r.user.screen_name
        for h in HANDLE.findall(r.text) if h.lower() != r.user.screen_name.lower()
    }
    found = mentions.mention_influence(spark, base).collect()
    assert {r.handle: r.influence for r in found} == pytest.approx(solved(links), rel=1e-4)
    assert {r.handle: r.mentioned_by for r in found} == {n: sum(b == n for _, b in links) for n in solved(links)}


def expected_replies(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r.received_at):
        first.setdefault(r.msg_id, r)
    events = [
        (r.user.screen_name.lower(), h, r.created_at, r.msg_id)
        for r in first.values() if r.text and r.user.screen_name
        for h in {x.lower() for x in HANDLE.findall(r.text)} - {r.user.screen_name.lower()}
    ]
    sent = collections.defaultdict(list)
    for a, h, at, i in events:
        sent[a, h].append((at, i))
    found = {}
    for a, h, at, i in events:
        reply = min((e for e in sent[h, a] if e[0] > at), default=None)
        if reply:
            found[i, h] = (reply[1], (reply[0] - at).total_seconds())
    return found


def as_found(df):
    rows = df.collect()
    found = {(r.msg_id, r.handle): (r.reply_id, r.reply_seconds) for r in rows}
    assert len(found) == len(rows)
    return found


def test_replies_equal_a_plain_loop(spark):
    rows = read_table(spark, sf_dir("sf0.01"), "posts").collect()
    want = expected_replies(rows)
    assert want and as_found(mentions.mention_replies(spark, sf_dir("sf0.01"))) == want


def test_replies_from_the_command_line_in_two_runs(spark, feed_files):
    base, chunks = feed_files
    source, output = feed_dir(spark, chunks, 2), tempfile.mkdtemp(prefix="troupe-out-")
    call = ["mention_replies", "--input", source, "--output", output]
    cli.main(call)
    feed_dir(spark, chunks, 4, source)
    cli.main(call)
    assert as_found(read_replies(spark, output)) == as_found(mentions.mention_replies(spark, base))


def test_a_late_message_becomes_the_earlier_answer(spark):
    # Made up for the test: two accounts mention each other often, and one answer arrives two hours late.
    import datetime as dt

    start, rows = dt.datetime(2026, 3, 2), []
    for i in range(40):
        name, other = ("Ann", "BOB") if i % 3 else ("Bob", "ann")
        rows.append((i, start + dt.timedelta(seconds=37 * i), start + dt.timedelta(seconds=37 * i + 1), (1, None, name), f"@{other} hi", None))
    late = (99, start + dt.timedelta(seconds=38), start + dt.timedelta(hours=2), (2, None, "bob"), "so, @ANN!", None)
    source, output = tempfile.mkdtemp(prefix="troupe-src-"), tempfile.mkdtemp(prefix="troupe-out-")
    for part in (rows, [late, rows[3]]):
        spark.createDataFrame(part, POSTS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POSTS).parquet(source)
        run_mention_replies(stream, output, f"{output}/_checkpoint").awaitTermination()
    found = as_found(read_replies(spark, output))
    assert found == expected_replies(spark.createDataFrame([*rows, late], POSTS).collect())
    assert found[1, "bob"] == (99, 1.0)
