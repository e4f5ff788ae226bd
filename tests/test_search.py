"""Concordance, search index and title mentions against plain loops."""

from __future__ import annotations

import collections
import re

import pytest

from tests.conftest import sf_dir
from troupe.plans import concordance
from troupe.sources.tables import read_table

WORD = re.compile(r"[^\W_](?:\S*[^\W_])?")


def words(text):
    return WORD.findall(text.lower()) if text else []


@pytest.mark.parametrize("width, chunk_lines", [(5, 4096), (5, 2), (3, 16)])
def test_concordance_across_chunks(spark, monkeypatch, width, chunk_lines):
    monkeypatch.setattr(concordance, "CHUNK_LINES", chunk_lines)
    base = sf_dir("sf0.001")
    books = collections.defaultdict(list)
    for line in sorted(read_table(spark, base, "book_lines").collect(), key=lambda r: r.line_id):
        books[line.book_id] += [(line.line_id, k, t) for k, t in enumerate(re.findall(r"\S+", line.value or ""))]
    want = set()
    for book, tokens in books.items():
        text = [t for _, _, t in tokens]
        for i, (line, k, token) in enumerate(tokens):
            if words(token):
                want.add((words(token)[0], book, line, k, " ".join(text[max(0, i - width) : i]), " ".join(text[i + 1 : i + 1 + width])))
    found = [tuple(r) for r in concordance.concordance(spark, base, width).collect()]
    assert len(found) == len(want) and set(found) == want


def test_concordance_shuffles_lines_once_and_uncut(spark):
    found = concordance.concordance(spark, sf_dir("sf0.001"))
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    assert "regexp_extract_all" not in re.search("REPARTITION_BY_COL.*FileScan", plan, re.DOTALL).group()


def test_more_lines_are_cut_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(concordance, "CHUNK_LINES", 2)
    lines = read_table(spark, sf_dir("sf0.001"), "book_lines")
    found = concordance.concordance_of(lines, 5, at_most=3_200)
    assert found.rdd.getNumPartitions() == 100


def test_concordance_of_odd_lines(spark, monkeypatch):
    monkeypatch.setattr(concordance, "CHUNK_LINES", 4)
    # Made up for the test: lines without text, book or number, and one line that comes twice.
    rows = [
        (1, "a", "One"), (2, "a", None), (3, "a", ""), (5, "a", " \t "), (9, "a", "two\u2003--"), (9, "b", "alone"),
        (10, "a", "three"), (10, "a", "three"), (17, "a", "four"), (18, None, "lost"), (None, "a", "lost"),
    ]
    found = concordance.concordance_of(spark.createDataFrame(rows, "line_id long, book_id string, value string"), 3)
    assert sorted(map(tuple, found.collect())) == [
        ("alone", "b", 9, 0, "", ""),
        ("four", "a", 17, 0, "-- three three", ""),
        ("one", "a", 1, 0, "", "two -- three"),
        ("three", "a", 10, 0, "One two --", "three four"),
        ("three", "a", 10, 0, "two -- three", "four"),
        ("two", "a", 9, 0, "One", "-- three three"),
    ]


def all_works(spark, base):
    films = {("film", r.work_id): (r.name, r.storyline) for r in read_table(spark, base, "films").collect()}
    return films | {("series", r.work_id): (r.name, None) for r in read_table(spark, base, "series").collect()}
