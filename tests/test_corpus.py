"""Corpus jobs against DuckDB, laws of the counts, and invented edge lines."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.conftest import assert_same_as_sql, duck, sf_dir
from troupe.plans import corpus

ORACLE_CASES = [
    (corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL),
    (corpus.book_tokens, corpus.BOOK_TOKENS_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.word_frequencies_per_book, corpus.WORD_FREQUENCIES_PER_BOOK_SQL),
    (corpus.top_words_per_book, corpus.TOP_WORDS_PER_BOOK_SQL),
    (corpus.bigram_frequencies, corpus.BIGRAM_FREQUENCIES_SQL),
    (corpus.book_line_stats, corpus.BOOK_LINE_STATS_SQL),
    (corpus.approx_vocabulary_size, corpus.APPROX_VOCABULARY_SIZE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, scale, query, sql):
    base = sf_dir(scale)
    assert_same_as_sql(query(spark, base), base, sql)


def test_word_frequencies_order_and_edges(spark, tmp_dir):
    rows = [(1, "b", 1, "to be  to "), (2, "b", 2, "To be,"), (3, "b", 3, ""), (4, "b", 4, None), (5, "b", 5, "a\tb")]
    df = spark.createDataFrame(rows, "line_id long, book_id string, line_no int, value string")
    df.write.parquet(f"{tmp_dir}/book_lines.parquet")
    got = [tuple(r) for r in corpus.word_frequencies(spark, tmp_dir).collect()]
    assert got == [("to", 2), ("To", 1), ("a\tb", 1), ("be", 1), ("be,", 1)]


def test_word_counts_sum_to_tokens_and_ignore_partitioning(spark):
    base = sf_dir("sf0.01")
    lines = corpus.book_lines(spark, base)
    counts = corpus.word_counts(lines)
    again = corpus.word_counts(lines.repartition(13))
    assert counts.exceptAll(again).count() == 0 and again.exceptAll(counts).count() == 0
    total = corpus.book_tokens(spark, base).count()
    assert counts.agg(F.sum("n")).first()[0] == total


def test_normalized_words_laws(spark, tmp_dir):
    rows = [(1, "b", 1, "Hello,  WORLD!\tdon't"), (2, "b", 2, "hello world"), (3, "b", 3, "...")]
    spark.createDataFrame(rows, "line_id long, book_id string, line_no int, value string").write.parquet(
        f"{tmp_dir}/book_lines.parquet"
    )
    got = [tuple(r) for r in corpus.normalized_word_frequencies(spark, tmp_dir).collect()]
    assert got == [("hello", 2), ("world", 2), ("don't", 1)]


def _words(value: str) -> list[str]:
    out = []
    for piece in regex.split(r"[\p{White_Space}]+", value.lower()):
        w = regex.sub(r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$", "", piece)
        if w:
            out.append(w)
    return out


def test_normalized_words_against_brute_force(spark):
    base = sf_dir("sf0.01")
    lines = duck(base, "SELECT value FROM book_lines WHERE value IS NOT NULL").value
    want = Counter(w for v in lines for w in _words(v))
    got = {r.word: r.n for r in corpus.normalized_word_frequencies(spark, base).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_tfidf_against_brute_force(spark, scale):
    base = sf_dir(scale)
    got = {(r.book_id, r.word): r.tfidf for r in corpus.word_tfidf_per_book(spark, base).collect()}
    lines = duck(base, "SELECT book_id, value FROM book_lines WHERE value IS NOT NULL")
    per_book: dict[str, Counter] = {}
    for book, value in lines.itertuples(index=False):
        for w in _words(value):
            per_book.setdefault(book, Counter())[w] += 1
    n_books = len(per_book)
    df = Counter(w for c in per_book.values() for w in c)
    want = {}
    for book, c in per_book.items():
        total = sum(c.values())
        for w, n in c.items():
            want[(book, w)] = n / total * math.log(n_books / df[w])
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-12 for k in want)
    assert n_books == 1 or any(v > 0 for v in want.values())


def test_heavy_words_bounds(spark):
    base = sf_dir("sf0.01")
    exact = {r.word: r.n for r in corpus.word_counts(corpus.book_lines(spark, base)).collect()}
    total = sum(exact.values())
    share = 0.001
    for counters in (20000, 2000):
        got = {r.word: r.n_estimate for r in corpus.approx_heavy_words(spark, base, share, counters).collect()}
        for w, n in exact.items():
            if n >= share * total:
                assert w in got
        for w, est in got.items():
            assert exact[w] >= share * total / 2
            assert exact[w] - total / (counters + 1) <= est <= exact[w]
