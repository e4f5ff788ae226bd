"""Likely misprints against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from tests.conftest import sf_dir
from troupe.plans.misprints import likely_misprints, misprints_of


def one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    places = [i for i in range(len(a)) if a[i] != b[i]]
    if len(places) == 2:
        i, j = places
        return j == i + 1 and a[i] == b[j] and a[j] == b[i]
    return len(places) == 1


def test_misprints_match_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé\U0001f600", k=draw.randint(1, 6))): draw.choice([1, 2, 5, 30, 31, 400]) for _ in range(500)}
    words["x" * 3_000], words["x" * 2_999] = 50, 1
    want = set()
    for word, n in words.items():
        near = [(-m, other) for other, m in words.items() if m >= 10 * n and one_slip(word, other)]
        if near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    counts = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in misprints_of(counts, 10).collect()} == want and len(want) > 50
    assert misprints_of(counts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        misprints_of(counts, 1)


def test_misprints_of_the_corpus(spark):
    found = likely_misprints(spark, sf_dir("sf0.001"), 20).collect()
    assert found and all(r.correction_n >= 20 * r.n and one_slip(r.word, r.correction) for r in found)
