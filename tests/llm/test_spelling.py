"""Spelling variants against a plain version that tries every change of a letter."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from troupe.llm import spelling


def expected(words):
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: set() for w in counts}
    for a, b in itertools.combinations(sorted(counts, key=len), 2):
        if len(a) == len(b):
            one = sum(x != y for x, y in zip(a, b)) == 1
        else:
            one = len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))
        if one:
            near[a].add(b)
            near[b].add(a)
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return {w: (f, root(w), counts[w], len(near[w]), f and counts[f]) for w, f in forms.items()}


@pytest.mark.parametrize("letters", [1 << 14, 1 << 9])
def test_variants_match_every_change_of_a_letter(spark, monkeypatch, letters):
    # Made up for the test: words of few letters, a first half that most of them share, very long words, and nulls.
    monkeypatch.setattr(spelling, "GROUP_LETTERS", letters)  # the smaller one spreads shared halves over several groups
    rand = random.Random(3)
    kinds = {"".join(rand.choices("abé", k=rand.randint(4, 7))) for _ in range(500)}
    kinds |= {"aaa" + "".join(rand.choices("abcd", k=rand.randint(3, 4))) for _ in range(300)}
    kinds |= {"z" * 3000, "z" * 2999, "z" * 1500 + "y" + "z" * 1499}
    words = [w for w in sorted(kinds) for _ in range(rand.choice([1, 3, 3, 4, 7, 15, 40]))] + [None] * 5
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(table).collect()}
    want = expected(words)
    assert found == want and sum(f[0] != f[1] and f[0] is not None for f in want.values()) > 10


def test_near_words_count_once_when_slices_of_a_shared_half_meet(spark, monkeypatch):
    # Made up for the test: 1,500 words with the same first half, in more slices than fall into groups of their own.
    monkeypatch.setattr(spelling, "GROUP_LETTERS", 1 << 9)
    kinds = ["ab" + "".join(letters) for letters in itertools.product("abcdefghijkl", repeat=3)][:1500]
    words = [w for i, w in enumerate(kinds) for _ in range(3 + i * 7 % 11)]
    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == expected(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Äb CD-cd É9x", "own"), (2, None, "own"), (3, "", "own")], "doc_id int, text string, word string")
    assert [tuple(r) for r in spelling.word_rows(docs).collect()] == [(1, "Äb"), (1, "cd"), (1, "cd"), (1, "É"), (1, "x")]
    assert spelling.group_spellings(docs.limit(0)).count() == 0
