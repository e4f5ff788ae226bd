"""Text column expressions: tokens, normalized words, tags and keyword tests.

All are built-in Spark expressions, except the keyword tests: these pass Arrow batches to one
automaton that holds all keywords.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters other than the space U+0020 (every other character,
# tabs and line breaks included, belongs to tokens).
SPACE_TOKEN = "[^ ]+"
# '#' or '@' followed by the longest run of Unicode letters, decimal digits and '_'.
HASHTAG = r"#([\p{L}\p{Nd}_]+)"
MENTION = r"@([\p{L}\p{Nd}_]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: str | Column) -> Column:
    """Tokens split at every single space (U+0020), empty pieces dropped.

    Tabs, punctuation and case stay inside tokens. A null text gives a null array,
    which ``explode`` turns into no rows. The tokens are the maximal runs of characters
    other than U+0020, found in one regular-expression scan.
    """
    return F.regexp_extract_all(_col(text), F.lit(SPACE_TOKEN), 0)


# A word: within one white-space-free piece, the span from its first to its last Unicode
# letter or decimal digit (edge punctuation falls outside; inner punctuation stays).
NORMALIZED_WORD = r"(?U)[\p{L}\p{Nd}](?:\S*[\p{L}\p{Nd}])?"


def normalized_words(text: str | Column) -> Column:
    """Lower-cased words split at runs of Unicode white space, edge punctuation removed.

    Lower-casing uses full Unicode case mapping; inner punctuation such as an apostrophe
    stays; pieces with no letter or digit give no word. One regular-expression scan per
    line finds every word, so no per-piece function runs.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(NORMALIZED_WORD), 0)


def white_space_words(text: str | Column) -> Column:
    """Lower-cased pieces split at runs of Unicode white space; punctuation stays."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"(?U)\S+"), 0)


def hashtags(text: str | Column) -> Column:
    """Distinct lower-cased hashtags of a text, without '#'."""
    tags = F.regexp_extract_all(_col(text), F.lit(HASHTAG), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.lower(t)))


def mentions(text: str | Column) -> Column:
    """Distinct lower-cased handles mentioned in a text, without '@'."""
    handles = F.regexp_extract_all(_col(text), F.lit(MENTION), 1)
    return F.array_distinct(F.transform(handles, lambda h: F.lower(h)))


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text))


def normalize_keywords(terms: Iterable[str | None]) -> list[str]:
    """Keywords trimmed of edge white space and lower-cased; empty ones and repeats removed."""
    trimmed = (term.strip().lower() for term in terms if term is not None)
    return list(dict.fromkeys(term for term in trimmed if term))


@lru_cache(maxsize=4)
def _automaton(keywords: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword in keywords:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    return automaton


def matched_keywords(text: str | Column, keywords: Iterable[str]) -> Column:
    """The keywords (lower-cased) that the lower-cased text contains, each once, in order; null for a null text.

    One automaton finds all keywords in a single pass over a text, however many there are. The
    list travels with the plan, and each Python process builds the automaton once.
    """
    words = tuple(normalize_keywords(keywords))
    if not words:
        return F.array().cast("array<string>")

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        automaton = _automaton(words)
        hits = [None if t is None else sorted({word for _, word in automaton.iter(t)}) for t in texts.to_pylist()]
        return pa.array(hits, pa.list_(pa.string()))

    return found(F.lower(_col(text)))


def contains_any(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text holds at least one keyword; no keywords keeps every row."""
    words = normalize_keywords(keywords)
    return F.coalesce(F.size(matched_keywords(text, words)) > 0, F.lit(False)) if words else F.lit(True)


def contains_all(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text holds every keyword; no keywords keeps every row."""
    words = normalize_keywords(keywords)
    return F.coalesce(F.size(matched_keywords(text, words)) == len(words), F.lit(False)) if words else F.lit(True)
