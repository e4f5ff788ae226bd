"""Likely misprints: rare words one slip of the pen away from a far more frequent word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.functions.text import normalized_words
from troupe.operators.aggregates import count_by_key
from troupe.plans.corpus import book_lines


def _places(last: Column) -> Column:
    """1 to ``last``; none if that is 0."""
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _key(kind: Column | str, word: Column) -> Column:
    return F.md5(F.concat(F.lit(kind) if isinstance(kind, str) else kind.cast("string"), F.lit(":"), word))


def _without(word: Column, k: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word)))


def _swapped(word: Column, k: Column) -> Column:
    pair = F.concat(F.substring(word, k + 1, F.lit(1)), F.substring(word, k, F.lit(1)))
    return F.concat(F.substring(word, F.lit(1), k - 1), pair, F.substring(word, k + 2, F.length(word)))


def misprints_of(counts: DataFrame, factor: int = 100) -> DataFrame:
    """``word, n, correction, correction_n`` for each of the words (``word, n``) with a likely correction.

    A slip inserts, deletes or replaces a code point, or swaps two neighbours. A correction is at
    least ``factor`` times as frequent; of several the most frequent is named, then the first.

    Words a slip apart share a key: the whole word, or what is left without one letter, with the
    place of that letter if it was replaced. Only the best correction of each key is kept before
    the join, so its rows grow with the letters of the words, not with the pairs among them. Keys
    are digests, which keeps them short for words of any length.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    word = F.col("word")
    places = _places(F.length(word))
    replaced = F.transform(places, lambda k: _key(k, _without(word, k)))

    sources = F.concat(F.array(_key("whole", word)), F.transform(places, lambda k: _key("cut", _without(word, k))), replaced)
    best = counts.where(F.col("n") >= factor).select(F.explode(sources).alias("_key"), F.struct((-F.col("n")).alias("n"), "word").alias("_best"))
    best = best.groupBy("_key").agg(F.min("_best").alias("_best"))

    targets = F.concat(
        F.transform(places, lambda k: _key("whole", _without(word, k))),
        F.transform(_places(F.length(word) - 1), lambda k: _key("whole", _swapped(word, k))),
        F.array(_key("cut", word)),
        replaced,
    )
    found = counts.select("word", "n", F.explode(targets).alias("_key")).join(best, "_key")
    found = found.where(-F.col("_best.n") >= factor * F.col("n")).groupBy("word", "n").agg(F.min("_best").alias("_best"))
    return found.select("word", "n", F.col("_best.word").alias("correction"), (-F.col("_best.n")).alias("correction_n"))


def likely_misprints(spark: SparkSession, base_dir: str, factor: int = 100) -> DataFrame:
    """Likely misprints of the book corpus. Words are lower-cased, without punctuation at their edges."""
    words = book_lines(spark, base_dir).select(F.explode(normalized_words("value")).alias("word"))
    return misprints_of(count_by_key(words, "word"), factor)
