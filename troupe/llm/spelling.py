"""Spelling variants: words one letter apart, found with sets of words kept as bits for each position and letter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troupe.llm.common import join_stored, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
MORE_FREQUENT = 2  # times as frequent as a word is its form, at least
GROUP_LETTERS = 1 << 14  # in the words compared with each other at once
QUERIES = 512  # words looked up together


def lower_ascii(word: str | Column) -> Column:
    """The word with only A to Z lower-cased."""
    word = F.col(word) if isinstance(word, str) else word
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def word_rows(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``word`` instead of the text: a row for each run of letters, with A to Z lower-cased. Null texts have none."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    runs = docs.select(*kept, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    return runs.withColumn("word", lower_ascii("word"))


class PositionIndex:
    """For each position and letter the words that have it there, one bit for each word."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        letters, self.codes = np.unique(codes, return_inverse=True)
        self.codes = self.codes.reshape(codes.shape)
        bit = np.arange(len(codes))
        self.sets = np.zeros((codes.shape[1] + 2, len(letters), (len(codes) + 63) // 64), dtype=np.uint64)
        word, at = np.nonzero(np.arange(codes.shape[1]) < lengths[:, None])
        np.bitwise_or.at(self.sets, (at, self.codes[word, at], word // 64), np.uint64(1) << (word % 64).astype(np.uint64))
        self.of_length = {}
        for length in np.unique(lengths):
            mark = np.zeros(self.sets.shape[2] * 64, dtype=np.uint8)
            mark[bit[lengths == length]] = 1
            self.of_length[int(length)] = np.packbits(mark, bitorder="little").view("<u8")

    def near(self, queries: np.ndarray, length: int, half: int) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Words one letter away from each query of this length, by their own length, and those that share its first ``half`` letters.

        All words are followed at once, letter by letter: those equal so far, and those one
        letter off, which have another letter, one less (read a position earlier) or one more.
        """
        equal = np.full((len(queries), self.sets.shape[2]), ~np.uint64(0))
        changed, shorter, longer, start = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal), equal
        for i in range(length):
            letter = self.codes[queries, i]
            here = self.sets[i, letter]
            changed = (changed & here) | (equal & ~here)
            shorter = (shorter & self.sets[i - 1, letter]) | equal
            longer = (longer | equal) & self.sets[i + 1, letter]
            equal = equal & here
            if i + 1 == half:
                start = equal
        return {length: changed, length - 1: shorter, length + 1: longer | equal}, start


def _near_in_group(key: tuple, group: pa.Table) -> pa.Table:
    """For each word of the group: how many near words it has there, and the most frequent of them.

    All words share a base length and are of it or one letter longer; two of the longer ones
    meet in the group of their own length. A near word shares the first or the last half, and
    counts in the group of the last one only if the first half differs.
    """
    base, side = key[0].as_py(), key[1].as_py()
    # A word of a shared half comes once for each slice that was dealt to this group.
    group = group.group_by(["word", "n"]).aggregate([("home", "any")]).rename_columns(["word", "n", "home"])
    group = group.sort_by([("n", "descending"), ("word", "ascending")])
    words, n = group["word"].to_pylist(), group["n"].to_numpy()
    home = np.flatnonzero(group["home"].to_numpy(zero_copy_only=False))
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(w.ljust(base + 1, "\0") for w in words).encode("utf-32-le"), dtype="<u4").reshape(len(words), base + 1)
    index = PositionIndex(codes, np.where(np.isin(np.arange(len(words)), home), lengths, 0))
    found = []
    for length in (base, base + 1):
        queries = np.flatnonzero(lengths == length)
        for at in range(0, len(queries), QUERIES):
            part = queries[at : at + QUERIES]
            near, start = index.near(part, length, base // 2)
            hits = np.zeros_like(start)
            for other in {base, 2 * base + 1 - length}:
                hits |= near[other] & index.of_length.get(other, np.uint64(0))
            hits &= start if side == "first" else ~start
            count = np.bitwise_count(hits).sum(axis=1)
            part, hits, count = part[count > 0], hits[count > 0], count[count > 0]
            lead = np.argmax(hits > 0, axis=1)
            bits = hits[np.arange(len(hits)), lead]
            best = lead * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            found.append(np.stack([part, count, best]).astype(np.int64))
    row, count, best = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    word = group["word"].combine_chunks()
    return pa.table({"word": word.take(row), "near": pa.array(count), "form": word.take(best), "form_n": pa.array(n[best])})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near_form, near_n`` for the words of (word, n) that have others one letter away.

    ``near_form`` is the most frequent of these others, by code points the first of equals.
    One changed letter leaves the first or the last half of a word as it is, so only words
    that share a half are compared. Groups hold about ``GROUP_LETTERS`` letters. The words of
    a half that many share are spread over several groups, and looked up in each.
    """
    length = F.length("word")
    bases = F.filter(F.array(length, length - 1), lambda b: b >= LEAST_LENGTH)
    keyed = vocabulary.select("word", "n", F.explode(bases).alias("base"))
    half = (F.col("base") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit("first").alias("side"), F.substr("word", F.lit(1), half).alias("half")),
        F.struct(F.lit("last").alias("side"), F.substr("word", length - half + 1).alias("half")),
    )
    keyed = keyed.select("word", "n", "base", F.inline(sides))
    room = F.greatest(F.lit(64), F.lit(GROUP_LETTERS) / F.col("base"))
    halves = keyed.groupBy("base", "side", "half").count()
    groups = stored(halves.groupBy("base", "side").agg(F.ceil(F.sum("count") / room).alias("groups")), "word-groups")
    hot = stored(halves.where(F.col("count") > room).withColumn("slices", F.ceil(F.col("count") / room)).drop("count"), "shared-halves")
    dealt = join_stored(join_stored(keyed, groups, ["base", "side"], "inner"), hot, ["base", "side", "half"], "left")
    slices = F.coalesce("slices", F.lit(1))
    dealt = dealt.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    dealt = dealt.select(
        "word", "n", "base", "side", (F.pmod(F.xxhash64("word"), slices) == F.col("slice")).alias("home"),
        F.pmod(F.xxhash64("half", "slice"), F.col("groups")).alias("part"),
    )
    found = dealt.groupBy("base", "side", "part").applyInArrow(_near_in_group, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form")))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("near_form"), (-F.col("best.order")).alias("near_n"))


def _roots(links: DataFrame) -> DataFrame:
    """The last word that the links (word, root) lead to. Each round doubles the steps taken."""
    while True:
        onward = stored(links.select(F.col("word").alias("root"), F.col("root").alias("_next")), "links")
        links = stored(join_stored(links, onward, ["root"], "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "roots")
        if links.where("_next is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_spellings(words: DataFrame, word: str = "word") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of a corpus, given one row for each occurrence.

    Counts words of ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences or more. Two are
    near if one inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is its most frequent near word (the first by code points of equals), if that is
    ``MORE_FREQUENT`` times as frequent or more, else null. ``root`` follows the forms to the
    last. Null words are left out; an empty table gives an empty one.
    """
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= LEAST_LENGTH)
    vocabulary = stored(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), "vocabulary")
    near = join_stored(vocabulary, stored(near_words(vocabulary), "near-words"), ["word"], "left")
    has_form = F.col("near_n") >= MORE_FREQUENT * F.col("n")
    formed = near.select(
        "word", F.when(has_form, F.col("near_form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near_n")).alias("form_n"),
    )
    formed = stored(formed, "word-forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    rooted = join_stored(formed, roots, ["word"], "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
