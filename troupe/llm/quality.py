"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, join_stored, read, stored
from troupe.llm.words import SMALL_CHUNK_BYTES, WordHasher, chunks

TRAINING_DOCS = 6_000  # labelled documents used at most, chosen by hash
TRAINING_LINES = 200  # neighbouring lines that each of them gives
STEPS = 600
RATE = 0.1
SHRINK = 1e-4
GOOD_FROM = 0.7

# Bytes counted in each line, as shares of its length.
CLASSES = {
    "space": b" \t\r\x0b\x0c",
    "digit": b"0123456789",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stop": b".!?",
    "comma": b",;:",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
CODES = np.zeros(256, dtype=np.uint8)
for _k, _members in enumerate(CLASSES.values()):
    CODES[list(_members)] = _k + 1
OWN = len(CLASSES) + 4  # features of a line itself
SIZE = 3 * OWN + 3  # with those of its neighbours, the two ends of a document, and a constant


def line_features(data: np.ndarray, ends: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line of some texts, and how many lines each text has.

    A line is described by its shares of the byte classes, the share of words that repeat the
    word before, its mean word length, its length, and whether it is empty. The same features
    of the lines before and after follow, then marks for the two ends of the text. Every text
    has a line, be it an empty one.
    """
    stops = np.sort(np.concatenate([2 * np.flatnonzero(data == 10) + 1, 2 * ends]))  # odd: a line break
    is_break, stops = stops & 1, stops >> 1
    begins = np.concatenate([[0], (stops + is_break)[:-1]])
    last = np.flatnonzero(is_break == 0)
    length = (stops - begins).astype(np.float64)

    def inside(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(places, stops) - np.searchsorted(places, begins)

    hashes, starts, _ = hasher(data, ends)
    words = np.maximum(inside(starts), 1)
    repeats = starts[1:][hashes[1:] == hashes[:-1]]
    code = CODES[data]
    shares = [inside(np.flatnonzero(code == k + 1)) / np.maximum(length, 1) for k in range(len(CLASSES))]
    own = np.stack([*shares, inside(repeats) / words, np.minimum(length / words, 50) / 10, np.log1p(length) / 10, length == 0], axis=1)

    first = np.concatenate([[0], last[:-1] + 1])
    features = np.zeros((len(own), SIZE), dtype=np.float32)
    features[:, :OWN] = own
    features[1:, OWN : 2 * OWN] = own[:-1]
    features[:-1, 2 * OWN : 3 * OWN] = own[1:]
    features[first, OWN : 2 * OWN] = 0
    features[last, 2 * OWN : 3 * OWN] = 0
    features[first, -3] = features[last, -2] = features[:, -1] = 1
    return features, length, np.diff(last, prepend=-1)


class LineModel:
    """Chain of good and bad lines: a weight for each feature, and one for each pair of neighbouring labels."""

    def __init__(self):
        self.weights = np.zeros(SIZE)
        self.pairs = np.zeros((2, 2))

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many texts at once: P(good) of each line, and the expected label pairs."""
        good = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        fit = np.stack([1 - good, good], axis=1)
        step = np.exp(self.pairs)
        order = np.argsort(-lines, kind="stable")
        first = (np.cumsum(lines) - lines)[order]
        running = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")  # texts longer than t
        forward, backward = fit / 1.0, np.ones_like(fit)
        forward[first] /= forward[first].sum(axis=1, keepdims=True)
        for t in range(1, len(running)):
            at = first[: running[t]] + t
            reached = (forward[at - 1] @ step) * fit[at]
            forward[at] = reached / reached.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(running) - 1, 0, -1):
            at = first[: running[t]] + t
            onward = fit[at] * backward[at]
            pairs = forward[at - 1][:, :, None] * step * onward[:, None, :]
            expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            reached = onward @ step.T
            backward[at - 1] = reached / reached.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def fit(self, features: np.ndarray, lines: np.ndarray, good: np.ndarray) -> None:
        """Maximum likelihood, a little shrunk, by gradient steps (Adam). All lines carry their text's label."""
        label = np.repeat(good, lines)
        seen = np.diag([(lines - 1)[good == k].sum() for k in (0, 1)])
        size, state = SIZE + 4, np.zeros((2, SIZE + 4))
        for step in range(1, STEPS + 1):
            likely, expected = self.marginals(features, lines)
            slope = np.concatenate([(label - likely) @ features, (seen - expected).ravel()]) / len(label)
            slope -= SHRINK * np.concatenate([self.weights, self.pairs.ravel()])
            state = np.array([[0.9], [0.99]]) * state + np.array([[0.1], [0.01]]) * np.stack([slope, slope**2])
            move = RATE * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
            self.weights += move[:SIZE]
            self.pairs += move[SIZE:size].reshape(2, 2)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text in [0, 1]: the mean P(good) of its lines, weighted by their length."""
        hasher, scores = WordHasher(), [np.zeros(0)]
        for data, ends in chunks(texts, SMALL_CHUNK_BYTES):
            features, length, lines = line_features(data, ends, hasher)
            first = np.cumsum(lines) - lines
            weight = length + 1
            good = self.marginals(features, lines)[0]
            scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
        return np.clip(np.concatenate(scores), 0, 1)


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality") -> Column:
    """Learn from the labelled documents; returns the score of a text as a column over ``text``.

    ``labels`` has ``doc_id`` and 1 for good or 0 for bad; null labels are ignored. At most
    about ``TRAINING_DOCS`` documents of any length are used, chosen by a hash of their id. Each gives
    ``TRAINING_LINES`` neighbouring lines, or all if it has fewer, from a place chosen by the
    text's hash; scores always read whole texts. A null text counts as empty, which is one
    empty line. If the labels lack one
    of the two classes there is nothing to tell apart, and every text scores 1.
    """

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        hasher, found = WordHasher(), []
        for value in texts:
            data = np.frombuffer(value.as_buffer() or b"", dtype=np.uint8)
            lines = line_features(data, np.array([len(data)]), hasher)[0]
            first = zlib.crc32(data) % max(1, len(lines) - TRAINING_LINES + 1)
            found.append(lines[first : first + TRAINING_LINES].tobytes())
        return pa.array(found, pa.binary())

    labels = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).where("_id is not null and _label in (0, 1)")
    share = min(1.0, TRAINING_DOCS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = docs.select(F.col(doc_id).alias("_id"), filled(text).alias("_text"))
    sample = join_stored(known, stored(chosen, "labelled"), ["_id"], "inner").select("_label", described("_text").alias("_lines"))
    sample = sample.toArrow()
    good = sample["_label"].to_numpy().astype(np.int64)
    if len(np.unique(good)) < 2:
        return F.lit(1.0)
    texts = [np.frombuffer(b.as_buffer(), dtype=np.float32).reshape(-1, SIZE) for b in sample["_lines"]]
    model = LineModel()
    model.fit(np.concatenate(texts).astype(np.float64), np.array([len(t) for t in texts]), good)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score and prediction. A quarter of the ids is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = train_quality(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with a model learned from ``labels``."""
    return docs.where(train_quality(docs, labels) >= least)
