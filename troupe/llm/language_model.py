"""Log-likelihood of whole documents under a gated recurrent network with a class-factored output."""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, join_stored, read, stored
from troupe.llm.words import LOWER, SMALL_CHUNK_BYTES, WordHasher, chunks, parts

VOCABULARY = 2048  # words with weights of their own at least; their number grows with the root of all words
HEAD = 1 << 17  # most frequent words at least, whose counts every task holds; the counts of others are joined
HIDDEN = 24
WINDOW = 32
LESSON = 200  # words in a lesson for each of the vocabulary, so that its weights take less room than its text
LESSON_WORDS = 1 << 26  # in a lesson at most, apart from its last text
LANES = 512
LANE_WORDS = 5_000  # a lesson has a lane for each so many words, up to ``LANES``
RATE = 0.01
WARM_UP = 10  # windows until a lesson learns at full rate
PART_BYTES = 16 << 20  # of texts, scored together
OUTPUT_ROWS = 1 << 15  # words whose probabilities are taken together
CLASS_ROWS = 1 << 8  # words whose classes are judged together, so that the scores stay in a processor's cache
SAFE = 60.0  # scores up to here, of either sign, have exponentials that neither overflow nor vanish
UPDATED = 1 << 15  # weights changed at a time, for the same reason
BLOCK_ROWS = 1 << 14  # rows of weights averaged together
END = 0
END_HASH = np.int64(-1)


def _hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of whole texts: hashes of their words, A-Z in lower case, with an end after each text; and the lengths."""
    hasher = WordHasher()
    for data, ends in chunks(texts, SMALL_CHUNK_BYTES):
        words, starts, _ = hasher(LOWER[data], ends)
        stops = np.searchsorted(starts, ends)
        yield np.insert(words.view(np.int64), stops, END_HASH), np.diff(stops, prepend=0) + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` over all rows of ``text``, with an end for every text.

    Tasks count their own words first, so a frequent word costs one row for each batch.
    """

    def count(batches):
        for batch in batches:
            found = [words for words, _ in _hashes(batch["text"])]
            words, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(times.astype(np.int64))], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _chosen(given: np.ndarray, weights: np.ndarray, own: np.ndarray, safe: bool, slopes: tuple | None, back: np.ndarray) -> np.ndarray:
    """Log of the softmax of ``weights @ given`` at place ``own``, for each column of ``given``.

    The last column of ``weights`` has the biases. With ``slopes`` (of weights, of biases), adds to them
    and to ``back``, which has those of ``given``. The exponentials themselves are never divided by their
    sums: ``given`` and ``back`` are, since they hold far fewer numbers.
    """
    scores = given.T @ weights.T
    if not safe:
        scores -= scores.max(axis=1, keepdims=True)
    flat, at = scores.reshape(-1), np.arange(0, scores.size, len(weights))
    at += own
    logs = flat[at]
    np.exp(scores, out=scores)
    total = scores @ np.ones(len(weights), scores.dtype)
    if slopes is not None:
        flat[at] -= total
        scale = -1 / total
        slope = scores.T @ (given * scale).T
        slopes[0][:] += slope[:, :-1]
        slopes[1][:] += slope[:, -1]
        change = (scores @ weights[:, :-1]).T
        change *= scale
        back += change
    logs -= np.log(total)
    return logs


def vocabulary_size(words: int) -> int:
    """How many words get weights of their own, after counting ``words`` in all."""
    return max(VOCABULARY, 2 * isqrt(words))


def _spans(running: np.ndarray, words: int) -> Iterator[tuple[int, int]]:
    """Cut steps, of which each reads a word in ``running`` lanes, into runs of about ``words`` words."""
    run = (np.cumsum(running) - running) // words
    cuts = np.append(np.flatnonzero(np.diff(run, prepend=-1)), len(running)).tolist()
    yield from zip(cuts, cuts[1:])


class Network:
    """Gated recurrent units over words; the output first picks a class of words, then a word in it.

    It starts at the word frequencies, which the output biases hold, and learns what the words
    before change about them. Places from ``other`` on stand for words outside the vocabulary:
    as a next word they are one class, as a word read before they share ``shared`` input rows.
    """

    def __init__(self, frequencies: np.ndarray):
        """``frequencies``: of the end, the other words of the vocabulary, and all words outside it."""
        random = np.random.default_rng(0)
        self.other = len(frequencies) - 1
        self.shared = self.other // 4
        frequencies = np.maximum(frequencies, 0.5)
        share = np.log(frequencies / frequencies.sum()).astype(np.float32)
        # Classes of equal sums of root frequencies: frequent words are in small ones.
        reach = np.cumsum(np.sqrt(frequencies[:-1]))
        own = np.unique((reach / reach[-1] * isqrt(self.other)).astype(np.int64), return_inverse=True)[1]
        self.word_class = np.append(own, own[-1] + 1).astype(np.uint16)  # short numbers are sorted much faster
        self.class_start = np.searchsorted(own, np.arange(own[-1] + 2))
        classes = self.word_class[-1] + 1
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "input": small(self.other + self.shared, 3 * HIDDEN),
            "hidden": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, classes) * 0,
            "class_bias": np.log(np.bincount(self.word_class, np.exp(share), classes)).astype(np.float32),
            "word": small(self.other, HIDDEN) * 0,
            "word_bias": share[:-1].copy(),
        }

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one word in each lane; a state has a row for each unit and a column for each lane."""
        given, kept = self.weights["input"][word].T.copy(), self.weights["hidden"].T @ state
        gates, new, kept_new = given[: 2 * HIDDEN], given[2 * HIDDEN :], kept[2 * HIDDEN :]
        gates += kept[: 2 * HIDDEN]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new += reset * kept_new
        np.tanh(new, out=new)
        after = state - new
        after *= update
        after += new
        return after, (word, state, update, reset, new, kept_new)

    def output(self, states: np.ndarray, words: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word after its state; with ``slopes``, adds to them and returns those of the states."""
        w, of = self.weights, self.word_class[np.minimum(words, self.other)]
        order = np.argsort(of, kind="stable")  # rows of one class lie together from here on
        words, of = words[order], of[order]
        given = np.ones((HIDDEN + 1, len(states)), states.dtype)  # the last row stands for the biases
        np.take(states.T, order, axis=1, out=given[:HIDDEN], mode="clip")
        by_class, by_word = np.column_stack([w["class"].T, w["class_bias"]]), np.column_stack([w["word"], w["word_bias"]])
        reach = np.abs(given).max(initial=0)
        safe_class, safe_word = (reach * (np.abs(x) @ np.ones(HIDDEN + 1, x.dtype)).max() < SAFE for x in (by_class, by_word))
        scores, back, slope = np.empty(len(states), states.dtype), np.zeros_like(given[:HIDDEN]), None
        for a in range(0, len(states), CLASS_ROWS):
            rows = slice(a, a + CLASS_ROWS)
            if slopes is not None:
                slope = slopes["class"].T, slopes["class_bias"]
            scores[rows] = _chosen(given[:, rows], by_class, of[rows], safe_class, slope, back[:, rows])
        cuts, starts = np.searchsorted(of, np.arange(len(self.class_start))), self.class_start
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(starts) > 1)):  # a word alone in its class is certain
            rows, members = slice(cuts[k], cuts[k + 1]), slice(starts[k], starts[k + 1])
            if slopes is not None:
                slope = slopes["word"][members], slopes["word_bias"][members]
            scores[rows] += _chosen(given[:, rows], by_word[members], words[rows] - members.start, safe_word, slope, back[:, rows])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return scores[place], None if slopes is None else np.take(back, place, axis=1).T

    def train(self, words: np.ndarray, lengths: np.ndarray, begun: float = 0.0, share: float = 1.0) -> None:
        """One pass of truncated backpropagation over whole texts, laid end to end in parallel lanes.

        The pass is ``share`` of all training, of which ``begun`` lies behind; the rate falls in
        the second half. Every word is predicted once. Lanes end with a text, so their lengths
        differ; where few are left, a window counts as much less as it has fewer words.
        """
        lanes = min(LANES, ceil(len(words) / LANE_WORDS))
        starts = np.cumsum(lengths) - lengths
        first = starts[np.unique(starts * lanes // len(words), return_index=True)[1]]
        sizes = np.diff(np.append(first, len(words)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        state, past = np.zeros((HIDDEN, len(first)), np.float32), 0
        room = np.empty((12, HIDDEN, len(first) * WINDOW), np.float32)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        for turn, start in enumerate(range(0, len(running), WINDOW), 1):
            seen, states, targets = [], [], []
            for t in range(start, min(start + WINDOW, len(running))):
                n = running[t]
                before = words[first[:n] + t - 1] if t else np.full(n, END)
                state, step = self.step(state[:, :n] * (before != END), before)  # a new text starts afresh
                seen.append(step)
                states.append(state)
                targets.append(words[first[:n] + t])
            slopes = {k: np.zeros_like(v) for k, v in self.weights.items() if k != "input"}
            _, back = self.output(np.concatenate(states, axis=1).T, np.concatenate(targets), slopes)
            read_, slopes["input"] = self._backward(seen, back.T, slopes, room[:, :, : len(back)])
            rate = RATE * min(1.0, turn / WARM_UP, 2 * (1 - begun - share * past / len(words))) * len(back) / (len(first) * WINDOW)
            past += len(back)
            unit = 0.1 / np.sqrt(1 - 0.99**turn).item()  # moments are sums here, and become means by factors
            for k, (mean, square) in moments.items():
                size = UPDATED // slopes[k][0].size + 1
                for at in range(0, len(slopes[k]), size):
                    slope, rows = slopes[k][at : at + size], slice(at, at + size)
                    if k == "input":
                        rows = read_[rows]
                    slope /= len(back)
                    average, spread = mean[rows], square[rows]  # copies for the input rows, else the moments themselves
                    average *= 0.9
                    average += slope
                    slope *= slope
                    spread *= 0.99
                    spread += slope
                    if k == "input":
                        mean[rows], square[rows] = average, spread
                    np.sqrt(spread, out=slope)
                    slope += 1e-8 / unit
                    np.divide(average, slope, out=slope)
                    slope *= rate * 0.1 / (1 - 0.9**turn) / unit
                    self.weights[k][rows] += slope

    def _backward(self, steps: list[tuple], slope: np.ndarray, slopes: dict, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Adds to the slopes of ``hidden``; returns the input rows that were read, and their slopes.

        ``slope`` has those of the states after all steps, and is added to.
        Work on all steps at once happens in ``room``, since new memory costs more than the work.
        """
        ends = np.cumsum([len(step[0]) for step in steps])
        word, *rest = zip(*steps, strict=True)
        word = np.concatenate(word)
        state, update, reset, new, kept = (np.concatenate(x, axis=1, out=out) for x, out in zip(rest, room))
        inner, factors, through = room[5], room[6:9], room[9:]
        flat = through.reshape(3 * HIDDEN, -1)  # the same numbers, by row of weights
        of_update, of_reset, of_new = factors
        np.subtract(1, update, out=of_update)
        np.multiply(new, new, out=inner)
        np.subtract(1, inner, out=inner)
        inner *= of_update
        of_update *= update
        of_update *= np.subtract(state, new, out=new)
        np.multiply(inner, reset, out=of_new)
        np.multiply(of_new, kept, out=of_reset)
        of_reset *= np.subtract(1, reset, out=reset)
        going_on, hidden, later = word != END, self.weights["hidden"], slope[:, :0]
        for t in range(len(steps) - 1, -1, -1):
            lanes = slice(ends[t] - len(steps[t][0]), ends[t])
            slope[:, lanes][:, : later.shape[1]] += later
            np.multiply(slope[:, lanes], factors[:, :, lanes], out=through[:, :, lanes])
            later = slope[:, lanes] * update[:, lanes]
            later += hidden @ flat[:, lanes]
            later *= going_on[lanes]
        slopes["hidden"] += state @ flat.T
        np.multiply(slope, inner, out=through[2])
        rows, at = np.unique(word, return_inverse=True)
        found = np.empty((len(rows), 3 * HIDDEN), np.float32)
        for k, values in enumerate(flat):
            found[:, k] = np.bincount(at, values, len(rows))
        return rows, found

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, read from start to end; states pass from window to window."""
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state, total = np.zeros((HIDDEN, len(lengths)), np.float32), np.zeros(len(lengths))
        for start, stop in _spans(running, OUTPUT_ROWS):
            states, targets, lanes = [], [], []
            for t in range(start, stop):
                n = running[t]
                before = words[first[:n] + t - 1] if t else np.full(n, END)
                state = self.step(state[:, :n], before)[0]
                states.append(state)
                targets.append(words[first[:n] + t])
                lanes.append(np.arange(n))
            scores = self.output(np.concatenate(states, axis=1).T, np.concatenate(targets))[0]
            total += np.bincount(np.concatenate(lanes), scores, minlength=len(total))
        result = np.empty(len(lengths))
        result[order] = total / np.log(10)
        return result


def train_together(network: Network, lessons: DataFrame, rounds: int) -> None:
    """Train on every row of ``lessons`` (round, texts, words), with one task for each lesson of a round.

    All lessons of a round start from the same weights, and their results are averaged before
    the next. An input row counts by how often a lesson has read it, so that words which few
    lessons hold are learned as fast as others. Tasks average the weights, too; only the
    result leaves them.
    """
    widths = {k: v[0].size for k, v in network.weights.items()}

    def averaged(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lesson", "ascending")])
        total = count = 0
        for values, counts in zip(block["values"], block["counts"], strict=True):
            counts = np.frombuffer(counts.as_buffer(), np.float32).astype(np.float64)
            total = total + np.frombuffer(values.as_buffer(), np.float32).reshape(len(counts), -1) * counts[:, None]
            count = count + counts
        mean = (total / count[:, None]).astype(np.float32)
        return pa.table({"name": block["name"][:1], "at": block["at"][:1], "values": pa.array([mean.tobytes()], pa.binary())})

    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lesson, lengths, words in (row.values() for batch in batches for row in batch.to_pylist()):
                words, lengths = np.frombuffer(words, np.int32), np.frombuffer(lengths, np.int64)
                own = copy.deepcopy(network)
                own.train(words, lengths, turn / rounds, 1 / rounds)
                for name, weights in own.weights.items():
                    counts = np.full(len(weights), len(words), np.float32)
                    if name == "input":
                        counts = np.bincount(words, minlength=len(weights)).astype(np.float32) + np.float32(1e-3)
                    for at in range(0, len(weights), BLOCK_ROWS):
                        rows = slice(at, at + BLOCK_ROWS)
                        values = [[lesson], [name], [at], [weights[rows].tobytes()], [counts[rows].tobytes()]]
                        yield pa.record_batch(values, names=["lesson", "name", "at", "values", "counts"])

        learned = lessons.where(F.col("round") == turn).select("lesson", "lengths", "words")
        learned = learned.mapInArrow(learn, "lesson long, name string, at long, values binary, counts binary")
        learned = learned.groupBy("name", "at").applyInArrow(averaged, "name string, at long, values binary").toArrow()
        for name, at, values in (row.values() for row in learned.to_pylist()):
            rows = np.frombuffer(values, np.float32).reshape(-1, widths[name])
            network.weights[name][at : at + len(rows)] = rows.reshape(network.weights[name][at : at + len(rows)].shape)


def score_documents(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words between white space with A-Z in lower case, and one end for each text;
    a null text has only its end. Rows that are not ``held_out`` are learned from. Scores are
    log10 probabilities of the whole text: ``base_score`` from smoothed word frequencies alone,
    ``score`` from the network. A null in ``held_out`` counts as false.

    The network learns from the whole text of every row that is not held out, in rounds of
    parallel lessons; the number of both, and its vocabulary, grow with the words counted.

    Words outside the network's vocabulary form one class, in which each has its smoothed share
    of all counts. The counts cover every row that may be learned from. Each task holds those
    of the most frequent words; the rare words of a document are joined with theirs, so no key
    of that join is frequent. Words are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), filled(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = rows.where(~F.col("held_out"))
    counts = stored(word_counts(known), "word-counts")
    total, distinct, texts = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == int(END_HASH), F.col("count"))), F.lit(0))
    ).first()
    size = vocabulary_size(total)
    head = counts.where(F.col("word") != int(END_HASH)).orderBy(F.desc("count"), "word").limit(max(HEAD, size)).toArrow()
    frequent = np.append(END_HASH, head["word"].to_numpy())
    times = np.append(texts, head["count"].to_numpy())
    place = np.arange(len(frequent))
    by_hash = np.argsort(frequent)
    frequent, times_, place = frequent[by_hash], times[by_hash], place[by_hash]
    outside = total - times[:size].sum()
    network = Network(np.append(np.resize(np.append(times[:size], np.zeros(size)), size), outside))

    def look_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word for the network, and its count, or -1 if it is not among the frequent ones."""
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        held = frequent[at] == words
        shared = size + (words.view(np.uint64) % np.uint64(network.shared)).astype(np.int64)
        return np.where(held & (place[at] < size), place[at], shared).astype(np.int32), np.where(held, times_[at], -1)

    n_lessons = ceil(total / min(LESSON * size, LESSON_WORDS))
    rounds = ceil(n_lessons**0.5)

    @F.arrow_udf("binary")
    def coded(texts: pa.Array) -> pa.Array:
        runs = ((look_up(words)[0], np.cumsum(lengths)[:-1]) for words, lengths in _hashes(texts))
        return pa.array([text.tobytes() for places, cuts in runs for text in np.split(places, cuts)], pa.binary())

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All texts of a task as one lesson, in an order that does not depend on how they arrived."""
        rows = [(lesson, text) for batch in batches for lesson, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        if rows:
            texts = sorted((text for _, text in rows), key=lambda text: (zlib.crc32(text), text))
            lengths = np.array([len(text) // 4 for text in texts], np.int64)
            yield pa.record_batch([[rows[0][0]], [lengths.tobytes()], [b"".join(texts)]], names=["lesson", "lengths", "words"])

    if n_lessons:
        lesson = F.pmod(F.xxhash64("_id", "text"), F.lit(n_lessons)).cast("int")
        lessons = known.select(lesson.alias("lesson"), coded("text").alias("words")).repartitionById(n_lessons, F.col("lesson"))
        lessons = lessons.mapInArrow(bound, "lesson long, lengths binary, words binary")
        lessons = stored(lessons.withColumn("round", F.col("lesson") % rounds), "lessons", "round")
        train_together(network, lessons, rounds)

    fields = "n long, n_known long, log_count double, log_other double, n_other long, network double, rare array<long>"

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(score_part, parts(texts, PART_BYTES))

    def score_part(texts: pa.Array) -> pa.Array:
        runs = [summed(*run) for run in _hashes(texts)]  # few numbers for each word stay in memory
        places, lengths, known, logs, log_other, other, n_rare, rare = map(np.concatenate, zip(*runs, strict=True))
        columns = [lengths, known, logs, log_other, other, network.score(places, lengths)]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.float64()]
        arrays = [pa.array(c, t, safe=False) for c, t in zip(columns, types, strict=True)]
        arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), pa.array(rare)))
        return pa.StructArray.from_arrays(arrays, [f.split()[0] for f in fields.split(", ")])

    def summed(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places of the words of some texts; sums for each text; and the words whose counts are joined later."""
        places, held = look_up(words)
        first = np.cumsum(lengths) - lengths
        rare, other = held < 0, places >= size
        logs = np.where(rare, 0.0, np.log10(np.maximum(held, 0) + 0.5))
        sums = [np.add.reduceat(x, first, dtype=t) for x, t in ((held > 0, int), (logs, float), (logs * other, float), (other, int), (rare, int))]
        return places, lengths, *sums, words[rare]

    found = rows.select("_id", "held_out", F.monotonically_increasing_id().alias("_row"), scored("text").alias("s"))
    found = stored(found.select("_id", "held_out", "_row", "s.*"), "scored")
    rare = found.select("_row", F.explode("rare").alias("word")).join(counts.hint("merge"), "word", "left")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    rare = stored(rare.groupBy("_row").agg(F.sum(log_count).alias("_logs"), F.count("count").alias("_known")), "rare-words")
    found = join_stored(found.drop("rare"), rare, ["_row"], "left").na.fill({"_logs": 0.0, "_known": 0})

    everything = float(np.log10(total + 0.5 * (distinct + 1)))
    others = float(np.log10(max(outside + 0.5 * (max(0, distinct - size) + 1), 0.5)))
    return found.select(
        F.col("_id").alias(doc_id),
        "held_out",
        F.col("n").alias("n_tokens"),
        (F.col("n_known") + F.col("_known")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_count") + F.col("_logs") - F.col("n") * everything).alias("base_score"),
        (F.col("network") + F.col("log_other") + F.col("_logs") - F.col("n_other") * others).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of the ids is held out from all learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read(spark, folder, "documents"), held_out)
