"""Languages of documents, several in one if need be: a mixture of character n-gram models fitted to each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from troupe.llm.common import filled, read, stored
from troupe.llm.words import chunks

TRAINING_DOCS = 20_000  # labelled documents of each language used at most, chosen by hash
BUCKETS_LOG2 = 17  # n-grams are told apart by a hash of so many bits
WEIGHT = 0.4  # of one n-gram; those of a word overlap
MOST_EVIDENCE = 8.0  # by which a single word can speak for one language against another, in log units
STEPS = 8  # of expectation-maximisation, each time a language joins the set
PENALTY = 2.0  # for each language of a text, times the logarithm of its number of words
NO_LANGUAGE = "und"

LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def word_grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, where those of each word begin, and how many words each text has.

    A word is a run of ASCII letters and other bytes from 128 up. Its n-grams are the runs of
    up to four bytes that end at any of its letters or behind it, from the space before it on.
    """
    spaced = np.insert(data, ends, 32)  # a space after each text
    ends = ends + np.arange(1, len(ends) + 1)
    letter = LETTER[spaced]
    padded = np.append(np.zeros(3, dtype=np.uint32), np.where(letter, spaced, 0).astype(np.uint32))
    code, *shifted = (padded[3 - k : len(padded) - k] for k in range(4))
    inside = shifted[0] > 0
    gram = code | (shifted[0] << np.uint32(8))
    inside_two = inside & (shifted[1] > 0)
    gram |= np.where(inside, shifted[1], 0).astype(np.uint32) << np.uint32(16)
    gram |= np.where(inside_two, shifted[2], 0).astype(np.uint32) << np.uint32(24)
    used = letter | inside
    starts = np.flatnonzero(letter & ~inside)
    places = np.cumsum(used) - used
    hashes = (gram[used] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS_LOG2)
    return hashes, places[starts], np.diff(np.searchsorted(starts, ends), prepend=0)


def _per_text(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sums over the words of each text."""
    return np.add.reduceat(values, np.cumsum(words) - words, axis=0) if len(words) else values


def mixture(fit: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Share of each language in each text, given every word's log-likelihood in every language.

    Starts from the one language that fits best, and adds the language that raises the
    likelihood most for as long as that exceeds the penalty; after each step the shares are
    fitted anew by expectation-maximisation. ``words`` counts the words of each text, at least one.
    """
    shares = np.zeros((len(words), fit.shape[1]), dtype=np.float32)
    texts = np.arange(len(words))
    shares[texts, np.argmax(_per_text(fit, words), axis=1)] = 1
    likely = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -MOST_EVIDENCE))
    while len(texts):
        now = shares[texts]
        ratio = likely / (np.repeat(now, words, axis=0) * likely).sum(axis=1, keepdims=True)
        # The likelihood is concave in the share of one more language: without a gain at the start there is none at all.
        open_ = ((_per_text(ratio, words) > words[:, None]) & (now == 0)).any(axis=1)
        inside = np.repeat(open_, words)
        texts, words, now, likely, ratio = texts[open_], words[open_], now[open_], likely[inside], ratio[inside]
        joining = np.full_like(now, 0.1)
        for _ in range(STEPS):
            part = np.repeat(joining, words, axis=0)
            joining = _per_text(part * ratio / (1 + part * (ratio - 1)), words) / words[:, None]
        gain = _per_text(np.log1p(np.repeat(joining, words, axis=0) * (ratio - 1)), words)
        best = np.argmax(np.where(now > 0, -np.inf, gain), axis=1)
        rows = np.arange(len(texts))
        better = gain[rows, best] > PENALTY * np.log(words + 1)
        share = joining[rows, best, None]
        now *= 1 - share
        now[rows, best] = share[:, 0]
        inside = np.repeat(better, words)
        texts, words, now, likely = texts[better], words[better], now[better], likely[inside]
        for _ in range(STEPS):
            part = np.repeat(now, words, axis=0) * likely
            now = _per_text(part / part.sum(axis=1, keepdims=True), words) / words[:, None]
        shares[texts] = now
    return shares


class LanguageModel:
    """Log-frequency of every n-gram in every language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.weights = (WEIGHT * np.log(smooth / smooth.sum(axis=1, keepdims=True))).astype(np.float32)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each language in each text; all zero where a text has no word."""
        found = [np.zeros((0, len(self.languages)))]
        for data, ends in chunks(pc.utf8_lower(texts)):
            grams, first, words = word_grams(data, ends)
            part = np.zeros((len(ends), len(self.languages)))
            if len(first):
                fit = np.stack([np.add.reduceat(w[grams], first) for w in self.weights], axis=1)
                part[words > 0] = mixture(fit, words[words > 0])
            found.append(part)
        return np.concatenate(found)


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Count the n-grams of each language; None if no row has both a language and a text.

    Rows with a null text or language are left out. Of each language about ``TRAINING_DOCS``
    rows are used at most, chosen by a hash of the text. The model holds one number for each
    language and n-gram hash, whatever the size of the input.
    """
    known = docs.select(F.col(lang).alias("_lang"), F.col(text).alias("_text")).dropna()
    sizes = {r["_lang"]: r["count"] for r in known.groupBy("_lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    limits = F.create_map(*[F.lit(x) for k in languages for x in (k, int(min(1.0, TRAINING_DOCS / sizes[k]) * (1 << 20)))])
    sample = known.where(F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) < limits[F.col("_lang")])

    def count(batches):
        counts = np.zeros((len(languages), 1 << BUCKETS_LOG2), dtype=np.int64)
        for batch in batches:
            for k, language in enumerate(languages):
                texts = batch.column("_text").filter(pc.equal(batch.column("_lang"), language))
                for data, ends in chunks(pc.utf8_lower(texts)):
                    counts[k] += np.bincount(word_grams(data, ends)[0], minlength=1 << BUCKETS_LOG2)
        k, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(gram), pa.array(counts[k, gram])], names=["k", "gram", "n"])

    counted = sample.mapInArrow(count, "k long, gram long, n long").groupBy("k", "gram").agg(F.sum("n").alias("n"))
    table = stored(counted, "language-grams").toArrow()
    counts = np.zeros((len(languages), 1 << BUCKETS_LOG2))
    counts[table["k"].to_numpy(), table["gram"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``languages``, an array of (lang, share) by falling share; a column of that name is replaced.

    The array is empty for a text that is null or has no letter, and for every text if there
    is no model. The shares of a text are those of its words, and sum to 1.
    """
    kind = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())]))
    if model is None:
        return docs.withColumn("languages", F.array().cast(kind))

    @F.arrow_udf(kind)
    def named(texts: pa.Array) -> pa.Array:
        shares = model.shares(texts)
        order = np.argsort(-shares, axis=1, kind="stable")  # of equal shares the first language by name
        shares = np.take_along_axis(shares, order, axis=1)
        held = shares > 0
        names = pa.array(model.languages, pa.string()).take(pa.array(order[held]))
        pairs = pa.StructArray.from_arrays([names, pa.array(shares[held], pa.float64())], names=["lang", "share"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held.sum(axis=1))), pa.int32()), pairs)

    lettered = filled(text).rlike(r"\p{L}")
    return docs.withColumn("languages", F.when(lettered, named(F.when(lettered, F.col(text)))).otherwise(F.array().cast(kind)))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language with the largest share, and that share. A quarter of the ids is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    first = F.get("languages", F.lit(0))
    return found.select(
        "doc_id", held_out.alias("held_out"),
        F.coalesce(first["lang"], F.lit(NO_LANGUAGE)).alias("lang_pred"), F.coalesce(first["share"], F.lit(0.0)).alias("score"),
    )
