"""Fill-in-the-middle training texts, cut between words by bit operations on eight bytes at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from troupe.llm.common import filled, read
from troupe.llm.words import chunks

SEED = "42"
TRANSFORMED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
MARKERS = "<[PSM]>"  # prefix, suffix and middle follow these
OUTPUTS = ["units", "form", "prefix_chars", "middle_chars", "output"]

ONES = np.uint64(0x0101010101010101)
HIGH = ONES << np.uint64(7)
BLOCK = 1 << 16  # eight-byte words marked together


def _bits(n: int) -> np.uint64:
    return ONES * np.uint64(n)


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of the controls 9 to 13."""
    low = words & ~HIGH
    control = (low + _bits(128 - 9)) & ~(low + _bits(128 - 14))
    blank = ~((low ^ _bits(32)) + _bits(127))
    return (control | blank) & ~words & HIGH


class UnitIndex:
    """Finds units and characters in texts by rank and select over one marked bit for each byte.

    A unit is a word with the white space before it; white space at the end of a text is a
    unit of its own. So a unit ends where a word is followed by white space, and at the end
    of every text.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        padded = np.full((len(data) // 8 + 2) * 8, 32, dtype=np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        self.units, self.chars = np.zeros_like(words), np.zeros_like(words)
        for at in range(0, len(words), BLOCK):
            block = words[at : at + BLOCK + 1]
            space = _spaces(block)
            after = space >> np.uint64(8)
            after[:-1] |= space[1:] << np.uint64(56)
            self.units[at : at + BLOCK] = (~space & after & HIGH)[:BLOCK]
            self.chars[at : at + BLOCK] = (~(block & ~(block << np.uint64(1))) & HIGH)[:BLOCK]
        self.units.view(np.uint8)[ends[np.diff(ends, prepend=0) > 0] - 1] = 128
        self.units_before = np.append(0, np.cumsum(np.bitwise_count(self.units), dtype=np.int64))
        self.chars_before = np.append(0, np.cumsum(np.bitwise_count(self.chars), dtype=np.int64))

    @staticmethod
    def _rank(marks: np.ndarray, before: np.ndarray, byte: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (byte % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return before[byte // 8] + np.bitwise_count(marks[byte // 8] & below)

    def units_to(self, byte: np.ndarray) -> np.ndarray:
        """How many units end before each byte."""
        return self._rank(self.units, self.units_before, byte)

    def chars_to(self, byte: np.ndarray) -> np.ndarray:
        """How many characters start before each byte."""
        return self._rank(self.chars, self.chars_before, byte)

    def end_of(self, unit: np.ndarray) -> np.ndarray:
        """The byte after each unit, counted from 1 over all texts; 0 for unit 0."""
        word = np.maximum(np.searchsorted(self.units_before, unit) - 1, 0)
        within = (unit - self.units_before[word]).astype(np.uint64)
        up_to = (self.units[word] >> np.uint64(7)) * ONES  # each byte: marks up to and including it
        reached = np.bitwise_count(((up_to | HIGH) - within * ONES) & HIGH)
        return np.where(unit > 0, word * 8 + 9 - reached, 0)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("units", "prefix", "middle")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the characters of its prefix and middle, given two random numbers."""
    found, first = [np.zeros((0, 3), dtype=np.int64)], 0
    drawn = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    for data, ends in chunks(texts):
        index, begins = UnitIndex(data, ends), np.append(0, ends[:-1])
        before = index.units_to(begins)
        units = index.units_to(ends) - before
        cuts = np.sort(drawn[:, first : first + len(ends)] % (units + 1), axis=0)
        places = np.where(cuts > 0, index.end_of(before + cuts), begins)
        prefix, middle = np.diff([index.chars_to(p) for p in (begins, *places)], axis=0)
        found.append(np.stack([units, prefix, middle], axis=1))
        first += len(ends)
    columns = np.concatenate(found).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["units", "prefix", "middle"])


def fill_in_middle(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: str = SEED,
    transformed_percent: int = TRANSFORMED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``docs`` with the columns ``OUTPUTS``; input columns of these names are replaced.

    A text is cut at two random places between its ``units`` into prefix, middle and suffix.
    ``output`` holds the parts behind ``<P>``, ``<M>`` and ``<S>``: prefix, suffix, middle in
    the ``form`` psm, or suffix, prefix, middle in spm. Texts that are empty or hold a marker,
    and those not chosen, stay ``plain``, with null part lengths. A null text counts as empty.

    Everything random follows from ``seed`` and the id, so rows that repeat an id and text are
    cut alike, and a repeated task gives the same rows. A null id draws as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), filled(F.col(doc_id).cast("string"))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    content = filled(text)
    plain = (content == "") | content.rlike(MARKERS) | (draw[2] % 100 >= transformed_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.withColumns({"_cuts": _cuts(content, draw[0], draw[1]), "_form": form})
    before, within = F.col("_cuts.prefix"), F.col("_cuts.middle")
    prefix, middle = F.substr(content, F.lit(1), before), F.substr(content, before + 1, within)
    suffix = F.substr(content, before + within + 1)
    changed = F.col("_form") != "plain"
    output = (
        F.when(~changed, content)
        .when(F.col("_form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
    )
    made = [F.col("_cuts.units"), F.col("_form"), F.when(changed, before), F.when(changed, within), output]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in OUTPUTS]
    return cut.select(*kept, *[c.alias(name) for name, c in zip(OUTPUTS, made)])


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    return (
        F.when(form == "psm", F.regexp_replace(output, "(?s)^<P>(.*)<S>(.*)<M>(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, "(?s)^<S>(.*)<P>(.*)<M>(.*)$", "$2$3$1"))
        .otherwise(output)
    )


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its units, form and cuts, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
