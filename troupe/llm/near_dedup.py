"""Near duplicates: ProbMinHash sketches of word shingles, banding, and verification on the shingles themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from troupe.llm.common import filled, join_stored, read, stored
from troupe.llm.words import SMALL_CHUNK_BYTES, WordHasher, chunks, mixed, shingles
from troupe.operators.graph import min_label_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
ROWS = 7  # registers in a band; texts of similarity 0.8 meet in some band with probability 0.9995
BLOCK = 1024  # texts of a bucket compared in one block


def _uniform(key: np.ndarray, step: np.ndarray, use: int) -> np.ndarray:
    return mixed(key + step.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.uint64(use))


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Sketch weighted sets: two registers agree with the probability Jaccard similarity of their sets.

    Every shingle is a Poisson process whose rate is its weight; each of its arrivals falls
    into a random register, and a register keeps the shingle that arrives first. A text stops
    as soon as its time is up by which all registers have most likely been reached, and goes
    on only if one is still empty. Registers of texts without shingles stay 0.
    """
    rate = np.bincount(text, weight, minlength=texts)
    limit = registers * (np.log(registers) + 1) / np.maximum(rate, 1e-300)
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    step = np.zeros(len(text), dtype=np.int64)

    def wait(of: np.ndarray) -> np.ndarray:
        chance = ((_uniform(shingle[of], step[of], 1) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        return -np.log(chance) / weight[of]

    arrival = wait(np.arange(len(text)))
    open_ = np.arange(len(text))
    while len(open_):
        active = open_[arrival[open_] < limit[text[open_]]]
        while len(active):
            slot = text[active] * registers + (_uniform(shingle[active], step[active], 2) % np.uint64(registers)).astype(np.int64)
            order = np.argsort(-arrival[active], kind="stable")  # the earliest is written last
            slot, of = slot[order], active[order]
            better = arrival[of] < earliest[slot]
            slot, of = slot[better], of[better]
            earliest[slot], winner[slot] = arrival[of], shingle[of]
            step[active] += 1
            arrival[active] += wait(active)
            active = active[arrival[active] < limit[text[active]]]
        unfinished = np.isinf(earliest.reshape(texts, registers)).any(axis=1)
        limit[unfinished] *= 1.5
        open_ = open_[unfinished[text[open_]]]
    return winner.reshape(texts, registers)


def _sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    hasher = WordHasher()
    return [(*shingles(hasher, data, ends, SHINGLE_WORDS), len(ends)) for data, ends in chunks(texts, SMALL_CHUNK_BYTES)]


def _bands(registers: np.ndarray) -> np.ndarray:
    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for row in range(ROWS):
        band = mixed(band * np.uint64(31) + registers[:, row::ROWS])
    return band


def _sketched(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as ``id``, ``digest`` of the text, ``sketch`` (16 bits a register) and ``bands`` to meet in.

    The sketch gives every shingle the same weight, as the similarity of sets does. Texts that
    repeat shingles also get the bands of a sketch weighted by counts. For other texts both
    are the same, so all can meet in either.
    """

    @F.arrow_udf("struct<sketch:binary,bands:array<struct<band:int,bucket:long>>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sketches, sizes, numbers, buckets = [], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
        for text, shingle, count, n in _sets(texts):
            registers = prob_minhash(text, shingle, np.ones(len(text)), n, BANDS * ROWS)
            repeats = np.bincount(text, count > 1, minlength=n) > 0
            own, weighted = repeats[text], registers.copy()
            if own.any():
                place = np.cumsum(repeats) - 1
                weighted[repeats] = prob_minhash(place[text[own]], shingle[own], 1 + np.log(count[own]), repeats.sum(), BANDS * ROWS)
            plain, further = _bands(registers), _bands(weighted)
            met = np.concatenate([np.ones_like(plain, bool), further != plain], axis=1) & (np.bincount(text, minlength=n) > 0)[:, None]
            sizes.append(met.sum(axis=1))
            numbers.append(np.tile(np.arange(BANDS, dtype=np.int32), (n, 2))[met])
            buckets.append(np.concatenate([plain, further], axis=1)[met])
            sketches += [r.tobytes() for r in registers.astype(np.uint16)]
        bands = pa.StructArray.from_arrays([pa.array(np.concatenate(numbers)), pa.array(np.concatenate(buckets).view(np.int64))], ["band", "bucket"])
        ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return pa.StructArray.from_arrays([pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(ends, bands)], ["sketch", "bands"])

    return docs.select("id", F.sha2("text", 256).alias("digest"), sketch("text").alias("s")).select("id", "digest", "s.*")


@F.arrow_udf(T.BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text, as sorted 64-bit numbers."""
    found = []
    for text, shingle, _, n in _sets(texts):
        cuts = np.searchsorted(text, np.arange(n + 1))
        found += [shingle[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.array(found, pa.binary())


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two arrays of distinct numbers; 0 if both are empty."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two shingle sets."""
    sets = ((np.frombuffer(x.as_buffer(), np.uint64) for x in pair) for pair in zip(left, right, strict=True))
    return pa.array([jaccard(*pair) for pair in sets], pa.float64())


def _compare(bucket: pa.Table) -> pa.Table:
    """Links that join different components within a bucket, or between two parts of a large one.

    A pair is looked at in the first band that its texts share, and verified if its sketches
    come within five standard errors of the least similarity. Once two components are joined,
    their other pairs need no look.
    """
    ids, component = bucket["id"].to_numpy(), bucket["component"].to_numpy().copy()
    part, band = bucket["part"].to_numpy(), bucket["band"][0].as_py()
    crossing = bucket["low"][0].as_py() != bucket["high"][0].as_py()
    sketches = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint16).reshape(len(ids), -1)
    sets = [np.frombuffer(b, np.uint64) for b in bucket["shingles"].to_pylist()]
    least = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
    links = []
    for i in range(len(ids) - 1):
        others = np.flatnonzero((component[i + 1 :] != component[i]) & (not crossing or part[i + 1 :] != part[i])) + i + 1
        same = sketches[others] == sketches[i]
        alike = same.mean(axis=1)
        near = np.argsort(-alike)[: (alike >= least).sum()]
        earlier = same[near].reshape(len(near), BANDS, ROWS)[:, :band].all(axis=2).any(axis=1)
        for j in others[near[~earlier]]:
            if component[i] != component[j] and jaccard(sets[i], sets[j]) >= SIMILARITY:
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    left, right = zip(*links, strict=True) if links else ((), ())
    return pa.table({"id": pa.array(left, pa.int64()), "other": pa.array(right, pa.int64())})


def _components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id: the smallest id that it is connected with."""
    ends = links.select(F.col("other").alias("centre"), "id").union(links.select(F.col("other").alias("centre"), F.col("other").alias("id")))
    return min_label_components(ends, "centre", "id")


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, class_id`` for every id: texts connected by similarity share the smallest id among them.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of 0.8
    or more. A text of fewer words is one shingle. Equal texts share a class, also those
    without words. Null texts count as empty. Ids should be unique; rows without one are left out.

    Equal texts are represented by one of them from the start. The others meet in buckets,
    one for each band of their sketches. First every text is compared with the smallest id of
    its buckets, which joins most groups with one comparison for each member. Only texts of
    one bucket that are still apart are then compared with each other, in blocks of bounded
    size, and nothing but links leaves a block.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), filled(text).alias("text")).where("id is not null")
    sketches = stored(_sketched(texts), "sketches")
    copies = stored(sketches.groupBy("digest").agg(F.min("id").alias("first")), "texts")
    members = stored(join_stored(sketches.select("id", "digest"), copies, ["digest"], "inner").select("id", "first"), "members")
    firsts = copies.select(F.col("first").alias("id"))

    met = join_stored(sketches.drop("digest"), stored(firsts, "firsts"), ["id"], "left_semi")
    met = met.select("id", F.inline("bands"))
    shared = met.groupBy("band", "bucket").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(join_stored(met, stored(shared, "buckets"), ["band", "bucket"], "inner"), "meetings")
    active = stored(buckets.select("id").distinct(), "active")
    sets = stored(join_stored(texts, active, ["id"], "left_semi").select("id", shingle_set("text").alias("shingles")), "shingles")

    pairs = buckets.where("id != other").select("id", "other").distinct()
    compared = pairs.join(sets, "id").join(sets.select(F.col("id").alias("other"), F.col("shingles").alias("_others")), "other")
    links = stored(compared.where(similarity("shingles", "_others") >= SIMILARITY).select("id", "other"), "links")
    joined = stored(_components(links), "components")

    placed = join_stored(buckets.where("n > 2"), joined, ["id"], "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("band", "bucket").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a != _b")
    rest = join_stored(placed, stored(apart.select("band", "bucket"), "apart"), ["band", "bucket"], "left_semi")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = rest.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("_with", F.explode(F.sequence(F.lit(0), parts - 1)))
    rest = rest.select("id", "band", "bucket", "component", "part", F.least("part", "_with").alias("low"), F.greatest("part", "_with").alias("high"))
    rest = rest.join(sketches.select("id", "sketch"), "id").join(sets, "id")
    more = stored(rest.groupBy("band", "bucket", "low", "high").applyInArrow(_compare, "id long, other long"), "more-links")

    classes = stored(_components(links.union(more)) if more.count() else joined, "classes")
    found = join_stored(members, classes.select(F.col("id").alias("first"), "component"), ["first"], "left")
    return found.select(F.col("id").alias(doc_id), F.coalesce("component", "first").alias("class_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to, named by its smallest id."""
    return near_duplicate_classes(read(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; rows without an id stay."""
    classes = near_duplicate_classes(docs, text, doc_id)
    dropped = stored(classes.where(F.col(doc_id) != F.col("class_id")).select(doc_id), "near-copies")
    return join_stored(docs, dropped, [doc_id], "left_anti")
