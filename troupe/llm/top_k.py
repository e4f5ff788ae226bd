"""Exact top-k search by inner product: every query is scored against every row, one term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from troupe.llm.common import read

ROWS = 1 << 13  # candidates scored together at least, and the length of a dense score array
MOST_ROWS = 1 << 15  # at most
BLOCKS = 64  # of candidates, until these have so many rows


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights by row and term; missing terms weigh 0."""
    ids = rows["id"].to_numpy()
    lists = rows["weights"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    dense = np.zeros((len(ids), lengths.max(initial=0)), dtype=np.int64)
    row = np.repeat(np.arange(len(ids)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    dense[row, term] = values
    order = np.argsort(ids, kind="stable")
    return ids[order], dense[order]


class Block:
    """Candidates by term: the rows that hold it and their weights; a term that all rows hold needs no row list."""

    def __init__(self, candidates: pa.Table):
        self.ids, weights = _matrix(candidates)
        self.postings: list[tuple[np.ndarray | slice, np.ndarray]] = []
        for column in weights.T:
            rows = np.flatnonzero(column)
            self.postings.append((slice(None), column.copy()) if len(rows) == len(column) else (rows, column[rows]))

    def best(self, queries: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
        """The ``k`` best (query id, candidate id, score) for each query, ties to smaller ids."""
        for query, terms in zip(*_matrix(queries), strict=True):
            scores = np.zeros(len(self.ids), dtype=np.int64)
            for term in np.flatnonzero(terms[: len(self.postings)]):
                rows, held = self.postings[term]
                scores[rows] += terms[term] * held
            others = np.flatnonzero(self.ids != query)
            scores = scores[others]
            if len(scores) > k:
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            else:
                near = np.arange(len(scores))
            best = near[np.argsort(-scores[near], kind="stable")[:k]]
            yield from ((query, self.ids[others[i]], scores[i]) for i in best)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, all of them if fewer.

    Both tables have ``id`` (long) and ``weights`` (array of whole numbers, one for each term;
    trailing zeros may be left out); rows with a null are ignored. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``. Ties go to the smaller id, and a candidate with the
    query's own id is left out. If several queries share an id, the one with the smallest
    weights counts.

    Candidates are dealt into blocks of bounded size, one for each task, and every query is
    sent to every block. A task holds its block, then reads the queries as they come: it adds
    the weighted postings of a query's terms into a dense array of scores and selects the
    best. Only those are then merged for each query. Nothing passes through the driver.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            first = batch.num_rows - batch["asked"].true_count  # candidates come before queries
            if first:
                held.append(batch.slice(0, first))
            if first < batch.num_rows and held:
                block = block or Block(pa.Table.from_batches(held))
                found = block.best(pa.Table.from_batches([batch.slice(first)]), k)
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    whole = F.col("id").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", lambda w: w.isNull())
    queries = queries.select("id", "weights").where(whole).groupBy("id").agg(F.min("weights").alias("weights"))
    rows = candidates.select("id", "weights").where(whole)
    total = rows.count()
    n = max(1, -(-total // min(MOST_ROWS, max(ROWS, total // BLOCKS))))
    dealt = rows.select(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n)).cast("int").alias("block"), F.lit(False).alias("asked"), "id", "weights")
    each = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block"), F.lit(True).alias("asked"), "id", "weights")
    blocks = dealt.union(each).repartitionById(n, F.col("block")).sortWithinPartitions("asked")
    found = blocks.select("asked", "id", "weights").mapInArrow(scored, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth vector id, by inner product of scaled components."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("weights"))
    return top_k(vectors.where("id % 50 = 0"), vectors, k=5).withColumnRenamed("id", "vec_id")
