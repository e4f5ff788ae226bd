"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Each summary is computed per task and merged, so no task or driver ever holds the raw
column. Error bounds are stated per function.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troupe.session import ensure_checkpoint_dir


def distinct_estimate(col: str | Column, lg_nominal_entries: int = 16) -> Column:
    """Aggregate: number of distinct values from a Theta sketch.

    The sketch keeps every hash until it holds ``2**lg_nominal_entries`` of them, so the
    count is exact below that size; above it the relative standard error is about
    ``1 / sqrt(2**lg_nominal_entries)`` (0.4% at the default). Sketches merge across tasks.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nominal_entries))


def frequent_items(
    df: DataFrame, item: str, counters: int = 20000, out: str = "n_estimate"
) -> tuple[DataFrame, int]:
    """Misra-Gries summary of ``item``: (``item, n_estimate`` rows, total number of items).

    Every task counts its own items, keeps the ``counters`` largest and subtracts the
    next-largest count (a mergeable Misra-Gries summary); it also reports how many items
    it saw. The summaries are summed per item with a shuffle of at most ``counters`` rows
    per task, stored with ``checkpoint()`` (their size is bounded by ``counters`` times the
    number of tasks), and pruned once more the same way. Each estimate is a lower bound of
    the true count and falls short of it by at most ``total / (counters + 1)``; items
    missing from the result have true counts of at most that bound.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        pending: list[pd.Series] = []
        pending_rows = 0
        seen = 0

        def fold(counts: pd.Series, pending: list[pd.Series]) -> pd.Series:
            vc = pd.concat(pending, ignore_index=True).value_counts()
            merged = vc if counts.empty else pd.concat([counts, vc]).groupby(level=0, sort=False).sum()
            return _prune(merged, counters)

        for batch in batches:
            values = batch[item].dropna()
            seen += len(values)
            pending.append(values)
            pending_rows += len(values)
            if pending_rows >= 1_000_000:
                counts, pending, pending_rows = fold(counts, pending), [], 0
        if pending:
            counts = fold(counts, pending)
        if len(counts):
            yield pd.DataFrame({item: counts.index.astype(object), "_n": counts.values.astype("int64")})
        yield pd.DataFrame({item: [None], "_n": [seen]})

    ensure_checkpoint_dir(df.sparkSession)
    partial = df.select(item).mapInPandas(summarize, f"{item} string, _n long")
    merged = partial.groupBy(item).agg(F.sum("_n").alias("_n")).checkpoint()
    total = merged.where(F.col(item).isNull()).select(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    summary = merged.where(F.col(item).isNotNull())
    # Second prune: subtract the (counters + 1)-th largest merged count, keep positives.
    cutoff = summary.select("_n").orderBy(F.col("_n").desc()).offset(counters).limit(1).collect()
    threshold = cutoff[0][0] if cutoff else 0
    result = summary.select(item, (F.col("_n") - F.lit(threshold)).alias(out)).where(F.col(out) > 0)
    return result, int(total)


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    top = counts.nlargest(counters + 1)
    floor = top.iloc[-1]
    kept = top.iloc[:-1] - floor
    return kept[kept > 0]
