"""Sorting, top-k and top-k per group with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(desc: Sequence[str], asc: Sequence[str] = ()) -> list[Column]:
    return [F.col(c).desc() for c in desc] + [F.col(c).asc() for c in asc]


def sort_desc(df: DataFrame, desc: Sequence[str], asc: Sequence[str] = ()) -> DataFrame:
    """Global sort by ``desc`` descending, ties by ``asc`` ascending (a range shuffle)."""
    return df.orderBy(*order_columns(desc, asc))


def top_k(
    df: DataFrame, k: int, desc: Sequence[str], asc: Sequence[str] = (), rank: str | None = "rank"
) -> DataFrame:
    """The first ``k`` rows in that order, duplicates kept, with a 1-based rank column.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own k best rows and
    only those reach the final merge, so no full sort or shuffle of the input happens.
    """
    best = df.orderBy(*order_columns(desc, asc)).limit(k)
    if rank is None:
        return best
    w = Window.orderBy(*order_columns(desc, asc))
    return best.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], k: int, desc: Sequence[str], asc: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group (row_number, so ranks have no gaps or ties).

    The filter on the rank lets Spark cut each group to k rows before the window's
    shuffle (a group limit), so large groups do not travel whole.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order_columns(desc, asc))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def rank_within(
    df: DataFrame, group: str | Sequence[str], desc: Sequence[str], asc: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Every row with its 1-based position within its group."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order_columns(desc, asc))
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def ranks_of(df: DataFrame, value: str) -> DataFrame:
    """``value, rank`` for each distinct 32-bit integer: 1 plus the number of rows of ``df`` with a larger one.

    Rows are counted by value first. The counts are then summed from the largest value down in
    two steps: over blocks of values by the upper half of their bits, and by the lower half
    within each block. So no task sorts more than 65,536 counts, and equal values share a rank.
    Null has none.
    """
    place = F.col(value).cast("long") + (1 << 31)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n")).withColumn("_block", F.shiftright(place, 16))

    def larger(group: str, order: str) -> Column:
        down = Window.partitionBy(group).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(down), F.lit(0))

    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_n")).withColumn("_all", F.shiftright("_block", 16))
    blocks = blocks.select("_block", larger("_all", "_block").alias("_above"))
    within = counts.withColumn("_within", larger("_block", value))
    return within.join(blocks, "_block").select(value, (F.col("_above") + F.col("_within") + 1).alias("rank"))
