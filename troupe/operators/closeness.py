"""Mean distances in a membership graph, from searches that start at many members at once.

A sample of members of each component are pivots. Every member holds one bit for each
pivot that reaches it, so a step of all searches is a bitwise OR over each group and then
over each member's groups. Components with no more members than pivots are exact.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troupe.operators.graph import linked_memberships, min_label_components
from troupe.session import scratch_path

STANDARD_ERRORS = 6  # within the tolerance; few of even 10^8 members then lie beyond it


def _searched(edges: DataFrame, group: str, member: str, pivots: DataFrame, words: int) -> DataFrame:
    """``member, step, reached``: how many of ``pivots`` (member, bit) lie within ``step`` links, up to the step that adds none."""
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "searches")
    masks = [f"_m{i}" for i in range(words)]
    own = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    state = edges.select(member).distinct().join(pivots, member, "left")
    state = state.select(member, *(F.when(F.floor(F.col("bit") / 64) == i, own).otherwise(F.lit(0)).alias(m) for i, m in enumerate(masks)))

    def joined(rows: DataFrame, on: str, by: str) -> DataFrame:
        return edges.join(rows, on).groupBy(by).agg(*(F.bit_or(m).alias(m) for m in masks))

    before = None
    for step in count():
        counted = state.withColumn("reached", reduce(lambda a, b: a + b, (F.bit_count(m) for m in masks)).cast("long"))
        counted.write.parquet(f"{path}/step={step}")
        stored = spark.read.schema(counted.schema).parquet(f"{path}/step={step}")
        total = stored.agg(F.sum("reached")).first()[0]
        if total == before:
            return spark.read.schema(counted.withColumn("step", F.lit(0)).schema).parquet(path).select(member, "step", "reached")
        before = total
        state = joined(joined(stored.drop("reached"), member, group).checkpoint(), group, member)


def mean_distances(memberships: DataFrame, group: str, member: str, tolerance: float = 0.1, words: int = 16) -> DataFrame:
    """``member, reached, mean_distance`` of every member that shares a group with another one.

    ``reached`` is the exact number of other members that a path joins to it. The mean
    distance to them is estimated from ``64 * words`` pivots of its component at a time.
    Components take further pivots until ``STANDARD_ERRORS`` standard errors of each mean
    are within ``tolerance`` of it, or all members have been pivots and the means are exact.
    """
    edges = linked_memberships(memberships, group, member).checkpoint()
    components = min_label_components(edges, group, member)
    sizes = components.groupBy("component").agg(F.count("*").alias("_size"))
    open_ = components.join(sizes, "component").checkpoint()
    order = Window.partitionBy("component").orderBy(F.xxhash64(member), member)
    batch, sums, done = 64 * words, None, []
    for used in count(0, batch):
        place = open_.select(member, F.row_number().over(order).alias("_place"), "component").where(F.col("_place") <= used + batch)
        pivots = place.where(F.col("_place") > used).select(member, (F.col("_place") - used - 1).alias("bit"))
        steps = _searched(edges.join(open_.select(member), member, "left_semi"), group, member, pivots, words)
        away = F.least(F.col("_size") - used, F.lit(batch)) - F.col("reached")
        found = steps.join(open_, member).groupBy(member, "component", "_size").agg(
            F.sum(F.when(F.col("step") == 0, F.col("reached"))).alias("_self"),
            F.sum(away).alias("_sum"), F.sum(away * (2 * F.col("step") + 1)).alias("_squares"),
        )
        if sums is not None:
            found = found.unionByName(sums).groupBy(member, "component", "_size").agg(*(F.sum(c).alias(c) for c in ("_self", "_sum", "_squares")))
        others, n = F.col("_size") - 1, F.least("_size", F.lit(used + batch)) - F.col("_self")
        mean = F.col("_sum") / n
        variance = F.greatest(F.col("_squares") / n - mean * mean, F.lit(0.0)) / n * (others - n) / F.greatest(others - 1, F.lit(1))
        sums = found.withColumns({"_mean": mean, "_wide": STANDARD_ERRORS * F.sqrt(variance) > tolerance * mean}).checkpoint()
        wide = sums.where("_wide").select("component").distinct().checkpoint()
        done.append(sums.join(wide, "component", "left_anti").select(member, others.alias("reached"), F.col("_mean").alias("mean_distance")))
        if wide.isEmpty():
            return reduce(DataFrame.unionByName, done)
        sums = sums.join(wide, "component", "left_semi").drop("_mean", "_wide")
        open_ = open_.join(wide, "component", "left_semi").checkpoint()
