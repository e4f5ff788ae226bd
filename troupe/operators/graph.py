"""Iterative graph operators over a bipartite membership table ``(group, member)``.

Two members are linked when they share a group (performers sharing a work). Every step
works on the membership rows themselves, so linked pairs are never listed: a group of
size n costs n rows per step, not n squared. Loops store each step under the session's
checkpoint folder, so a lost executor recomputes one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troupe.operators.joins import measured
from troupe.session import ensure_checkpoint_dir, scratch_path


def linked_memberships(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Distinct ``(group, member)`` rows of groups holding at least two distinct members."""
    distinct = memberships.select(group, member).where(F.col(member).isNotNull()).distinct()
    sizes = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return distinct.join(sizes.where(F.col("_size") >= 2).select(group), group, "left_semi")


def min_label_components(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """``member, component``: the smallest member reachable through shared groups.

    Each group links its members to the smallest of them. Links then contract to stars: a
    link to a node that has a smaller neighbour moves on to that neighbour, and a node with
    several smaller neighbours links all of them to the least. The number of rounds grows
    with the logarithm of the longest path, not with its length. The least neighbours are
    stored before each join, so adaptive execution can split the links of a hot node.
    """
    rows = linked_memberships(memberships, group, member)
    centres = measured(rows.groupBy(group).agg(F.min(member).alias("low")))
    links = rows.join(centres, group).select(F.col(member).alias("high"), "low").where("high != low").distinct().checkpoint()
    while True:
        least = measured(links.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("least"), F.count("*").alias("_n")))
        higher = links.join(least, F.col("low") == F.col("_node"), "left")
        if least.where("_n > 1").isEmpty() and higher.where("least IS NOT NULL").isEmpty():
            break
        links = higher.select("high", F.coalesce("least", "low").alias("low")).distinct().checkpoint()
        several = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("_n")).where("_n > 1")
        ends = links.join(measured(several.drop("_n")), "high", "left").withColumn("least", F.coalesce("least", "low"))
        links = ends.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")).where("high != low").distinct().checkpoint()
    found = links.select(F.col("high").alias(member), F.col("low").alias("component"))
    return found.union(links.select("low", "low").distinct())


def bfs_distances(
    memberships: DataFrame, group: str, member: str, source: str, nodes: DataFrame | None = None
) -> DataFrame:
    """``member, distance``: least number of shared-group links from ``source``.

    A breadth-first search from members to groups and on to members. Neighbours of a
    frontier lie either in the frontier before it or in the next one, so a step looks at
    nothing older and writes only what it newly reached. With ``nodes`` (a one-column table
    of valid members) the source must be among them, and counts even when it belongs to no
    group.
    """
    spark = memberships.sparkSession
    ensure_checkpoint_dir(spark)
    found = scratch_path(spark, "distances")
    edges = memberships.select(group, member).where(F.col(member).isNotNull()).distinct().checkpoint()
    start = nodes.select(member) if nodes is not None else edges.select(member)
    frontier, groups = start.where(F.col(member) == source).distinct(), edges.limit(0).select(group)
    for distance in count():
        path = f"{found}/distance={distance}"
        frontier.write.parquet(path)
        reached = spark.read.schema(frontier.schema).parquet(path)
        if distance and reached.isEmpty():
            return spark.read.schema(f"{member} {start.schema[member].dataType.simpleString()}, distance int").parquet(found)
        groups = edges.join(reached, member).select(group).distinct().join(groups, group, "left_anti").checkpoint()
        frontier = edges.join(groups, group).select(member).distinct().join(reached, member, "left_anti")
