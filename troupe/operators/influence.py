"""PageRank over a table of links, with bounds on the error of every single value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troupe.session import ensure_checkpoint_dir


def page_rank(links: DataFrame, source: str, target: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``node, linked_by, rank`` for every end of the distinct ``(source, target)`` rows; ranks sum to 1.

    A node hands ``damping`` of its rank in equal parts to the nodes it links to, or to all
    nodes if it links to none. The rank is what it gets, plus its equal share of the rest.
    Every rank lies within ``tolerance`` (relative) of the exact solution.

    Rank is summed by path length: each round hands on only what arrived in the round before.
    If all nodes got between p and q times as much as a round earlier, then so they will in
    every later round, which encloses the sum of all that is still to come. On a well-mixed
    graph this ends the loop after a dozen rounds. Elsewhere, the total still to come, which
    shrinks by ``damping`` a round, ends it. Rounds are checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(source).alias("_from"), F.col(target).alias("node"))
    ends = links.select(F.col("_from").alias("node"), F.lit(1).alias("_out"), F.lit(0).alias("_in")).unionByName(
        links.select("node", F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    )
    nodes = ends.groupBy("node").agg(F.sum("_out").alias("_out"), F.sum("_in").alias("linked_by")).checkpoint()
    links = links.checkpoint()
    count = nodes.count()
    if not count:
        return nodes.select("node", "linked_by", F.lit(0.0).alias("rank"))
    start = (1 - damping) / count
    state = nodes.withColumns({"_new": F.lit(start), "rank": F.lit(start)})
    idle = start * nodes.where("_out = 0").count()  # arrived at nodes that link to none
    while True:
        arrived = links.join(
            state.where("_out > 0").select(F.col("node").alias("_from"), (damping * F.col("_new") / F.col("_out")).alias("_new")), "_from"
        )
        carried = state.select("node", "_out", "linked_by", "rank", F.col("_new").alias("_old"), F.lit(damping * idle / count).alias("_new"))
        state = (
            arrived.select("node", "_new").unionByName(carried, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("_new").alias("_new"), *[F.max(c).alias(c) for c in ("_out", "linked_by", "rank", "_old")])
            .withColumn("rank", F.col("rank") + F.col("_new"))
            .checkpoint()
        )
        grown = F.when(F.col("_old") > 0, F.col("_new") / F.col("_old")).when(F.col("_new") > 0, float("inf"))
        seen = state.agg(
            F.min(grown).alias("low"), F.max(grown).alias("high"), F.max(F.col("_new") / F.col("rank")).alias("share"),
            F.sum("_new").alias("total"), F.min("rank").alias("least"), F.sum(F.when(F.col("_out") == 0, F.col("_new"))).alias("idle"),
        ).first()
        idle = seen.idle or 0.0
        if seen.high < 1:
            low, high = (x / (1 - x) for x in (seen.low, seen.high))
            if (high - low) / 2 * seen.share <= tolerance:
                return state.select("node", "linked_by", (F.col("rank") + F.col("_new") * ((low + high) / 2)).alias("rank"))
        if seen.total * damping / (1 - damping) <= tolerance * seen.least:
            return state.select("node", "linked_by", "rank")
