"""Co-star graph jobs: components, degrees of separation, closeness and similar casts.

Performers are linked when some film or series cast holds both. The jobs work on the
person-work membership rows (distinct ``(work_id, person_id)`` over both catalogs, known
performers only), never on the list of linked pairs, whose size grows with the square of
the cast sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.operators import graph
from troupe.operators.closeness import mean_distances
from troupe.plans.catalog import cast_entries
from troupe.sources.tables import read_table

SIMILAR_CASTS_SQL = """
WITH sets AS (
  SELECT work_id, list_distinct(flatten(list(cast_ids))) AS ids FROM (
    SELECT work_id, cast_ids FROM films UNION ALL SELECT work_id, cast_ids FROM series)
  WHERE cast_ids IS NOT NULL GROUP BY work_id),
big AS (SELECT * FROM sets WHERE len(ids) >= 3),
pairs AS (
  SELECT a.work_id AS work_a, b.work_id AS work_b, len(list_intersect(a.ids, b.ids)) AS inter,
         len(a.ids) + len(b.ids) AS total
  FROM big AS a JOIN big AS b ON a.work_id < b.work_id)
SELECT work_a, work_b, inter / (total - inter) AS jaccard FROM pairs
WHERE inter > 0 AND inter / (total - inter) >= 0.5
"""


def memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(work_id, person_id)`` of both catalogs for ids that name a performer."""
    performers = read_table(spark, base_dir, "performers").select("person_id")
    entries = cast_entries(spark, base_dir).select("work_id", "person_id")
    return entries.join(performers, "person_id", "left_semi").distinct()


def costar_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each linked performer with the smallest person id of its connected component."""
    comps = graph.min_label_components(memberships(spark, base_dir), "work_id", "person_id")
    return comps.select("person_id", "component")


def separation_from_person(spark: SparkSession, base_dir: str, source: str = "nm0000011") -> DataFrame:
    """Performers reachable from ``source`` with their least number of co-star links."""
    performers = read_table(spark, base_dir, "performers").select("person_id")
    return graph.bfs_distances(memberships(spark, base_dir), "work_id", "person_id", source, nodes=performers)


def costar_closeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each linked performer is: the performers it reaches and its mean distance to them, within 10%."""
    return mean_distances(memberships(spark, base_dir), "work_id", "person_id")


def similar_casts(
    spark: SparkSession, base_dir: str, threshold: float = 0.5, min_size: int = 3
) -> DataFrame:
    """Pairs of works whose distinct cast ids have Jaccard similarity of at least ``threshold``.

    ``work_a, work_b, jaccard`` with ``work_a < work_b``. Prefix filtering keeps this exact
    without comparing all pairs: ids are ordered by how many casts hold them (rarest
    first), each cast keeps only its first ``size - ceil(threshold * size) + 1`` ids, and
    only casts sharing one of those prefix ids become candidates; any pair at or above the
    threshold necessarily shares one. Candidates that pass the size bound are then
    verified with their exact overlap.
    """
    films = read_table(spark, base_dir, "films").select("work_id", "cast_ids")
    series = read_table(spark, base_dir, "series").select("work_id", "cast_ids")
    entries = (
        films.unionByName(series)
        .select("work_id", F.explode("cast_ids").alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )
    sizes = entries.groupBy("work_id").agg(F.count(F.lit(1)).alias("size"))
    kept = entries.join(sizes.where(F.col("size") >= min_size), "work_id")
    freq = kept.groupBy("person_id").agg(F.count(F.lit(1)).alias("_df"))
    ranked = kept.join(freq, "person_id")
    prefix_len = F.col("size") - F.ceil(F.lit(float(threshold)) * F.col("size")) + 1
    prefixes = ranked.groupBy("work_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("_df", "person_id"))).alias("_ordered")
    ).select("work_id", "size", F.explode(F.slice("_ordered", 1, prefix_len.cast("int"))).alias("_p")).select(
        "work_id", "size", F.col("_p.person_id").alias("token")
    )
    a = prefixes.select(F.col("work_id").alias("work_a"), F.col("size").alias("size_a"), "token")
    b = prefixes.select(F.col("work_id").alias("work_b"), F.col("size").alias("size_b"), "token")
    candidates = (
        a.join(b, "token")
        .where(F.col("work_a") < F.col("work_b"))
        .where(
            (F.least("size_a", "size_b") >= F.lit(float(threshold)) * F.greatest("size_a", "size_b"))
        )
        .select("work_a", "work_b", "size_a", "size_b")
        .distinct()
    )
    overlap = (
        candidates.join(kept.select(F.col("work_id").alias("work_a"), "person_id"), "work_a")
        .join(kept.select(F.col("work_id").alias("work_b"), "person_id"), ["work_b", "person_id"])
        .groupBy("work_a", "work_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    jaccard = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return overlap.select("work_a", "work_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= F.lit(float(threshold)))
