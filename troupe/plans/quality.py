"""Catalog quality jobs: rule checks with a quarantine, dangling ids, claims and namesakes.

Every check is a join or a grouping on keys; no check pairs rows with each other.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.operators import credits
from troupe.plans.catalog import cast_entries
from troupe.sources.tables import read_table

# A work id: 'tt' followed by at least seven ASCII digits, and nothing else.
WORK_ID_PATTERN = r"^tt[0-9]{7,}\z"
_DUCK_WORK_ID = "'^tt[0-9]{7,}$'"

CAST_ENTRIES = """
entries AS (
  SELECT 'film' AS catalog, work_id, unnest(cast_ids) AS person_id FROM films
  UNION ALL SELECT 'series', work_id, unnest(cast_ids) FROM series)
"""

DANGLING_CAST_IDS_SQL = f"""WITH {CAST_ENTRIES}
SELECT person_id, count(DISTINCT work_id) AS works FROM entries
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM performers)
GROUP BY person_id
"""

PERFORMERS_WITHOUT_CREDITS_SQL = f"""WITH {CAST_ENTRIES}
SELECT person_id, name FROM performers
WHERE person_id NOT IN (SELECT person_id FROM entries WHERE person_id IS NOT NULL)
"""

NAMESAKE_GROUPS_SQL = """
SELECT name, count(*) AS people, list_sort(list(person_id)) AS person_ids
FROM performers WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

CAST_SIZE_STATS_SQL = """
WITH sizes AS (
  SELECT 'film' AS catalog, len(cast_ids) AS size FROM films WHERE cast_ids IS NOT NULL
  UNION ALL SELECT 'series', len(cast_ids) FROM series WHERE cast_ids IS NOT NULL)
SELECT catalog, count(*) AS works, CAST(min(size) AS INTEGER) AS min_size,
       CAST(max(size) AS INTEGER) AS max_size, avg(size) AS mean_size,
       CAST(quantile_disc(size, 0.5) AS INTEGER) AS median_size
FROM sizes GROUP BY catalog
"""

DUPLICATE_WORK_TITLES_SQL = """
WITH works AS (
  SELECT DISTINCT 'film' AS catalog, work_id, name FROM films
  UNION SELECT DISTINCT 'series', work_id, name FROM series)
SELECT name AS title,
       count(DISTINCT work_id) FILTER (WHERE catalog = 'film') AS films,
       count(DISTINCT work_id) FILTER (WHERE catalog = 'series') AS series
FROM works GROUP BY name HAVING count(DISTINCT work_id) >= 2
"""

TITLE_CLAIM_MISMATCHES_SQL = f"""WITH {CAST_ENTRIES},
claims AS (
  SELECT DISTINCT person_id, work_id FROM
    (SELECT person_id, unnest(titles) AS work_id FROM performers WHERE titles IS NOT NULL)
  WHERE work_id IS NOT NULL),
works AS (SELECT work_id FROM films UNION SELECT work_id FROM series),
appearances AS (
  SELECT DISTINCT person_id, work_id FROM entries
  WHERE person_id IN (SELECT person_id FROM performers))
SELECT person_id, work_id, 'unknown_work' AS kind FROM claims
WHERE work_id NOT IN (SELECT work_id FROM works)
UNION ALL
SELECT c.person_id, c.work_id, 'unconfirmed' FROM claims AS c
WHERE c.work_id IN (SELECT work_id FROM works)
  AND NOT EXISTS (SELECT 1 FROM appearances AS a WHERE a.person_id = c.person_id AND a.work_id = c.work_id)
UNION ALL
SELECT a.person_id, a.work_id, 'unclaimed' FROM appearances AS a
WHERE a.person_id IN (SELECT person_id FROM performers WHERE titles IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM claims AS c WHERE a.person_id = c.person_id AND a.work_id = c.work_id)
"""

CATALOG_VALIDATION_SQL = f"""
WITH rows_ AS (
  SELECT 'film' AS catalog, work_id, cast_ids,
         count(*) OVER (PARTITION BY work_id, name, storyline, cast_ids) AS copies FROM films
  UNION ALL
  SELECT 'series', work_id, cast_ids,
         count(*) OVER (PARTITION BY work_id, name, cast_ids) FROM series),
entries AS (SELECT catalog, work_id, unnest(cast_ids) AS person_id FROM rows_),
breaks AS (
  SELECT catalog, work_id, 'duplicate_row' AS reason FROM rows_ WHERE copies > 1
  UNION ALL SELECT catalog, work_id, 'bad_id' FROM rows_ WHERE NOT regexp_matches(work_id, {_DUCK_WORK_ID})
  UNION ALL SELECT catalog, work_id, 'null_cast' FROM rows_ WHERE cast_ids IS NULL
  UNION ALL SELECT catalog, work_id, 'empty_cast' FROM rows_ WHERE len(cast_ids) = 0
  UNION ALL SELECT catalog, work_id, 'repeated_member' FROM rows_
    WHERE len(list_distinct(cast_ids)) < len(list_filter(cast_ids, lambda x: x IS NOT NULL))
  UNION ALL SELECT catalog, work_id, 'unknown_member' FROM entries
    WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM performers)
  UNION ALL SELECT catalog, work_id, 'shared_id' FROM rows_
    WHERE work_id IN (SELECT work_id FROM films) AND work_id IN (SELECT work_id FROM series))
SELECT DISTINCT catalog, work_id, reason FROM breaks
"""


def dangling_cast_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast ids naming no performer, with the number of distinct works citing each."""
    performers = read_table(spark, base_dir, "performers")
    entries = cast_entries(spark, base_dir).join(performers.select("person_id"), "person_id", "left_anti")
    return entries.select("person_id", "work_id").distinct().groupBy("person_id").agg(
        F.count(F.lit(1)).alias("works")
    )


def performers_without_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performers whose id occurs in no film or series cast: ``person_id, name``."""
    performers = read_table(spark, base_dir, "performers")
    cited = cast_entries(spark, base_dir).select("person_id").distinct()
    return performers.join(cited, "person_id", "left_anti").select("person_id", "name")


def namesake_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by two or more performers, with their number and sorted ids."""
    performers = read_table(spark, base_dir, "performers").where(F.col("name").isNotNull())
    groups = performers.groupBy("name").agg(
        F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("person_id")).alias("person_ids")
    )
    return groups.where(F.col("people") >= 2)


def _sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    films = read_table(spark, base_dir, "films")
    series = read_table(spark, base_dir, "series")
    return films.select(F.lit("film").alias("catalog"), F.size("cast_ids").alias("size"), "cast_ids").unionByName(
        series.select(F.lit("series").alias("catalog"), F.size("cast_ids").alias("size"), "cast_ids")
    ).where(F.col("cast_ids").isNotNull()).drop("cast_ids")


def cast_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast size distribution per catalog: count, min, max, mean and lower median.

    The median is ``percentile_disc(0.5)``, which keeps one counter per distinct size, so
    its state is bounded by the number of distinct sizes, not by the number of works.
    """
    return _sizes(spark, base_dir).groupBy("catalog").agg(
        F.count(F.lit(1)).alias("works"),
        F.min("size").cast("int").alias("min_size"),
        F.max("size").cast("int").alias("max_size"),
        F.avg("size").alias("mean_size"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast("int").alias("median_size"),
    )


def duplicate_work_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles borne by two or more distinct work ids, counted per catalog."""
    films = read_table(spark, base_dir, "films").select(F.lit("film").alias("catalog"), "work_id", "name")
    series = read_table(spark, base_dir, "series").select(F.lit("series").alias("catalog"), "work_id", "name")
    works = films.unionByName(series).distinct()
    grouped = works.groupBy(F.col("name").alias("title")).agg(
        F.countDistinct(F.when(F.col("catalog") == "film", F.col("work_id"))).alias("films"),
        F.countDistinct(F.when(F.col("catalog") == "series", F.col("work_id"))).alias("series"),
        F.countDistinct("work_id").alias("_works"),
    )
    return grouped.where(F.col("_works") >= 2).drop("_works")


def title_claim_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreements between performers' claimed titles and the catalog casts.

    ``unknown_work``: a claim of a work in neither catalog; ``unconfirmed``: a claim of an
    existing work whose cast lacks the person; ``unclaimed``: an appearance of a person who
    lists titles but not that work. All three are anti and semi joins on keys.
    """
    performers = read_table(spark, base_dir, "performers")
    claimers = performers.where(F.col("titles").isNotNull())
    claims = (
        claimers.select("person_id", F.explode("titles").alias("work_id"))
        .where(F.col("work_id").isNotNull())
        .distinct()
    )
    entries = cast_entries(spark, base_dir)
    works = entries.select("work_id").unionByName(
        read_table(spark, base_dir, "films").select("work_id")
    ).unionByName(read_table(spark, base_dir, "series").select("work_id")).distinct()
    appearances = (
        entries.select("person_id", "work_id")
        .join(performers.select("person_id"), "person_id", "left_semi")
        .distinct()
    )
    unknown = claims.join(works, "work_id", "left_anti").select(
        "person_id", "work_id", F.lit("unknown_work").alias("kind")
    )
    unconfirmed = (
        claims.join(works, "work_id", "left_semi")
        .join(appearances, ["person_id", "work_id"], "left_anti")
        .select("person_id", "work_id", F.lit("unconfirmed").alias("kind"))
    )
    unclaimed = (
        appearances.join(claimers.select("person_id"), "person_id", "left_semi")
        .join(claims, ["person_id", "work_id"], "left_anti")
        .select("person_id", "work_id", F.lit("unclaimed").alias("kind"))
    )
    return unknown.unionByName(unconfirmed).unionByName(unclaimed)


def _catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both catalogs in one shape, with each row's number of identical copies."""
    films = read_table(spark, base_dir, "films")
    series = read_table(spark, base_dir, "series").withColumn("storyline", F.lit(None).cast("string"))
    tagged = films.select(F.lit("film").alias("catalog"), *films.columns).unionByName(
        series.select(F.lit("series").alias("catalog"), *films.columns)
    )
    return tagged.groupBy("catalog", "work_id", "name", "storyline", "cast_ids").agg(
        F.count(F.lit(1)).alias("copies")
    )


def validation_breaks(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Every distinct ``(catalog, work_id, reason)`` rule break of the film and series rows."""
    rows = rows if rows is not None else _catalog_rows(spark, base_dir)
    performers = read_table(spark, base_dir, "performers")
    members = F.filter("cast_ids", lambda x: x.isNotNull())
    row_rules = rows.select(
        "catalog",
        "work_id",
        F.filter(
            F.array(
                F.when(F.col("copies") > 1, F.lit("duplicate_row")),
                F.when(~F.coalesce(F.col("work_id").rlike(WORK_ID_PATTERN), F.lit(False)), F.lit("bad_id")),
                F.when(F.col("cast_ids").isNull(), F.lit("null_cast")),
                F.when(F.size("cast_ids") == 0, F.lit("empty_cast")),
                F.when(F.size(F.array_distinct(members)) < F.size(members), F.lit("repeated_member")),
            ),
            lambda r: r.isNotNull(),
        ).alias("reasons"),
    ).select("catalog", "work_id", F.explode("reasons").alias("reason"))
    unknown = (
        credits.explode_members(rows, keep=("catalog", "work_id"))
        .join(performers.select("person_id"), "person_id", "left_anti")
        .select("catalog", "work_id", F.lit("unknown_member").alias("reason"))
    )
    ids = rows.select("catalog", "work_id").distinct()
    shared_ids = (
        ids.where(F.col("catalog") == "film").select("work_id")
        .join(ids.where(F.col("catalog") == "series").select("work_id"), "work_id", "left_semi")
    )
    shared = ids.join(shared_ids, "work_id", "left_semi").select(
        "catalog", "work_id", F.lit("shared_id").alias("reason")
    )
    return row_rules.unionByName(unknown).unionByName(shared).distinct()


def catalog_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaks of the catalogs: ``catalog, work_id, reason``."""
    return validation_breaks(spark, base_dir)


def write_catalog_validation(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Job: write rule breaks to a quarantine table and clean rows, one copy each, per catalog.

    A row is clean when its work breaks no rule other than being a repeated copy.
    """
    out = output_dir.rstrip("/")
    rows = _catalog_rows(spark, input_dir)
    validation_breaks(spark, input_dir, rows).write.mode("overwrite").parquet(f"{out}/quarantine")
    breaks = spark.read.parquet(f"{out}/quarantine")
    blocking = breaks.where(F.col("reason") != "duplicate_row").select("catalog", "work_id").distinct()
    clean = rows.join(blocking, ["catalog", "work_id"], "left_anti")
    clean.where(F.col("catalog") == "film").select("work_id", "name", "storyline", "cast_ids").write.mode(
        "overwrite"
    ).parquet(f"{out}/films_clean")
    clean.where(F.col("catalog") == "series").select("work_id", "name", "cast_ids").write.mode(
        "overwrite"
    ).parquet(f"{out}/series_clean")


__all__ = [
    "catalog_validation",
    "cast_size_stats",
    "dangling_cast_ids",
    "duplicate_work_titles",
    "namesake_groups",
    "performers_without_credits",
    "title_claim_mismatches",
    "write_catalog_validation",
]
