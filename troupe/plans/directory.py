"""One directory of all people in the roster, the performer list and both catalogs, ranked by career count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.operators.joins import measured
from troupe.operators.ranking import ranks_of
from troupe.plans.catalog import cast_entries
from troupe.sources.files import scan_numbered_lines
from troupe.sources.roster import parse_roster, roster_rejects
from troupe.sources.tables import read_table

PERSON_DIRECTORY_SQL = r"""
WITH parsed AS (
  SELECT regexp_extract(value, '^\(([^,]*),', 1) AS person_id,
         regexp_extract(value, '(?s)^\([^,]*,(.*),[+-]?[0-9]+\)$', 1) AS name,
         TRY_CAST(regexp_extract(value, ',([+-]?[0-9]+)\)$', 1) AS INTEGER) AS n
  FROM roster_lines WHERE regexp_full_match(value, '(?s)\([^,]*,.*,[+-]?[0-9]+\)')),
stated AS (SELECT person_id, min(name) AS name, max(n) AS n FROM parsed WHERE n IS NOT NULL GROUP BY 1),
cast_rows AS (
  SELECT 'f' AS c, work_id, unnest(cast_ids) AS person_id FROM films
  UNION ALL SELECT 's', work_id, unnest(cast_ids) FROM series),
credited AS (
  SELECT person_id, count(DISTINCT work_id) FILTER (WHERE c = 'f') AS films,
         count(DISTINCT work_id) FILTER (WHERE c = 's') AS series
  FROM cast_rows WHERE person_id IS NOT NULL GROUP BY 1),
ids AS (SELECT person_id FROM stated UNION SELECT person_id FROM credited UNION SELECT person_id FROM performers)
SELECT person_id, coalesce(performers.name, stated.name) AS name, n AS career_count,
       coalesce(films, 0) AS films, coalesce(series, 0) AS series,
       CASE WHEN n IS NOT NULL THEN rank() OVER (ORDER BY n DESC NULLS LAST) END AS career_rank
FROM ids LEFT JOIN performers USING (person_id) LEFT JOIN stated USING (person_id) LEFT JOIN credited USING (person_id)
"""


def directory_of(stated: DataFrame, performers: DataFrame, entries: DataFrame) -> DataFrame:
    """``person_id, name, career_count, films, series, career_rank`` for every id in any of the tables.

    ``stated`` has parsed roster lines, ``entries`` (catalog, work_id, person_id). The rows of
    all three meet in one aggregation by id. A performer's own name comes before one of the
    roster. Ids with the same career count share a rank; without a count there is none.
    """
    works = entries.distinct().groupBy("person_id").pivot("catalog", ["film", "series"]).count()
    rows = (
        performers.select("person_id", "name")
        .unionByName(stated.select("person_id", F.col("name").alias("_stated"), F.col("movies_count").alias("career_count")), allowMissingColumns=True)
        .unionByName(works.withColumnsRenamed({"film": "films"}), allowMissingColumns=True)
    )
    people = rows.groupBy("person_id").agg(
        F.coalesce(F.max("name"), F.min("_stated")).alias("name"), F.max("career_count").alias("career_count"),
        F.coalesce(F.max("films"), F.lit(0)).alias("films"), F.coalesce(F.max("series"), F.lit(0)).alias("series"),
    )
    ranks = measured(ranks_of(people, "career_count").withColumnRenamed("rank", "career_rank"))
    return people.join(ranks, "career_count", "left").select("person_id", "name", "career_count", "films", "series", "career_rank")


def person_directory(spark: SparkSession, base_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The directory over the tables of ``base_dir``, with the roster from ``lines`` if given."""
    lines = read_table(spark, base_dir, "roster_lines") if lines is None else lines
    return directory_of(parse_roster(lines), read_table(spark, base_dir, "performers"), cast_entries(spark, base_dir))


def write_person_directory(spark: SparkSession, input_dir: str, output_dir: str, roster_text: str | None = None) -> None:
    """Job: write the directory, and the roster lines that do not parse. ``roster_text`` names a folder of text files to read the roster from."""
    lines = scan_numbered_lines(spark, roster_text) if roster_text else read_table(spark, input_dir, "roster_lines")
    out = output_dir.rstrip("/")
    roster_rejects(lines).write.mode("overwrite").parquet(f"{out}/roster_rejects")
    person_directory(spark, input_dir, lines).write.mode("overwrite").parquet(f"{out}/person_directory")
