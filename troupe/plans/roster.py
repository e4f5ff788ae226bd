"""Roster jobs: parse ``(person_id,name,count)`` text lines, quarantine the rest, rank and compare.

Parsing is done with built-in regular-expression functions on the JVM; every line lands in
exactly one of the typed table and the rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.operators import credits
from troupe.sources import roster
from troupe.sources.files import scan_numbered_lines
from troupe.sources.tables import read_table

# DuckDB form of the whole-line roster pattern (RE2: '$' is the end of the text).
_DUCK_PATTERN = r"'(?s)^\(([^,]*),(.*),([+-]?[0-9]+)\)$'"
_DUCK_PARSED = f"""
WITH candidates AS (
  SELECT file, line_no, value,
         regexp_matches(value, {_DUCK_PATTERN}) AS m,
         regexp_extract(value, {_DUCK_PATTERN}, 1) AS person_id,
         regexp_extract(value, {_DUCK_PATTERN}, 2) AS name,
         TRY_CAST(regexp_extract(value, {_DUCK_PATTERN}, 3) AS INTEGER) AS movies_count
  FROM roster_lines),
parsed AS (SELECT * FROM candidates WHERE m AND movies_count IS NOT NULL)
"""

ROSTER_PARSE_SQL = f"{_DUCK_PARSED} SELECT file, line_no, person_id, name, movies_count FROM parsed"

ROSTER_REJECTS_SQL = f"""{_DUCK_PARSED}
SELECT file, line_no, value FROM candidates WHERE NOT (m AND movies_count IS NOT NULL)
"""

MOST_PROLIFIC_SQL = f"""{_DUCK_PARSED}
SELECT CAST(row_number() OVER (ORDER BY movies_count DESC, name, person_id) AS INTEGER) AS rank,
       name, movies_count
FROM parsed ORDER BY movies_count DESC, name, person_id LIMIT 10
"""

ROSTER_COUNT_HISTOGRAM_SQL = f"""{_DUCK_PARSED}
SELECT CAST(floor(movies_count / 10) * 10 AS INTEGER) AS bucket, count(*) AS lines,
       count(DISTINCT person_id) AS people
FROM parsed GROUP BY 1
"""

ROSTER_VS_CREDITS_SQL = f"""{_DUCK_PARSED},
entries AS (
  SELECT DISTINCT work_id, unnest(cast_ids) AS person_id FROM films
  UNION SELECT DISTINCT work_id, unnest(cast_ids) FROM series),
credited AS (SELECT person_id, count(DISTINCT work_id) AS credited FROM entries GROUP BY person_id),
stated AS (SELECT person_id, max(movies_count) AS roster_count FROM parsed GROUP BY person_id)
SELECT s.person_id, s.roster_count, coalesce(c.credited, 0) AS credited,
       s.roster_count - coalesce(c.credited, 0) AS diff
FROM stated AS s LEFT JOIN credited AS c USING (person_id)
"""

ROSTER_DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file) AS files,
       arg_min(file, (file, line_no)) AS first_file, arg_min(line_no, (file, line_no)) AS first_line_no
FROM roster_lines GROUP BY value HAVING count(*) > 1
"""

# Statement run by Spark SQL over the cached, registered roster table.
TOP_ROSTER_ENTRIES = """
SELECT CAST(row_number() OVER (ORDER BY movies_count DESC, name, person_id) AS INT) AS rank,
       name, movies_count
FROM (SELECT name, person_id, movies_count FROM {view}
      ORDER BY movies_count DESC, name, person_id LIMIT {k})
"""


def _register_cached(spark: SparkSession, df: DataFrame, view: str) -> None:
    """Name ``df`` for SQL and cache it, releasing the cache of an earlier table of that name."""
    if spark.catalog.tableExists(view) and spark.catalog.isCached(view):
        spark.catalog.uncacheTable(view)
    df.createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)


def roster_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roster_lines")


def roster_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed roster rows: ``file, line_no, person_id, name, movies_count``."""
    return roster.parse_roster(roster_lines(spark, base_dir))


def roster_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster lines that do not parse: ``file, line_no, value``."""
    return roster.roster_rejects(roster_lines(spark, base_dir))


def most_prolific(spark: SparkSession, base_dir: str, k: int = 10, view: str = "roster") -> DataFrame:
    """The ``k`` parsed roster lines with the highest career count, through SQL.

    The parsed table is registered as a view and cached; the ranking is an SQL statement
    whose inner ORDER BY ... LIMIT plans as a take-ordered (each task keeps its own best
    ``k``), so only ``k`` rows per task reach the final merge.
    """
    _register_cached(spark, roster.parse_roster(roster_lines(spark, base_dir)), view)
    return spark.sql(TOP_ROSTER_ENTRIES.format(view=view, k=int(k)))


def roster_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster lines that occur more than once verbatim, before any parsing.

    ``value, copies, files, first_file, first_line_no``: how many times the exact line
    occurs, in how many export files, and where it first occurs (by file, then line).
    One aggregation keyed by the line, combined map-side.
    """
    lines = roster_lines(spark, base_dir)
    first = F.min(F.struct("file", "line_no"))
    grouped = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("file").alias("files"), first.alias("_first")
    )
    return grouped.where(F.col("copies") > 1).select(
        "value", "copies", "files", F.col("_first.file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def roster_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lines and distinct ids per bucket of ten career credits: ``bucket, lines, people``."""
    parsed = roster_parse(spark, base_dir)
    bucket = (F.floor(F.col("movies_count") / 10) * 10).cast("int")
    return parsed.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("person_id").alias("people")
    )


def roster_vs_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parsed id's stated career count against the distinct works crediting it.

    ``person_id, roster_count, credited, diff``. Both sides are reduced to one row per id
    before the outer join.
    """
    films = read_table(spark, base_dir, "films")
    series = read_table(spark, base_dir, "series")
    stated = roster_parse(spark, base_dir).groupBy("person_id").agg(F.max("movies_count").alias("roster_count"))
    entries = credits.explode_members(films, keep=("work_id",)).unionByName(
        credits.explode_members(series, keep=("work_id",))
    )
    credited = entries.groupBy("person_id").agg(F.countDistinct("work_id").alias("credited"))
    joined = stated.join(credited, "person_id", "left")
    credited_or_zero = F.coalesce(F.col("credited"), F.lit(0)).cast("bigint")
    return joined.select(
        "person_id", "roster_count", credited_or_zero.alias("credited"),
        (F.col("roster_count") - credited_or_zero).alias("diff"),
    )


def write_roster(spark: SparkSession, input_path: str, output_dir: str, text_lines: bool = False) -> None:
    """Job: parse a roster and write the typed table and the quarantine of rejected lines.

    ``input_path`` is the roster table folder, or with ``text_lines`` a folder of text
    part files that are read with their file name and line number.
    """
    if text_lines:
        lines = scan_numbered_lines(spark, input_path).withColumn("line_no", F.col("line_no").cast("int"))
    else:
        lines = read_table(spark, input_path, "roster_lines")
    parsed = roster.with_parse(lines)
    out = output_dir.rstrip("/")
    parsed.where(~F.col("_ok")).select("file", "line_no", "value").write.mode("overwrite").parquet(
        f"{out}/roster_rejects"
    )
    parsed.where("_ok").select("file", "line_no", "person_id", "name", "movies_count").write.mode(
        "overwrite"
    ).parquet(f"{out}/roster_parse")


def write_most_prolific(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10, text_lines: bool = False) -> None:
    """Job: parse the roster (see ``write_roster``), quarantine rejects, rank through SQL and write the top ``k``."""
    out = output_dir.rstrip("/")
    write_roster(spark, input_dir, out, text_lines)
    _register_cached(spark, spark.read.parquet(f"{out}/roster_parse"), "roster")
    spark.sql(TOP_ROSTER_ENTRIES.format(view="roster", k=int(k))).write.mode("overwrite").parquet(
        f"{out}/most_prolific"
    )
