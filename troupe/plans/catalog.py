"""Catalog jobs: film and series credits, their joins, groupings and experience averages.

A film credit is one ``(person, title)`` row per films row and per cast element that equals
the id of a performer with a non-null name: person is that name as stored, title the film's
name. Repeated rows and elements repeat credits; names compare exactly, so namesakes merge.
Series credits are built the same way from the series catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.operators import aggregates, credits, ranking
from troupe.sources.files import tuple_text, write_lines
from troupe.sources.tables import read_table

# DuckDB statements stating each result over tables registered as views under their names.
FILM_CREDITS_SQL = """
SELECT p.name AS person, f.name AS title
FROM (SELECT name, unnest(cast_ids) AS person_id FROM films) AS f
JOIN performers AS p ON p.person_id = f.person_id
WHERE p.name IS NOT NULL
"""

SERIES_CREDITS_SQL = FILM_CREDITS_SQL.replace("FROM films", "FROM series")

CREDIT_VIEWS = f"WITH film_credits AS ({FILM_CREDITS_SQL}), series_credits AS ({SERIES_CREDITS_SQL})"

FILM_CAST_ENTRIES_SQL = """
SELECT work_id, name AS title, person_id, CAST(pos - 1 AS INTEGER) AS position
FROM (SELECT work_id, name, unnest(cast_ids) AS person_id,
             unnest(generate_series(1, len(cast_ids))) AS pos FROM films)
WHERE person_id IS NOT NULL
"""

CREDITS_PER_PERSON_SQL = f"{CREDIT_VIEWS} SELECT person, count(*) AS n FROM film_credits GROUP BY person"

CREDIT_PERSON_COUNTS_SQL = f"""{CREDIT_VIEWS}
SELECT person, title, count(*) OVER (PARTITION BY person) AS n FROM film_credits
"""

CAST_EXPERIENCE_SQL = f"""{CREDIT_VIEWS}
SELECT title, avg(n) AS avg_credits
FROM (SELECT title, count(*) OVER (PARTITION BY person) AS n FROM film_credits)
GROUP BY title
"""

SERIES_CAST_EXPERIENCE_SQL = CAST_EXPERIENCE_SQL.replace("FROM film_credits)", "FROM series_credits)")

TITLES_PER_PERSON_SQL = f"""{CREDIT_VIEWS}
SELECT person, string_agg(title, ', ' ORDER BY title) AS titles FROM film_credits GROUP BY person
"""

TITLES_PER_PERSON_SEEDED_SQL = f"""{CREDIT_VIEWS}
SELECT person, ' movies ordered: ' || ', ' || string_agg(title, ', ' ORDER BY title) AS titles
FROM film_credits GROUP BY person
"""

ALL_FILM_TITLES_SQL = "SELECT string_agg(name, ', ' ORDER BY name) AS titles FROM films"

ALL_CREDITS_SQL = f"{CREDIT_VIEWS} SELECT * FROM film_credits UNION ALL SELECT * FROM series_credits"

SHARED_CREDIT_PAIRS_SQL = f"{CREDIT_VIEWS} SELECT * FROM film_credits INTERSECT SELECT * FROM series_credits"

PEOPLE_IN_BOTH_CATALOGS_SQL = f"""{CREDIT_VIEWS}
SELECT DISTINCT person FROM film_credits WHERE person IN (SELECT person FROM series_credits)
"""

CROSS_CATALOG_CREDITS_SQL = f"""{CREDIT_VIEWS}
SELECT person,
       coalesce(list_sort(list(title) FILTER (WHERE side = 0)), []) AS movies,
       coalesce(list_sort(list(title) FILTER (WHERE side = 1)), []) AS shows
FROM (SELECT person, title, 0 AS side FROM film_credits
      UNION ALL SELECT person, title, 1 AS side FROM series_credits)
GROUP BY person
"""

CREDIT_TUPLES_TEXT_SQL = f"{CREDIT_VIEWS} SELECT '(' || person || ',' || title || ')' AS value FROM film_credits"

PERFORMER_TITLE_STRINGS_SQL = """
SELECT person_id, name,
       CASE WHEN titles IS NULL THEN NULL
            ELSE array_to_string(list_transform(titles, lambda x: coalesce(x, 'null')), ',') END AS titles_text
FROM performers
"""

CAST_EXPERIENCE_BY_WORK_SQL = """
WITH entries AS (
  SELECT DISTINCT f.work_id, f.name AS title, f.person_id
  FROM (SELECT work_id, name, unnest(cast_ids) AS person_id FROM films) AS f
  WHERE f.person_id IN (SELECT person_id FROM performers)),
experience AS (SELECT person_id, count(DISTINCT work_id) AS e FROM entries GROUP BY person_id)
SELECT work_id, title, count(*) AS members, avg(e) AS avg_experience
FROM entries JOIN experience USING (person_id)
GROUP BY work_id, title
"""

CAST_ENTRY_VIEWS = """
WITH entries AS (
  SELECT 'film' AS catalog, work_id, unnest(cast_ids) AS person_id FROM films
  UNION ALL SELECT 'series', work_id, unnest(cast_ids) FROM series)
"""

CREDITS_PER_PERSON_ID_SQL = f"""{CAST_ENTRY_VIEWS}
SELECT p.person_id, p.name,
       count(*) FILTER (WHERE catalog = 'film') AS film_credits,
       count(*) FILTER (WHERE catalog = 'series') AS series_credits,
       count(*) AS total
FROM entries JOIN performers AS p USING (person_id)
GROUP BY p.person_id, p.name
"""

TOP_PERFORMERS_BY_CREDITS_SQL = f"""{CAST_ENTRY_VIEWS}
SELECT CAST(row_number() OVER (ORDER BY credits DESC, person_id) AS INTEGER) AS rank, person_id, name, credits
FROM (SELECT p.person_id, p.name, count(*) AS credits
      FROM entries JOIN performers AS p USING (person_id) GROUP BY p.person_id, p.name)
ORDER BY credits DESC, person_id LIMIT 10
"""


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def film_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film cast ids resolved to performer names: ``person, title``, one row per matched entry."""
    films, performers = _tables(spark, base_dir, "films", "performers")
    return credits.resolve_credits(films, performers)


def series_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series cast ids resolved to performer names: ``person, title``."""
    series, performers = _tables(spark, base_dir, "series", "performers")
    return credits.resolve_credits(series, performers)


def film_cast_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film casts flattened before any lookup: ``work_id, title, person_id, position``."""
    (films,) = _tables(spark, base_dir, "films")
    entries = credits.explode_members(films, keep=("work_id", "name"), position_alias="position")
    return entries.select("work_id", F.col("name").alias("title"), "person_id", "position")


def credits_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film credits per person name: ``person, n``."""
    return aggregates.count_by_key(film_credits(spark, base_dir), "person")


def credit_person_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each film credit with its person's total film credits: ``person, title, n``."""
    fc = film_credits(spark, base_dir)
    return aggregates.attach_key_count(fc, "person").select("person", "title", "n")


def cast_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film title, the mean over its credits of the credited person's film credits.

    ``title, avg_credits``. Films sharing a title form one row; films whose casts match
    nobody have none.
    """
    return aggregates.mean_of_key_counts(film_credits(spark, base_dir), "title", "person")


def series_cast_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series title, the mean over its credits of the person's series credits."""
    return aggregates.mean_of_key_counts(series_credits(spark, base_dir), "title", "person")


def titles_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person name, all film credit titles sorted, repeats kept, joined by ', '."""
    return aggregates.concat_by_key(film_credits(spark, base_dir), "person", "title")


def title_parts_per_person(spark: SparkSession, base_dir: str, titles_per_part: int = 100_000) -> DataFrame:
    """``person, part, titles``: the strings of ``titles_per_person`` in ordered parts, for names with any number of credits."""
    return aggregates.concat_in_parts(film_credits(spark, base_dir), ["person"], "title", titles_per_part)


def film_title_parts(spark: SparkSession, base_dir: str, titles_per_part: int = 100_000) -> DataFrame:
    """``part, titles``: the string of ``all_film_titles`` in ordered parts, for a catalog of any size."""
    (films,) = _tables(spark, base_dir, "films")
    return aggregates.concat_in_parts(films, [], "name", titles_per_part)


def titles_per_person_seeded(spark: SparkSession, base_dir: str, seed: str = " movies ordered: ") -> DataFrame:
    """As ``titles_per_person``, each string starting with ``seed`` and ', ' exactly once."""
    return aggregates.concat_by_key(film_credits(spark, base_dir), "person", "title", seed=seed)


def all_film_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: every films row's name, sorted, joined by ', '; null for an empty catalog."""
    (films,) = _tables(spark, base_dir, "films")
    return aggregates.concat_all(films, "name", name="titles")


def all_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film and series credits in one bag, repeats kept."""
    return credits.union_rows(film_credits(spark, base_dir), series_credits(spark, base_dir))


def shared_credit_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(person, title)`` pairs that are both a film credit and a series credit."""
    return credits.intersect_rows(film_credits(spark, base_dir), series_credits(spark, base_dir))


def people_in_both_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct person names with at least one film credit and one series credit."""
    return credits.keys_in_both(film_credits(spark, base_dir), series_credits(spark, base_dir), "person")


def cross_catalog_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person name, sorted film titles and sorted series titles side by side.

    ``person, movies, shows``; a side without credits is an empty array. This is a
    cogroup: one shuffle on the person name after partial counts.
    """
    return credits.cogroup_titles(film_credits(spark, base_dir), series_credits(spark, base_dir))


def cross_catalog_credit_parts(spark: SparkSession, base_dir: str, titles_per_part: int = 100_000) -> DataFrame:
    """``person, part, movies, shows``: ``cross_catalog_credits`` in ordered parts, for names with any number of credits."""
    return credits.cogroup_titles_in_parts(film_credits(spark, base_dir), series_credits(spark, base_dir), titles_per_part)


def credit_tuples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film credits rendered as text lines ``(person,title)``: ``value``."""
    return film_credits(spark, base_dir).select(tuple_text("person", "title").alias("value"))


TITLES_TEXT_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION titles_text(items ARRAY<STRING>) RETURNS STRING "
    "RETURN array_join(items, ',', 'null')"
)


def performer_title_strings(spark: SparkSession, base_dir: str, view: str = "performers") -> DataFrame:
    """Each performer's claimed titles as one comma-separated string, through SQL.

    Registers the SQL function ``titles_text`` (items in stored order, a null item written
    as 'null'), exposes performers as a temporary view and answers with an SQL query.
    """
    (performers,) = _tables(spark, base_dir, "performers")
    spark.sql(TITLES_TEXT_FUNCTION)
    performers.createOrReplaceTempView(view)
    return spark.sql(f"SELECT person_id, name, titles_text(titles) AS titles_text FROM {view}")


def cast_experience_by_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film work id, its matched members and their mean film experience.

    ``work_id, title, members, avg_experience``. Identical films rows count once; a
    person's experience is the number of distinct films whose cast holds their id.
    """
    films, performers = _tables(spark, base_dir, "films", "performers")
    entries = (
        credits.explode_members(films, keep=("work_id", "name"))
        .join(performers.select("person_id"), "person_id", "left_semi")
        .dropDuplicates(["work_id", "person_id"])
    )
    experience = entries.groupBy("person_id").agg(F.count(F.lit(1)).alias("_e"))
    return (
        entries.join(experience, "person_id")
        .groupBy("work_id")
        .agg(
            F.first("name").alias("title"),
            F.count(F.lit(1)).alias("members"),
            F.avg("_e").alias("avg_experience"),
        )
    )


def cast_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null cast elements of both catalogs: ``catalog, work_id, person_id``."""
    films, series = _tables(spark, base_dir, "films", "series")
    film_entries = credits.explode_members(films, keep=("work_id",)).select(
        F.lit("film").alias("catalog"), "work_id", "person_id"
    )
    series_entries = credits.explode_members(series, keep=("work_id",)).select(
        F.lit("series").alias("catalog"), "work_id", "person_id"
    )
    return film_entries.unionByName(series_entries)


def credits_per_person_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film and series credits per performer id, namesakes apart.

    ``person_id, name, film_credits, series_credits, total``. Entries are counted per id
    before the join, so the join sees one row per id and hot ids cost nothing extra.
    """
    (performers,) = _tables(spark, base_dir, "performers")
    counts = cast_entries(spark, base_dir).groupBy("person_id").agg(
        F.count(F.when(F.col("catalog") == "film", 1)).alias("film_credits"),
        F.count(F.when(F.col("catalog") == "series", 1)).alias("series_credits"),
    )
    return counts.join(performers.select("person_id", "name"), "person_id").select(
        "person_id", "name", "film_credits", "series_credits",
        (F.col("film_credits") + F.col("series_credits")).alias("total"),
    )


def top_performers_by_credits(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` performers with the most cast entries over both catalogs, keyed by id."""
    per_id = credits_per_person_id(spark, base_dir).select("person_id", "name", F.col("total").alias("credits"))
    return ranking.top_k(per_id, k, desc=["credits"], asc=["person_id"]).select(
        "rank", "person_id", "name", "credits"
    )


def write_cross_catalog(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Job: write film credits, series credits, shared pairs and the per-person cogroup."""
    fc = film_credits(spark, input_dir)
    sc = series_credits(spark, input_dir)
    out = output_dir.rstrip("/")
    fc.write.mode("overwrite").parquet(f"{out}/film_credits")
    sc.write.mode("overwrite").parquet(f"{out}/series_credits")
    # Side outputs are re-read from storage, so the final steps do not recompute the joins.
    fc_stored = spark.read.parquet(f"{out}/film_credits")
    sc_stored = spark.read.parquet(f"{out}/series_credits")
    credits.intersect_rows(fc_stored, sc_stored).write.mode("overwrite").parquet(f"{out}/shared_credit_pairs")
    credits.cogroup_titles(fc_stored, sc_stored).write.mode("overwrite").parquet(f"{out}/cross_catalog_credits")


def write_credit_tuples(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Job: write film credits as text lines ``(person,title)`` in a folder."""
    fc = film_credits(spark, input_dir)
    write_lines(fc, tuple_text("person", "title"), f"{output_dir.rstrip('/')}/credit_tuples_text")
