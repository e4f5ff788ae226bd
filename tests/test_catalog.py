"""Catalog jobs compared with DuckDB statements of the same results, plus invented edge rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_as_sql, sf_dir
from troupe.plans import catalog

ORACLE_CASES = [
    (catalog.film_credits, catalog.FILM_CREDITS_SQL),
    (catalog.series_credits, catalog.SERIES_CREDITS_SQL),
    (catalog.film_cast_entries, catalog.FILM_CAST_ENTRIES_SQL),
    (catalog.credits_per_person, catalog.CREDITS_PER_PERSON_SQL),
    (catalog.credit_person_counts, catalog.CREDIT_PERSON_COUNTS_SQL),
    (catalog.cast_experience, catalog.CAST_EXPERIENCE_SQL),
    (catalog.series_cast_experience, catalog.SERIES_CAST_EXPERIENCE_SQL),
    (catalog.titles_per_person, catalog.TITLES_PER_PERSON_SQL),
    (catalog.titles_per_person_seeded, catalog.TITLES_PER_PERSON_SEEDED_SQL),
    (catalog.all_film_titles, catalog.ALL_FILM_TITLES_SQL),
    (catalog.all_credits, catalog.ALL_CREDITS_SQL),
    (catalog.shared_credit_pairs, catalog.SHARED_CREDIT_PAIRS_SQL),
    (catalog.people_in_both_catalogs, catalog.PEOPLE_IN_BOTH_CATALOGS_SQL),
    (catalog.cross_catalog_credits, catalog.CROSS_CATALOG_CREDITS_SQL),
    (catalog.credit_tuples, catalog.CREDIT_TUPLES_TEXT_SQL),
    (catalog.performer_title_strings, catalog.PERFORMER_TITLE_STRINGS_SQL),
    (catalog.cast_experience_by_work, catalog.CAST_EXPERIENCE_BY_WORK_SQL),
    (catalog.credits_per_person_id, catalog.CREDITS_PER_PERSON_ID_SQL),
    (catalog.top_performers_by_credits, catalog.TOP_PERFORMERS_BY_CREDITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, scale, query, sql):
    base = sf_dir(scale)
    assert_same_as_sql(query(spark, base), base, sql)


def test_titles_in_parts_join_to_the_whole_strings(spark):
    base = sf_dir("odd")
    parts = {}
    for row in sorted(catalog.title_parts_per_person(spark, base, 50).collect(), key=lambda r: r.part):
        parts.setdefault(row.person, []).append(row.titles)
    assert {p: ", ".join(t) for p, t in parts.items()} == {r.person: r.titles for r in catalog.titles_per_person(spark, base).collect()}
    assert max(map(len, parts.values())) > 1
    films = sorted(catalog.film_title_parts(spark, base, 20).collect(), key=lambda r: r.part)
    assert len(films) > 3 and ", ".join(r.titles for r in films) == catalog.all_film_titles(spark, base).first().titles


def test_both_catalogs_in_parts_join_to_the_whole_lists(spark):
    base = sf_dir("odd")
    movies, shows, parts = {}, {}, 0
    for row in sorted(catalog.cross_catalog_credit_parts(spark, base, 50).collect(), key=lambda r: r.part):
        movies[row.person] = movies.get(row.person, []) + row.movies
        shows[row.person] = shows.get(row.person, []) + row.shows
        parts += 1
    whole = catalog.cross_catalog_credits(spark, base).collect()
    assert parts > len(whole)
    assert movies == {r.person: r.movies for r in whole} and shows == {r.person: r.shows for r in whole}
