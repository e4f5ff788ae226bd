"""Roster parsing and catalog quality checks against DuckDB, plus invented edge rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_as_sql, sf_dir
from troupe.plans import quality, roster
from troupe.sources import roster as roster_source

ORACLE_CASES = [
    (roster.roster_parse, roster.ROSTER_PARSE_SQL),
    (roster.roster_rejects, roster.ROSTER_REJECTS_SQL),
    (roster.most_prolific, roster.MOST_PROLIFIC_SQL),
    (roster.roster_count_histogram, roster.ROSTER_COUNT_HISTOGRAM_SQL),
    (roster.roster_vs_credits, roster.ROSTER_VS_CREDITS_SQL),
    (roster.roster_duplicate_lines, roster.ROSTER_DUPLICATE_LINES_SQL),
    (quality.dangling_cast_ids, quality.DANGLING_CAST_IDS_SQL),
    (quality.performers_without_credits, quality.PERFORMERS_WITHOUT_CREDITS_SQL),
    (quality.namesake_groups, quality.NAMESAKE_GROUPS_SQL),
    (quality.cast_size_stats, quality.CAST_SIZE_STATS_SQL),
    (quality.duplicate_work_titles, quality.DUPLICATE_WORK_TITLES_SQL),
    (quality.title_claim_mismatches, quality.TITLE_CLAIM_MISMATCHES_SQL),
    (quality.catalog_validation, quality.CATALOG_VALIDATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, scale, query, sql):
    base = sf_dir(scale)
    assert_same_as_sql(query(spark, base), base, sql)


def test_tuple_lines_edge_cases(spark):
    lines = spark.createDataFrame(
        [
            ("(p1,Ada,3)", "f", 1), ("(p1,Ada,3)", "f", 2), ("(p2,Zoë,0)", "f", 3),
            ("(p3,Bo, Jr.,4)", "f", 4), ("(p4,Cy,x)", "f", 5), ("(p5,Di)", "f", 6),
            ("(p6,Ed,2147483648)", "f", 7), ("", "f", 8), ("(,Nameless,-2)", "f", 9),
            (" (p7,Sp,1)", "f", 10), ("(p8,Dec,1.5)", "f", 11), ("(p9,Nl,1)\n", "f", 12),
        ],
        "value string, file string, line_no int",
    )
    parsed, rejects = roster_source.split_roster(lines)
    got = sorted(tuple(r) for r in parsed.collect())
    assert got == [
        ("f", 1, "p1", "Ada", 3), ("f", 2, "p1", "Ada", 3), ("f", 3, "p2", "Zoë", 0),
        ("f", 4, "p3", "Bo, Jr.", 4), ("f", 9, "", "Nameless", -2),
    ]
    assert sorted(r.line_no for r in rejects.collect()) == [5, 6, 7, 8, 10, 11, 12]
