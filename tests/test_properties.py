"""Laws: results ignore partitioning, cogroup sizes add up, roster tuples round-trip through text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from troupe.plans import catalog, corpus, feed, roster
from troupe.sources.files import scan_numbered_lines, tuple_text, write_lines
from troupe.sources.roster import split_roster

QUERIES = [
    catalog.cast_experience, catalog.titles_per_person, catalog.cross_catalog_credits,
    corpus.word_frequencies, corpus.top_words_per_book, feed.author_activity, feed.author_sessions,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_ignore_partitioning(spark, query):
    base = sf_dir("sf0.01")
    want = query(spark, base).collect()
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = query(spark, base).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_cogroup_sizes_add_up(spark):
    base = sf_dir("sf0.01")
    sizes = catalog.cross_catalog_credits(spark, base).agg(
        F.sum(F.size("movies")).alias("m"), F.sum(F.size("shows")).alias("s")
    ).first()
    assert sizes.m == catalog.film_credits(spark, base).count()
    assert sizes.s == catalog.series_credits(spark, base).count()


def test_roster_tuples_round_trip_through_text(spark, tmp_dir):
    parsed = roster.roster_parse(spark, sf_dir("sf0.01"))
    rows = parsed.select("person_id", "name", "movies_count")
    write_lines(rows.coalesce(3), tuple_text("person_id", "name", F.col("movies_count").cast("string")), f"{tmp_dir}/text")
    again, rejects = split_roster(scan_numbered_lines(spark, f"{tmp_dir}/text"))
    assert rejects.count() == 0
    back = again.select("person_id", "name", "movies_count")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
