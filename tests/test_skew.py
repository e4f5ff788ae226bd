"""Results stay exact when one key holds a third of all rows (invented, deliberately skewed tables)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_as_sql
from troupe.plans import catalog, feed, graph


@pytest.fixture(scope="module")
def skewed_dir(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="troupe-skew-")
    rng = random.Random(1)
    people = [(f"nm{i:07d}", f"Name {i % 40}", None) for i in range(200)]
    films = []
    for w in range(600):
        cast = [f"nm{rng.randrange(1, 200):07d}" for _ in range(rng.randrange(2, 6))]
        cast += ["nm0000000"] * (len(cast) // 2 + 1)  # one performer in about a third of all entries
        films.append((f"tt{w:07d}", f"Work {w % 250}", None, cast))
    spark.createDataFrame(people, "person_id string, name string, titles array<string>").write.parquet(
        f"{root}/performers.parquet"
    )
    spark.createDataFrame(films, "work_id string, name string, storyline string, cast_ids array<string>").write.parquet(
        f"{root}/films.parquet"
    )
    spark.createDataFrame([("tt9999999", "Show", ["nm0000000", "nm0000001", "nm0000002"])],
                          "work_id string, name string, cast_ids array<string>").write.parquet(f"{root}/series.parquet")
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    posts = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.randrange(2, 300)  # account 1 writes a third of the rows
        at = t0 + dt.timedelta(seconds=rng.uniform(0, 4 * 3600))
        posts.append((i, at, at + dt.timedelta(seconds=1), (user, f"u{user}", f"u{user}"), f"text {i}", "en"))
    schema = ("msg_id long, created_at timestamp, received_at timestamp, "
              "user struct<id:long,name:string,screen_name:string>, text string, lang string")
    spark.createDataFrame(posts, schema).write.parquet(f"{root}/posts.parquet")
    return root


@pytest.mark.parametrize("query,sql", [
    (catalog.cast_experience, catalog.CAST_EXPERIENCE_SQL),
    (catalog.credit_person_counts, catalog.CREDIT_PERSON_COUNTS_SQL),
    (catalog.cross_catalog_credits, catalog.CROSS_CATALOG_CREDITS_SQL),
    (catalog.titles_per_person, catalog.TITLES_PER_PERSON_SQL),
    (feed.author_sessions, feed.AUTHOR_SESSIONS_SQL),
    (feed.author_minute_counts, feed.AUTHOR_MINUTE_COUNTS_SQL),
    (graph.similar_casts, graph.SIMILAR_CASTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_exact_under_skew(spark, skewed_dir, query, sql):
    assert_same_as_sql(query(spark, skewed_dir), skewed_dir, sql)


def test_sessions_do_not_depend_on_chunk_size(spark, skewed_dir):
    from pyspark.sql import functions as F

    from troupe.operators.sessions import sessionize

    rows = feed.posts(spark, skewed_dir).select(F.col("user.id").alias("user_id"), "created_at")
    whole = sessionize(rows, "user_id", "created_at", 30, chunk_seconds=10**9)
    for chunk in (7, 60, 600):
        cut = sessionize(rows, "user_id", "created_at", 30, chunk_seconds=chunk)
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0
