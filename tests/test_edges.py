"""Small invented tables with nulls, repeats and namesakes, and the results they must give."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from troupe.plans import catalog, feed, quality, roster
from troupe.sources.files import scan_numbered_lines
from troupe.sources.roster import split_roster


@pytest.fixture(scope="module")
def credits_dir(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="troupe-edges-")
    people = [
        ("p1", "Ada", ["t1", "t2"]), ("p2", "Bo", ["t1"]), ("p3", "Bo", ["t2"]),
        ("p4", "Cy", ["s1", None]), ("p5", "Di", []), ("p6", None, None),
    ]
    films = [
        ("t1", "Alpha", None, ["p1", "p2", "p9"]), ("t2", "Beta", "x", ["p1", "p3", "p1"]),
        ("t3", "Gamma", None, []), ("t4", "Omega", None, None),
    ]
    shows = [("s1", "Delta", ["p1", "p4", "p6"])]
    spark.createDataFrame(people, "person_id string, name string, titles array<string>").write.parquet(
        f"{root}/performers.parquet"
    )
    spark.createDataFrame(films, "work_id string, name string, storyline string, cast_ids array<string>").write.parquet(
        f"{root}/films.parquet"
    )
    spark.createDataFrame(shows, "work_id string, name string, cast_ids array<string>").write.parquet(
        f"{root}/series.parquet"
    )
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_credit_joins_and_groupings(spark, credits_dir):
    d = credits_dir
    assert _rows(catalog.film_credits(spark, d)) == [
        ("Ada", "Alpha"), ("Ada", "Beta"), ("Ada", "Beta"), ("Bo", "Alpha"), ("Bo", "Beta"),
    ]
    assert _rows(catalog.credits_per_person(spark, d)) == [("Ada", 3), ("Bo", 2)]
    assert _rows(catalog.all_film_titles(spark, d)) == [("Alpha, Beta, Gamma, Omega",)]
    assert _rows(catalog.titles_per_person(spark, d)) == [("Ada", "Alpha, Beta, Beta"), ("Bo", "Alpha, Beta")]
    assert _rows(catalog.titles_per_person_seeded(spark, d, seed="seen:")) == [
        ("Ada", "seen:, Alpha, Beta, Beta"), ("Bo", "seen:, Alpha, Beta"),
    ]
    got = {r.title: r.avg_credits for r in catalog.cast_experience(spark, d).collect()}
    assert got == pytest.approx({"Alpha": 2.5, "Beta": 8 / 3})
    assert _rows(catalog.cross_catalog_credits(spark, d)) == [
        ("Ada", ["Alpha", "Beta", "Beta"], ["Delta"]), ("Bo", ["Alpha", "Beta"], []), ("Cy", [], ["Delta"]),
    ]
    assert _rows(catalog.shared_credit_pairs(spark, d)) == []
    assert len(_rows(catalog.all_credits(spark, d))) == 7
    assert _rows(catalog.people_in_both_catalogs(spark, d)) == [("Ada",)]
    assert _rows(catalog.performer_title_strings(spark, d)) == [
        ("p1", "Ada", "t1,t2"), ("p2", "Bo", "t1"), ("p3", "Bo", "t2"), ("p4", "Cy", "s1,null"),
        ("p5", "Di", ""), ("p6", None, None),
    ]


def test_empty_catalog_gives_null_title_string(spark, tmp_dir):
    spark.createDataFrame([], "work_id string, name string, storyline string, cast_ids array<string>").write.parquet(
        f"{tmp_dir}/films.parquet"
    )
    assert _rows(catalog.all_film_titles(spark, tmp_dir)) == [(None,)]


def test_quality_rules(spark, credits_dir):
    breaks = set(_rows(quality.catalog_validation(spark, credits_dir)))
    assert ("film", "t1", "unknown_member") in breaks
    assert ("film", "t2", "repeated_member") in breaks
    assert ("film", "t3", "empty_cast") in breaks and ("film", "t4", "null_cast") in breaks
    assert ("film", "t1", "bad_id") in breaks
    assert _rows(quality.performers_without_credits(spark, credits_dir)) == [("p5", "Di")]
    assert _rows(quality.dangling_cast_ids(spark, credits_dir)) == [("p9", 1)]
    assert _rows(quality.namesake_groups(spark, credits_dir)) == [("Bo", 2, ["p2", "p3"])]


def test_writers_round_trip(spark, credits_dir, tmp_dir):
    catalog.write_cross_catalog(spark, credits_dir, tmp_dir)
    for side in ("film_credits", "series_credits", "shared_credit_pairs", "cross_catalog_credits"):
        assert os.path.isdir(f"{tmp_dir}/{side}")
    assert spark.read.parquet(f"{tmp_dir}/film_credits").count() == 5
    catalog.write_credit_tuples(spark, credits_dir, tmp_dir)
    lines = sorted(r.value for r in spark.read.text(f"{tmp_dir}/credit_tuples_text").collect())
    assert lines == ["(Ada,Alpha)", "(Ada,Beta)", "(Ada,Beta)", "(Bo,Alpha)", "(Bo,Beta)"]
    quality.write_catalog_validation(spark, credits_dir, tmp_dir)
    assert _rows(spark.read.parquet(f"{tmp_dir}/series_clean")) == []
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() > 0


def test_numbered_text_lines_and_roster_job(spark, tmp_dir):
    src = f"{tmp_dir}/roster_text"
    os.makedirs(src)
    with open(f"{src}/part-00000", "w", encoding="utf-8") as f:
        f.write("(p1,Ada,3)\r\n(p2,Zoë,0)\n\n(p3,Bo, Jr.,4)\n")
    with open(f"{src}/part-00001", "w", encoding="utf-8") as f:
        f.write("(p4,Cy,x)\n(p1,Ada,3)")
    lines = scan_numbered_lines(spark, src)
    assert _rows(lines.select("file", "line_no", "value")) == [
        ("part-00000", 1, "(p1,Ada,3)"), ("part-00000", 2, "(p2,Zoë,0)"), ("part-00000", 3, ""),
        ("part-00000", 4, "(p3,Bo, Jr.,4)"), ("part-00001", 1, "(p4,Cy,x)"), ("part-00001", 2, "(p1,Ada,3)"),
    ]
    parsed, rejects = split_roster(lines)
    assert parsed.count() == 4 and rejects.count() == 2
    out = f"{tmp_dir}/roster_out"
    roster.write_roster(spark, src, out, text_lines=True)
    assert spark.read.parquet(f"{out}/roster_parse").count() == 4
    assert spark.read.parquet(f"{out}/roster_rejects").count() == 2


def test_top_k_keeps_duplicates(spark, tmp_dir):
    rows = [("(p1,Ada,3)", "f", 1), ("(p1,Ada,3)", "f", 2), ("(p3,Bo, Jr.,4)", "f", 3), ("(p2,Zoë,0)", "f", 4)]
    spark.createDataFrame(rows, "value string, file string, line_no int").write.parquet(f"{tmp_dir}/roster_lines.parquet")
    got = [tuple(r) for r in roster.most_prolific(spark, tmp_dir, k=3, view="roster_edges").orderBy("rank").collect()]
    assert got == [(1, "Bo, Jr.", 4), (2, "Ada", 3), (3, "Ada", 3)]


def test_message_windows_at_boundaries(spark, tmp_dir):
    # Invented messages: seconds after 2024-01-01 00:00:00 UTC.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    msgs = [(1, 0, "ann", "Hi There"), (2, 1, "bob", "yo"), (3, 29, "ann", "OK"), (4, 30, "ann", "x")]
    rows = [
        (i, t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(seconds=s), (i, a, a), text, "en")
        for i, s, a, text in msgs
    ]
    schema = "msg_id long, created_at timestamp, received_at timestamp, user struct<id:long,name:string,screen_name:string>, text string, lang string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/posts.parquet")
    spark.createDataFrame([("HI", "l"), (" yo ", "l")], "term string, list_name string").write.parquet(
        f"{tmp_dir}/track_terms.parquet"
    )
    start = int(t0.timestamp())

    def at(df, s, who):
        return [r for r in df.collect() if int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) == start + s and r.author == who]

    texts = feed.author_window_text(spark, tmp_dir)
    assert at(texts, 0, "ann")[0].text == "hi there ok"
    assert at(texts, 2, "ann")[0].text == "ok x"
    ranked = feed.author_activity(spark, tmp_dir)
    assert (at(ranked, 0, "ann")[0].score, at(ranked, 0, "ann")[0].rank) == (11, 1)
    assert (at(ranked, 0, "bob")[0].score, at(ranked, 0, "bob")[0].rank) == (2, 2)
    assert at(ranked, 2, "ann")[0].score == 4
    counts = feed.author_window_message_count(spark, tmp_dir)
    assert at(counts, 0, "ann")[0].n == 2
    # Windows starting at -28, -26, ..., 30 seconds hold at least one of ann's messages.
    assert texts.where("author = 'ann'").count() == 30
    assert sorted(r.msg_id for r in feed.tracked_posts(spark, tmp_dir).collect()) == [1, 2]
