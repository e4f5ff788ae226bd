"""The command line runs batch and stream jobs from an input folder to an output folder."""

from __future__ import annotations

import os

import pytest

from tests.conftest import sf_dir
from troupe.cli import main
from troupe.plans import feed


def test_batch_job_writes_result(spark, tmp_dir):
    assert main(["cast_experience", "--input", sf_dir("sf0.001"), "--output", tmp_dir]) == 0
    assert spark.read.parquet(f"{tmp_dir}/cast_experience").columns == ["title", "avg_credits"]


def test_word_frequencies_from_text_files(spark, tmp_dir):
    src = os.path.join(tmp_dir, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("to be  to \nTo be,\n\na\tb\n")
    assert main(["word_frequencies", "--input", src, "--output", tmp_dir, "--text-lines"]) == 0
    got = [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/word_frequencies").orderBy("n", "word", ascending=[False, True]).collect()]
    assert got == [("to", 2), ("To", 1), ("a\tb", 1), ("be", 1), ("be,", 1)]


def test_stream_job_drains_input(spark, tmp_dir):
    src = os.path.join(tmp_dir, "feed")
    spark.read.parquet(os.path.join(sf_dir("sf0.001"), "posts.parquet")).write.parquet(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    assert main(["post_log", "--input", src, "--output", out, "--checkpoint", ckpt]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(src).count()


def test_writer_jobs_write_side_outputs(spark, tmp_dir):
    base = sf_dir("sf0.001")
    assert main(["most_prolific", "--input", base, "--output", tmp_dir]) == 0
    for table in ("roster_parse", "roster_rejects", "most_prolific"):
        assert os.path.isdir(os.path.join(tmp_dir, table))
    top = spark.read.parquet(f"{tmp_dir}/most_prolific").orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) <= 10
    assert main(["catalog_validation", "--input", base, "--output", tmp_dir]) == 0
    assert spark.read.parquet(f"{tmp_dir}/quarantine").columns == ["catalog", "work_id", "reason"]


def test_ranking_stream_job_writes_ranking_and_log(spark, tmp_dir):
    src = os.path.join(tmp_dir, "feed")
    spark.read.parquet(os.path.join(sf_dir("sf0.001"), "posts.parquet")).write.parquet(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    assert main(["author_activity", "--input", src, "--output", out, "--checkpoint", ckpt]) == 0
    assert spark.read.parquet(f"{out}/messages").count() == spark.read.parquet(src).count()
    assert os.path.isdir(f"{out}/ranking")


@pytest.mark.parametrize("name", ["author_posting_totals", "new_authors_per_minute", "author_sessions", "stream_word_counts", "mention_counts"])
def test_current_tables_of_streams(spark, tmp_dir, name):
    base = sf_dir("sf0.001")
    spark.read.parquet(os.path.join(base, "posts.parquet")).write.parquet(f"{tmp_dir}/feed")
    assert main([name, "--input", f"{tmp_dir}/feed", "--output", f"{tmp_dir}/changes"]) == 0
    assert main([f"{name}_table", "--input", f"{tmp_dir}/changes", "--output", tmp_dir]) == 0
    table, batch = spark.read.parquet(f"{tmp_dir}/{name}_table"), getattr(feed, name)(spark, base)
    assert table.columns == batch.columns
    assert table.exceptAll(batch).isEmpty() and batch.exceptAll(table).isEmpty()
