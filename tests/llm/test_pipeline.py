"""All stages of the corpus pipeline together, and joins that are shuffled because a side is large."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir
from troupe.llm import common, exact_dedup, near_dedup, url_filter


def test_stages_on_odd_documents(spark, tmp_dir):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir('sf0.001')}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id").where("n_chars > 2000").orderBy("doc_id").first()
    near = good.text.rsplit(" ", 1)[0] + " changed"
    added = [(1_000_001, good.text), (1_000_002, near), (1_000_003, None), (1_000_004, ""), (1_000_004, ""), (1_000_005, " \n ")]
    odd = spark.createDataFrame(added, "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{tmp_dir}/documents.parquet")
    labels.write.parquet(f"{tmp_dir}/labels.parquet")

    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_report(spark, tmp_dir).collect()}
    alike = {i for i, c in classes.items() if c == classes[good.doc_id]}
    assert alike >= {good.doc_id, 1_000_001, 1_000_002}

    rows = corpus_pipeline.run(spark, tmp_dir).collect()
    copies = collections.Counter(r.doc_id for r in rows)
    assert len(copies) > 50 and max(copies.values()) <= 2
    assert len(copies.keys() & alike) == 1
    assert len(copies.keys() & {1_000_003, 1_000_004}) <= 1
    assert all(r.exact for r in rows)


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicate_report, near_dedup.near_duplicate_report, url_filter.page_verdicts])
def test_large_sides_are_shuffled_with_the_same_result(spark, monkeypatch, find):
    folder = sf_dir("odd")
    expected = find(spark, folder).checkpoint()
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    found = find(spark, folder).checkpoint()
    assert expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_texts_without_copies_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    marked = exact_dedup._refined(docs, "text", "doc_id")
    assert marked.select("_whole").distinct().count() == 4000
