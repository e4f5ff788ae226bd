"""Language labels: held-out accuracy, one prediction per message, unlabelled messages included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import duck, sf_dir
from troupe.plans import language


def test_heldout_accuracy_and_coverage(spark):
    base = sf_dir("sf0.01")
    model, acc = language.train(spark, base)
    assert acc >= 0.9
    preds = language.predict(model, language.messages(spark, base))
    want_ids = duck(base, "SELECT count(DISTINCT msg_id) AS n FROM posts WHERE text IS NOT NULL AND text <> ''").n[0]
    assert preds.count() == want_ids == preds.select("msg_id").distinct().count()
    assert {r.predicted for r in preds.select("predicted").distinct().collect()} <= set(language.LANGUAGES)
    unlabelled = language.messages(spark, base).where(F.col("lang").isNull()).select("msg_id")
    assert preds.join(unlabelled, "msg_id", "left_semi").count() == unlabelled.count() > 0


def test_trigrams():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    row = spark.createDataFrame([("Ab",), ("",)], "t string").select(language.char_trigrams("t").alias("g")).collect()
    assert row[0].g == [" ab", "ab "]
    assert row[1].g == []


def test_job_writes_accuracy_and_predictions(spark, tmp_dir):
    base = sf_dir("sf0.01")
    acc = language.write_language_labels(spark, base, tmp_dir)
    stored = spark.read.parquet(f"{tmp_dir}/metrics").first().heldout_accuracy
    assert acc == stored >= 0.9
    preds = spark.read.parquet(f"{tmp_dir}/post_language_classifier")
    assert preds.columns == ["msg_id", "predicted"] and preds.count() > 0


def test_messages_are_stored_without_trigrams(spark, tmp_dir):
    # Made up for the test: short messages in two languages.
    rows = [(i, f"2024-01-01 00:00:{i:02}", "guten tag" if i % 2 else "good day", "de" if i % 2 else "en") for i in range(40)]
    posts = spark.createDataFrame(rows, "msg_id long, at string, text string, lang string").selectExpr(
        "msg_id", "timestamp(at) AS created_at", "timestamp(at) AS received_at", "struct(1L AS id, 'a' AS name, 'a' AS screen_name) AS user", "text", "lang"
    )
    posts.write.parquet(f"{tmp_dir}/posts.parquet")
    labels = language.post_language_classifier(spark, tmp_dir)
    assert {(r.msg_id % 2, r.predicted) for r in labels.collect()} == {(0, "en"), (1, "de")}
    plan = labels._jdf.queryExecution().executedPlan().toString()
    stored = [line for line in plan.splitlines() if "ExistingRDD" in line]
    assert stored and not any("grams" in line for line in stored)
