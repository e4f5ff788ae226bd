"""Message language: learn each message's language from its text and label every message.

Features are the lower-cased text's character trigrams (with edge markers), hashed into a
fixed-size vector by Spark ML's ``HashingTF``; the model is multinomial naive Bayes, trained
in one distributed aggregation pass. Labels are the messages' ``lang`` values. A fifth of
the labelled message ids, chosen by a hash of the id, is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.session import ensure_checkpoint_dir
from troupe.sources.tables import read_table

LANGUAGES = ("de", "en", "es", "fr")


# Overlapping three-character windows: a zero-width lookahead captures each one in a single scan.
TRIGRAM = r"(?s)(?=(.{3}))"


def char_trigrams(text: str | Column) -> Column:
    """Character trigrams of `` <lower-cased text> `` (spaces mark the edges)."""
    padded = F.concat(F.lit(" "), F.lower(F.col(text) if isinstance(text, str) else text), F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(TRIGRAM), 1)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message id with non-empty text: ``msg_id, text, lang`` (earliest delivery)."""
    posts = read_table(spark, base_dir, "posts")
    first = posts.groupBy("msg_id").agg(F.min_by(F.struct("text", "lang"), "received_at").alias("_m"))
    rows = first.select("msg_id", "_m.text", "_m.lang")
    return rows.where(F.col("text").isNotNull() & (F.col("text") != "")).withColumn("grams", char_trigrams("text"))


def held_out(msg_id: str = "msg_id", fraction: float = 0.2, seed: int = 7) -> Column:
    """True for a fixed ``fraction`` of ids, chosen by hashing the id (stable across runs)."""
    bucket = F.pmod(F.xxhash64(F.col(msg_id), F.lit(seed)), F.lit(1_000_000))
    return bucket < F.lit(int(fraction * 1_000_000))


def language_pipeline(num_features: int = 1 << 16) -> Pipeline:
    index = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc").setHandleInvalid("skip")
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)
    model = NaiveBayes(modelType="multinomial", smoothing=0.5, featuresCol="features", labelCol="label")
    return Pipeline(stages=[index, features, model])


def fit(spark: SparkSession, base_dir: str, fraction: float = 0.2, rows: DataFrame | None = None) -> PipelineModel:
    """Fit on the labelled messages outside the held-out fraction (of ``rows`` when given)."""
    rows = rows if rows is not None else messages(spark, base_dir)
    labelled = rows.where(F.col("lang").isin(*LANGUAGES))
    # Fitting reads the training rows several times (label index, then the model); keep them
    # in executor memory, spilling to disk, only while fitting. Their trigrams take many times
    # the room of the text, so they are made anew when read.
    training = labelled.where(~held_out(fraction=fraction)).select("text", "lang").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return language_pipeline().fit(training.withColumn("grams", char_trigrams("text")))
    finally:
        training.unpersist()


def heldout_accuracy(model: PipelineModel, spark: SparkSession, base_dir: str, fraction: float = 0.2) -> float:
    """Share of held-out labelled messages whose predicted language equals their label."""
    labelled = messages(spark, base_dir).where(F.col("lang").isin(*LANGUAGES))
    scored = model.transform(labelled.where(held_out(fraction=fraction)))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return float(acc or 0.0)


def train(spark: SparkSession, base_dir: str, fraction: float = 0.2) -> tuple[PipelineModel, float]:
    """Fit, then measure accuracy on the held-out fraction: (model, accuracy)."""
    model = fit(spark, base_dir, fraction)
    return model, heldout_accuracy(model, spark, base_dir, fraction)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``msg_id, predicted`` for every row, labelled or not."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("lang", F.lit(labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select("msg_id", "predicted")


def post_language_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every message with text, including those without a label.

    The deduplicated messages are stored once with ``checkpoint()`` (below the shared
    checkpoint folder), without their trigrams, and read by both the fit and the predictions.
    """
    ensure_checkpoint_dir(spark)
    rows = messages(spark, base_dir).drop("grams").checkpoint().withColumn("grams", char_trigrams("text"))
    model = fit(spark, base_dir, rows=rows)
    return predict(model, rows)


def write_language_labels(spark: SparkSession, input_dir: str, output_dir: str) -> float:
    """Job: train, write the held-out accuracy and the predictions; returns the accuracy."""
    out = output_dir.rstrip("/")
    model, acc = train(spark, input_dir)
    spark.createDataFrame([(acc,)], "heldout_accuracy double").write.mode("overwrite").parquet(f"{out}/metrics")
    predict(model, messages(spark, input_dir)).write.mode("overwrite").parquet(f"{out}/post_language_classifier")
    return acc
