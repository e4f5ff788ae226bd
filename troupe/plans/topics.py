"""Topics and word vectors learned from the feed and the corpus.

Topic centroids have a size fixed by parameters, ``k x num_features``; word vectors come from
aggregations alone. What the executors receive from the driver stays bounded either way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.functions.text import normalized_words
from troupe.session import ensure_checkpoint_dir
from troupe.sources.tables import read_table


def message_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message id (earliest delivery) with its normalized words, empty ones dropped."""
    posts = read_table(spark, base_dir, "posts")
    first = posts.groupBy("msg_id").agg(F.min_by("text", "received_at").alias("text"))
    words = first.select("msg_id", normalized_words("text").alias("words"))
    return words.where(F.size("words") > 0)


def post_topic_clusters(
    spark: SparkSession, base_dir: str, k: int = 8, num_features: int = 1 << 14, seed: int = 11
) -> DataFrame:
    """``msg_id, topic``: k-means clusters of the messages' L2-normalized tf-idf vectors.

    Hashing keeps the feature space at ``num_features`` dimensions; each k-means step is one
    distributed pass that ships only the ``k`` centroids.
    """
    ensure_checkpoint_dir(spark)
    # Stored once below the shared checkpoint folder; fitting and labelling both read it.
    rows = message_words(spark, base_dir).checkpoint()
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=20),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("msg_id", F.col("topic").cast("int").alias("topic"))


def word_vectors(spark: SparkSession, base_dir: str, vector_size: int = 50, window: int = 5) -> DataFrame:
    """``word, vector``: a vector for every normalized word of the corpus, alike for words with like neighbours.

    Neighbours are the words up to ``window`` places away in the same line; a word alone in its
    line is its own. Each neighbour weighs by its positive pointwise mutual information with the
    word. The vector is a random projection of these weights: in every dimension they add up
    with a sign taken from the neighbour's hash. All steps are aggregations and joins on word
    pairs, so no vocabulary or model has to fit into one place.
    """
    ensure_checkpoint_dir(spark)
    if not 1 <= vector_size <= 64:
        raise ValueError("vector_size must be from 1 to 64, one for each bit of a hash")
    lines = read_table(spark, base_dir, "book_lines").select(normalized_words("value").alias("words"))

    def around(word, at):
        before = F.slice("words", F.greatest(at - window + 1, F.lit(1)), F.least(at, F.lit(window)))
        near = F.concat(before, F.slice("words", at + 2, window))
        return F.struct(word.alias("word"), F.when(F.size(near) > 0, near).otherwise(F.array(word)).alias("near"))

    places = lines.select(F.explode(F.transform("words", around)).alias("_p"))
    pairs = places.select("_p.word", F.explode("_p.near").alias("near")).groupBy("word", "near").agg(F.count("*").alias("n")).checkpoint()
    words = pairs.groupBy("word").agg(F.sum("n").alias("_word"))
    nears = pairs.groupBy("near").agg(F.sum("n").alias("_near"))
    total = pairs.agg(F.sum("n")).first()[0] or 1
    shared = F.log(F.col("n") * F.lit(float(total)) / F.col("_word") / F.col("_near"))
    # Both sides of these joins grow with the vocabulary, so neither is sent to every executor.
    weighted = pairs.join(words.hint("merge"), "word").join(nears.hint("merge"), "near").select(
        "word", F.greatest(shared, F.lit(1e-6)).alias("_weight"), F.xxhash64("near").alias("_bits")
    )
    signed = (F.sum(F.when(F.getbit("_bits", F.lit(d)) == 1, F.col("_weight")).otherwise(-F.col("_weight"))) for d in range(vector_size))
    return weighted.groupBy("word").agg(F.array(*signed).alias("vector"))
