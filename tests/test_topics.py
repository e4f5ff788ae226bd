"""Topic clusters follow the messages' languages; word vectors cover all words and place frequent neighbours close together."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import duck, sf_dir
from troupe.functions.text import normalized_words
from troupe.plans import language, topics
from troupe.sources.tables import read_table


def test_topics_cover_messages_and_follow_language(spark):
    base = sf_dir("sf0.01")
    clusters = topics.post_topic_clusters(spark, base)
    words = topics.message_words(spark, base)
    assert clusters.count() == words.count() == clusters.select("msg_id").distinct().count()
    labels = language.messages(spark, base).where(F.col("lang").isNotNull()).select("msg_id", "lang")
    pairs = Counter((r.topic, r.lang) for r in clusters.join(labels, "msg_id").collect())
    majority = Counter()
    for (topic, _), n in pairs.items():
        majority[topic] = max(majority[topic], n)
    assert sum(majority.values()) / sum(pairs.values()) >= 0.75


def test_word_vectors_keep_neighbours_close(spark):
    base = sf_dir("sf0.01")
    vectors = {r.word: np.array(r.vector) for r in topics.word_vectors(spark, base).collect()}
    assert vectors and all(len(v) == 50 for v in vectors.values())
    words = read_table(spark, base, "book_lines").select(F.explode(normalized_words("value")).alias("w")).distinct()
    assert {r.w for r in words.collect()} == set(vectors)
    lines = duck(base, "SELECT value FROM book_lines WHERE value IS NOT NULL").value
    neighbours = Counter()
    for line in lines:
        ws = [w for w in line.lower().split() if w in vectors]
        neighbours.update(zip(ws, ws[1:]))

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))

    close = [cos(vectors[a], vectors[b]) for (a, b), _ in neighbours.most_common(200) if a != b]
    rng = random.Random(5)
    words = sorted(vectors)
    far = [cos(vectors[rng.choice(words)], vectors[rng.choice(words)]) for _ in range(200)]
    assert np.mean(close) > np.mean(far)


def test_word_vectors_send_no_vocabulary_to_all(spark, tmp_dir):
    lines = [(i, "own", i, f"word{i} near{i % 3} end") for i in range(9)]
    spark.createDataFrame(lines, "line_id long, book_id string, line_no int, value string").write.parquet(f"{tmp_dir}/book_lines.parquet")
    vectors = topics.word_vectors(spark, tmp_dir)
    assert vectors.count() == 13
    assert "Broadcast" not in vectors._jdf.queryExecution().executedPlan().toString()
