"""Document languages: held-out accuracy, shares of mixed texts, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from troupe.llm import language_id


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    found = language_id.language_predictions(spark, sf_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, all_ = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.99 and all_ > 200


def test_mixed_and_odd_texts(spark):
    # Made up for the test: three invented languages with their own letters, and texts that mix them.
    random = np.random.default_rng(5)
    words = {k: ["".join(random.choice(list(letters), 5)) for _ in range(300)] for k, letters in {"xa": "abcde", "xb": "cdefgh", "xc": "uvwä"}.items()}
    words["xa"][0] = words["xb"][0]

    def text(lang, n):
        return " ".join(random.choice(words[lang], n))

    known = [(text(lang, 80), lang) for lang in words for _ in range(40)]
    learned = language_id.train_languages(spark.createDataFrame([*known, (None, "xa"), ("no label", None)], "text string, lang string"))
    assert learned.languages == ["xa", "xb", "xc"]
    texts = [f"{text('xa', 150)} {text('xb', 50)}", f"{text('xc', 300).upper()}\n{text('xb', 100)}", text("xb", 3), None, "", "12 — 34!", text("xa", 200_000)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, languages string")
    found = {r.doc_id: {x.lang: x.share for x in r.languages} for r in language_id.identify_languages(docs, learned).collect()}
    assert found[0] == pytest.approx({"xa": 0.75, "xb": 0.25}, abs=0.04)
    assert found[1] == pytest.approx({"xc": 0.75, "xb": 0.25}, abs=0.04)
    assert found[2] == {"xb": 1} and found[6] == {"xa": 1}
    assert found[3] == found[4] == found[5] == {}
    assert language_id.identify_languages(docs.limit(0), learned).count() == 0
    assert language_id.train_languages(docs.limit(0).withColumn("lang", F.lit("xa"))) is None
    assert language_id.identify_languages(docs, None).where("size(languages) = 0").count() == len(texts)


def test_likelihood_of_the_mixture_is_at_its_peak():
    # The fitted shares against a fine grid over two languages.
    fit = np.log(np.random.default_rng(2).dirichlet([1, 1], 400) + 0.05)
    share = language_id.mixture(fit, np.array([400]))[0]
    grid = np.linspace(0, 1, 1001)
    likely = [np.log(np.exp(fit) @ [1 - g, g]).sum() for g in grid]
    assert share[1] == pytest.approx(grid[np.argmax(likely)], abs=0.02)
