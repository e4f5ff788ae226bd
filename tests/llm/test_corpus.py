"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import collections
import glob
import hashlib
import itertools
import math
import os
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from troupe.llm import exact_dedup, language_model, mixing, near_dedup, pieces, quality, secret_scan, token_files, top_k, url_filter

DOCS = "doc_id long, text string, source string"
PROSE = " ".join(f"word{i % 37}x{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, equal and near texts, a repeated row, and a very long text."""
    rows = [
        (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.replace("x30", "y30"), "b"), (4, None, None), (5, "", ""),
        (None, "no id here", "a"), (6, "Ä b\n\n c, d. e's", "b"), (6, "Ä b\n\n c, d. e's", "b"), (7, "lang " * 60_000, "c"),
    ]
    return spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("own"))


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(odd):
    marked = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(odd).collect()}
    assert marked[1] == (2, 2, False) and marked[2] == (2, 2, True) and marked[3] == (3, 1, True)
    assert marked[4] == (5, 2, False) and marked[None] == (None, 1, True)
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns and left.select("kept").distinct().collect() == [("own",)]
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "3", "5", "6", "7", "None"]
    assert exact_dedup.drop_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sorted(texts):
        for j in texts:
            if j < i and (texts[i] == texts[j] or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j]))):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: root(i) for i in texts}
    kept = near_dedup.drop_near_duplicates(odd)
    assert {r.doc_id for r in kept.collect()} == {1, 4, 6, 7, None}
    assert near_dedup.near_duplicate_classes(odd.limit(0)).count() == 0


def test_near_duplicates_that_repeat_their_shingles_differently(spark):
    # Made up for the test: the second text of each pair repeats its first 20 words a hundred times.
    rows = []
    for i in range(20):
        words = [f"w{i}x{k}" for k in range(100)]
        rows += [(2 * i, " ".join(words), None), (2 * i + 1, " ".join(words[:20] * 100 + words[20:]), None)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(40)}


def test_mixture_reaches_its_weights(spark, odd):
    rows = [(i, "w " * 10, "large" if i % 10 else "small") for i in range(5000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs, max_repeats=2.0).cache()
    times = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert times["large"] == 4500 and abs(times["small"] - 1000) <= 5
    assert mixed.select("doc_id").distinct().count() == 5000
    start = mixed.where("mix_position < 0.2").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in start}["small"] == pytest.approx(200, abs=40)
    even = mixing.mix(docs, entropy=math.log(2) - 1e-6, max_repeats=None).groupBy("source").count().collect()
    assert even[0]["count"] == pytest.approx(even[1]["count"], rel=0.02)
    assert {r.doc_id for r in mixing.mix(odd).collect()} == {1, 2, 3, 4, 5, 6, 7, None}
    assert mixing.mix(odd.limit(0)).count() == 0


def test_secrets_match_the_patterns(spark):
    # Invented credentials.
    texts = [
        None, "", "password: token: abcdefgh", '\U0001f600 API_KEY = "abc/def=" AKIA' + "Q7" * 8, "x " + "0af3" * 6,
        "seen x9Kq2mZp7LtR4vWc8NbY3fHs here", "a" * 23 + " secret=short",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text or "")]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text or "")]
        assert [s for s in found[i] if s[0] != "random"] == sorted(want, key=lambda s: s[1])
    assert found[5] == [("random", 5, 29)]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_then_the_trees(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/", "http://b.net/es/x?y", "http://b.net", None, "no scheme"]
    good = [(f"https://site{i % 9}.org/news/{'abcdefg'[i % 7]}", 0) for i in range(400)]
    bad = [(f"http://x{i}.biz/{i * 7919}?a={i}&b={i}&c=1", 1) for i in range(400)]
    model = url_filter.UrlModel(spark.createDataFrame(good + bad + [(None, None)], "url string, bad int"))
    pages = spark.createDataFrame([(u,) for u in urls + ["http://x9999.biz/123456?a=1&b=2&c=1", "https://site3.org/news/b"]], "url string")
    judged = {r.url: r for r in url_filter.judge_urls(pages, model, url_filter.RULES).collect()}
    assert [judged[u].rule for u in urls] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None]
    assert (judged[urls[0]].host, judged[urls[0]].path, judged[urls[0]].verdict) == ("www.example.com", "/en/1", "allow")
    assert (judged[None].host, judged["no scheme"].path) == ("", "")
    assert judged["http://x9999.biz/123456?a=1&b=2&c=1"].verdict == "block"
    assert judged["https://site3.org/news/b"].verdict == "allow"


def test_url_suffixes_count_all_labels_that_train_no_tree(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 200)
    labelled = spark.createDataFrame([(f"https://a{i}.site{i % 9}.org/{i}", i % 2) for i in range(2000)], "url string, bad int")
    suffixes = url_filter.UrlModel(labelled).suffixes.toPandas()
    assert 1800 < np.expm1(suffixes.suffix_log_count).sum() < 2000


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-3, 4, (300, 6)) * random.integers(0, 2, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [1, None])], "id long, weights array<long>")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in top_k.top_k(table.where("id % 50 = 0"), table, 5).collect()}
    for q in range(0, 300, 50):
        best = sorted(((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q))[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 30


def test_top_k_over_several_blocks_sends_no_table_to_all(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROWS", 64)
    monkeypatch.setattr(top_k, "MOST_ROWS", 64)
    vectors = np.random.default_rng(2).integers(-9, 10, (400, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, weights array<long>")
    result = top_k.top_k(table.where("id % 50 = 0"), table, 3)
    found = {(r.query_id, r.rank): (r.id, r.score) for r in result.collect()}
    for q in range(0, 400, 50):
        best = sorted(((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q))[:3]
        assert [found[q, k + 1] for k in range(3)] == [(i, -s) for s, i in best]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert len(found) == 24 and "Broadcast" not in plan


def test_token_files_give_back_single_documents(spark, odd, tmp_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model_file("word_bpe_49k.json"))
    token_files.write_token_files(odd, f"{tmp_dir}/tokens", model_file("word_bpe_49k.json"))
    found = {}
    for name in sorted(glob.glob(f"{tmp_dir}/tokens/part-*")):
        with open(name, "rb") as content:
            file = token_files.TokenFile(content)
            found |= {int(i): file.read(int(i)).tolist() for i in file.doc_ids}
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd.collect()}
    assert found == {token_files.NO_ID if i is None else i: ids for i, ids in want.items()}


def test_pieces_match_every_segmentation_and_decode_exactly(spark, odd):
    with open(model_file("piece_bpe_32k.model"), "rb") as file:
        known = pieces.Pieces(file.read(), ranked=True)

    def every(text, at=0):
        if at == len(text):
            yield 0.0, []
        for end in range(at + 1, len(text) + 1):
            for start, score, ids in known.edges(text, end):
                if start == at:
                    yield from ((score + s, ids + rest) for s, rest in every(text, end))

    texts = ["the abc", "é\n", "", "a b c d", "rely on it", "a  b", "   é", "to  ", "  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode_documents(docs, model_file("piece_bpe_32k.model")).collect():
        found = [(row.score, list(row.ids))]
        for other in row.alternatives:
            ids = list(row.ids)
            for change in reversed(other.changes):
                ids[change["at"] : change["at"] + change["drop"]] = change.ids
            found.append((row.score + other.score, ids))
        want = sorted(every(" " + texts[row.doc_id]), key=lambda s: -s[0])[: pieces.SEGMENTATIONS]
        assert [s for s, _ in found] == pytest.approx([s for s, _ in want])
        assert found[0][1] == want[0][1] and len({tuple(ids) for _, ids in found}) == len(found)
    whole = pieces.encode_documents(odd, model_file("piece_bpe_32k.model"))
    assert whole.where("exact").count() == odd.count()
    with open(model_file("piece_bpe_32k.model"), "rb") as file:
        decoded = whole.where("doc_id = 6").select(pieces.decode_pieces("ids", file.read()).alias("text"))
    assert decoded.first().text == "Ä b\n\n c, d. e's"


def test_words_with_many_equal_segmentations(spark):
    # Made up for the test: long runs of one character, among them spaces.
    texts = ["a" * 1000, "=" * 20_000, "x" + " " * 3000 + "y", "ab" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.encode_documents(docs, model_file("piece_bpe_32k.model")).collect()
    assert all(r.exact and len(r.alternatives) == 3 and r.alternatives[0].score <= 0 for r in found) and len(found) == len(texts)


def test_token_ids_of_special_words_in_other_case(spark, tmp_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model_file("word_bpe_49k.json"))
    with open(model_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.word_encoder(file.read(), 2)
    texts = ["<|ENDOFTEXT|> x", "<|endoftext|>", "A. B, c.D", "ÀÉ. I'M  ok, Ǆ", "", "UPPER, lower. "]
    ids, ends = encode(pa.array(texts))
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_many_matches_and_long_runs_in_one_text(spark):
    # Invented credentials, and text made to be slow to search.
    texts = ["password=abcdef1 " * 50_000, "-" * 1_000_000, "a/" * 300_000 + "1"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert [tuple(s) for s in spans[0]] == [("assign", 17 * k, 17 * k + 16) for k in range(50_000)] and spans[1] == []


def test_random_keys_of_one_kind_of_character(spark):
    # Keys drawn for the test, and long tokens made of ordinary words.
    draw = random.Random(5)
    keys = ["".join(draw.choices(kind, k=n)) for kind, n in ((string.ascii_letters, 35), (string.digits, 22)) for _ in range(200)]
    words = ["this-is-the-title-of-the-latest-article-on-the-site", "internationalisationandtranslation"]
    docs = spark.createDataFrame([(i, f"see {k} there") for i, k in enumerate(keys + words)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert sum(found[i] == [("random", 4, 39)] for i in range(200)) >= 140
    assert sum(found[i] == [("random", 4, 26)] for i in range(200, 400)) >= 140
    assert found[400] == found[401] == []


def test_line_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    model = quality.LineModel()
    model.weights, model.pairs = rng.normal(size=quality.SIZE), rng.normal(size=(2, 2))
    lines = np.array([1, 5, 3])
    features = rng.normal(size=(lines.sum(), quality.SIZE)) / 4
    good, _ = model.marginals(features, lines)
    for first, n in zip(np.cumsum(lines) - lines, lines):
        fit = features[first : first + n] @ model.weights
        labels = np.array(list(itertools.product([0, 1], repeat=int(n))))
        likely = np.exp(labels @ fit + model.pairs[labels[:, :-1], labels[:, 1:]].sum(axis=1))
        assert good[first : first + n] == pytest.approx(likely @ labels / likely.sum())


def test_quality_learns_from_long_texts(spark):
    # Made up for the test: every labelled text has more than 100,000 bytes.
    texts = [(i, ("A plain line of words.\n" if i % 2 else "$$ 77 ## 12\n") * 10_000, "a") for i in range(8)]
    docs = spark.createDataFrame(texts, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()} == {1, 3, 5, 7}


def test_quality_of_held_out_documents(spark, odd):
    folder = sf_dir("sf0.1")
    found = quality.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = (found[found.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.99 and (good >= quality.GOOD_FROM).mean() > 0.99
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert quality.drop_low_quality(odd, labels).count() == odd.count()


def test_language_model_beats_word_frequencies(spark, odd):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    held_out = F.col("doc_id") % 5 == 1
    found = language_model.score_documents(docs, held_out).toPandas().set_index("doc_id")
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    tokens = {r.doc_id: re.findall("[^\x20\x09-\x0d]+", (r.text or "").translate(lower)) + [None] for r in docs.collect()}
    counts = collections.Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert found.base_score[i] == pytest.approx(want) and found.n_known[i] == sum(counts[w] > 0 for w in words)
    apart = found[found.held_out]
    assert apart.score.sum() > apart.base_score.sum() + 0.1 * apart.n_tokens.sum()
    assert language_model.score_documents(odd, F.lit(None).cast("boolean")).count() == odd.count()


def test_language_model_learns_from_long_texts(spark):
    # Made up for the test: each word tells the next, in texts of 30,000 bytes and more.
    texts = [(i, " ".join(f"word{(i + k) % 10}" for k in range(6_000)), None) for i in range(41)]
    found = language_model.score_documents(spark.createDataFrame(texts, DOCS), F.col("doc_id") == 40).where("held_out").first()
    assert found.score > found.base_score + 0.5 * found.n_tokens
    assert language_model.vocabulary_size(10**8) > 4 * language_model.vocabulary_size(10**6)


def test_digest_of_an_empty_text(spark):
    row = exact_dedup.exact_duplicate_report(spark, sf_dir("sf0.001")).where("group_size > 1").first()
    assert len(row.text_sha256) == len(hashlib.sha256(b"").hexdigest())


def test_hashing_long_texts_takes_little_memory():
    # Made up for the test: 8 MB of words.
    texts = pa.array([" ".join(f"word{i * 97 + k:06}" for k in range(1_000)) for i in range(760)])
    tracemalloc.start()
    for _ in language_model._hashes(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_network_slopes_match_differences():
    network = language_model.Network(np.arange(40, 0, -1).astype(float))
    random = np.random.default_rng(4)
    network.weights = {k: random.standard_normal(v.shape) * 0.3 for k, v in network.weights.items()}  # as doubles, for exact differences
    states, words = random.standard_normal((60, language_model.HIDDEN)), random.integers(0, 45, 60)
    slopes = {k: np.zeros_like(v) for k, v in network.weights.items()}
    scores, back = network.output(states, words, slopes)
    assert np.allclose(scores, network.output(states, words)[0]) and (scores < 0).all()
    for held, slope in [(network.weights[k], slopes[k]) for k in ("class", "class_bias", "word", "word_bias")] + [(states, back)]:
        at = tuple(random.integers(0, n) for n in held.shape)
        held[at] += 1e-5
        assert abs((network.output(states, words)[0].sum() - scores.sum()) / 1e-5 - slope[at]) < 1e-3
        held[at] -= 1e-5


@pytest.mark.parametrize("size", [0.3, 60.0])
def test_network_scores_match_plain_softmax(size):
    network = language_model.Network(np.arange(40, 0, -1).astype(float))
    random = np.random.default_rng(5)
    network.weights = {k: random.standard_normal(v.shape) * size for k, v in network.weights.items()}  # large ones overflow unless shifted
    states, words, w = random.standard_normal((600, language_model.HIDDEN)), random.integers(0, 45, 600), network.weights
    found, starts = network.output(states, words)[0], network.class_start
    for state, word, score in zip(states, words, found, strict=True):
        own = network.word_class[min(word, network.other)]
        scores = state @ w["class"] + w["class_bias"]
        want = scores[own] - np.logaddexp.reduce(scores)
        if word < network.other:
            scores = w["word"] @ state + w["word_bias"]
            want += scores[word] - np.logaddexp.reduce(scores[starts[own] : starts[own + 1]])
        assert score == pytest.approx(want, abs=1e-6)
