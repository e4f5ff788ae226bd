"""Corpus jobs over book lines: token counts, rankings, bigrams, weights and sketches.

Tokens are the pieces of each non-null line split at every single space (U+0020), empty
pieces dropped; tabs, punctuation and case stay inside tokens. Words, where named, are
lower-cased pieces split at runs of Unicode white space with edge punctuation removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.functions.text import code_points, normalized_words, space_tokens
from troupe.operators import aggregates, ranking, sketches
from troupe.sources.files import scan_text
from troupe.sources.tables import read_table

TOKENS_SQL = """
tokens AS (
  SELECT line_id, book_id, token, CAST(pos - 1 AS INTEGER) AS position FROM (
    SELECT line_id, book_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
    FROM (SELECT line_id, book_id,
                 list_filter(string_split(value, ' '), lambda t: t <> '') AS toks
          FROM book_lines WHERE value IS NOT NULL)))
"""

WORD_FREQUENCIES_SQL = f"WITH {TOKENS_SQL} SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"

BOOK_TOKENS_SQL = f"WITH {TOKENS_SQL} SELECT line_id, book_id, position, token FROM tokens"

TOP_WORDS_SQL = f"""WITH {TOKENS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
ORDER BY n DESC, word LIMIT 10
"""

WORD_FREQUENCIES_PER_BOOK_SQL = f"""WITH {TOKENS_SQL}
SELECT book_id, token AS word, count(*) AS n FROM tokens GROUP BY book_id, token
"""

TOP_WORDS_PER_BOOK_SQL = f"""WITH {TOKENS_SQL}
SELECT book_id, rank, word, n FROM (
  SELECT book_id, word, n,
         CAST(row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT book_id, token AS word, count(*) AS n FROM tokens GROUP BY book_id, token))
WHERE rank <= 10
"""

BIGRAM_FREQUENCIES_SQL = """
WITH toks AS (
  SELECT list_filter(string_split(value, ' '), lambda t: t <> '') AS t FROM book_lines WHERE value IS NOT NULL),
pairs AS (
  SELECT unnest(list_zip(t[1:len(t) - 1], t[2:len(t)]), recursive := true) FROM toks WHERE len(t) >= 2)
SELECT element1 AS first, element2 AS second, count(*) AS n FROM pairs GROUP BY 1, 2
"""

BOOK_LINE_STATS_SQL = f"""WITH {TOKENS_SQL},
per_line AS (
  SELECT book_id, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS null_lines,
         count(*) FILTER (WHERE value IS NOT NULL AND len(list_filter(string_split(value, ' '), lambda t: t <> '')) = 0)
           AS blank_lines,
         CAST(max(length(value)) AS INTEGER) AS max_chars
  FROM book_lines GROUP BY book_id),
per_token AS (SELECT book_id, count(*) AS tokens, count(DISTINCT token) AS distinct_tokens FROM tokens GROUP BY book_id)
SELECT book_id, lines, null_lines, blank_lines, coalesce(tokens, 0) AS tokens,
       coalesce(distinct_tokens, 0) AS distinct_tokens, max_chars
FROM per_line LEFT JOIN per_token USING (book_id)
"""

APPROX_VOCABULARY_SIZE_SQL = f"""WITH {TOKENS_SQL}
SELECT count(*) AS tokens, count(DISTINCT token) AS distinct_estimate FROM tokens
"""


def book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_lines")


def tokens_of(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "book_id")) -> DataFrame:
    """One row per token with its 0-based position among the line's kept tokens."""
    exploded = lines.select(*keep, F.posexplode(space_tokens("value")).alias("position", "token"))
    return exploded.withColumn("position", F.col("position").cast("int"))


def book_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with its source: ``line_id, book_id, position, token``."""
    return tokens_of(book_lines(spark, base_dir)).select("line_id", "book_id", "position", "token")


def word_counts(lines: DataFrame) -> DataFrame:
    """Unordered ``word, n`` over the given lines (partial counts before the shuffle)."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return aggregates.count_by_key(words, "word")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each space-separated token, most frequent first, ties by word.

    ``word, n``. The final order is a range-partitioned sort, so it scales with the
    vocabulary rather than funnelling through one task.
    """
    return ranking.sort_desc(word_counts(book_lines(spark, base_dir)), desc=["n"], asc=["word"])


def write_word_frequencies(spark: SparkSession, input_path: str, output_dir: str, text_lines: bool = False) -> None:
    """Job: count tokens and write them sorted by count (descending), then word.

    ``input_path`` is the folder holding the ``book_lines`` table, or with ``text_lines``
    a text file or folder of text files read one row per line. The sorted result is
    written as Parquet part files whose order follows the sort.
    """
    if text_lines:
        lines = scan_text(spark, input_path)
    else:
        lines = book_lines(spark, input_path)
    counts = ranking.sort_desc(word_counts(lines), desc=["n"], asc=["word"])
    counts.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/word_frequencies")


def top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens: ``rank, word, n``."""
    counts = word_counts(book_lines(spark, base_dir))
    return ranking.top_k(counts, k, desc=["n"], asc=["word"]).select("rank", "word", "n")


def word_frequencies_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per book: ``book_id, word, n``."""
    toks = book_lines(spark, base_dir).select("book_id", F.explode(space_tokens("value")).alias("word"))
    return aggregates.count_by_key(toks, ["book_id", "word"])


def top_words_per_book(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of every book: ``book_id, rank, word, n``."""
    counts = word_frequencies_per_book(spark, base_dir)
    return ranking.top_k_per_group(counts, "book_id", k, desc=["n"], asc=["word"]).select(
        "book_id", "rank", "word", "n"
    )


def bigram_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent token pairs within lines: ``first, second, n``."""
    toks = book_lines(spark, base_dir).select(space_tokens("value").alias("t"))
    toks = toks.where(F.size("t") >= 2)
    # Token i pairs with token i + 1: zip the array without its last item with the array
    # without its first item.
    n = F.size("t") - 1
    pairs = toks.select(
        F.explode(F.arrays_zip(F.slice("t", 1, n).alias("first"), F.slice("t", 2, n).alias("second"))).alias("p")
    ).select("p.first", "p.second")
    return aggregates.count_by_key(pairs, ["first", "second"])


def book_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-book profile: ``lines, null_lines, blank_lines, tokens, distinct_tokens, max_chars``.

    Line statistics and token statistics are each reduced to one row per book before
    they are joined.
    """
    lines = book_lines(spark, base_dir)
    n_tokens = F.size(space_tokens("value"))
    per_line = lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("value").isNotNull() & (n_tokens == 0), 1)).alias("blank_lines"),
        F.sum(F.when(F.col("value").isNotNull(), n_tokens).otherwise(0)).alias("tokens"),
        F.max(code_points("value")).cast("int").alias("max_chars"),
    )
    vocab = lines.select("book_id", F.explode(space_tokens("value")).alias("token")).groupBy(
        "book_id", "token"
    ).agg(F.count(F.lit(1)).alias("_n")).groupBy("book_id").agg(F.count(F.lit(1)).alias("distinct_tokens"))
    joined = per_line.join(vocab, "book_id", "left")
    return joined.select(
        "book_id", "lines", "null_lines", "blank_lines", F.col("tokens").cast("bigint").alias("tokens"),
        F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens"), "max_chars",
    )


def normalized_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of lower-cased words with edge punctuation removed, most frequent first."""
    words = book_lines(spark, base_dir).select(F.explode(normalized_words("value")).alias("word"))
    return ranking.sort_desc(aggregates.count_by_key(words, "word"), desc=["n"], asc=["word"])


def word_tfidf_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequency times inverse book frequency per ``(book_id, word)``.

    tf is the word's share of the book's words, idf = ln(N / df) with N the number of
    books having a word and df the number of books holding the word. N enters the plan as
    a scalar subquery, so no row is joined against every other row.
    """
    words = book_lines(spark, base_dir).select("book_id", F.explode(normalized_words("value")).alias("word"))
    counts = aggregates.count_by_key(words, ["book_id", "word"], "c")
    book_totals = counts.groupBy("book_id").agg(F.sum("c").alias("book_words"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_books = book_totals.select(F.count(F.lit(1))).scalar()
    weighted = counts.join(book_totals, "book_id").join(doc_freq, "word")
    tf = F.col("c") / F.col("book_words")
    idf = F.log(n_books / F.col("df"))
    return weighted.select("book_id", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token count and a Theta-sketch estimate of distinct tokens (exact below 65,536)."""
    toks = book_lines(spark, base_dir).select(F.explode(space_tokens("value")).alias("token"))
    return toks.agg(
        F.count(F.lit(1)).alias("tokens"),
        sketches.distinct_estimate("token", 16).cast("bigint").alias("distinct_estimate"),
    )


def approx_heavy_words(spark: SparkSession, base_dir: str, share: float = 0.001, counters: int = 20000) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, from a Misra-Gries summary.

    ``word, n_estimate``. With ``counters >= 2 / share`` every token at or above the share
    is reported, none below half of it is, and estimates fall short by at most
    ``total / (counters + 1)`` (1/20,001 of the tokens by default).
    """
    toks = book_lines(spark, base_dir).select(F.explode(space_tokens("value")).alias("word"))
    summary, total = sketches.frequent_items(toks, "word", counters)
    floor = share * total - total / (counters + 1)
    return summary.where(F.col("n_estimate") >= F.lit(floor)).select(
        "word", F.col("n_estimate").cast("bigint").alias("n_estimate")
    )
