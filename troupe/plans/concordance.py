"""Every word of the book corpus with the text around it."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from troupe.functions.text import NORMALIZED_WORD
from troupe.sources.tables import read_table

CHUNK_LINES = 4096
TASK_CHUNKS = 16  # chunks of lines that a task cuts into tokens on average


def _last(tokens: Column, n: int) -> Column:
    return F.slice(tokens, F.greatest(F.size(tokens) - n, F.lit(0)) + 1, n)


def concordance_of(lines: DataFrame, width: int, at_most: int = 0) -> DataFrame:
    """``word, book_id, line_id, position, before, after`` for the words of (book_id, line_id, value).

    The text of a book is cut into chunks of line ids. A line takes its context from the lines
    next to it in its chunk, and at the edge of the chunk from the chunks next to it, of which
    only the first and last ``width`` tokens are passed on. So a book of any size is spread
    over many tasks, and one row per chunk follows the order of a whole book.

    Lines are dealt out as they are and cut into tokens afterwards, which take several times the
    room. The chunks' edges and the entries select the same rows, so one shuffle serves both.
    Adaptive execution would size tasks by the uncut lines, so ``at_most``, the number of lines if
    known, sets the number of tasks instead.
    """
    chunk = F.floor(F.col("line_id") / CHUNK_LINES).alias("_chunk")
    written = F.col("value").rlike(r"(?U)\S") & F.col("book_id").isNotNull() & F.col("_chunk").isNotNull()
    lines = lines.select("book_id", "line_id", chunk, "value").where(written)
    tasks = ceil(at_most / (CHUNK_LINES * TASK_CHUNKS))
    number = [max(tasks, lines.sparkSession.sparkContext.defaultParallelism)] if tasks > 1 else []
    lines = lines.repartition(*number, "book_id", "_chunk").sortWithinPartitions("book_id", "_chunk", "line_id")
    in_chunk = Window.partitionBy("book_id", "_chunk").orderBy("line_id")

    def joined(rows: DataFrame, window: Window) -> DataFrame:
        """Add the ``width`` tokens before and after each row, as far as its window reaches."""
        before = F.flatten(F.collect_list("_tail").over(window.rowsBetween(-width, -1)))
        after = F.flatten(F.collect_list("_head").over(window.rowsBetween(1, width)))
        return rows.withColumns({"_before": _last(before, width), "_after": F.slice(after, 1, width)})

    def in_context(lines: DataFrame) -> DataFrame:
        """The lines' tokens, with those around each line in its chunk."""
        tokens = F.regexp_extract_all("value", F.lit(r"(?U)\S+"), 0)
        rows = lines.select("book_id", "line_id", "_chunk", tokens.alias("_tokens"))
        rows = rows.withColumns({"_head": F.slice("_tokens", 1, width), "_tail": _last(F.col("_tokens"), width)})
        return joined(rows, in_chunk)

    near = in_context(lines)
    # Every line has a token, so the first and last ``width`` lines of a chunk hold its edges.
    outer = (F.dense_rank().over(in_chunk) <= width) | F.lead("line_id", width).over(in_chunk).isNull()
    ends = in_context(lines.withColumn("_outer", outer).where("_outer"))
    edges = ends.groupBy("book_id", "_chunk").agg(
        F.min_by(F.slice(F.concat("_head", "_after"), 1, width), "line_id").alias("_head"),
        F.max_by(_last(F.concat("_before", "_tail"), width), "line_id").alias("_tail"),
    )
    edges = joined(edges, Window.partitionBy("book_id").orderBy("_chunk"))
    edges = edges.select("book_id", "_chunk", F.col("_before").alias("_earlier"), F.col("_after").alias("_later"))
    text = near.join(edges, ["book_id", "_chunk"]).select(
        "book_id", "line_id", "_tokens", _last(F.concat("_earlier", "_before"), width).alias("_before"),
        F.slice(F.concat("_after", "_later"), 1, width).alias("_after"),
    )
    text = text.withColumns({"_text": F.concat("_before", "_tokens", "_after"), "_start": F.size("_before")})

    def entry(token: Column, position: Column) -> Column:
        at = F.col("_start") + position
        return F.struct(
            F.regexp_extract(F.lower(token), NORMALIZED_WORD, 0).alias("word"), position.alias("position"),
            F.array_join(F.slice("_text", F.greatest(at - width, F.lit(0)) + 1, F.least(at, F.lit(width))), " ").alias("before"),
            F.array_join(F.slice("_text", at + 2, width), " ").alias("after"),
        )

    entries = text.select("book_id", "line_id", F.inline(F.transform("_tokens", entry)))
    return entries.where("word != ''").select("word", "book_id", "line_id", "position", "before", "after")


def concordance(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Every occurrence of every word, with up to ``width`` tokens before and behind it, across line ends."""
    lines = read_table(spark, base_dir, "book_lines")
    return concordance_of(lines, width, lines.count())
