"""Exact duplicates by progressive refinement: length, then a hash of the start, then of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, join_stored, read, stored

PREFIX_CHARS = 64
OUTPUTS = ["keep_id", "group_size", "kept"]


def _size(text: Column) -> Column:
    return F.octet_length(text)


def _start(text: Column) -> Column:
    return F.xxhash64(F.substring(text, 1, PREFIX_CHARS))


def _refined(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``docs`` with the output columns and ``_whole``, by which texts with copies are grouped."""
    content = filled(text)
    sized = docs.drop(*OUTPUTS).withColumn("_size", _size(content))
    sizes = sized.groupBy("_size").count().where("count > 1").select("_size")
    candidates = join_stored(sized, stored(sizes, "sizes"), ["_size"], "left_semi").withColumn("_start", _start(content))
    starts = candidates.groupBy("_size", "_start").count().where("count > 1")
    starts = stored(starts.select("_size", "_start", F.lit(True).alias("_shared")), "starts")

    hashed = join_stored(sized.withColumn("_start", _start(content)), starts, ["_size", "_start"], "left")
    # Other texts get a short value that no group has; it spreads them evenly when the join below shuffles.
    single = F.hex(F.xxhash64("_size", "_start"))
    hashed = hashed.withColumn("_whole", F.when(F.col("_shared"), F.sha2(content, 256)).otherwise(single)).drop("_size", "_start")
    groups = (
        hashed.where("_shared")
        .groupBy("_whole")
        .agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    marked = join_stored(hashed.drop("_shared"), stored(groups, "copies"), ["_whole"], "left")
    alone = F.col("group_size").isNull()
    return marked.withColumns(
        {
            "keep_id": F.when(alone, F.col(doc_id)).otherwise(F.col("keep_id")),
            "kept": alone | F.col(doc_id).eqNullSafe(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1)).cast("long"),
        }
    )


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``; input columns of these names are replaced.

    Texts are equal when identical; a null text equals the empty one. Of equal texts the row
    with the largest id stays; if all their ids are null, ``keep_id`` is null. A text that
    occurs once keeps itself, with a group size of 1. Rows that repeat both id and text are
    marked alike; ``drop_duplicates`` returns one of them.

    Each step looks only at texts whose group had several rows in the step before, and only
    those that share length and start are hashed whole. Groups are counted by partial
    aggregation, so a text that a third of all rows share costs one row per task.
    """
    return _refined(docs, text, doc_id).drop("_whole")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` per distinct text, chosen as in ``mark_duplicates``, with the columns of ``docs``."""
    clash = {c: f"_in_{c}" for c in docs.columns if c in OUTPUTS}
    marked = _refined(docs.withColumnsRenamed(clash), text, doc_id).where("kept")
    single = marked.where("group_size = 1")
    chosen = marked.where("group_size > 1").dropDuplicates(["_whole"])
    back = {v: k for k, v in clash.items()}
    return single.unionByName(chosen).drop(*OUTPUTS).withColumnsRenamed(back).select(*docs.columns)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies, and the digest of its text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(filled("text"), 256).alias("text_sha256")
    return mark_duplicates(docs).select("doc_id", *OUTPUTS, digest)
