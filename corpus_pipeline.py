"""From raw documents to token ids: filter, deduplicate, mix and encode, each step stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from troupe.llm.common import read, stored
from troupe.llm.exact_dedup import drop_duplicates
from troupe.llm.mixing import mix
from troupe.llm.near_dedup import drop_near_duplicates
from troupe.llm.pieces import encode_documents
from troupe.llm.quality import drop_low_quality


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of low quality, as learned from ``labels``."""
    return drop_low_quality(docs, read(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of several equal texts."""
    return drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce sources, at most twice, and bring all into the order of the mixture."""
    return mix(docs).orderBy("mix_position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, with the next best segmentations."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("source mixture", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
