"""Helpers shared by the corpus operators: table access, stored steps and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.session import scratch_path

# A joined side of at most this many narrow rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of ``folder``, stored as ``<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, in a folder for each value of ``by``, and read it back.

    Later steps start from these files, so a lost executor repeats none of the work before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_stored(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``left`` with the stored table ``right``, counted first to choose how.

    Up to ``BROADCAST_ROWS`` rows it is sent to the executors and ``left`` stays in place;
    beyond that both sides are shuffled and Spark splits skewed keys.
    """
    small = right.count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right.hint("merge"), on, how)


def filled(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
