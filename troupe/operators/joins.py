"""Joins whose smaller side is measured before it is sent to every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troupe.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000


def measured(df: DataFrame) -> DataFrame:
    """``df`` stored and counted: a broadcast side up to ``BROADCAST_ROWS`` rows, a plain one beyond."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
