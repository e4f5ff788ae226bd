"""Keyed counts, string concatenations and means, each with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troupe.functions.arrays import sorted_with_repeats
from troupe.session import ensure_checkpoint_dir


def count_by_key(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key (partial counts are combined before the shuffle)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def concat_all(df: DataFrame, value: str, sep: str = ", ", name: str = "titles") -> DataFrame:
    """One row: every value sorted ascending and joined with ``sep``; null over no rows.

    Values are counted first, so each distinct value reaches the final task once, with its
    multiplicity, rather than once per row.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    items = counted.agg(sorted_with_repeats(value, "_n").alias("_items"))
    return items.select(
        F.when(F.size("_items") > 0, F.array_join("_items", sep)).alias(name)
    )


def concat_by_key(
    df: DataFrame, key: str, value: str, sep: str = ", ", name: str = "titles", seed: str | None = None
) -> DataFrame:
    """Per key, all values sorted ascending with repeats, joined with ``sep``.

    With ``seed`` the string starts with the seed followed by ``sep``, once per key,
    whatever the partitioning.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.groupBy(key).agg(F.array_join(sorted_with_repeats(value, "_n"), sep).alias(name))
    if seed is not None:
        joined = joined.select(key, F.concat(F.lit(seed + sep), F.col(name)).alias(name))
    return joined


def in_ordered_parts(df: DataFrame, keys: list[str], value: str, values_per_part: int) -> DataFrame:
    """Distinct ``keys, value`` with their count ``_n``, dealt in order to numbered parts of about ``values_per_part`` rows.

    A key has rows in as many parts as its values fill, so a hot key is spread over several
    tasks. Null values are left out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    return counted.repartitionByRange(counted.count() // values_per_part + 1, *keys, value).withColumn("part", F.spark_partition_id())


def concat_in_parts(
    df: DataFrame, keys: list[str], value: str, values_per_part: int = 100_000, sep: str = ", ", name: str = "titles"
) -> DataFrame:
    """``<keys>, part, <name>``: each key's sorted values as strings of bounded length, for keys with too many for one string.

    The strings of a key, joined with ``sep`` in the order of ``part``, give all its values with repeats.
    """
    dealt = in_ordered_parts(df, keys, value, values_per_part)
    return dealt.groupBy(*keys, "part").agg(F.array_join(sorted_with_repeats(value, "_n"), sep).alias(name))


def mean_of_key_counts(
    df: DataFrame, group: str, member: str, out: str = "avg_credits"
) -> DataFrame:
    """Per ``group``: mean over its rows of how many rows the row's ``member`` has overall.

    Rows are first counted per (member, group); member totals come from those partial
    counts; the join back is on the member key (adaptive execution splits hot members);
    the weighted mean is ``sum(c * total) / sum(c)``, an exact ratio of integers.
    """
    pairs = df.groupBy(member, group).agg(F.count(F.lit(1)).alias("_c"))
    totals = pairs.groupBy(member).agg(F.sum("_c").alias("_total"))
    weighted = pairs.join(totals, member)
    return weighted.groupBy(group).agg(
        (F.sum(F.col("_c") * F.col("_total")) / F.sum("_c")).cast("double").alias(out)
    )


def attach_key_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Every row with the number of rows sharing its key (aggregate, then join back)."""
    counts = count_by_key(df, key, name)
    return df.join(counts, key)


def avg_by_key(df: DataFrame, key: str, value: str | Column, name: str = "avg") -> DataFrame:
    """Mean of ``value`` per key from partial (sum, count) pairs."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.avg(v).alias(name))
