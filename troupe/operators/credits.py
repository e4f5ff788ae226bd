"""Flatten casts, resolve member ids to people, and combine the resulting credits.

A *work* is a film or series row, its *members* are its cast ids, and a *credit* is one
``(person, title)`` row per cast element that names a known performer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troupe.functions.arrays import sorted_with_repeats
from troupe.operators.aggregates import in_ordered_parts


def explode_members(
    works: DataFrame,
    members: str = "cast_ids",
    keep: tuple[str, ...] = ("work_id", "name"),
    member_alias: str = "person_id",
    position_alias: str | None = None,
) -> DataFrame:
    """One row per non-null array element, with the kept work columns.

    Repeated elements and repeated rows stay; a null or empty array gives no rows.
    With ``position_alias`` the element's 0-based index is kept as an INT column.
    """
    if position_alias:
        exploded = works.select(*keep, F.posexplode(members).alias(position_alias, member_alias))
        exploded = exploded.withColumn(position_alias, F.col(position_alias).cast("int"))
    else:
        exploded = works.select(*keep, F.explode(members).alias(member_alias))
    return exploded.where(F.col(member_alias).isNotNull())


def named_people(performers: DataFrame) -> DataFrame:
    """``person_id, person`` for performers whose name is not null."""
    return performers.where(F.col("name").isNotNull()).select("person_id", F.col("name").alias("person"))


def resolve_credits(works: DataFrame, performers: DataFrame, members: str = "cast_ids") -> DataFrame:
    """Credits ``person, title``: each cast element matched to a named performer.

    An inner equi-join on the id; unmatched ids drop and repeats multiply. The join is
    left to the planner: it broadcasts the performer side only when its measured size is
    under the broadcast threshold and otherwise shuffles both sides, with adaptive
    execution splitting skewed (hot) ids.
    """
    entries = explode_members(works, members, keep=("name",)).select(
        "person_id", F.col("name").alias("title")
    )
    return entries.join(named_people(performers), "person_id").select("person", "title")


def cogroup_titles(
    left: DataFrame, right: DataFrame, key: str = "person", value: str = "title",
    left_name: str = "movies", right_name: str = "shows",
) -> DataFrame:
    """One row per key present on either side, with each side's values as a sorted array.

    A missing side gives an empty array. Values are first counted per (side, key, value)
    so repeats cross the shuffle once; the arrays keep one item per input row.
    """
    counted = _tagged(left, right, key, value).groupBy(key, "_side", value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(key).agg(*_both_sides(value, left_name, right_name))


def cogroup_titles_in_parts(
    left: DataFrame, right: DataFrame, values_per_part: int, key: str = "person", value: str = "title",
    left_name: str = "movies", right_name: str = "shows",
) -> DataFrame:
    """As ``cogroup_titles``, with a row for each ``part`` of a key, so no key needs one task or one value.

    The arrays of a key, put together in the order of ``part``, are those of ``cogroup_titles``.
    """
    dealt = in_ordered_parts(_tagged(left, right, key, value), [key, "_side"], value, values_per_part)
    return dealt.groupBy(key, "part").agg(*_both_sides(value, left_name, right_name))


def _tagged(left: DataFrame, right: DataFrame, key: str, value: str) -> DataFrame:
    return left.select(key, value, F.lit(0).alias("_side")).unionByName(right.select(key, value, F.lit(1).alias("_side")))


def _both_sides(value: str, left_name: str, right_name: str) -> list[Column]:
    names = enumerate([left_name, right_name])
    return [sorted_with_repeats(value, "_n", F.col("_side") == side).alias(name) for side, name in names]


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides (set intersection, not a bag intersection)."""
    return left.intersect(right)


def union_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name; repeats kept."""
    return left.unionByName(right)


def keys_in_both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys that occur on both sides, via a semi join (no pairs are formed)."""
    return left.select(key).distinct().join(right.select(key).distinct(), key, "left_semi")
