"""Array and grouping expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_items(items: str | Column, sep: str = ",", null_text: str = "null") -> Column:
    """Join array items in stored order; a null item is written as ``null_text``.

    An empty array gives '' and a null array gives null.
    """
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(c, sep, null_text)


def expand_counted(pairs: Column, value_field: str = "value", count_field: str = "n") -> Column:
    """Turn an array of (value, n) structs into a flat array that repeats each value n times."""
    return F.flatten(
        F.transform(pairs, lambda p: F.array_repeat(p[value_field], p[count_field].cast("int")))
    )


def sorted_with_repeats(value: str | Column, count: str | Column, where: Column | None = None) -> Column:
    """Aggregate: all values of a group sorted ascending, each repeated by its count.

    Used after a partial ``groupBy(key, value).count()`` so that repeated values travel
    through the shuffle once, with their count, instead of once per row. Rows failing
    ``where`` are left out; a group with no rows left gives an empty array.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.col(count) if isinstance(count, str) else count
    item = F.struct(v.alias("value"), n.alias("n"))
    if where is not None:
        item = F.when(where, item)
    pairs = F.array_sort(F.collect_list(item))
    return expand_counted(pairs)
