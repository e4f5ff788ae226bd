"""Parse roster text lines ``(person_id,name,count)`` into a typed table plus a quarantine.

The whole line must match: '(' id ',' name ',' count ')'. The id is the text before the
first comma (it may be empty), the name everything up to the last comma (so names may hold
commas), and the count an optional sign with ASCII digits that fits a 32-bit integer.
Nothing is trimmed. Lines that fail go to the rejects table, so every line lands in exactly
one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-line form of a roster tuple; (?s) lets names hold line breaks, \z anchors at the very end.
TUPLE_LINE = r"(?s)^\(([^,]*),(.*),([+-]?[0-9]+)\)\z"


def _parsed(value: Column) -> tuple[Column, Column, Column, Column]:
    matches = value.rlike(TUPLE_LINE)
    person_id = F.regexp_extract(value, TUPLE_LINE, 1)
    name = F.regexp_extract(value, TUPLE_LINE, 2)
    count = F.regexp_extract(value, TUPLE_LINE, 3).try_cast("int")
    ok = F.coalesce(matches & count.isNotNull(), F.lit(False))
    return ok, person_id, name, count


def with_parse(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_ok, person_id, name, movies_count`` to each line (fields null when ``_ok`` is false)."""
    ok, person_id, name, count = _parsed(F.col(value))
    return lines.select(
        "*",
        ok.alias("_ok"),
        F.when(ok, person_id).alias("person_id"),
        F.when(ok, name).alias("name"),
        F.when(ok, count).alias("movies_count"),
    )


def parse_roster(lines: DataFrame) -> DataFrame:
    """Typed rows ``file, line_no, person_id, name, movies_count`` of the lines that parse."""
    parsed = with_parse(lines)
    return parsed.where("_ok").select("file", "line_no", "person_id", "name", "movies_count")


def roster_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, as stored: ``file, line_no, value``."""
    parsed = with_parse(lines)
    return parsed.where(~F.col("_ok")).select("file", "line_no", "value")


def split_roster(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs from one parse: (typed rows, rejected lines)."""
    return parse_roster(lines), roster_rejects(lines)
