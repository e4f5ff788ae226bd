"""Fixed schemas of the catalog, roster, corpus and feed tables, and their readers.

Reading with a declared schema skips inference, keeps column types stable across files,
and still lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILMS = T.StructType(
    [
        T.StructField("work_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("storyline", T.StringType()),
        T.StructField("cast_ids", T.ArrayType(T.StringType())),
    ]
)

SERIES = T.StructType(
    [
        T.StructField("work_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cast_ids", T.ArrayType(T.StringType())),
    ]
)

PERFORMERS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("titles", T.ArrayType(T.StringType())),
    ]
)

ROSTER_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user", USER),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

TRACK_TERMS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

SCHEMAS = {
    "films": FILMS,
    "series": SERIES,
    "performers": PERFORMERS,
    "roster_lines": ROSTER_LINES,
    "book_lines": BOOK_LINES,
    "posts": POSTS,
    "track_terms": TRACK_TERMS,
}


# Session setting naming the storage format of the input tables: "parquet" (default) or
# "json" (JSON Lines, one file or folder per table named <table>.json).
TABLE_FORMAT_KEY = "troupe.table.format"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` below ``base_dir``: ``<name>.parquet`` or ``<name>.json``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema.

    Parquet by default; JSON Lines when ``fmt`` (or the session setting
    ``troupe.table.format``) is "json". Either way the declared schema skips inference.
    """
    fmt = fmt or spark.conf.get(TABLE_FORMAT_KEY, "parquet")
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "json":
        return reader.json(table_path(base_dir, name, "json"))
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name))
    raise ValueError(f"unknown table format {fmt!r}")
