"""Text, JSON Lines and line-numbered text sources, and the text sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from troupe.operators.joins import measured


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or of every file in a folder: ``value STRING``."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines. With a schema, the inference pass over the data is skipped."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and 1-based line number: ``value, file, line_no BIGINT, path``.

    ``file`` is the name and ``path`` the whole location. A line ends at LF, CR, or CR LF; a
    byte order mark at the start of a file is dropped. Spark reads large files in several
    splits. One pass counts the lines of each split, and a line's number is its place in its
    split plus the lines of the splits before, so no file passes through a single task.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),  # without gaps within a split
    )
    splits = lines.groupBy("path", "_split").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).drop("_lines", "_first")
    location = F.url_decode(F.regexp_replace("path", r"\+", "%2B"))
    return lines.join(measured(splits), ["path", "_split"]).select(
        "value", F.regexp_extract(location, r"([^/]*)$", 1).alias("file"),
        (F.col("_row") + F.col("_before") + 1).alias("line_no"), location.alias("path"),
    )


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row, in parallel, one part file per partition."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def tuple_text(*fields: str | Column) -> Column:
    """Render fields as ``(a,b,...)`` with no quoting or escaping."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))
