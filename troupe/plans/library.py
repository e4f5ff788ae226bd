"""Load plain-text books into one table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.sources.files import scan_numbered_lines

FILE_NAME = r"([^/]+?)(\.[^./]*)?$"  # of the path; without its ending


def import_books(spark: SparkSession, folder: str, book_id: str = FILE_NAME) -> DataFrame:
    """``book_id, line_no, value`` for every line of the text files in ``folder``, however large they are.

    ``book_id`` is a pattern whose first group names the book in the path of a file. Blank and
    repeated lines stay, and texts are kept as they are.
    """
    lines = scan_numbered_lines(spark, folder)
    return lines.select(F.regexp_extract("path", book_id, 1).alias("book_id"), "line_no", "value")


def write_books(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Job: write the numbered lines of the text files in ``input_dir`` to a table."""
    import_books(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/corpus_import")
