"""Readers and writers: fixed-schema tables, text files, JSON Lines and line-numbered text."""

from troupe.sources.tables import (
    BOOK_LINES,
    FILMS,
    PERFORMERS,
    POSTS,
    ROSTER_LINES,
    SCHEMAS,
    SERIES,
    TRACK_TERMS,
    read_table,
    table_path,
)

__all__ = [
    "BOOK_LINES",
    "FILMS",
    "PERFORMERS",
    "POSTS",
    "ROSTER_LINES",
    "SCHEMAS",
    "SERIES",
    "TRACK_TERMS",
    "read_table",
    "table_path",
]
