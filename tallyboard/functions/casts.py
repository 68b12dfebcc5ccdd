"""Typed reads of raw text columns.

Raw tables hold every value as text. Timestamps are ISO-8601 with an offset
(``2025-05-25T04:35:47.459106+05:30``) and are read as instants; with the
session pinned to UTC they show as UTC wall time. Casts are strict: under ANSI
mode a malformed value fails the job instead of turning into NULL, while a real
NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPORTED = ("string", "timestamp", "date", "boolean")


def cast_to(col: Column | str, kind: str) -> Column:
    """Cast a raw text column to ``kind`` (string, timestamp, date, boolean)."""
    c = F.col(col) if isinstance(col, str) else col
    if kind not in SUPPORTED:
        raise ValueError(f"unsupported staging type {kind!r}")
    if kind == "string":
        return c
    return c.cast(kind)
