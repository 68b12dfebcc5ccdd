"""Joins to a table with one row per key, where one key may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(rows: DataFrame, table: DataFrame, column: str, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per ``key``, where ``column`` equals it; drops ``key``.

    A table made by an aggregate is already dealt to tasks by its key. Spark then
    joins it where it lies, and has to leave all rows of a hot key to one task. The
    key's hash as a second join column makes Spark deal both sides anew, and
    adaptive execution can split the hot key's rows among tasks. A table that
    measures small is broadcast as before.
    """
    same = (rows[column] == table[key]) & (F.xxhash64(rows[column]) == F.xxhash64(table[key]))
    joined = rows.join(table, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(table[key])
