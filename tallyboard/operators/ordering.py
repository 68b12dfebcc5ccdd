"""Order keys that aggregate functions can compare.

``min``/``max``/``min_by``/``max_by`` compare structs field by field with NULL
lowest. An :class:`Order` turns a list of (column, direction) terms with NULLs
last into one struct whose natural ascending order is the wanted order, so a
top-1 per group can run as a hash aggregate (partial aggregation before the
shuffle, no sort of a hot group in one task) instead of a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    column: str
    descending: bool = False


def asc(column: str) -> Term:
    return Term(column, False)


def desc(column: str) -> Term:
    return Term(column, True)


def _descending_value(c: Column, dtype: str) -> Column:
    if dtype in ("timestamp", "timestamp_ntz"):
        return -F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return -F.unix_date(c)
    if dtype == "boolean":
        return -c.cast("int")
    if dtype in ("int", "bigint", "smallint", "tinyint", "double", "float") or dtype.startswith("decimal"):
        return -c
    raise TypeError(f"descending order on type {dtype} needs an explicit rank column")


def sort_key(terms: list[Term], dtypes: dict[str, str]) -> Column:
    """A struct that sorts ascending exactly like ``terms`` with NULLs last."""
    fields = []
    for i, t in enumerate(terms):
        c = F.col(t.column)
        value = _descending_value(c, dtypes[t.column]) if t.descending else c
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def window_order(terms: list[Term]) -> list[Column]:
    """The same order for ``Window.orderBy`` (NULLs last)."""
    return [F.col(t.column).desc_nulls_last() if t.descending else F.col(t.column).asc_nulls_last() for t in terms]
