"""Run reference SQL in DuckDB over a folder of raw tables, and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

RAW_TABLES = [
    "users",
    "boards",
    "memberships",
    "entries",
    "subscriptions",
    "announcements",
    "announcement_reactions",
    "support_requests",
    "usage_events",
    "users_next",
    "payments",
]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a, e = normalized(actual_rows), normalized(expected_rows)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )


def spark_rows(df, drop=()):
    kept = [c for c in df.columns if c not in drop]
    return kept, [tuple(r) for r in df.select(*kept).collect()]
