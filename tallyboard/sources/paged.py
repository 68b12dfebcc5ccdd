"""Parallel reads from a source that caps each response (for example a REST API).

A *page source* is any picklable object with ``page(offset, limit)`` that
returns at most ``limit`` rows (tuples or dicts in schema order) of the table
in a stable key order, starting at row ``offset``.

The reader needs no row count from the source. On the driver it finds the end
of the table with a doubling-then-bisecting probe of one-row requests
(O(log n) tiny calls), then splits the pages into Spark partitions. Each task
fetches its pages in order, at most ``page_size`` rows per request, and stops
after the first short page, so no row is lost at a page boundary (a table of
exactly 1,000 rows still ends on an empty page) and none is read twice.
"""

from __future__ import annotations

import base64
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "tallyboard_paged"


def _end_of_table(source, probe_limit: int = 1 << 40) -> int:
    """Number of rows: the smallest offset whose one-row page is empty."""
    if not source.page(0, 1):
        return 0
    lo, hi = 0, 1
    while source.page(hi, 1):
        lo, hi = hi, hi * 2
        if hi > probe_limit:
            raise RuntimeError("paged source did not end")
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if source.page(mid, 1):
            lo = mid
        else:
            hi = mid
    return hi


@dataclass
class PageRange(InputPartition):
    first_page: int
    pages: int


def _as_tuple(row, names):
    if isinstance(row, dict):
        return tuple(row.get(n) for n in names)
    return tuple(row)


class _PagedReader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.source = cloudpickle.loads(base64.b64decode(options["source"]))
        self.page_size = int(options.get("page_size", "1000"))
        self.pages_per_task = int(options.get("pages_per_task", "8"))
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        rows = _end_of_table(self.source)
        # One extra page past the end: a table whose size is a multiple of the
        # page size ends on an empty page.
        total_pages = rows // self.page_size + 1
        return [
            PageRange(p, min(self.pages_per_task, total_pages - p))
            for p in range(0, total_pages, self.pages_per_task)
        ]

    def read(self, partition: PageRange):
        for page in range(partition.first_page, partition.first_page + partition.pages):
            rows = self.source.page(page * self.page_size, self.page_size)
            if len(rows) > self.page_size:
                raise RuntimeError(f"source returned {len(rows)} rows for a page of {self.page_size}")
            for r in rows:
                yield _as_tuple(r, self.names)
            if len(rows) < self.page_size:
                return


class PagedDataSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError("give the paged reader its schema with .schema(...)")

    def reader(self, schema: StructType):
        return _PagedReader(self.options, schema)


def extract(
    spark: SparkSession,
    source,
    schema: StructType | str,
    page_size: int = 1000,
    pages_per_task: int = 8,
) -> DataFrame:
    """Read a whole table from a capped ``source`` in pages of ``page_size`` rows.

    The reader's code and the source object travel to the Python workers by
    value, so executors need neither this package nor the source's module
    installed.
    """
    for module in (sys.modules[__name__], sys.modules.get(type(source).__module__)):
        if module is not None and module.__name__ not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(PagedDataSource)
    payload = base64.b64encode(cloudpickle.dumps(source)).decode("ascii")
    return (
        spark.read.format(FORMAT)
        .schema(schema)
        .option("source", payload)
        .option("page_size", str(page_size))
        .option("pages_per_task", str(pages_per_task))
        .load()
    )
