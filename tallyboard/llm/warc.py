"""Write and read web archives as WARC 1.1 files with Spark."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
_ID = re.compile(rb"\r\nWARC-Record-ID: *<([^>]*)>", re.I)


def write_archive(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write page_id, url and html as one resource record each, a file for every partition.

    ``date`` is when the pages were captured, by default now; copies of an archive need the same.
    Files are compressed as a whole; records keep the order of their partition. NULL url or html is written as empty.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    captured = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    head = [
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", " "),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(END),
        html,
    ]
    pages.select(F.concat(*head).alias("value")).write.option("lineSep", END).text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Each record's file, offset, length, record_id and SHA-256 digest over header and content.

    ``file`` is the number in the file's name, equal in every copy of an archive.
    A file is read by one task, so archives should keep to the usual size of at
    most one gigabyte a file. Offsets count uncompressed bytes. Bytes that are no record end a file's list as one
    last record without an id.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, cell in zip(batch.column("path").to_pylist(), batch.column("content")):
                content, at, out = memoryview(cell.as_buffer()), 0, []
                if bytes(content[:2]) == b"\x1f\x8b":
                    content = memoryview(gzip.decompress(content))
                while at < len(content):
                    end = _find(content, at)
                    header = bytes(content[at:end])
                    size = _LENGTH.search(header)
                    if not header.startswith(b"WARC/") or not size:
                        out.append((name, at, len(content) - at, None, hashlib.sha256(content[at:]).digest()))
                        break
                    stop = end + len(END) + int(size[1])
                    known = _ID.search(header)
                    out.append((name, at, stop - at, known and known[1].decode(), hashlib.sha256(content[at:stop]).digest()))
                    at = stop + len(END)
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
                yield pa.RecordBatch.from_arrays(columns, ["path", "offset", "length", "record_id", "digest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    records = files.mapInArrow(parse, "path string, offset long, length long, record_id string, digest binary")
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return records.select(number.alias("file"), "offset", "length", "record_id", "digest")


def _find(content: memoryview, at: int) -> int:
    """Where the header that starts at ``at`` ends; the end of the content if it does not."""
    size = 1 << 12
    while True:
        place = bytes(content[at : at + size]).find(END.encode())
        if place >= 0:
            return at + place
        if at + size >= len(content):
            return len(content)
        size *= 2
