"""Releases: all tables and views of a target, built aside and switched together.

Layout under the root::

    tables/<name>/release=<id>/part-*.parquet   rows of one release
    released/<number>.json                      which release is current since then

A catalog view reads the folder of all releases and keeps the rows of the one
that ``released`` names last, looked up anew in every query; Spark prunes the
other folders. Adding one small file therefore switches every table and view at
once, and nothing has to be redefined. Earlier releases stay in place, so that
queries that read them can end and a release can be taken back.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.files import Files


def schema_name(layer: str | None, target: str, default_schema: str) -> str:
    """``layer`` for the prod target, ``<target>_<layer>`` otherwise; the default without a layer."""
    if not layer:
        return default_schema
    return layer if target == "prod" else f"{target}_{layer}"


class Releases:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)

    def _switches(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.files.names(f"{self.root}/released") if n.endswith(".json"))

    def current(self) -> str | None:
        """The release that readers see, or None before the first one."""
        switches = self._switches()
        if not switches:
            return None
        return json.loads(self.files.read_text(f"{self.root}/released/{switches[-1]:010d}.json"))["release"]

    @staticmethod
    def new() -> str:
        """An id for a release to be built."""
        return f"r{uuid.uuid4().hex}"

    def write(self, release: str, name: str, df: DataFrame) -> DataFrame:
        """Store the rows of one table for ``release``; readers don't see them yet."""
        df.write.parquet(f"{self.root}/tables/{name}/release={release}")
        return self.read(name, release)

    def read(self, name: str, release: str | None = None) -> DataFrame | None:
        """A table as of ``release``, by default the current one."""
        release = release or self.current()
        return None if release is None else self.spark.read.parquet(f"{self.root}/tables/{name}/release={release}")

    def switch(self, release: str) -> None:
        """Make ``release`` the current one, for every table and view at once."""
        number = (self._switches() or [0])[-1] + 1
        folder = f"{self.root}/released"
        self.files.mkdirs(folder)
        pending = f"{folder}/.pending-{uuid.uuid4().hex}"
        self.files.write_text(pending, json.dumps({"number": number, "release": release}))
        if not self.files.rename(pending, f"{folder}/{number:010d}.json"):
            self.files.delete(pending)
            raise RuntimeError(f"switch {number} was taken by another writer")

    def relation(self, name: str) -> str:
        """SQL for the rows of a table in whichever release is current when a query runs."""
        latest = f"SELECT max_by(release, number) FROM json.`{self.root}/released`"
        return f"(SELECT * EXCEPT (release) FROM parquet.`{self.root}/tables/{name}` WHERE release = ({latest}))"

    def define(self, schema: str, name: str, query: str) -> None:
        """Create or replace the lasting view ``schema.name``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{self.root}/catalog/{schema}.db'")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {query}")
