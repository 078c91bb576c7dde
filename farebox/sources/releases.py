"""Releases of the warehouse tables that readers see all at once.

A release is a folder with all tables, which never changes once it is written.
It becomes the current one by a single step, the creation of an empty file
whose name holds a running number and the release.  Readers look for the
highest number, so they find the tables of one release, never a mix, and a run
that stops before that step changes nothing for them.  Going back to an earlier
release is one more such step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.warehouse import declared_schema, to_declared


class Releases:
    """The releases stored below one folder, which all executors must share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._commits = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published")
        self._fs = self._commits.getFileSystem(spark._jsc.hadoopConfiguration())

    def new(self) -> str:
        """A name for a release that nobody has used."""
        return uuid.uuid4().hex

    def write(self, release: str, table: str, df: DataFrame) -> None:
        """Store one warehouse table of a release that is not published yet."""
        to_declared(df, table).write.parquet(f"{self.root}/{release}/{table}")

    def published(self) -> list[str]:
        """Every release that was ever current, in that order."""
        if not self._fs.exists(self._commits):
            return []
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(self._commits))
        return [name.partition("-")[2] for name in names]

    def publish(self, release: str) -> None:
        """Make ``release`` the current one, for the first time or again.

        Of two releases published at the same moment, all readers find the same.
        """
        self._fs.mkdirs(self._commits)
        name = f"{len(self.published()) + 1:012d}-{release}"
        self._fs.createNewFile(self.spark._jvm.org.apache.hadoop.fs.Path(self._commits, name))

    def tables(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        """The named tables of the current release.

        They stay readable, and the same, whatever is published later.
        """
        history = self.published()
        if not history:
            raise FileNotFoundError(f"no release in {self.root}")
        return {t: self.read(history[-1], t) for t in names}

    def read(self, release: str, table: str) -> DataFrame:
        return self.spark.read.schema(declared_schema(table)).parquet(f"{self.root}/{release}/{table}")
