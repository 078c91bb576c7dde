"""Merging the small files of a cleaning stream while readers and the stream carry on.

A stream leaves one folder for each output and batch.  Upkeep writes the rows of
the finished batches into merged folders and then names these, with the last
batch they hold, in a new file of a log.  Readers follow the newest file, so
they find each row once: in its batch before that moment and in a merged folder
after it.  A run that stops earlier leaves folders that nobody reads.

A merged folder is merged again only once the rows since then are at least half
its size.  So each row is rewritten a few times however long the stream runs,
and the number of folders grows with the logarithm of the rows.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

FILE_BYTES = 64 << 20
# Each later batch reads the merged facts, with one task for each group of rows.
ROW_GROUP_BYTES = 8 << 20
BATCH = "batch_id"


@dataclass
class Merged:
    """Merged folders by output, oldest first, and the last batch that they hold."""
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)


class MergeLog:
    """The log of merged folders below a stream's root."""

    def __init__(self, spark: SparkSession, root: str):
        self.path, self.root = spark._jvm.org.apache.hadoop.fs.Path, root.rstrip("/")
        self.fs = self.path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._read_text = spark._jvm.org.apache.commons.io.IOUtils.toString
        self.folder = f"{self.root}/merged/log"

    def names(self, folder: str) -> list[str]:
        where = self.path(folder)
        return sorted(s.getPath().getName() for s in self.fs.listStatus(where)) if self.fs.exists(where) else []

    def _entries(self) -> list[str]:
        return [n for n in self.names(self.folder) if n.endswith(".json")]

    def newest(self) -> Merged:
        entries = self._entries()
        if not entries:
            return Merged()
        source = self.fs.open(self.path(f"{self.folder}/{entries[-1]}"))
        try:
            return Merged(**json.loads(self._read_text(source, "UTF-8")))
        finally:
            source.close()

    def add(self, merged: Merged) -> None:
        """Make ``merged`` what readers follow, in one step."""
        draft = self.path(f"{self.folder}/{uuid.uuid4().hex}.draft")
        out = self.fs.create(draft)
        out.writeBytes(json.dumps(vars(merged)))
        out.close()
        name = f"{self.folder}/{len(self._entries()) + 1:012d}.json"
        if not self.fs.rename(draft, self.path(name)):
            raise RuntimeError(f"{name} exists: another upkeep of this stream is running")

    def batches(self, output: str, after: int) -> dict[int, str]:
        """Folders of one output's batches later than ``after``."""
        found = {int(n.partition("=")[2]): f"{self.root}/{output}/{n}"
                 for n in self.names(f"{self.root}/{output}") if n.startswith(f"{BATCH}=")}
        return {n: path for n, path in sorted(found.items()) if n > after}

    def finished(self, path: str) -> bool:
        return self.fs.exists(self.path(f"{path}/_SUCCESS"))

    def size(self, path: str) -> int:
        return self.fs.getContentSummary(self.path(path)).getLength()

    def delete(self, path: str) -> None:
        self.fs.delete(self.path(path), True)
