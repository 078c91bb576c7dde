"""Intermediate results on storage that every executor can read.

Lineage is cut by writing a table into the folder the cluster names in
``spark.checkpoint.dir``.  A lost executor then costs only its own tasks,
never the stages before the written table.  Folders are unique per call, are
removed as soon as their owner drops them, and otherwise when the Spark
application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    ``spark.checkpoint.dir`` of the session, else the SparkContext's
    checkpoint folder.  Only a local master may go without either; it then
    uses a folder inside the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
        local = root.startswith(("file:", "/"))
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate files, removed when the application ends."""
    path = f"{scratch_root(spark)}/farebox-{purpose}-{uuid.uuid4().hex}"
    fs, target = _file_system(spark, path)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; set one only when none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or shared_scratch(spark, "checkpoints"))


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one stored file; globs and folders do not."""
    fs, target = _file_system(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


class Scratch:
    """Written intermediate tables of one job, dropped when no longer read."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = shared_scratch(spark, purpose)
        self._stored: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._stored[id(stored)] = (stored, path)
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object stored and nothing reads any more."""
        for table in tables:
            _, path = self._stored.pop(id(table))
            fs, target = _file_system(self.spark, path)
            fs.delete(target, True)
