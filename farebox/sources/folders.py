"""Finding trip files in an input folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUFFIX = ".parquet"


def find_sources(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The sources in ``folder``, by name: each Parquet file, and each folder that holds some.

    A source is called like its file or folder, without ``.parquet``.  Names
    that start with a dot or an underscore are left out, as Spark does.
    Raises FileNotFoundError when there is no source.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def holds_parquet(path) -> bool:
        files = fs.listFiles(path, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(SUFFIX):
                return True
        return False

    found: dict[str, list[str]] = {}
    for entry in (fs.listStatus(root) if fs.exists(root) else []):
        path = entry.getPath()
        name = path.getName()
        if name.startswith((".", "_")):
            continue
        if name.endswith(SUFFIX) if entry.isFile() else holds_parquet(path):
            found.setdefault(name.removesuffix(SUFFIX), []).append(path.toString())
    if not found:
        raise FileNotFoundError(f"no trip files in {folder}")
    return dict(sorted(found.items()))
