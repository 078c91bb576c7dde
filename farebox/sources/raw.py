"""Raw trip exports: reading, column conformance and input checks.

Each export may spell column names in any case and store a column with a
wider type (whole-number doubles, time strings).  Conformance maps every
export onto the twelve canonical trip columns and types, drops all other
columns, and keeps every row.  Exports with different stored schemas are
conformed one by one and then combined with ``unionByName``, so no schema
merging is needed at read time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.times import to_wall_clock


@dataclass(frozen=True)
class CanonicalColumn:
    name: str
    data_type: str
    raw_name: str
    required: bool


# The twelve canonical trip columns in fact-table order, each with its raw
# export name and whether cleaning needs it.
CANONICAL_COLUMNS = (
    CanonicalColumn("vendor_id", "int", "VendorID", False),
    CanonicalColumn("pickup_datetime", "timestamp_ntz", "tpep_pickup_datetime", True),
    CanonicalColumn("dropoff_datetime", "timestamp_ntz", "tpep_dropoff_datetime", True),
    CanonicalColumn("passenger_count", "int", "passenger_count", False),
    CanonicalColumn("trip_distance", "double", "trip_distance", True),
    CanonicalColumn("rate_code_id", "int", "RatecodeID", False),
    CanonicalColumn("pickup_location_id", "int", "PULocationID", True),
    CanonicalColumn("dropoff_location_id", "int", "DOLocationID", False),
    CanonicalColumn("payment_type", "int", "payment_type", True),
    CanonicalColumn("fare_amount", "double", "fare_amount", True),
    CanonicalColumn("tip_amount", "double", "tip_amount", True),
    CanonicalColumn("total_amount", "double", "total_amount", True),
)

TRIP_COLUMNS = tuple(c.name for c in CANONICAL_COLUMNS)

# Names of the raw exports this package reads by default.
RAW_TABLES = ("trip_records", "trip_records_text")

# Internal flags: was the raw time value present before parsing?
PICKUP_SEEN = "_pickup_seen"
DROPOFF_SEEN = "_dropoff_seen"
SOURCE_TABLE = "source_table"


class MissingColumnsError(ValueError):
    """A raw export lacks a column that cleaning needs."""


_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
                "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(),
                "date": T.DateType(), "boolean": T.BooleanType()}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


def trip_schema() -> T.StructType:
    """Spark schema of the twelve conformed trip columns."""
    return T.StructType([T.StructField(c.name, spark_type(c.data_type), True)
                         for c in CANONICAL_COLUMNS])


def table_path(data_dir: str, table: str) -> str:
    """Location of one stored table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


# Schemas inferred from Parquet footers, by (path, size, modification time):
# reading a file again with its known schema skips the footer read.
_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _file_key(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, size, modification time) of a single file; None otherwise."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    except Exception:
        return None
    if status.isDirectory():
        return None
    return (path, status.getLen(), status.getModificationTime())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table, ``<data_dir>/<table>.parquet`` (a file or a folder)."""
    path = table_path(data_dir, table)
    key = _file_key(spark, path)
    if key is not None and key in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _SCHEMAS[key] = df.schema
    return df


def read_raw_exports(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = RAW_TABLES) -> list[tuple[str, DataFrame]]:
    """Each raw export as read, with its own stored schema."""
    return [(t, read_table(spark, data_dir, t)) for t in tables]


def match_columns(df: DataFrame) -> dict[str, str | None]:
    """Canonical name -> stored column name, matched ignoring case.

    The raw export name is tried first, then the canonical name, so already
    conformed data conforms to itself.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    out = {}
    for c in CANONICAL_COLUMNS:
        out[c.name] = by_lower.get(c.raw_name.lower()) or by_lower.get(c.name.lower())
    return out


def schema_report(table_name: str, df: DataFrame) -> list[tuple[str, str, str | None, bool, bool]]:
    """(table, canonical, source, required, present) for each canonical column."""
    found = match_columns(df)
    return [(table_name, c.name, found[c.name], c.required, found[c.name] is not None)
            for c in CANONICAL_COLUMNS]


def check_required(table_name: str, df: DataFrame) -> None:
    """Raise before any write when a required column is missing."""
    found = match_columns(df)
    missing = [c.raw_name for c in CANONICAL_COLUMNS if c.required and found[c.name] is None]
    if missing:
        raise MissingColumnsError(
            f"raw table {table_name!r} lacks required column(s) {', '.join(missing)}")


def conform(df: DataFrame, table_name: str = "input", keep_presence: bool = False,
            tag_source: bool = False) -> DataFrame:
    """Rename, retype and project a raw export onto the canonical columns.

    Missing optional columns become typed NULL columns; a missing required
    column raises.  Time strings are parsed with
    :func:`farebox.functions.times.parse_wall_clock`.  With
    ``keep_presence`` two boolean columns record whether each raw time was
    present before parsing, which the completeness rule needs.  With
    ``tag_source`` a first column, ``source_table``, names the export.
    """
    check_required(table_name, df)
    found = match_columns(df)
    types = dict(df.dtypes)
    cols: list[Column] = []
    for c in CANONICAL_COLUMNS:
        src = found[c.name]
        if src is None:
            cols.append(F.lit(None).cast(c.data_type).alias(c.name))
            continue
        raw = F.col(f"`{src}`")
        if c.data_type == "timestamp_ntz":
            value = to_wall_clock(raw, types[src])
        elif types[src] == c.data_type:
            value = raw
        else:
            value = raw.try_cast(c.data_type)
        cols.append(value.alias(c.name))
    if keep_presence:
        cols.append(F.col(f"`{found['pickup_datetime']}`").isNotNull().alias(PICKUP_SEEN))
        cols.append(F.col(f"`{found['dropoff_datetime']}`").isNotNull().alias(DROPOFF_SEEN))
    if tag_source:
        cols.insert(0, F.lit(table_name).alias(SOURCE_TABLE))
    return df.select(*cols)


def conform_all(exports: list[tuple[str, DataFrame]], keep_presence: bool = False,
                tag_source: bool = False) -> DataFrame:
    """Conform several exports and combine them as one relation (UNION ALL)."""
    for name, df in exports:
        check_required(name, df)
    parts = [conform(df, name, keep_presence, tag_source) for name, df in exports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conformed_trips(spark: SparkSession, data_dir: str, keep_presence: bool = False,
                    tag_source: bool = False) -> DataFrame:
    """Both raw exports of a folder, conformed and combined."""
    return conform_all(read_raw_exports(spark, data_dir), keep_presence, tag_source)


def input_profile(exports: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per stored column: table, column, position, type, table rows.

    Column metadata comes from each schema; the row count is the only thing
    computed, as one global count per table joined back to its columns.
    """
    parts = []
    for name, df in exports:
        meta = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(i + 1).alias("column_position"),
                     F.lit(dtype).alias("data_type"))
            for i, (col, dtype) in enumerate(df.dtypes)])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(name).alias("table_name"), F.explode(meta).alias("c"), "total_rows")
            .select("table_name", "c.column_name", "c.column_position", "c.data_type", "total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(exports: list[tuple[str, DataFrame]]) -> DataFrame:
    """NULL, NaN and blank-text counts for every stored column.

    Each table is scanned once: all counters are computed in a single global
    aggregate (partial counts per task, one tiny final merge) and then
    unpivoted to one row per column.
    """
    parts = []
    for name, df in exports:
        aggs = [F.count(F.lit(1)).alias("__rows")]
        rows = []
        for i, (col, dtype) in enumerate(df.dtypes):
            c = F.col(f"`{col}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if dtype in ("double", "float"):
                aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
                nan_col = F.col(f"x{i}")
            else:
                nan_col = F.lit(0).cast("bigint")
            if dtype == "string":
                aggs.append(F.count_if(F.trim(F.regexp_replace(c, r"\s", " ")) == "").alias(f"e{i}"))
                empty_col = F.col(f"e{i}")
            else:
                empty_col = F.lit(0).cast("bigint")
            rows.append(F.struct(F.lit(col).alias("column_name"),
                                 F.col(f"n{i}").alias("null_count"),
                                 nan_col.alias("nan_count"),
                                 empty_col.alias("empty_text_count")))
        parts.append(
            df.agg(*aggs)
            .select(F.explode(F.array(*rows)).alias("c"), F.col("__rows").alias("total_rows"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "total_rows",
                    "c.null_count", "c.nan_count", "c.empty_text_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_export_files(spark: SparkSession, exports: dict[str, list[str]]) -> list[tuple[str, DataFrame]]:
    """Exports given as file paths or globs, e.g. ``{"yellow": ["/in/*.parquet"]}``.

    All paths of one export are read as one relation (an implicit UNION ALL
    of the files, which must share a schema); exports whose files store a
    column with different types are listed as separate exports and
    conformed one by one.
    """
    return [(name, spark.read.parquet(*paths)) for name, paths in exports.items()]
