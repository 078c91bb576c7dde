"""The trip warehouse: database, declared table schemas and table sinks.

Tables are managed Parquet tables (Snappy) in one session-catalog database.
Writes resolve columns by name and cast to the declared order and types, so
a stored table never drifts from its declaration.  Overwrite replaces a
table's contents in one write (no separate drop first); append adds rows to
whatever is stored.  Reading a missing KPI table gives a typed empty frame;
every other failure propagates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.cleaning import CLEAN_COLUMNS
from farebox.sources.raw import CANONICAL_COLUMNS, spark_type
from farebox.sources.scratch import path_exists

FACT_TABLE = "taxi_trips_clean"
KPI_TABLES = ("trips_per_hour", "revenue_summary", "top_pickup_zones", "payment_summary")
WAREHOUSE_TABLES = (FACT_TABLE,) + KPI_TABLES

_FACT_TYPES = {c.name: c.data_type for c in CANONICAL_COLUMNS}
_FACT_TYPES.update({"trip_duration_min": "double", "trip_year": "int", "trip_month": "int",
                    "trip_day": "int", "trip_hour": "int"})

# Declared (column, type) lists of the five warehouse tables.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    FACT_TABLE: [(c, _FACT_TYPES[c]) for c in CLEAN_COLUMNS],
    "trips_per_hour": [("trip_year", "int"), ("trip_month", "int"), ("trip_hour", "int"),
                       ("total_trips", "bigint")],
    "revenue_summary": [("trip_year", "int"), ("trip_month", "int"), ("trip_day", "int"),
                        ("total_revenue", "double"), ("avg_fare", "double"),
                        ("avg_duration_min", "double"), ("total_trips", "bigint")],
    "top_pickup_zones": [("pickup_location_id", "int"), ("total_trips", "bigint")],
    "payment_summary": [("payment_type", "int"), ("payment_label", "string"),
                        ("total_trips", "bigint"), ("total_revenue", "double"),
                        ("avg_tip_amount", "double")],
}


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in DECLARED_COLUMNS[table]])


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None,
                    comment: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, with optional location and comment."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def declare_tables(spark: SparkSession, database: str) -> None:
    """Create the five warehouse tables empty if they do not exist yet."""
    ensure_database(spark, database)
    for table, cols in DECLARED_COLUMNS.items():
        body = ", ".join(f"`{n}` {t.upper()}" for n, t in cols)
        where = leftover_location(spark, database, table)
        place = " LOCATION '" + where.replace("'", "\\'") + "'" if where else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({body}) "
                  f"USING parquet OPTIONS ('compression' 'snappy'){place}")


def list_databases(spark: SparkSession) -> DataFrame:
    """Names of the databases in the session catalog."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace").alias("database_name"))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Names of the tables in the warehouse database."""
    return spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary").select("tableName")


def to_declared(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name, in order, cast to declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in DECLARED_COLUMNS[table]])


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Storage folder of a warehouse table: ``<database location>/<table>``."""
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"{root}/{table}"


def leftover_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The table's folder, if it holds files that the catalog does not manage.

    Tables are managed, so dropping one removes its rows.  Only a session
    whose catalog has forgotten a stored table (an in-memory catalog after a
    restart) finds such a folder, and registers the table over it.
    """
    if table_exists(spark, database, table):
        details = spark.catalog.getTable(f"{database}.{table}")
        return None if details.tableType == "MANAGED" else table_location(spark, database, table)
    where = table_location(spark, database, table)
    return where if path_exists(spark, where) else None


def _writer(df: DataFrame, database: str, table: str, mode: str):
    writer = df.write.format("parquet").option("compression", "snappy").mode(mode)
    where = leftover_location(df.sparkSession, database, table)
    return writer.option("path", where) if where else writer


def replace_table(df: DataFrame, database: str, table: str, partition_by: tuple[str, ...] = (),
                  buckets: tuple[int, str] | None = None) -> None:
    """Overwrite a warehouse table with ``df`` (declared columns, Snappy Parquet).

    ``buckets`` gives a number of buckets and the column that places rows in them.
    """
    data = to_declared(df, table) if table in DECLARED_COLUMNS else df
    if partition_by:
        # Rows of one partition value arrive together within each task, so a
        # task keeps one open file at a time instead of one per partition.
        data = data.sortWithinPartitions(*partition_by)
    writer = _writer(data, database, table, "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(*buckets)
    writer.saveAsTable(qualified(database, table))


def append_table(df: DataFrame, database: str, table: str, buckets: tuple[int, str] | None = None) -> None:
    """Append rows to a warehouse table, creating it when absent."""
    data = to_declared(df, table) if table in DECLARED_COLUMNS else df
    writer = _writer(data, database, table, "append")
    if buckets:
        writer = writer.bucketBy(*buckets)
    writer.saveAsTable(qualified(database, table))


def replace_partitions(df: DataFrame, database: str, table: str) -> None:
    """Overwrite only the partitions present in ``df`` of a partitioned table.

    Uses dynamic partition overwrite; columns are matched to the stored
    table's order (partition columns last) before the positional insert.
    """
    spark = df.sparkSession
    stored = spark.table(qualified(database, table)).columns
    declared = dict(DECLARED_COLUMNS.get(table, []))
    cols = [F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in stored]
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*cols).write.insertInto(qualified(database, table), overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def read_table_or_empty(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a warehouse table; a missing table reads as its declared empty frame."""
    if table_exists(spark, database, table):
        return spark.table(qualified(database, table))
    return spark.createDataFrame([], declared_schema(table))


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")


def table_row_counts(spark: SparkSession, database: str,
                     tables: tuple[str, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """(table_name, total_rows) for stored tables, one global count each."""
    parts = [read_table_or_empty(spark, database, t)
             .agg(F.count(F.lit(1)).alias("total_rows"))
             .select(F.lit(t).alias("table_name"), "total_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
