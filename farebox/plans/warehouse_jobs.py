"""Jobs that publish to, and read from, the trip warehouse.

Each job writes into its own database (a parameter) so that independent
jobs never overwrite one another's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import exact_sum
from farebox.operators import analytics as A
from farebox.operators import cleaning as C
from farebox.operators import kpis as K
from farebox.operators import reports as RP
from farebox.plans import refresh as RF
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import exact_sum as sql_exact_sum, with_clean, with_kpis
from farebox.sources import warehouse as W
from farebox.sources.codes import default_payment_types, read_payment_types
from farebox.sources.folders import find_sources
from farebox.sources.raw import conform_all, conformed_trips, read_export_files, read_raw_exports


def warehouse_refresh(spark: SparkSession, data_dir: str,
                      database: str = "trip_warehouse") -> DataFrame:
    """Full refresh: clean all raw trips and publish the five tables."""
    return RF.refresh_warehouse(spark, read_raw_exports(spark, data_dir),
                                read_payment_types(spark, data_dir), database)


WAREHOUSE_REFRESH_SQL = with_kpis("""
SELECT 'taxi_trips_clean' AS table_name, count(*) AS total_rows FROM clean
UNION ALL SELECT 'trips_per_hour', count(*) FROM trips_per_hour
UNION ALL SELECT 'revenue_summary', count(*) FROM revenue_summary
UNION ALL SELECT 'top_pickup_zones', count(*) FROM top_pickup_zones
UNION ALL SELECT 'payment_summary', count(*) FROM payment_summary""")


def merge_new_trips(spark: SparkSession, data_dir: str,
                    database: str = "trip_merge") -> DataFrame:
    """Publish trip_records, then merge trip_records_text into the warehouse."""
    exports = dict(read_raw_exports(spark, data_dir))
    labels = read_payment_types(spark, data_dir)
    RF.refresh_warehouse(spark, [("trip_records", exports["trip_records"])], labels, database)
    return RF.merge_export(spark, ("trip_records_text", exports["trip_records_text"]), labels,
                           database)


MERGE_NEW_TRIPS_SQL = WAREHOUSE_REFRESH_SQL


def kpi_table_scan(spark: SparkSession, data_dir: str,
                   database: str = "trip_report_scan") -> DataFrame:
    """Refresh, drop revenue_summary, then read the four KPI tables back.

    The dropped table reads as its declared columns with no rows.
    """
    warehouse_refresh(spark, data_dir, database)
    W.drop_table(spark, database, "revenue_summary")
    parts = []
    for t in W.KPI_TABLES:
        df = W.read_table_or_empty(spark, database, t)
        parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"))
                     .select(F.lit(t).alias("table_name"), "total_rows",
                             F.lit(",".join(df.columns)).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KPI_TABLE_SCAN_SQL = with_kpis("""
SELECT 'trips_per_hour' AS table_name, count(*) AS total_rows,
       'trip_year,trip_month,trip_hour,total_trips' AS column_names FROM trips_per_hour
UNION ALL SELECT 'revenue_summary', 0,
       'trip_year,trip_month,trip_day,total_revenue,avg_fare,avg_duration_min,total_trips'
UNION ALL SELECT 'top_pickup_zones', count(*), 'pickup_location_id,total_trips' FROM top_pickup_zones
UNION ALL SELECT 'payment_summary', count(*),
       'payment_type,payment_label,total_trips,total_revenue,avg_tip_amount' FROM payment_summary""")


def replace_table_sink(spark: SparkSession, data_dir: str,
                       database: str = "trip_sink") -> DataFrame:
    """Overwrite revenue_summary twice and read it back: stored once."""
    W.ensure_database(spark, database)
    daily = K.revenue_summary(load_clean_trips(spark, data_dir))
    W.replace_table(daily, database, "revenue_summary")
    W.replace_table(daily, database, "revenue_summary")
    return spark.table(W.qualified(database, "revenue_summary"))


REPLACE_TABLE_SINK_SQL = with_kpis("SELECT * FROM revenue_summary")


def append_table_sink(spark: SparkSession, data_dir: str,
                      database: str = "trip_sink") -> DataFrame:
    """Overwrite then append trips_per_hour; every row is stored twice."""
    W.ensure_database(spark, database)
    hourly = K.trips_per_hour(load_clean_trips(spark, data_dir))
    W.replace_table(hourly, database, "trips_per_hour")
    W.append_table(hourly, database, "trips_per_hour")
    stored = spark.table(W.qualified(database, "trips_per_hour"))
    return stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))


APPEND_TABLE_SINK_SQL = with_kpis("SELECT *, CAST(2 AS BIGINT) AS copies FROM trips_per_hour")


def publish_clean_trips_by_month(spark: SparkSession, data_dir: str,
                                 database: str = "trip_publish") -> DataFrame:
    """Store facts partitioned by pickup month, then republish February 2025.

    Only the republished month's partition is replaced (dynamic partition
    overwrite); the result counts stored rows and revenue per partition.
    """
    W.ensure_database(spark, database)
    clean = load_clean_trips(spark, data_dir)
    W.replace_table(clean, database, W.FACT_TABLE, partition_by=("trip_year", "trip_month"))
    february = clean.where((F.col("trip_year") == 2025) & (F.col("trip_month") == 2))
    W.replace_partitions(february, database, W.FACT_TABLE)
    stored = spark.table(W.qualified(database, W.FACT_TABLE))
    return (stored.groupBy("trip_year", "trip_month")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 exact_sum("total_amount").alias("total_revenue")))


PUBLISH_CLEAN_TRIPS_BY_MONTH_SQL = with_clean(f"""
SELECT trip_year, trip_month, count(*) AS total_rows, {sql_exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY ALL""")


# Standing analytics tables, by what computes them from clean trips.
ANALYTICS_TABLES = {
    "zone_hour_demand": A.zone_hour_demand,
    "origin_destination_matrix": A.origin_destination_matrix,
    "zone_daily_pickups": A.zone_daily_pickups,
    "weekday_hour_profile": A.weekday_hour_profile,
    "vendor_daily_volume": A.vendor_daily_volume,
    "revenue_by_zone": A.revenue_by_zone,
}


def refresh_analytics(spark: SparkSession, database: str = "trip_warehouse") -> DataFrame:
    """Replace the analytics tables from the trips stored in ``database``.

    Only the stored fact table is read, never the raw exports; it is an error
    if that table is missing.
    """
    facts = spark.table(W.qualified(database, W.FACT_TABLE))
    for table, compute in ANALYTICS_TABLES.items():
        W.replace_table(compute(facts), database, table)
    return reduce(DataFrame.unionByName, [
        spark.table(W.qualified(database, t))
        .agg(F.count(F.lit(1)).alias("total_rows"),
             F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"))
        .select(F.lit(t).alias("table_name"), "total_rows", "total_trips") for t in ANALYTICS_TABLES])


def analytics_refresh(spark: SparkSession, data_dir: str, database: str = "trip_analytics") -> DataFrame:
    """Refresh the warehouse, then build the analytics tables from its stored trips."""
    warehouse_refresh(spark, data_dir, database)
    return refresh_analytics(spark, database)


ANALYTICS_REFRESH_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS total_rows, CAST(sum(n) AS BIGINT) AS total_trips "
    f"FROM (SELECT count(*) AS n FROM clean GROUP BY {keys})"
    for table, keys in {
        "zone_hour_demand": "pickup_location_id, trip_hour",
        "origin_destination_matrix": "pickup_location_id, dropoff_location_id",
        "zone_daily_pickups": "pickup_location_id, CAST(pickup_datetime AS DATE)",
        "weekday_hour_profile": "isodow(pickup_datetime), trip_hour",
        "vendor_daily_volume": "vendor_id, CAST(pickup_datetime AS DATE)",
        "revenue_by_zone": "pickup_location_id"}.items()))


def stored_consistency(spark: SparkSession, database: str) -> DataFrame:
    """Check that the stored KPI tables add up to the stored clean trips."""
    stored = {t: W.read_table_or_empty(spark, database, t) for t in W.WAREHOUSE_TABLES}
    return RF.kpi_consistency(stored[W.FACT_TABLE], stored)


def kpi_consistency_check(spark: SparkSession, data_dir: str,
                          database: str = "trip_check") -> DataFrame:
    """Refresh the warehouse and check its stored KPI tables before they are published."""
    warehouse_refresh(spark, data_dir, database)
    return stored_consistency(spark, database)


KPI_CONSISTENCY_CHECK_SQL = with_kpis("""
SELECT t.table_name, t.kpi_trips, (SELECT count(*) FROM clean) AS clean_trips,
       t.kpi_trips = (SELECT count(*) FROM clean) AS consistent
FROM (SELECT 'trips_per_hour' AS table_name, CAST(sum(total_trips) AS BIGINT) AS kpi_trips FROM trips_per_hour
      UNION ALL SELECT 'revenue_summary', CAST(sum(total_trips) AS BIGINT) FROM revenue_summary
      UNION ALL SELECT 'payment_summary', CAST(sum(total_trips) AS BIGINT) FROM payment_summary) t""")


def rejected_trips_table(spark: SparkSession, data_dir: str,
                         database: str = "trip_quarantine") -> DataFrame:
    """Write every rejected raw row to a quarantine table and read it back."""
    W.ensure_database(spark, database)
    rejected = C.rejected_rows(conformed_trips(spark, data_dir, keep_presence=True, tag_source=True))
    W.replace_table(rejected, database, "rejected_trips")
    return spark.table(W.qualified(database, "rejected_trips"))


def dashboard_datasets(spark: SparkSession, database: str = "trip_warehouse") -> dict[str, DataFrame]:
    """Every dashboard dataset, computed from the KPI tables stored in ``database``.

    A KPI table that is missing reads as its declared empty table, so the
    affected reports are empty (the headline reads 'N/A') rather than failing.
    """
    kpis = {t: W.read_table_or_empty(spark, database, t) for t in W.KPI_TABLES}
    return RP.dashboard_reports(kpis["trips_per_hour"], kpis["revenue_summary"],
                                kpis["top_pickup_zones"], kpis["payment_summary"])


def dashboard_reports(spark: SparkSession, data_dir: str,
                      database: str = "trip_dashboard") -> DataFrame:
    """Refresh the warehouse, then build every dashboard dataset from stored KPIs.

    Returns every row of every dataset: the dataset's name, and the row as JSON.
    """
    warehouse_refresh(spark, data_dir, database)
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("report_name"), F.to_json(F.struct("*")).alias("row"))
                   for name, df in dashboard_datasets(spark, database).items()])


def folder_refresh(spark: SparkSession, folder: str, database: str = "trip_warehouse") -> DataFrame:
    """Refresh the five tables from every trip file in ``folder``, with the standard payment labels."""
    return RF.refresh_folder(spark, folder, default_payment_types(spark), database)


def clean_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The clean trips of every trip file in ``folder``."""
    return C.clean_trips(conform_all(read_export_files(spark, find_sources(spark, folder)), keep_presence=True))


def refresh_from_files(spark: SparkSession, exports: dict[str, list[str]], payment_types: DataFrame,
                       database: str = "trip_warehouse") -> DataFrame:
    """Full refresh from raw files given as paths or globs per export."""
    return RF.refresh_warehouse(spark, read_export_files(spark, exports), payment_types, database)


def catalog_tables(spark: SparkSession, data_dir: str, database: str = "trip_catalog") -> DataFrame:
    """Declare the five warehouse tables, refresh them, and list the catalog."""
    W.declare_tables(spark, database)
    warehouse_refresh(spark, data_dir, database)
    return W.list_tables(spark, database).select(F.col("tableName").alias("table_name"))


CATALOG_TABLES_SQL = """SELECT * FROM (VALUES ('taxi_trips_clean'), ('trips_per_hour'), ('revenue_summary'),
  ('top_pickup_zones'), ('payment_summary')) AS t(table_name)"""
