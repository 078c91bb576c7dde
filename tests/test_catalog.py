"""The warehouse catalog, stored KPI checks and schema checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import cleaning_jobs, warehouse_jobs
from farebox.sources import warehouse as W
from farebox.sources.raw import MissingColumnsError, read_table


def test_dropped_table_comes_back_empty_and_views_are_not_listed(spark):
    database = "catalog_check"
    W.declare_tables(spark, database)
    row = spark.range(1).select(F.lit(2025).alias("trip_year"), F.lit(1).alias("trip_month"),
                                F.lit(2).alias("trip_hour"), F.lit(3).alias("total_trips"))
    W.replace_table(row, database, "trips_per_hour")
    spark.range(1).createOrReplaceTempView("only_a_view")
    assert sorted(r.tableName for r in W.list_tables(spark, database).collect()) == sorted(W.WAREHOUSE_TABLES)
    assert W.read_table_or_empty(spark, database, "trips_per_hour").count() == 1
    W.drop_table(spark, database, "trips_per_hour")
    W.declare_tables(spark, database)
    assert spark.table(f"{database}.trips_per_hour").count() == 0


def test_stale_stored_kpi_is_reported(spark, small_dir):
    checked = warehouse_jobs.kpi_consistency_check(spark, small_dir, "stale_check").collect()
    assert len(checked) == 3 and all(r.consistent for r in checked)
    stale = spark.table("stale_check.trips_per_hour").where("trip_hour != 8").toPandas()
    W.replace_table(spark.createDataFrame(stale), "stale_check", "trips_per_hour")
    found = warehouse_jobs.stored_consistency(spark, "stale_check").collect()
    assert {r.table_name for r in found if not r.consistent} == {"trips_per_hour"}


def test_dashboard_returns_the_rows_of_every_dataset(spark, small_dir):
    rows = warehouse_jobs.dashboard_reports(spark, small_dir).collect()
    names = [r.report_name for r in rows]
    assert names.count("headline_totals") == 1 and names.count("zone_ranking") == 20
    assert len(set(names)) == 7 and all(r.row.startswith("{") for r in rows)


def test_missing_required_column_fails(spark, small_dir, scratch_dir):
    for t in ("trip_records", "trip_records_text"):
        read_table(spark, small_dir, t).drop("fare_amount").write.parquet(f"{scratch_dir}/{t}.parquet")
    with pytest.raises(MissingColumnsError):
        cleaning_jobs.validate_raw_schema(spark, scratch_dir)
