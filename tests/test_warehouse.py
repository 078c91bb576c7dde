"""Warehouse publishing: idempotent refresh, early failure, merge, partitions."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farebox.plans import cleaning_jobs, warehouse_jobs
from farebox.plans import refresh as RF
from farebox.sources import warehouse as W
from farebox.sources.codes import read_payment_types
from farebox.sources.raw import TRIP_COLUMNS, MissingColumnsError, read_raw_exports
from tests.sql_compare import normalized


def _stored(spark, db):
    return {t: normalized(spark.table(W.qualified(db, t)).collect()) for t in W.WAREHOUSE_TABLES}


def test_refresh_twice_stores_the_same_tables(spark, small_dir):
    first = normalized(warehouse_jobs.warehouse_refresh(spark, small_dir, "wh_twice").collect())
    tables = _stored(spark, "wh_twice")
    second = normalized(warehouse_jobs.warehouse_refresh(spark, small_dir, "wh_twice").collect())
    assert first == second and tables == _stored(spark, "wh_twice")
    stored = spark.table(W.qualified("wh_twice", "payment_summary"))
    assert stored.columns == [n for n, _ in W.DECLARED_COLUMNS["payment_summary"]]


def test_missing_required_column_fails_before_any_write(spark, small_dir):
    exports = [(n, df.drop("fare_amount") if n == "trip_records_text" else df)
               for n, df in read_raw_exports(spark, small_dir)]
    with pytest.raises(MissingColumnsError):
        RF.refresh_warehouse(spark, exports, read_payment_types(spark, small_dir), "wh_fail")
    assert not spark.catalog.databaseExists("wh_fail")


def test_merge_adds_only_new_trips_and_rerun_adds_nothing(spark, small_dir):
    got = {r.table_name: r.total_rows for r in warehouse_jobs.merge_new_trips(spark, small_dir, "wh_merge").collect()}
    clean = cleaning_jobs.clean_trips(spark, small_dir)
    assert got["taxi_trips_clean"] == clean.count()
    exports = dict(read_raw_exports(spark, small_dir))
    again = {r.table_name: r.total_rows for r in RF.merge_export(
        spark, ("trip_records_text", exports["trip_records_text"]),
        read_payment_types(spark, small_dir), "wh_merge").collect()}
    assert again == got
    assert normalized(spark.table(W.qualified("wh_merge", "taxi_trips_clean")).collect()) == \
        normalized(clean.collect())


def test_republishing_a_month_replaces_only_that_month(spark, small_dir):
    out = warehouse_jobs.publish_clean_trips_by_month(spark, small_dir, "wh_months")
    clean = cleaning_jobs.clean_trips(spark, small_dir)
    want = {(r.trip_year, r.trip_month): r["count"] for r in clean.groupBy("trip_year", "trip_month").count().collect()}
    assert {(r.trip_year, r.trip_month): r.total_rows for r in out.collect()} == want


def test_missing_kpi_table_reads_as_typed_empty_frame(spark):
    W.ensure_database(spark, "wh_empty")
    df = W.read_table_or_empty(spark, "wh_empty", "revenue_summary")
    assert df.count() == 0
    assert df.dtypes == W.DECLARED_COLUMNS["revenue_summary"]


def test_append_keeps_existing_rows(spark, small_dir):
    got = warehouse_jobs.append_table_sink(spark, small_dir, "wh_append")
    assert got.where(F.col("copies") != 2).count() == 0


def test_audited_refresh_reports_the_funnel_from_the_write_pass(spark, odd_dir):
    counts, funnel = RF.refresh_warehouse_audited(
        spark, read_raw_exports(spark, odd_dir), read_payment_types(spark, odd_dir), "wh_audit")
    want = {r.stage: r.rows_removed for r in cleaning_jobs.cleaning_funnel(spark, odd_dir).collect()}
    assert funnel == want
    got = {r.table_name: r.total_rows for r in counts.collect()}
    assert got["taxi_trips_clean"] == cleaning_jobs.clean_trips(spark, odd_dir).count()


def test_refresh_from_globbed_files_equals_refresh_from_tables(spark, small_dir, scratch_dir):
    exports = {}
    for name, df in read_raw_exports(spark, small_dir):
        for i, part in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=1)):
            part.write.parquet(f"{scratch_dir}/{name}/month{i}")
        exports[name] = [f"{scratch_dir}/{name}/month*/*.parquet"]
    counts = warehouse_jobs.refresh_from_files(spark, exports, read_payment_types(spark, small_dir), "wh_glob")
    got = {r.table_name: r.total_rows for r in counts.collect()}
    assert got["taxi_trips_clean"] == cleaning_jobs.clean_trips(spark, small_dir).count()
    assert normalized(spark.table(W.qualified("wh_glob", "revenue_summary")).collect()) == \
        normalized(warehouse_jobs.replace_table_sink(spark, small_dir, "wh_glob_check").collect())


def test_dashboard_from_a_warehouse_missing_a_kpi_table(spark, small_dir):
    warehouse_jobs.warehouse_refresh(spark, small_dir, "wh_dash")
    W.drop_table(spark, "wh_dash", "revenue_summary")
    reports = warehouse_jobs.dashboard_datasets(spark, "wh_dash")
    headline = reports["headline_totals"].collect()[0]
    assert headline.total_trips == 0 and headline.total_revenue_text == "N/A"
    assert reports["daily_revenue_series"].count() == 0
    assert reports["hourly_profile"].count() > 0


def test_catalog_lists_the_warehouse(spark, small_dir):
    W.declare_tables(spark, "wh_catalog")
    assert "wh_catalog" in {r.database_name for r in W.list_databases(spark).collect()}
    assert {r.tableName for r in W.list_tables(spark, "wh_catalog").collect()} >= set(W.WAREHOUSE_TABLES)


def test_analytics_follow_the_stored_trips_alone(spark, small_dir):
    warehouse_jobs.analytics_refresh(spark, small_dir, "analytics_test")
    facts = spark.table(W.qualified("analytics_test", W.FACT_TABLE))
    kept = facts.where("trip_hour < 12").collect()
    W.replace_table(spark.createDataFrame(kept, facts.schema), "analytics_test", W.FACT_TABLE)
    for _ in range(2):
        rows = warehouse_jobs.refresh_analytics(spark, "analytics_test").collect()
        assert [r.total_trips for r in rows] == [len(kept)] * 6
    W.drop_table(spark, "analytics_test", W.FACT_TABLE)
    with pytest.raises(AnalysisException):
        warehouse_jobs.refresh_analytics(spark, "analytics_test")
