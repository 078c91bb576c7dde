"""Invariants over the stored raw tables: totals add up, plans stay JVM-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators import cleaning as C
from farebox.operators import kpis as K
from farebox.plans import cleaning_jobs, kpi_jobs
from farebox.sources.codes import read_payment_types
from farebox.sources.raw import conformed_trips, read_raw_exports
from tests.sql_compare import normalized


def test_funnel_accounts_for_every_raw_row(spark, odd_dir):
    raw = sum(df.count() for _, df in read_raw_exports(spark, odd_dir))
    funnel = cleaning_jobs.cleaning_funnel(spark, odd_dir).orderBy("stage_order").collect()
    clean = cleaning_jobs.clean_trips(spark, odd_dir).count()
    assert funnel[-1].rows_left == clean
    assert raw == clean + sum(r.rows_removed for r in funnel)


def test_kpis_total_the_clean_row_count(spark, odd_dir):
    clean = cleaning_jobs.clean_trips(spark, odd_dir)
    n = clean.count()
    labels = read_payment_types(spark, odd_dir)
    for df in (K.trips_per_hour(clean), K.revenue_summary(clean), K.payment_summary(clean, labels)):
        assert df.agg(F.sum("total_trips")).collect()[0][0] == n


def test_cleaning_is_idempotent(spark, small_dir):
    clean = cleaning_jobs.clean_trips(spark, small_dir)
    again = C.clean_trips(clean.select(*C.TRIP_COLUMNS))
    assert normalized(clean.collect()) == normalized(again.collect())


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    conformed = conformed_trips(spark, small_dir, keep_presence=True)
    a = K.revenue_summary(C.clean_trips(conformed))
    b = K.revenue_summary(C.clean_trips(conformed.repartition(13)))
    assert normalized(a.collect()) == normalized(b.collect())


def test_duplicate_report_matches_funnel(spark, odd_dir):
    dup = cleaning_jobs.duplicate_trip_report(spark, odd_dir)
    extra = dup.agg(F.sum(F.col("copies") - 1)).collect()[0][0] or 0
    funnel = {r.stage: r.rows_removed for r in cleaning_jobs.cleaning_funnel(spark, odd_dir).collect()}
    assert extra == funnel["duplicates"]


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_range_rules_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(kpi_jobs.revenue_summary(spark, small_dir))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(trip_distance,0.1)" in plan
    assert "LessThanOrEqual(fare_amount,1000.0)" in plan


def test_no_python_evaluation_in_core_plans(spark, small_dir):
    for job in (kpi_jobs.revenue_summary, kpi_jobs.payment_summary, cleaning_jobs.cleaning_funnel):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_zones_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(kpi_jobs.top_pickup_zones(spark, small_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(kpi_jobs.trips_per_hour(spark, small_dir))
    assert "store_and_fwd_flag" not in plan and "congestion_surcharge" not in plan


def test_chronological_reports_come_in_date_order(spark, small_dir):
    from farebox.plans import report_jobs
    labels = [r.date_label for r in report_jobs.daily_revenue_series(spark, small_dir).collect()]
    assert labels == sorted(labels)
    months = [(r.trip_year, r.trip_month) for r in report_jobs.monthly_summary(spark, small_dir).collect()]
    assert months == sorted(months)
    hours = [r.trip_hour for r in report_jobs.hourly_profile(spark, small_dir).collect()]
    assert hours == sorted(hours)


def test_payment_labels_join_is_broadcast(spark, small_dir):
    plan = _plan(kpi_jobs.payment_summary(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
