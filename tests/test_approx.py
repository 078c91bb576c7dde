"""Approximate aggregates and sampling against brute-force exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farebox.operators import approx as AP
from farebox.operators import kpis as K
from farebox.plans import cleaning_jobs
from farebox.sources.codes import read_payment_types

DAY = ["trip_year", "trip_month", "trip_day"]


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    return cleaning_jobs.clean_trips(spark, medium_dir).cache()


def test_distinct_counts_within_five_percent(clean):
    both = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    exact = clean.groupBy(*DAY).agg(
        F.countDistinct("pickup_location_id").alias("z"),
        F.count_distinct(F.when(both, F.struct("pickup_location_id", "dropoff_location_id"))).alias("r"),
        F.count(F.lit(1)).alias("n"))
    got = AP.approx_distinct_zones_per_day(clean).join(exact, DAY)
    assert got.count() == exact.count()
    bad = got.where((F.abs(F.col("distinct_zones") - F.col("z")) > 0.05 * F.col("z"))
                    | (F.abs(F.col("distinct_routes") - F.col("r")) > 0.05 * F.col("r"))
                    | (F.col("total_trips") != F.col("n")))
    assert bad.count() == 0


def test_monthly_routes_count_null_as_a_value(clean):
    exact = clean.groupBy("trip_year", "trip_month").agg(
        F.countDistinct(F.coalesce(F.col("pickup_location_id"), F.lit(-1)),
                        F.coalesce(F.col("dropoff_location_id"), F.lit(-1))).alias("r"))
    got = AP.approx_distinct_routes_per_month(clean).join(exact, ["trip_year", "trip_month"])
    assert got.where(F.abs(F.col("distinct_routes") - F.col("r")) > 0.05 * F.col("r")).count() == 0


def _rank_ok(values, q, got):
    n = len(values)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    ranks = [i for i, v in enumerate(values) if v == got]
    return any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_duration_quantiles_rank_within_one_percent(clean):
    rows = AP.approx_duration_quantiles(clean).collect()
    for r in rows:
        values = sorted(x[0] for x in clean.where(
            (F.col("trip_year") == r.trip_year) & (F.col("trip_month") == r.trip_month))
            .select("trip_duration_min").collect())
        assert r.total_trips == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got)


def test_fare_quantiles_by_label(spark, medium_dir, clean):
    labelled = K.labelled_trips(clean, read_payment_types(spark, medium_dir))
    for r in AP.approx_fare_quantiles_by_payment(labelled).collect():
        values = sorted(x[0] for x in labelled.where(F.col("payment_label") == r.payment_label)
                        .select("fare_amount").collect())
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, q, got)


def test_heavy_hitters_have_every_zone_over_one_percent(clean):
    n = clean.count()
    exact = {r.pickup_location_id: r["count"] for r in clean.groupBy("pickup_location_id").count().collect()}
    got = {r.pickup_location_id: r.est_trips for r in AP.heavy_hitter_zones(clean).collect()}
    assert {z for z, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[z] >= 0.009 * n and abs(c - exact[z]) <= 0.001 * n for z, c in got.items())


def test_sample_is_reproducible_and_sized(clean):
    a = AP.sample_trips(clean, 0.01, seed=5)
    b = AP.sample_trips(clean.repartition(7), 0.01, seed=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert a.count() == a.distinct().count()
    per_month = {(r.trip_year, r.trip_month): r["count"] for r in a.groupBy("trip_year", "trip_month").count().collect()}
    for r in clean.groupBy("trip_year", "trip_month").count().collect():
        k = per_month.get((r.trip_year, r.trip_month), 0)
        mu = 0.01 * r["count"]
        assert mu - 4 * math.sqrt(mu) - 1 <= k <= mu + 4 * math.sqrt(mu) + 1


def test_sampled_daily_revenue_is_close_on_large_days(spark, clean):
    # sf0.01 days are small; pool all days into one to exercise the estimator.
    pooled = clean.withColumn("trip_day", F.lit(1)).withColumn("trip_month", F.lit(1))
    est = AP.approx_daily_revenue_from_sample(pooled).collect()[0]
    exact = pooled.agg(F.sum("total_amount"), F.count(F.lit(1))).collect()[0]
    assert abs(est.est_revenue - exact[0]) <= 0.1 * abs(exact[0])
    assert abs(est.est_trips - exact[1]) <= 0.1 * exact[1]


def test_sampling_before_dedup_equals_sampling_the_clean_table(spark, small_dir, odd_dir):
    from farebox.sources.raw import conformed_trips
    for folder in (small_dir, odd_dir):
        conformed = conformed_trips(spark, folder, keep_presence=True)
        clean = cleaning_jobs.clean_trips(spark, folder)
        early = AP.sample_clean_trips(conformed, 0.2, seed=9)
        late = AP.sample_trips(clean, 0.2, seed=9)
        assert sorted(map(str, early.collect())) == sorted(map(str, late.collect()))


def test_sampled_daily_revenue_lists_every_day_with_trips(spark, small_dir):
    from farebox.plans import approx_jobs
    got = approx_jobs.approx_daily_revenue_from_sample(spark, small_dir, fraction=0.05)
    days = cleaning_jobs.clean_trips(spark, small_dir).select(*DAY).distinct()
    assert got.count() == days.count() == got.join(days, DAY).count()
