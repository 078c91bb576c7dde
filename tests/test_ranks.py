"""Exact medians and distribution distances, with groups that span many ranges."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from farebox.operators.drift import feed_drift
from farebox.operators.ranks import exact_group_median, range_totals, value_ranges


def test_medians_match_plain_python(spark):
    rng = random.Random(5)
    rows = [("hot", rng.choice([rng.random(), 0.5])) for _ in range(3000)]
    rows += [(None, float(i)) for i in (4, 1, 3, 2)] + [("one", 7.0), ("same", 2.0), ("same", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    want = {k: statistics.median(v for key, v in rows if key == k) for k, _ in rows}
    # Without merging of small partitions, even these few rows fill several ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r[0]: r[1] for r in exact_group_median(df, ["k"], "v", "m").collect()}
        counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
        hot = range_totals(value_ranges(counts, ["k"], "v"), ["k"], "n").where("k = 'hot'").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want
    assert len(hot) > 2 and max(r["_within_n"] for r in hot) < 3000
    assert {r["_all_n"] for r in hot} == {3000}


def test_median_of_no_rows(spark):
    assert exact_group_median(spark.createDataFrame([], "k int, v double"), ["k"], "v", "m").count() == 0


def test_drift_of_made_up_months(spark):
    """Fares move by half, one vendor in four changes, the empty month between is skipped."""
    columns = ("vendor_id int, passenger_count int, trip_distance double, rate_code_id int, pickup_location_id int, "
               "dropoff_location_id int, payment_type int, fare_amount double, tip_amount double, "
               "total_amount double, trip_duration_min double, trip_year int, trip_month int, trip_hour int")
    trip = dict(vendor_id=1, passenger_count=None, trip_distance=1.0, rate_code_id=None, pickup_location_id=1,
                dropoff_location_id=2, payment_type=1, fare_amount=5.0, tip_amount=float("nan"), total_amount=9.0,
                trip_duration_min=4.0, trip_year=2024, trip_month=12, trip_hour=3)
    later = trip | dict(trip_year=2025, trip_month=2)
    rows = [trip] * 4 + [later, later | dict(fare_amount=6.0), later | dict(tip_amount=1.0),
                         later | dict(fare_amount=7.0, vendor_id=None, passenger_count=1)]
    got = feed_drift(spark.createDataFrame(rows, columns)).collect()
    assert {(r["trip_year"], r["trip_month"]) for r in got} == {(2025, 2)}
    assert len(got) == 12
    moved = {r["column_name"]: r["drift"] for r in got if r["drift"]}
    assert moved == {"fare_amount": 0.5, "vendor_id": 0.25, "passenger_count": 0.25, "tip_amount": 0.25}
