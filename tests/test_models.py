"""Learned models judged on held-out later trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import forecast as FC
from farebox.plans import cleaning_jobs


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    return cleaning_jobs.clean_trips(spark, medium_dir).cache()


def _mae(df, pred, actual):
    return df.agg(F.avg(F.abs(F.col(pred) - F.col(actual)))).collect()[0][0]


def _made_trips(spark, copies):
    """Trips made up for the test: 96 combinations of features, ``copies`` trips of each."""
    trip = F.col("id") % 96
    return spark.range(96 * copies).select(
        F.when(F.col("id") < 96 * (copies - 1), F.lit("2025-02-03 00:00:00")).otherwise(F.lit("2025-03-03 00:00:00"))
        .cast("timestamp_ntz").alias("pickup_datetime"),
        (1.0 + trip % 8).alias("trip_distance"), (trip % 6).cast("int").alias("trip_hour"),
        F.when(trip % 4 > 0, trip % 4).cast("int").alias("pickup_location_id"),
        (trip / 24).cast("int").alias("dropoff_location_id"), F.lit(1).alias("vendor_id"),
        F.lit(None).cast("int").alias("passenger_count"), F.lit(1).alias("rate_code_id"),
        (3.0 * (trip % 8) + (trip % 6) * (trip / 24).cast("int") + F.col("id") % 7).alias("trip_duration_min"))


def test_demand_forecast_beats_the_weekday_hour_mean(clean):
    got = FC.zone_hour_demand_forecast(clean)
    err = got.agg(F.sum(F.abs(F.col("forecast_trips") - F.col("actual_trips")))).collect()[0][0]
    base = FC.baseline_error(clean).collect()[0][0]
    assert err <= base
    zones = clean.where("pickup_location_id IS NOT NULL AND pickup_datetime >= timestamp_ntz'2025-01-01 00:00:00'"
                        " AND pickup_datetime < timestamp_ntz'2025-03-25 00:00:00'") \
        .select("pickup_location_id").distinct().count()
    assert got.count() == zones * 7 * 24
    assert got.where("forecast_trips < 0").count() == 0
