"""Jobs for approximate aggregates and trip sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import approx as AP
from farebox.operators import kpis as K
from pyspark.sql import functions as F

from farebox.plans.cleaning_jobs import _conformed, load_clean_trips
from farebox.sources.codes import read_payment_types
from farebox.plans.trip_sql import with_clean


def approx_distinct_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup zones and routes served each day."""
    return AP.approx_distinct_zones_per_day(load_clean_trips(spark, data_dir))


def approx_distinct_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone-to-zone routes per month."""
    return AP.approx_distinct_routes_per_month(load_clean_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail durations per month."""
    return AP.approx_duration_quantiles(load_clean_trips(spark, data_dir))


def approx_fare_quantiles_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per payment label."""
    labelled = K.labelled_trips(load_clean_trips(spark, data_dir), read_payment_types(spark, data_dir))
    return AP.approx_fare_quantiles_by_payment(labelled)


def heavy_hitter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of all clean trips."""
    return AP.heavy_hitter_zones(load_clean_trips(spark, data_dir))


HEAVY_HITTER_ZONES_SQL = with_clean("""
SELECT pickup_location_id, count(*) AS est_trips FROM clean GROUP BY pickup_location_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)""")


def sampled_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of clean trips (sampled before de-duplication)."""
    return AP.sample_clean_trips(_conformed(spark, data_dir), fraction=0.01, seed=42)


def approx_daily_revenue_from_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                                     take_all_above: float = 100.0) -> DataFrame:
    """Daily revenue and trips estimated from a weighted sample of trips.

    The sample is drawn before de-duplication, so the de-duplication shuffle
    only moves the sampled rows.
    """
    big = F.abs(F.col("total_amount")) > F.lit(take_all_above)
    conformed = _conformed(spark, data_dir)
    sample = AP.sample_clean_trips(conformed, fraction, seed=7, always=big)
    estimates = AP.weighted_daily_estimate(sample, F.when(big, F.lit(1.0)).otherwise(F.lit(fraction)))
    return AP.on_every_trip_day(estimates, conformed)
