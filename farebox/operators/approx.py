"""Approximate aggregates and reproducible sampling of clean trips.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged across tasks, so a hot day costs the same memory
  as a quiet one.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``), again
  partial per task and bounded in size; the accuracy parameter bounds the
  rank error by 1/accuracy of the group's count.
* Sampling is a pure function of each row's values and a seed (a 64-bit
  hash mapped to [0, 1)), so the same input and seed select the same trips
  however the data is partitioned, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import units, units_to_double
from farebox.operators import cleaning as C
from farebox.operators.cleaning import CLEAN_COLUMNS
from farebox.sources.raw import TRIP_COLUMNS

DAY = ("trip_year", "trip_month", "trip_day")
MONTH = ("trip_year", "trip_month")

_TWO_53 = float(2 ** 53)


def uniform_draw(seed: int, cols: tuple[str, ...] = TRIP_COLUMNS) -> Column:
    """A deterministic pseudo-random number in [0, 1) per trip.

    It depends only on the trip's twelve conformed values (the other five
    are derived from them), so every copy of a trip draws the same number.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def approx_distinct_zones_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup zones and routes per day, exact trips."""
    both = F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    route = F.when(both, F.struct("pickup_location_id", "dropoff_location_id"))
    return (clean.groupBy(*DAY)
            .agg(F.approx_count_distinct("pickup_location_id", rsd).alias("distinct_zones"),
                 F.approx_count_distinct(route, rsd).alias("distinct_routes"),
                 F.count(F.lit(1)).alias("total_trips")))


def approx_distinct_routes_per_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) routes per month, NULL a value."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return (clean.groupBy(*MONTH)
            .agg(F.approx_count_distinct(route, rsd).alias("distinct_routes"),
                 F.count(F.lit(1)).alias("total_trips")))


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 trip duration per month."""
    q = F.percentile_approx("trip_duration_min", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy(*MONTH).agg(q.alias("_q"), F.count(F.lit(1)).alias("total_trips"))
            .select(*MONTH, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "total_trips"))


def approx_fare_quantiles_by_payment(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fare quartiles per payment label."""
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    return (labelled.groupBy("payment_label")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("total_trips"))
            .select("payment_label", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "total_trips"))


def heavy_hitter_zones(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones carrying at least ``min_share`` of all trips, busiest first.

    Per-zone counts come from one partially aggregated group-by (exact, and
    small: one row per zone per task); the overall total is the sum of those
    counts, taken over the aggregated rows only.
    """
    counts = clean.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(_everything())
    return (counts.withColumn("_total", total)
            .where(F.col("est_trips") >= F.lit(min_share) * F.col("_total"))
            .select("pickup_location_id", "est_trips")
            .orderBy(F.col("est_trips").desc(), F.col("pickup_location_id").asc_nulls_last()))


def _everything():
    from pyspark.sql import Window
    return Window.partitionBy()


def sample_trips(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each clean trip independently with probability ``fraction``."""
    return clean.where(uniform_draw(seed) < F.lit(fraction)).select(*CLEAN_COLUMNS)


def sample_clean_trips(conformed: DataFrame, fraction: float = 0.01, seed: int = 42,
                       always: Column | None = None,
                       rules: C.TripRules = C.DEFAULT_RULES) -> DataFrame:
    """Clean trips sampled before de-duplication, so only the sample shuffles.

    All copies of a trip draw the same number, so sampling valid rows and
    then collapsing copies keeps exactly the trips that sampling the clean
    table would keep.  Rows matching ``always`` are kept regardless.
    """
    valid = C.apply_rules(conformed, C.DURATION, rules).select(*TRIP_COLUMNS)
    keep = uniform_draw(seed) < F.lit(fraction)
    if always is not None:
        keep = keep | always
    return C.enrich(valid.where(keep).distinct())


def approx_daily_revenue_from_sample(clean: DataFrame, fraction: float = 0.5, seed: int = 7,
                                     take_all_above: float = 100.0) -> DataFrame:
    """Daily revenue and trips estimated from a sample of trips.

    Trips with |total_amount| above ``take_all_above`` are always kept (a
    take-all stratum, since a few large amounts dominate the variance); the
    rest are kept with probability ``fraction``.  Each kept trip is weighted
    by the inverse of its inclusion probability (Horvitz-Thompson), so both
    estimates are unbiased; with n trips in a day the relative standard error
    of the trip estimate is about sqrt((1 - fraction) / (fraction * n)).
    """
    big = F.abs(F.col("total_amount")) > F.lit(take_all_above)
    prob = F.when(big, F.lit(1.0)).otherwise(F.lit(fraction))
    kept = clean.where(big | (uniform_draw(seed) < F.lit(fraction)))
    return weighted_daily_estimate(kept, prob)


def weighted_daily_estimate(kept: DataFrame, prob: Column) -> DataFrame:
    """Horvitz-Thompson daily revenue and trip estimates of a sample."""
    weight = F.lit(1.0) / prob
    return (kept.groupBy(*DAY)
            .agg(F.sum(units_to_double(units(F.col("total_amount"))) * weight).alias("est_revenue"),
                 F.round(F.sum(weight)).cast("bigint").alias("est_trips")))


def on_every_trip_day(estimates: DataFrame, conformed: DataFrame,
                      rules: C.TripRules = C.DEFAULT_RULES) -> DataFrame:
    """Daily estimates for every day with clean trips, zero where none was sampled.

    De-duplication never removes a day's last trip, so the days with clean
    trips are the days with valid rows; those come from a small partial
    aggregate of the valid rows, without the de-duplication shuffle.
    """
    p = F.col("pickup_datetime")
    days = (C.apply_rules(conformed, C.DURATION, rules)
            .groupBy(F.year(p).cast("int").alias("trip_year"), F.month(p).cast("int").alias("trip_month"),
                     F.dayofmonth(p).cast("int").alias("trip_day"))
            .agg(F.count(F.lit(1)).alias("_rows")).drop("_rows"))
    return (days.join(estimates, list(DAY), "left")
            .select(*DAY, F.coalesce(F.col("est_revenue"), F.lit(0.0)).alias("est_revenue"),
                    F.coalesce(F.col("est_trips"), F.lit(0)).cast("bigint").alias("est_trips")))
