"""Next-week hourly pickup forecasts per zone from weekly demand profiles.

Demand is counted per (zone, date, hour) and laid on a complete grid (each
zone's dates x 24 hours, generated per zone with ``explode``, so hours
without trips are explicit zeros).  Candidate forecasts are weekly profiles
per (zone, weekday, hour): the mean over all history weeks, the median, and
the mean of the most recent weeks.  The candidate with the smallest absolute
error on the last history week (fitted on the weeks before it) is refitted
on the whole history and used for the target week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import iso_weekday, pickup_date

KEYS = ["pickup_location_id", "weekday", "trip_hour"]


def hourly_counts(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trips per (zone, date, hour) picked up between start and end inclusive."""
    day = pickup_date(F.col("pickup_datetime"))
    return (clean.where(F.col("pickup_location_id").isNotNull() & (day >= F.lit(start)) & (day <= F.lit(end)))
            .groupBy("pickup_location_id", day.alias("pickup_date"), "trip_hour")
            .agg(F.count(F.lit(1)).alias("trips")))


def zone_grid(zones: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (zone, date, hour) of the date range for the given zones."""
    return (zones.select("pickup_location_id",
                         F.explode(F.sequence(F.lit(start), F.lit(end))).alias("pickup_date"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("trip_hour"))
            .withColumn("weekday", iso_weekday(F.col("pickup_date"))))


def filled(grid: DataFrame, counts: DataFrame) -> DataFrame:
    return (grid.join(counts, ["pickup_location_id", "pickup_date", "trip_hour"], "left")
            .withColumn("trips", F.coalesce(F.col("trips"), F.lit(0)).cast("double")))


def profiles(history: DataFrame, end: dt.date, recent_weeks: int = 4) -> DataFrame:
    """Candidate weekly profiles per (zone, weekday, hour) of a filled history."""
    recent_start = end - dt.timedelta(days=7 * recent_weeks - 1)
    recent = F.when(F.col("pickup_date") >= F.lit(recent_start), F.col("trips"))
    return history.groupBy(*KEYS).agg(F.avg("trips").alias("mean"),
                                       F.median("trips").alias("median"),
                                       F.avg(recent).alias("recent"))


METHODS = ("mean", "median", "recent")


def zone_hour_demand_forecast(clean: DataFrame, history_start: dt.date = dt.date(2025, 1, 1),
                              history_end: dt.date = dt.date(2025, 3, 24),
                              target_end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Forecast hourly pickups per zone for the days after the history."""
    target_start = history_end + dt.timedelta(days=1)
    hist_counts = hourly_counts(clean, history_start, history_end)
    zones = hist_counts.select("pickup_location_id").distinct()
    history = filled(zone_grid(zones, history_start, history_end), hist_counts)

    fit_end = history_end - dt.timedelta(days=7)
    fit = history.where(F.col("pickup_date") <= F.lit(fit_end))
    check = history.where(F.col("pickup_date") > F.lit(fit_end))
    scored = check.join(profiles(fit, fit_end), KEYS, "left")
    errors = scored.agg(*[F.sum(F.abs(F.coalesce(F.col(m), F.lit(0.0)) - F.col("trips"))).alias(m)
                          for m in METHODS]).collect()[0]
    best = min(METHODS, key=lambda m: (errors[m], METHODS.index(m)))

    final = profiles(history, history_end).select(*KEYS, F.col(best).alias("forecast"))
    target = filled(zone_grid(zones, target_start, target_end),
                    hourly_counts(clean, target_start, target_end))
    return (target.join(final, KEYS, "left")
            .select("pickup_location_id", "pickup_date", "trip_hour",
                    F.col("trips").cast("bigint").alias("actual_trips"),
                    F.greatest(F.coalesce(F.col("forecast"), F.lit(0.0)), F.lit(0.0)).alias("forecast_trips")))


def baseline_error(clean: DataFrame, history_start: dt.date = dt.date(2025, 1, 1),
                   history_end: dt.date = dt.date(2025, 3, 24),
                   target_end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Absolute error of the weekday-hour mean forecast over the target week."""
    target_start = history_end + dt.timedelta(days=1)
    hist_counts = hourly_counts(clean, history_start, history_end)
    zones = hist_counts.select("pickup_location_id").distinct()
    history = filled(zone_grid(zones, history_start, history_end), hist_counts)
    mean = profiles(history, history_end).select(*KEYS, "mean")
    target = filled(zone_grid(zones, target_start, target_end),
                    hourly_counts(clean, target_start, target_end))
    return target.join(mean, KEYS, "left").agg(F.sum(F.abs(F.col("mean") - F.col("trips"))).alias("error"))
