"""Further trip analytics over the clean fact table.

Design rules followed throughout:

* Aggregate first.  Every result starts with a hash aggregation whose
  partial stage collapses rows inside each task, so a hot zone or day costs
  no more shuffle than a quiet one.
* Windows only run over already aggregated rows and are partitioned by a
  calendar key (a day or a month), so one window partition holds at most
  one row per zone, hour or label.
* Calendar arithmetic (trailing seven days, previous month) is expressed as
  joins or explodes on shifted keys, never as a window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.money import exact_mean, exact_sum, units, units_to_double
from farebox.functions.times import iso_weekday, pickup_date
from farebox.operators.kpis import rank_order
from farebox.operators.ranks import exact_group_median, null_safe_join
from farebox.sources.scratch import ensure_checkpoint_dir

def _n() -> Column:
    return F.count(F.lit(1))


def _trips() -> Column:
    return _n().alias("total_trips")


def zone_hour_demand(clean: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup zone and hour of day."""
    return (clean.groupBy("pickup_location_id", "trip_hour")
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue")))


def origin_destination_matrix(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (pickup, dropoff) zone pair."""
    return (clean.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue"),
                 exact_mean("trip_duration_min").alias("avg_duration_min")))


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k zone-to-zone routes with most trips, ranked 1..k."""
    order = rank_order("total_trips", "pickup_location_id", "dropoff_location_id")
    top = (clean.groupBy("pickup_location_id", "dropoff_location_id").agg(_trips())
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pickup_location_id", "dropoff_location_id", "total_trips")


def top_zones_per_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of each calendar month."""
    counts = clean.groupBy("trip_year", "trip_month", "pickup_location_id").agg(_trips())
    w = Window.partitionBy("trip_year", "trip_month").orderBy(
        *rank_order("total_trips", "pickup_location_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("trip_year", "trip_month", "rank", "pickup_location_id", "total_trips"))


def daily_revenue_running_total(revenue_summary: DataFrame) -> DataFrame:
    """Month-to-date revenue and trips for each day of the daily KPI."""
    w = (Window.partitionBy("trip_year", "trip_month").orderBy("trip_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return revenue_summary.select(
        "trip_year", "trip_month", "trip_day", "total_revenue", "total_trips",
        units_to_double(F.sum(units(F.col("total_revenue"))).over(w)).alias("mtd_revenue"),
        F.sum("total_trips").over(w).cast("bigint").alias("mtd_trips"))


def _daily(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(pickup_date(F.col("pickup_datetime")).alias("pickup_date"))
            .agg(F.sum(units(F.col("total_amount"))).alias("_units"), _trips()))


def rolling_7day_revenue(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day exact revenue and trips for each date with trips.

    Each daily total is copied forward to the dates whose window it falls in
    (``days`` copies per date) and re-aggregated by target date; a semi-join
    keeps only dates that have trips themselves.
    """
    daily = _daily(clean)
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"),
                             F.date_add(F.col("pickup_date"), days - 1))).alias("pickup_date"),
        "_units", "total_trips")
    rolled = spread.groupBy("pickup_date").agg(
        units_to_double(F.sum("_units")).alias("revenue_7d"),
        F.sum("total_trips").cast("bigint").alias("trips_7d"))
    return rolled.join(daily.select("pickup_date"), "pickup_date", "left_semi")


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Mean trips per ISO weekday and hour over the dates of that weekday.

    Trips are aggregated once, to (date, hour); weekday totals and the number
    of dates per weekday both come from that small table.
    """
    by_date_hour = (clean.groupBy(pickup_date(F.col("pickup_datetime")).alias("pickup_date"), "trip_hour")
                    .agg(_n().alias("n"))
                    .withColumn("weekday", iso_weekday(F.col("pickup_date"))))
    counts = by_date_hour.groupBy("weekday", "trip_hour").agg(F.sum("n").cast("bigint").alias("total_trips"))
    days = by_date_hour.groupBy("weekday").agg(F.countDistinct("pickup_date").alias("days"))
    return (counts.join(days, "weekday")
            .select("weekday", "trip_hour", "total_trips", "days",
                    (F.col("total_trips") / F.col("days")).alias("avg_trips")))


def trip_distance_histogram(clean: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean fare per whole-mile distance band."""
    return (clean.groupBy(F.floor("trip_distance").cast("int").alias("band_start"))
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue"),
                 exact_mean("fare_amount").alias("avg_fare")))


def vendor_daily_volume(clean: DataFrame) -> DataFrame:
    """Trips and exact revenue per vendor per pickup day."""
    return (clean.groupBy("vendor_id", "trip_year", "trip_month", "trip_day")
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue")))


def _with_share(counts: DataFrame, *within: str) -> DataFrame:
    """Add ``share`` = total_trips / total over the ``within`` keys.

    The totals are a second tiny aggregate joined back on the keys (or, for
    an overall share, a window over the already aggregated rows).
    """
    if within:
        totals = counts.groupBy(*within).agg(F.sum("total_trips").alias("_all"))
        return (counts.join(totals, list(within))
                .select(*counts.columns, (F.col("total_trips") / F.col("_all")).alias("share")))
    return counts.withColumn("share",
                             F.col("total_trips") / F.sum("total_trips").over(Window.partitionBy()))


def passenger_count_distribution(clean: DataFrame) -> DataFrame:
    """Trips and share of all trips per passenger count (NULL and 0 included)."""
    return _with_share(clean.groupBy("passenger_count").agg(_trips()))


def average_speed_by_hour(clean: DataFrame) -> DataFrame:
    """Miles per hour of driving by pickup hour: total distance / total hours."""
    return (clean.groupBy("trip_hour")
            .agg((F.sum("trip_distance") / (F.sum("trip_duration_min") / 60.0)).alias("avg_speed_mph"),
                 _trips()))


def busiest_hour_per_day(clean: DataFrame) -> DataFrame:
    """The pickup hour with most trips of each day (earliest on ties)."""
    hourly = clean.groupBy("trip_year", "trip_month", "trip_day", "trip_hour").agg(
        _n().alias("n"))
    day = Window.partitionBy("trip_year", "trip_month", "trip_day")
    return (hourly
            .withColumn("_r", F.row_number().over(day.orderBy(F.col("n").desc(), "trip_hour")))
            .withColumn("day_trips", F.sum("n").over(day).cast("bigint"))
            .where(F.col("_r") == 1)
            .select("trip_year", "trip_month", "trip_day", F.col("trip_hour").alias("peak_hour"),
                    F.col("n").alias("peak_trips"), "day_trips"))


def revenue_by_zone(clean: DataFrame) -> DataFrame:
    """Trips, exact revenue, mean fare and mean tip for every pickup zone."""
    return (clean.groupBy("pickup_location_id")
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue"),
                 exact_mean("fare_amount").alias("avg_fare"),
                 exact_mean("tip_amount").alias("avg_tip_amount")))


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Trips and exact revenue per day, per month and overall, in one result.

    Trips are aggregated to days first (exact integer cents add up), and the
    grouping sets then run over the small daily table, so no trip row is
    replicated per grouping set.
    """
    daily = (clean.groupBy("trip_year", "trip_month", "trip_day")
             .agg(_n().alias("n"), F.sum(units(F.col("total_amount"))).alias("u")))
    cube = daily.groupingSets(
        [["trip_year", "trip_month", "trip_day"], ["trip_year", "trip_month"], []],
        "trip_year", "trip_month", "trip_day",
    ).agg(F.sum("n").cast("bigint").alias("total_trips"),
          units_to_double(F.sum("u")).alias("total_revenue"),
          F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month")
             .otherwise("all"))
    return cube.select(level.alias("level"), "trip_year", "trip_month", "trip_day",
                       "total_trips", "total_revenue")


def month_over_month_change(clean: DataFrame) -> DataFrame:
    """Monthly trips and revenue beside the previous calendar month's."""
    monthly = (clean.groupBy("trip_year", "trip_month")
               .agg(_trips(), exact_sum("total_amount").alias("total_revenue"))
               .withColumn("_m", F.col("trip_year") * 12 + F.col("trip_month") - 1))
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("total_trips").alias("prev_trips"),
                          F.col("total_revenue").alias("prev_revenue"))
    return (monthly.join(prev, "_m", "left")
            .select("trip_year", "trip_month", "total_trips", "total_revenue", "prev_trips",
                    "prev_revenue",
                    (F.lit(100.0) * (F.col("total_trips") - F.col("prev_trips"))
                     / F.col("prev_trips")).alias("trips_change_pct")))


def daily_series_filled(clean: DataFrame, start: dt.date = dt.date(2025, 1, 1),
                        end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """One row per date of [start, end], zero where no trips were picked up."""
    in_range = clean.where((pickup_date(F.col("pickup_datetime")) >= F.lit(start))
                           & (pickup_date(F.col("pickup_datetime")) <= F.lit(end)))
    daily = _daily(in_range)
    spine = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("pickup_date"))
    return (spine.join(daily, "pickup_date", "left")
            .select("pickup_date",
                    F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
                    F.coalesce(units_to_double(F.col("_units")), F.lit(0.0)).alias("total_revenue")))


def payment_mix_by_month(labelled: DataFrame) -> DataFrame:
    """Share of each payment label in the trips of each month."""
    counts = labelled.groupBy("trip_year", "trip_month", "payment_label").agg(_trips())
    return _with_share(counts, "trip_year", "trip_month")


def tip_share_by_hour(clean: DataFrame, card_code: int = 1) -> DataFrame:
    """Card trips per hour: share tipped and tips as a percent of fares."""
    tip_ok = F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")
    cards = clean.where(F.col("payment_type") == card_code)
    return (cards.groupBy("trip_hour")
            .agg(_n().alias("card_trips"),
                 F.count_if(tip_ok & (F.col("tip_amount") > 0)).alias("_tipped"),
                 F.sum(F.when(tip_ok, units(F.col("tip_amount")))).alias("_tips"),
                 F.sum(F.when(tip_ok, units(F.col("fare_amount")))).alias("_fares"))
            .select("trip_hour", "card_trips",
                    (F.col("_tipped") / F.col("card_trips")).alias("tipped_share"),
                    (F.lit(100.0) * F.col("_tips") / F.col("_fares")).alias("tip_pct")))


def zone_daily_pickups(clean: DataFrame) -> DataFrame:
    """Trips per pickup zone and date, with the zone's share of that date."""
    counts = (clean.groupBy("pickup_location_id",
                            pickup_date(F.col("pickup_datetime")).alias("pickup_date"))
              .agg(_trips()))
    return _with_share(counts, "pickup_date").withColumnRenamed("share", "share_of_day")


def out_of_period_trips(clean: DataFrame, start: dt.datetime = dt.datetime(2025, 1, 1),
                        end_exclusive: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Trips and revenue per month of clean trips picked up outside the period."""
    p = F.col("pickup_datetime")
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end_exclusive.isoformat(sep=" ")).cast("timestamp_ntz")
    return (clean.where((p < lo) | (p >= hi))
            .groupBy("trip_year", "trip_month")
            .agg(_trips(), exact_sum("total_amount").alias("total_revenue")))


def fare_outlier_flags(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Trips whose fare per mile is far from their pickup zone's median.

    Robust z-score: |rate - zone median| > threshold x zone MAD (median
    absolute deviation), for zones with a positive MAD.  Medians are exact.
    """
    key = ["pickup_location_id"]
    rated = clean.select("pickup_datetime", "dropoff_datetime", "pickup_location_id",
                         "trip_distance", "fare_amount",
                         (F.col("fare_amount") / F.col("trip_distance")).alias("rate"))
    # Read three times (median, deviation median, flags): materialise it once
    # in the checkpoint folder rather than re-running the cleaning.
    ensure_checkpoint_dir(clean.sparkSession)
    rated = rated.checkpoint()
    med = exact_group_median(rated, key, "rate", "zone_median")
    dev = null_safe_join(rated, med, key).withColumn(
        "_dev", F.abs(F.col("rate") - F.col("zone_median")))
    mad = exact_group_median(dev, key, "_dev", "zone_mad")
    scored = null_safe_join(dev, mad, key)
    return (scored.where((F.col("zone_mad") > 0)
                         & (F.col("_dev") > threshold * F.col("zone_mad")))
            .select("pickup_datetime", "dropoff_datetime", "pickup_location_id", "trip_distance",
                    "fare_amount", "rate", "zone_median", "zone_mad"))
