"""Report datasets derived from the stored KPI tables.

These are second-level aggregates over small KPI tables.  Averages in the
headline and monthly summaries are unweighted means of the rounded daily
means, i.e. every day counts once whatever its number of trips; the
trip-weighted alternative is :func:`headline_totals_trip_weighted`.
Windows without a partition key appear only over results bounded by a top-k
or by the handful of payment labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import labels as L
from farebox.functions.money import exact_mean, exact_sum, mean_of_exact_sum
from farebox.operators.kpis import rank_order

ZONE_RANKING_SIZE = 20


def _summary_text(df: DataFrame, has_data) -> DataFrame:
    return df.withColumns({
        "total_trips_text": L.or_no_data(L.count_text(F.col("total_trips")), has_data),
        "total_revenue_text": L.or_no_data(L.currency_text(F.col("total_revenue")), has_data),
        "avg_fare_text": L.or_no_data(L.plain_currency_text(F.col("avg_fare")), has_data),
        "avg_duration_text": L.or_no_data(L.minutes_text(F.col("avg_duration_min")), has_data),
    })


def headline_totals(revenue_summary: DataFrame) -> DataFrame:
    """One row: trips, revenue, mean daily fare and duration, with text.

    With no days at all the row still exists, with zero trips, NULL numbers
    and 'N/A' texts.
    """
    agg = revenue_summary.agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        exact_sum("total_revenue").alias("total_revenue"),
        mean_of_exact_sum("avg_fare").alias("avg_fare"),
        mean_of_exact_sum("avg_duration_min").alias("avg_duration_min"),
        F.count(F.lit(1)).alias("_days"))
    return _summary_text(agg, F.col("_days") > 0).drop("_days")


def headline_totals_trip_weighted(clean: DataFrame) -> DataFrame:
    """One row of per-trip means over all clean trips."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_duration_min").alias("avg_duration_min"))


def hourly_profile(trips_per_hour: DataFrame) -> DataFrame:
    """Trips per hour of day over all months, with a 12-hour clock label."""
    return (trips_per_hour.groupBy("trip_hour")
            .agg(F.sum("total_trips").cast("bigint").alias("total_trips"))
            .select("trip_hour", L.hour_label(F.col("trip_hour")).alias("hour_label"),
                    "total_trips")
            .orderBy("trip_hour"))


def daily_revenue_series(revenue_summary: DataFrame) -> DataFrame:
    """(date_label, total_revenue) per day, in date order."""
    return (revenue_summary
            .orderBy("trip_year", "trip_month", "trip_day")
            .select(L.date_label(F.col("trip_year"), F.col("trip_month"), F.col("trip_day"))
                    .alias("date_label"), "total_revenue"))


def zone_ranking(top_pickup_zones: DataFrame, k: int = ZONE_RANKING_SIZE) -> DataFrame:
    """The k busiest zones with rank and display label, smallest first."""
    order = rank_order("total_trips", "pickup_location_id")
    top = top_pickup_zones.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "pickup_location_id",
                    L.zone_label(F.col("pickup_location_id")).alias("zone_label"), "total_trips")
            .orderBy(F.col("rank").desc()))


def payment_share(payment_summary: DataFrame) -> DataFrame:
    """Each payment label's fraction of all trips."""
    by_label = (payment_summary.groupBy("payment_label")
                .agg(F.sum("total_trips").cast("bigint").alias("total_trips")))
    return by_label.withColumn(
        "share", F.col("total_trips") / F.sum("total_trips").over(Window.partitionBy()))


def payment_revenue(payment_summary: DataFrame) -> DataFrame:
    """Revenue and trips per payment label, busiest label first."""
    return (payment_summary.groupBy("payment_label")
            .agg(exact_sum("total_revenue").alias("total_revenue"),
                 F.sum("total_trips").cast("bigint").alias("total_trips"))
            .orderBy(F.col("total_trips").desc(), F.col("payment_label").asc()))


def monthly_summary(revenue_summary: DataFrame) -> DataFrame:
    """Per month: trips, revenue, mean daily fare and duration, with text."""
    agg = (revenue_summary.groupBy("trip_year", "trip_month")
           .agg(F.sum("total_trips").cast("bigint").alias("total_trips"),
                exact_sum("total_revenue").alias("total_revenue"),
                mean_of_exact_sum("avg_fare").alias("avg_fare"),
                mean_of_exact_sum("avg_duration_min").alias("avg_duration_min")))
    return _summary_text(agg, F.lit(True)).orderBy("trip_year", "trip_month")


def dashboard_reports(trips_per_hour: DataFrame, revenue_summary: DataFrame,
                      top_pickup_zones: DataFrame, payment_summary: DataFrame) -> dict[str, DataFrame]:
    """Every report dataset of the dashboard, as named lazy DataFrames."""
    return {
        "headline_totals": headline_totals(revenue_summary),
        "hourly_profile": hourly_profile(trips_per_hour),
        "daily_revenue_series": daily_revenue_series(revenue_summary),
        "zone_ranking": zone_ranking(top_pickup_zones),
        "payment_share": payment_share(payment_summary),
        "payment_revenue": payment_revenue(payment_summary),
        "monthly_summary": monthly_summary(revenue_summary),
    }
