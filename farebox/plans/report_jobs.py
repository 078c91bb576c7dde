"""Jobs producing the dashboard's report datasets from freshly computed KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import kpis as K
from farebox.operators import reports as RP
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import exact_mean, exact_sum, mean_of_sum, with_clean, with_kpis
from farebox.sources.codes import read_payment_types


def _revenue(spark, data_dir):
    return K.revenue_summary(load_clean_trips(spark, data_dir))


def _payments(spark, data_dir):
    return K.payment_summary(load_clean_trips(spark, data_dir), read_payment_types(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline trips, revenue, mean daily fare and duration, with display text."""
    return RP.headline_totals(_revenue(spark, data_dir))


HEADLINE_TOTALS_SQL = with_kpis(f"""
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
       {exact_sum('total_revenue')} AS total_revenue,
       {mean_of_sum('avg_fare')} AS avg_fare,
       {mean_of_sum('avg_duration_min')} AS avg_duration_min,
       CASE WHEN count(*) > 0 THEN format('{{:,d}}', CAST(sum(total_trips) AS BIGINT)) ELSE 'N/A' END
         AS total_trips_text,
       CASE WHEN count(*) > 0 THEN concat('$', format('{{:,.2f}}', {exact_sum('total_revenue')}))
         ELSE 'N/A' END AS total_revenue_text,
       CASE WHEN count(*) > 0 THEN concat('$', format('{{:.2f}}', {mean_of_sum('avg_fare')}))
         ELSE 'N/A' END AS avg_fare_text,
       CASE WHEN count(*) > 0 THEN concat(format('{{:,.1f}}', {mean_of_sum('avg_duration_min')}), ' min')
         ELSE 'N/A' END AS avg_duration_text
FROM revenue_summary""")


def headline_totals_trip_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline means weighted by trips rather than by days."""
    return RP.headline_totals_trip_weighted(load_clean_trips(spark, data_dir))


HEADLINE_TOTALS_TRIP_WEIGHTED_SQL = with_clean(f"""
SELECT count(*) AS total_trips, {exact_sum('total_amount')} AS total_revenue,
       {exact_mean('fare_amount')} AS avg_fare, {exact_mean('trip_duration_min')} AS avg_duration_min
FROM clean""")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by hour of day over all months with a 12-hour label."""
    return RP.hourly_profile(K.trips_per_hour(load_clean_trips(spark, data_dir)))


HOURLY_PROFILE_SQL = with_kpis("""
SELECT trip_hour,
       concat(CAST((trip_hour + 11) % 12 + 1 AS VARCHAR), CASE WHEN trip_hour < 12 THEN ' AM' ELSE ' PM' END)
         AS hour_label,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM trips_per_hour GROUP BY trip_hour ORDER BY trip_hour""")


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with an ISO date label, in date order."""
    return RP.daily_revenue_series(_revenue(spark, data_dir))


DAILY_REVENUE_SERIES_SQL = with_kpis("""
SELECT printf('%04d-%02d-%02d', trip_year, trip_month, trip_day) AS date_label, total_revenue
FROM revenue_summary ORDER BY trip_year, trip_month, trip_day""")


def zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest pickup zones with rank and display label."""
    return RP.zone_ranking(K.top_pickup_zones(load_clean_trips(spark, data_dir)))


ZONE_RANKING_SQL = with_kpis("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, pickup_location_id ASC NULLS LAST) AS INTEGER)
           AS rank,
         pickup_location_id,
         concat('Zone ', coalesce(CAST(pickup_location_id AS VARCHAR), 'Unknown')) AS zone_label,
         total_trips
  FROM top_pickup_zones) WHERE rank <= 20""")


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment label's share of all clean trips."""
    return RP.payment_share(_payments(spark, data_dir))


PAYMENT_SHARE_SQL = with_kpis("""
SELECT payment_label, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       sum(total_trips) / sum(sum(total_trips)) OVER () AS share
FROM payment_summary GROUP BY payment_label""")


def payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per payment label, busiest first."""
    return RP.payment_revenue(_payments(spark, data_dir))


PAYMENT_REVENUE_SQL = with_kpis(f"""
SELECT payment_label, {exact_sum('total_revenue')} AS total_revenue,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM payment_summary GROUP BY payment_label ORDER BY total_trips DESC, payment_label""")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: trips, revenue, mean daily fare and duration, with text."""
    return RP.monthly_summary(_revenue(spark, data_dir))


MONTHLY_SUMMARY_SQL = with_kpis(f"""
SELECT trip_year, trip_month, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       {exact_sum('total_revenue')} AS total_revenue,
       {mean_of_sum('avg_fare')} AS avg_fare,
       {mean_of_sum('avg_duration_min')} AS avg_duration_min,
       format('{{:,d}}', CAST(sum(total_trips) AS BIGINT)) AS total_trips_text,
       concat('$', format('{{:,.2f}}', {exact_sum('total_revenue')})) AS total_revenue_text,
       concat('$', format('{{:.2f}}', {mean_of_sum('avg_fare')})) AS avg_fare_text,
       concat(format('{{:,.1f}}', {mean_of_sum('avg_duration_min')}), ' min') AS avg_duration_text
FROM revenue_summary GROUP BY trip_year, trip_month ORDER BY trip_year, trip_month""")
