"""Jobs for zone, route and calendar analytics of clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import analytics as A
from farebox.operators import kpis as K
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import cents, exact_mean, exact_sum, with_clean, with_kpis
from farebox.sources.codes import read_payment_types


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and hour, for demand heat maps."""
    return A.zone_hour_demand(load_clean_trips(spark, data_dir))


ZONE_HOUR_DEMAND_SQL = with_clean(f"""
SELECT pickup_location_id, trip_hour, count(*) AS total_trips,
       {exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY ALL""")


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup-dropoff zone pair."""
    return A.origin_destination_matrix(load_clean_trips(spark, data_dir))


ORIGIN_DESTINATION_MATRIX_SQL = with_clean(f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trips,
       {exact_sum('total_amount')} AS total_revenue,
       {exact_mean('trip_duration_min')} AS avg_duration_min
FROM clean GROUP BY ALL""")


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 zone-to-zone routes with most clean trips."""
    return A.top_routes(load_clean_trips(spark, data_dir))


TOP_ROUTES_SQL = with_clean("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_location_id ASC NULLS LAST,
                                 dropoff_location_id ASC NULLS LAST) AS INTEGER) AS rank,
         pickup_location_id, dropoff_location_id, count(*) AS total_trips
  FROM clean GROUP BY pickup_location_id, dropoff_location_id) WHERE rank <= 20""")


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each calendar month."""
    return A.top_zones_per_month(load_clean_trips(spark, data_dir))


TOP_ZONES_PER_MONTH_SQL = with_clean("""
SELECT trip_year, trip_month, rank, pickup_location_id, total_trips FROM (
  SELECT trip_year, trip_month, pickup_location_id, count(*) AS total_trips,
         CAST(row_number() OVER (PARTITION BY trip_year, trip_month
              ORDER BY count(*) DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM clean GROUP BY trip_year, trip_month, pickup_location_id) WHERE rank <= 10""")


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date revenue and trips for each day with trips."""
    return A.daily_revenue_running_total(K.revenue_summary(load_clean_trips(spark, data_dir)))


DAILY_REVENUE_RUNNING_TOTAL_SQL = with_kpis(f"""
SELECT trip_year, trip_month, trip_day, total_revenue, total_trips,
       CAST(sum({cents('total_revenue')}) OVER w AS DOUBLE) / 100 AS mtd_revenue,
       CAST(sum(total_trips) OVER w AS BIGINT) AS mtd_trips
FROM revenue_summary
WINDOW w AS (PARTITION BY trip_year, trip_month ORDER BY trip_day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day revenue and trips for each date with trips."""
    return A.rolling_7day_revenue(load_clean_trips(spark, data_dir))


ROLLING_7DAY_REVENUE_SQL = with_clean(f"""
SELECT d.pickup_date,
       CAST(sum({cents('c.total_amount')}) AS DOUBLE) / 100 AS revenue_7d,
       count(*) AS trips_7d
FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS pickup_date FROM clean) d
JOIN clean c ON CAST(c.pickup_datetime AS DATE) BETWEEN d.pickup_date - 6 AND d.pickup_date
GROUP BY d.pickup_date""")


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per ISO weekday and hour of day."""
    return A.weekday_hour_profile(load_clean_trips(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = with_clean("""
SELECT c.weekday, c.trip_hour, c.total_trips, d.days, c.total_trips / d.days AS avg_trips
FROM (SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, trip_hour, count(*) AS total_trips
      FROM clean GROUP BY ALL) c
JOIN (SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
             count(DISTINCT CAST(pickup_datetime AS DATE)) AS days
      FROM clean GROUP BY ALL) d USING (weekday)""")


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per one-mile distance band."""
    return A.trip_distance_histogram(load_clean_trips(spark, data_dir))


TRIP_DISTANCE_HISTOGRAM_SQL = with_clean(f"""
SELECT CAST(floor(trip_distance) AS INTEGER) AS band_start, count(*) AS total_trips,
       {exact_sum('total_amount')} AS total_revenue, {exact_mean('fare_amount')} AS avg_fare
FROM clean GROUP BY ALL""")


def vendor_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per vendor per day."""
    return A.vendor_daily_volume(load_clean_trips(spark, data_dir))


VENDOR_DAILY_VOLUME_SQL = with_clean(f"""
SELECT vendor_id, trip_year, trip_month, trip_day, count(*) AS total_trips,
       {exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY ALL""")


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share of trips per passenger count."""
    return A.passenger_count_distribution(load_clean_trips(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = with_clean("""
SELECT passenger_count, count(*) AS total_trips, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY passenger_count""")


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical travel speed by pickup hour."""
    return A.average_speed_by_hour(load_clean_trips(spark, data_dir))


AVERAGE_SPEED_BY_HOUR_SQL = with_clean("""
SELECT trip_hour, sum(trip_distance) / (sum(trip_duration_min) / 60.0) AS avg_speed_mph,
       count(*) AS total_trips
FROM clean GROUP BY ALL""")


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak pickup hour of each day."""
    return A.busiest_hour_per_day(load_clean_trips(spark, data_dir))


BUSIEST_HOUR_PER_DAY_SQL = with_clean("""
SELECT trip_year, trip_month, trip_day, peak_hour, peak_trips, day_trips FROM (
  SELECT trip_year, trip_month, trip_day, trip_hour AS peak_hour, count(*) AS peak_trips,
         CAST(sum(count(*)) OVER (PARTITION BY trip_year, trip_month, trip_day) AS BIGINT) AS day_trips,
         row_number() OVER (PARTITION BY trip_year, trip_month, trip_day
                            ORDER BY count(*) DESC, trip_hour) AS r
  FROM clean GROUP BY trip_year, trip_month, trip_day, trip_hour) WHERE r = 1""")


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and mean tip for every pickup zone."""
    return A.revenue_by_zone(load_clean_trips(spark, data_dir))


REVENUE_BY_ZONE_SQL = with_clean(f"""
SELECT pickup_location_id, count(*) AS total_trips, {exact_sum('total_amount')} AS total_revenue,
       {exact_mean('fare_amount')} AS avg_fare, {exact_mean('tip_amount')} AS avg_tip_amount
FROM clean GROUP BY ALL""")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per day, per month and overall."""
    return A.revenue_rollup(load_clean_trips(spark, data_dir))


REVENUE_ROLLUP_SQL = with_clean(f"""
SELECT CASE grouping(trip_year, trip_month, trip_day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
       ELSE 'all' END AS level,
       trip_year, trip_month, trip_day, count(*) AS total_trips,
       {exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY GROUPING SETS ((trip_year, trip_month, trip_day), (trip_year, trip_month), ())""")


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue with the change from the previous month."""
    return A.month_over_month_change(load_clean_trips(spark, data_dir))


MONTH_OVER_MONTH_CHANGE_SQL = with_clean(f"""
SELECT m.trip_year, m.trip_month, m.total_trips, m.total_revenue,
       p.total_trips AS prev_trips, p.total_revenue AS prev_revenue,
       100.0 * (m.total_trips - p.total_trips) / p.total_trips AS trips_change_pct
FROM months m LEFT JOIN months p ON p.idx = m.idx - 1""", extra_ctes=f"""months AS (
  SELECT trip_year, trip_month, trip_year * 12 + trip_month - 1 AS idx, count(*) AS total_trips,
         {exact_sum('total_amount')} AS total_revenue
  FROM clean GROUP BY trip_year, trip_month)""")


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily trips and revenue over 2025-01-01 to 2025-03-31."""
    return A.daily_series_filled(load_clean_trips(spark, data_dir))


DAILY_SERIES_FILLED_SQL = with_clean(f"""
SELECT CAST(s.d AS DATE) AS pickup_date, count(c.total_amount) AS total_trips,
       coalesce(CAST(sum({cents('c.total_amount')}) AS DOUBLE) / 100, 0.0) AS total_revenue
FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) s(d)
LEFT JOIN clean c ON CAST(c.pickup_datetime AS DATE) = CAST(s.d AS DATE)
GROUP BY 1""")


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips by payment label within each month."""
    labelled = K.labelled_trips(load_clean_trips(spark, data_dir), read_payment_types(spark, data_dir))
    return A.payment_mix_by_month(labelled)


PAYMENT_MIX_BY_MONTH_SQL = with_clean("""
SELECT trip_year, trip_month, payment_label, count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_year, trip_month) AS share
FROM (SELECT c.trip_year, c.trip_month, coalesce(p.payment_label, 'Unknown') AS payment_label
      FROM clean c LEFT JOIN payment_types p ON c.payment_type = CAST(p.payment_type AS INTEGER))
GROUP BY trip_year, trip_month, payment_label""")


def tip_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of card trips tipped and tip percent of fare, by hour."""
    return A.tip_share_by_hour(load_clean_trips(spark, data_dir))


TIP_SHARE_BY_HOUR_SQL = with_clean(f"""
SELECT trip_hour, count(*) AS card_trips,
       count(*) FILTER (WHERE tip_amount > 0 AND NOT isnan(tip_amount)) / count(*) AS tipped_share,
       100.0 * sum({cents('tip_amount')}) / sum(CASE WHEN NOT isnan(tip_amount) THEN {cents('fare_amount')} END)
         AS tip_pct
FROM clean WHERE payment_type = 1 GROUP BY ALL""")


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per pickup zone with the zone's share of the day."""
    return A.zone_daily_pickups(load_clean_trips(spark, data_dir))


ZONE_DAILY_PICKUPS_SQL = with_clean("""
SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(pickup_datetime AS DATE)) AS share_of_day
FROM clean GROUP BY pickup_location_id, CAST(pickup_datetime AS DATE)""")


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue of clean trips outside January-March 2025."""
    return A.out_of_period_trips(load_clean_trips(spark, data_dir))


OUT_OF_PERIOD_TRIPS_SQL = with_clean(f"""
SELECT trip_year, trip_month, count(*) AS total_trips, {exact_sum('total_amount')} AS total_revenue
FROM clean WHERE pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
              OR pickup_datetime >= TIMESTAMP '2025-04-01 00:00:00'
GROUP BY ALL""")


def fare_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare per mile is far from their zone's median."""
    return A.fare_outlier_flags(load_clean_trips(spark, data_dir))


FARE_OUTLIER_FLAGS_SQL = with_clean("""
SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.trip_distance, r.fare_amount,
       r.rate, m.zone_median, d.zone_mad
FROM rated r
JOIN med m ON r.pickup_location_id IS NOT DISTINCT FROM m.pickup_location_id
JOIN (SELECT r2.pickup_location_id, median(abs(r2.rate - m2.zone_median)) AS zone_mad
      FROM rated r2 JOIN med m2 ON r2.pickup_location_id IS NOT DISTINCT FROM m2.pickup_location_id
      GROUP BY r2.pickup_location_id) d
  ON r.pickup_location_id IS NOT DISTINCT FROM d.pickup_location_id
WHERE d.zone_mad > 0 AND abs(r.rate - m.zone_median) > 5 * d.zone_mad""", extra_ctes="""rated AS (
  SELECT pickup_datetime, dropoff_datetime, pickup_location_id, trip_distance, fare_amount,
         fare_amount / trip_distance AS rate FROM clean),
med AS (SELECT pickup_location_id, median(rate) AS zone_median FROM rated GROUP BY 1)""")
