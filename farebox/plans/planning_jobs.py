"""Jobs for planning: KPIs of any period, waits for the next fare, lookups by zone and week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import periods as P
from farebox.operators.waits import next_fare_wait as waits
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import with_clean
from farebox.sources.scratch import Scratch, shared_scratch
from farebox.sources.zone_weeks import store_by_zone_week, zone_weeks

FIRST_DAY, LAST_DAY = "2025-01-01", "2025-03-31"


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of every range of whole weeks in the main period, from stored daily summaries."""
    summaries = Scratch(spark, "daily-summaries").store(P.daily_summaries(load_clean_trips(spark, data_dir)))
    return P.period_kpis(summaries, P.whole_weeks(spark, "2025-01-06", "2025-03-30"))


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon the next fare starts in the zone of a dropoff, by hour of day."""
    return waits(load_clean_trips(spark, data_dir), FIRST_DAY, LAST_DAY)


NEXT_FARE_WAIT_SQL = with_clean(f"""
SELECT dropoff_location_id, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour, count(*) AS total_dropoffs,
       count(next_pickup) AS followed_dropoffs,
       median(epoch_us(next_pickup) - epoch_us(dropoff_datetime)) / 60000000 AS median_wait_min
FROM dropoffs ASOF LEFT JOIN pickups ON zone = dropoff_location_id AND next_pickup >= dropoff_datetime
GROUP BY ALL""", f"""
dropoffs AS (SELECT dropoff_location_id, dropoff_datetime FROM clean WHERE dropoff_location_id IS NOT NULL
             AND CAST(dropoff_datetime AS DATE) BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'),
pickups AS (SELECT DISTINCT pickup_location_id AS zone, pickup_datetime AS next_pickup FROM clean)""")


def zone_week_lookup(spark: SparkSession, data_dir: str, zone: int = 161) -> DataFrame:
    """Weekly trips of one pickup zone, from trips stored for such lookups."""
    path = shared_scratch(spark, "zone-weeks") + "/trips"
    store_by_zone_week(load_clean_trips(spark, data_dir), path)
    return zone_weeks(spark, path, zone, [dt.date(2025, 1, 6) + dt.timedelta(weeks=i) for i in range(12)])
