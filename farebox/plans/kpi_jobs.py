"""Jobs computing the four KPI tables and the labelled fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import kpis as K
from farebox.plans.cleaning_jobs import load_clean_trips
from farebox.plans.trip_sql import CLEAN_COLS, with_clean, with_kpis
from farebox.sources.codes import read_payment_types


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup year, month and hour of day."""
    return K.trips_per_hour(load_clean_trips(spark, data_dir))


TRIPS_PER_HOUR_SQL = with_kpis("SELECT * FROM trips_per_hour")


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, mean fare, mean duration and trips."""
    return K.revenue_summary(load_clean_trips(spark, data_dir))


REVENUE_SUMMARY_SQL = with_kpis("SELECT * FROM revenue_summary")


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 busiest pickup zones."""
    return K.top_pickup_zones(load_clean_trips(spark, data_dir))


TOP_PICKUP_ZONES_SQL = with_kpis("SELECT * FROM top_pickup_zones")


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean tip per payment code, with the code's label."""
    return K.payment_summary(load_clean_trips(spark, data_dir), read_payment_types(spark, data_dir))


PAYMENT_SUMMARY_SQL = with_kpis("SELECT * FROM payment_summary")


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their payment label attached."""
    return K.labelled_trips(load_clean_trips(spark, data_dir), read_payment_types(spark, data_dir))


LABELLED_TRIPS_SQL = with_clean(f"""
SELECT {', '.join('c.' + x.strip() for x in CLEAN_COLS.split(','))},
       coalesce(p.payment_label, 'Unknown') AS payment_label
FROM clean c LEFT JOIN payment_types p ON c.payment_type = CAST(p.payment_type AS INTEGER)""")
