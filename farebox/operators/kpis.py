"""The four KPI tables published from the clean fact table.

Each KPI is one hash aggregation with a low-cardinality key, so partial
aggregation inside every task shrinks the data before the shuffle; money is
summed exactly (see :mod:`farebox.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import exact_mean, exact_sum
from farebox.sources.codes import attach_label

TOP_ZONES = 50


def trips_per_hour(clean: DataFrame) -> DataFrame:
    """Clean trips per pickup year, month and hour of day."""
    return (clean.groupBy("trip_year", "trip_month", "trip_hour")
            .agg(F.count(F.lit(1)).alias("total_trips")))


def revenue_summary(clean: DataFrame) -> DataFrame:
    """Per pickup day: exact revenue, mean fare, mean duration, trips."""
    return (clean.groupBy("trip_year", "trip_month", "trip_day")
            .agg(exact_sum("total_amount").alias("total_revenue"),
                 exact_mean("fare_amount").alias("avg_fare"),
                 exact_mean("trip_duration_min").alias("avg_duration_min"),
                 F.count(F.lit(1)).alias("total_trips")))


def zone_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("total_trips"))


def rank_order(count_col: str, *keys: str) -> list:
    """Busiest first, ties by ascending keys with NULL last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_pickup_zones(clean: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """The k pickup zones with most trips (NULL zone is a group).

    Sort-then-limit plans as a bounded top-k (TakeOrderedAndProject), so at
    most k rows per task travel to the final merge.
    """
    return zone_counts(clean).orderBy(*rank_order("total_trips", "pickup_location_id")).limit(k)


def payment_summary(clean: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per payment code: trips, exact revenue, mean tip and the code's label.

    Aggregating first leaves one row per code, so the label join touches a
    handful of rows rather than every trip.
    """
    agg = (clean.groupBy("payment_type")
           .agg(F.count(F.lit(1)).alias("total_trips"),
                exact_sum("total_amount").alias("total_revenue"),
                exact_mean("tip_amount").alias("avg_tip_amount")))
    return (attach_label(agg, payment_types)
            .select("payment_type", "payment_label", "total_trips", "total_revenue",
                    "avg_tip_amount"))


def labelled_trips(clean: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Clean trips with their payment label; unmapped and NULL codes kept."""
    return attach_label(clean, payment_types).select(*clean.columns, "payment_label")
