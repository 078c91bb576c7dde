"""Daily revenue net of the trips that refunds cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import units, units_to_double
from farebox.operators.cleaning import clean_trips
from farebox.sources.raw import TRIP_COLUMNS

# A refund repeats these values of its trip, and both amounts with the opposite sign.
SAME_TRIP = ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
AMOUNTS = ("fare_amount", "total_amount")


def settle_refunds(conformed: DataFrame) -> DataFrame:
    """Per pickup day: total_trips, refunded_trips, open_refunds and net_revenue.

    ``conformed`` has all raw rows, refunds among them; equal rows count once.
    A refund is a row with a pickup time whose fare and total are both below
    zero.  It cancels one clean trip with the same vendor, times and zones and
    the opposite amounts; refunds that find none stay open.  The trips that a
    refund could cancel are equal in all that is reported, so as many are
    cancelled as there are refunds, at most all of them.
    """
    trips = clean_trips(conformed).select(*SAME_TRIP, *AMOUNTS, F.lit(1).alias("trips"), F.lit(0).alias("refunds"))
    refunds = (conformed.where("pickup_datetime IS NOT NULL AND fare_amount < 0 AND total_amount < 0")
               .select(*TRIP_COLUMNS).distinct()
               .select(*SAME_TRIP, *[(-F.col(c)).alias(c) for c in AMOUNTS],
                       F.lit(0).alias("trips"), F.lit(1).alias("refunds")))
    cancelled = F.least("trips", "refunds")
    return (trips.unionByName(refunds).groupBy(*SAME_TRIP, *AMOUNTS)
            .agg(F.sum("trips").alias("trips"), F.sum("refunds").alias("refunds"))
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.sum("trips").alias("total_trips"), F.sum(cancelled).alias("refunded_trips"),
                 F.sum(F.col("refunds") - cancelled).alias("open_refunds"),
                 F.coalesce(units_to_double(F.sum((F.col("trips") - cancelled) * units(F.col("total_amount")))),
                            F.lit(0.0)).alias("net_revenue")))
