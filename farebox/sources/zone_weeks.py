"""Clean trips stored for lookups by pickup zone and week.

Trips lie in one folder for each week and group of zones, so that Spark opens
only the folders that a question is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import units, units_to_double

ZONE_GROUPS = 32


def _week(time: str) -> Column:
    """The Monday on or before a time."""
    return F.trunc(F.to_date(time), "week")


def store_by_zone_week(clean: DataFrame, path: str) -> None:
    """Write clean trips to ``path``; those without a zone have a folder of their own in each week."""
    (clean.withColumns({"week_start": _week("pickup_datetime"),
                        "zone_group": F.pmod("pickup_location_id", F.lit(ZONE_GROUPS))})
     # A task for each day, so that a busy week is not written by one.
     .repartition("week_start", "zone_group", F.to_date("pickup_datetime"))
     .write.partitionBy("week_start", "zone_group").parquet(path))


def zone_weeks(spark: SparkSession, path: str, zone: int, weeks: list[dt.date]) -> DataFrame:
    """Trips and revenue of one pickup zone in each of the ``weeks``, given by their Mondays.

    Returns week_start, total_trips, total_revenue and rows_read, the stored
    trips that were read for the answer.
    """
    asked = spark.createDataFrame([(w,) for w in weeks], "week_start date")
    here = F.col("pickup_location_id") == zone
    found = (spark.read.parquet(path)
             .where(F.col("week_start").isin(weeks) & (F.col("zone_group") == zone % ZONE_GROUPS))
             .groupBy("week_start").agg(
                 F.count_if(here).alias("total_trips"),
                 units_to_double(F.sum(F.when(here, units(F.col("total_amount"))))).alias("total_revenue"),
                 F.count(F.lit(1)).alias("rows_read")))
    return asked.join(found, "week_start", "left").na.fill(0)
