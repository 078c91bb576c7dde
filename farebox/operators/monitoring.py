"""Standing checks on demand, fleet size and billing."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.money import rounded_ratio, units, units_to_double
from farebox.functions.times import after_epoch_hours, epoch_micros, pickup_date

SECOND, HOUR = 1_000_000, 3_600_000_000  # in microseconds

# Columns that a billed total is made of.
CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "Airport_fee", "cbd_congestion_fee")


def zone_demand_alerts(clean: DataFrame, first: dt.date = dt.date(2025, 1, 1),
                       last: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Zones and dates whose pickups differ widely from the same weekday before.

    Usual is the mean of the days 7, 14, 21 and 28 days earlier.  A day is
    reported when it is more than three standard deviations of a Poisson count
    away, taking at least one trip as usual.  Each daily count is carried
    forward to the four dates that compare with it, so a zone without any trip
    on a date is still judged.
    """
    day = pickup_date(F.col("pickup_datetime"))
    daily = (clean.where(day.between(F.lit(first), F.lit(last)))
             .groupBy("pickup_location_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    carried = daily.select("pickup_location_id", "day", "n",
                           F.explode(F.array(*map(F.lit, (0, 7, 14, 21, 28)))).alias("later"))
    past, usual = F.col("later") > 0, F.col("usual_trips")
    return (carried.groupBy("pickup_location_id", F.date_add("day", F.col("later")).alias("pickup_date"))
            .agg(F.sum(F.when(past, 0).otherwise(F.col("n"))).alias("total_trips"),
                 (F.sum(F.when(past, F.col("n")).otherwise(0)) / 4).alias("usual_trips"))
            .where(F.col("pickup_date").between(F.lit(first + dt.timedelta(28)), F.lit(last)))
            .where(F.pow(F.col("total_trips") - usual, 2) > 9 * F.greatest(usual, F.lit(1.0))))


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """Most trips under way at one instant of each hour, and the hours driven in it.

    A trip counts from its pickup up to, not including, its dropoff.  Trips
    are cut at full hours, and starts and ends are summed up by instant before
    anything is ordered.  Running totals go first over the seconds of an hour
    and then over the instants of a second, so no window grows with the trips.
    """
    start, end = epoch_micros(F.col("pickup_datetime")), epoch_micros(F.col("dropoff_datetime"))
    hour = F.col("hour")
    cut = (clean.select(start.alias("start"), end.alias("end"))
           .select("*", F.explode(F.sequence(F.floor(F.col("start") / HOUR),
                                             F.floor((F.col("end") - 1) / HOUR))).alias("hour"))
           .select("hour", F.greatest("start", hour * HOUR).alias("start"),
                   F.least("end", (hour + 1) * HOUR).alias("end")))
    driven = cut.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / HOUR).alias("vehicle_hours"))
    steps = (cut.select("hour", F.explode(F.array(
                 F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                 F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
             .groupBy("hour", "e.at").agg(F.sum("e.step").alias("step"))
             .withColumn("second", F.floor(F.col("at") / SECOND)))
    within = (Window.partitionBy("hour", "second").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seconds = (steps.withColumn("under_way", F.sum("step").over(within))
               .groupBy("hour", "second")
               .agg(F.max("under_way").alias("highest"), F.sum("step").alias("step")))
    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (seconds.withColumn("under_way", F.coalesce(F.sum("step").over(before), F.lit(0)))
             .groupBy("hour").agg(F.max(F.col("under_way") + F.col("highest")).alias("peak_trips")))
    return peaks.join(driven, "hour").select(
        after_epoch_hours(hour).alias("hour_start"), "peak_trips", "vehicle_hours")


def charge_reconciliation(exports: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per export and vendor: rows whose total is, or is not, the sum of its charges.

    Takes the raw rows as they are.  A row with a missing, NaN or infinite
    amount is incomplete; totals within half a cent of the sum match.
    """
    # Millionths, so that amounts finer than a cent are compared rightly too.
    gap = units(F.col("total_amount"), 6) - reduce(add, [units(F.col(c), 6) for c in CHARGES])
    status = (F.when(F.col("gap").isNull(), "incomplete")
              .when(F.abs("gap") < 5_000, "matched").otherwise("mismatched"))
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source_table"), F.col("VendorID").cast("int").alias("vendor_id"),
                  gap.alias("gap")) for name, df in exports])
    return (rows.groupBy("source_table", "vendor_id", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 units_to_double(rounded_ratio(F.sum("gap"), F.lit(10_000))).alias("difference")))
