"""How far the trips of a month differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.ranks import null_safe_join, range_totals, running_total, value_ranges
from farebox.sources.scratch import ensure_checkpoint_dir

AMOUNTS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
           "trip_duration_min", "trip_hour")
CODES = ("vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "payment_type")
KEYS = ["month", "column_name"]


def feed_drift(clean: DataFrame) -> DataFrame:
    """Per month and column, the distance from the latest earlier month with trips, from 0 to 1.

    Amounts: the largest gap between the two cumulative distributions, with
    NULL below and NaN above all numbers.  Codes: half the summed differences
    of their shares, NULL being a code.  The first month has no rows.

    Trips are counted by value first.  Each count then stands in its own month
    and in the next one, so a single ordering compares both.
    """
    month = F.make_date("trip_year", "trip_month", F.lit(1))
    counts = (clean.select(month.alias("month"), F.explode(F.array(*[
                  F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                  for c in AMOUNTS + CODES])).alias("cell"))
              .groupBy("month", "cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n")))
    ranges = value_ranges(_beside_month_before(counts), KEYS, "value")
    totals = range_totals(ranges, KEYS, "now", "before")
    placed = null_safe_join(ranges, totals, [*KEYS, "_range"])
    share = {m: F.col(m) / F.col(f"_all_{m}") for m in ("now", "before")}
    reached = {m: running_total(KEYS, "value", m) / F.col(f"_all_{m}") for m in ("now", "before")}
    gaps = placed.select(*KEYS, F.abs(share["now"] - share["before"]).alias("apart"),
                         F.abs(reached["now"] - reached["before"]).alias("gap"))
    return (gaps.groupBy(*KEYS)
            .agg(F.when(F.col("column_name").isin(*CODES), F.sum("apart") / 2)
                 .otherwise(F.max("gap")).alias("drift"))
            .select(F.year("month").alias("trip_year"), F.month("month").alias("trip_month"),
                    "column_name", "drift"))


def _beside_month_before(counts: DataFrame) -> DataFrame:
    """Per month but the first, column and value: trips ``now`` and in the month ``before``."""
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    months = Window.orderBy("month")  # over one row for each month
    known = counts.select("month").distinct().select(
        "month", F.lag("month").over(months).alias("previous"), F.lead("month").over(months).alias("next"))
    none = F.lit(0).cast("bigint")
    now = F.when(F.col("previous").isNotNull(), F.struct(
        F.col("month").alias("month"), F.col("n").alias("now"), none.alias("before")))
    later = F.when(F.col("next").isNotNull(), F.struct(
        F.col("next").alias("month"), none.alias("now"), F.col("n").alias("before")))
    return (null_safe_join(counts, known, ["month"])
            .select("column_name", "value", F.explode(F.array_compact(F.array(now, later))).alias("side"))
            .groupBy("side.month", "column_name", "value")
            .agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before")))
