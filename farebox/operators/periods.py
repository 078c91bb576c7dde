"""KPIs of any period from one stored summary a day.

A day's summary has its exact trips and revenue and three sketches: of the
distinct routes, the durations and the fares.  Sketches have a fixed greatest
size and can be merged, so a period is answered from its days alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import units, units_to_double

# 2^14 registers count distinct routes within about 1 percent; 800 levels give ranks within 0.5 percent.
ROUTE_BITS, QUANTILE_LEVELS = 14, 800


def daily_summaries(clean: DataFrame) -> DataFrame:
    """pickup_date, trips, revenue (in cents), and the sketches routes, durations and fares."""
    zone = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none"))
    sketch = lambda c: F.call_function("kll_sketch_agg_double", F.col(c), F.lit(QUANTILE_LEVELS))
    return clean.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(units(F.col("total_amount"))).alias("revenue"),
        F.hll_sketch_agg(F.concat_ws(">", zone("pickup_location_id"), zone("dropoff_location_id")),
                         ROUTE_BITS).alias("routes"),
        sketch("trip_duration_min").alias("durations"), sketch("fare_amount").alias("fares"))


def _median(sketches: str) -> Column:
    merged = F.reduce(F.slice(sketches, 2, F.greatest(F.size(sketches) - 1, F.lit(0))), F.get(sketches, F.lit(0)),
                      lambda a, b: F.call_function("kll_sketch_merge_double", a, b))
    return F.when(F.size(sketches) > 0, F.call_function("kll_sketch_get_quantile_double", merged, F.lit(0.5)))


def period_kpis(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """KPIs of each of the ``periods`` (start_date and end_date, both included).

    Returns both dates, total_trips, total_revenue, distinct_routes,
    median_duration_min and median_fare.  Trips and revenue are exact, the
    other three come from the sketches.  A period without trips has zeros and
    null medians.
    """
    days = periods.distinct().select("*", F.explode(F.sequence("start_date", "end_date")).alias("pickup_date"))
    return (days.join(summaries, "pickup_date", "left").groupBy("start_date", "end_date")
            .agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
                 F.coalesce(units_to_double(F.sum("revenue")), F.lit(0.0)).alias("total_revenue"),
                 F.hll_union_agg("routes").alias("routes"),
                 F.collect_list("durations").alias("durations"), F.collect_list("fares").alias("fares"))
            .select("start_date", "end_date", "total_trips", "total_revenue",
                    F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).alias("distinct_routes"),
                    _median("durations").alias("median_duration_min"), _median("fares").alias("median_fare")))


def whole_weeks(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Every period from a Monday to a later Sunday between two dates."""
    mondays = spark.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))).alias("start_date"))
    return mondays.select("start_date", F.explode(F.sequence(
        F.date_add("start_date", 6), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))).alias("end_date"))
