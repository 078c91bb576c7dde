"""How soon a driver finds the next fare in the zone of the last dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.times import epoch_micros, epoch_seconds

# Minutes of one zone that are searched together; the next pickup may lie in a later stretch.
STRETCH_MINUTES = 60


def next_fare_wait(clean: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per dropoff zone and hour of dropoff: dropoffs, those with a next pickup, and the median wait.

    The next pickup is the earliest one in that zone at or after the dropoff,
    by any trip.  Only dropoffs from ``first_day`` to ``last_day`` count.

    Zones are searched in stretches of time, so a busy one is shared out.  A
    dropoff without a later pickup in its stretch takes the first pickup of the
    next stretch that has one.
    """
    dropoffs = (clean.where(F.col("dropoff_location_id").isNotNull()
                            & F.to_date("dropoff_datetime").between(F.lit(first_day), F.lit(last_day)))
                .select(F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("time"),
                        F.lit(1).alias("dropoffs"), F.lit(None).cast("timestamp_ntz").alias("pickup")))
    pickups = (clean.where(F.col("pickup_location_id").isNotNull())
               .select(F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("time"),
                       F.lit(0).alias("dropoffs"), F.col("pickup_datetime").alias("pickup")))
    events = (dropoffs.unionByName(pickups).groupBy("zone", "time")
              .agg(F.sum("dropoffs").alias("dropoffs"), F.max("pickup").alias("pickup"))
              .withColumn("stretch", F.floor(epoch_seconds(F.col("time")) / (60 * STRETCH_MINUTES))))
    later = Window.partitionBy("zone").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    following = (events.groupBy("zone", "stretch").agg(F.min("pickup").alias("pickup"))
                 .select("zone", "stretch", F.min("pickup").over(later).alias("following")))
    within = Window.partitionBy("zone", "stretch").orderBy(F.desc("time"))
    waits = (events.withColumn("next", F.min("pickup").over(within)).where("dropoffs > 0")
             .join(following, ["zone", "stretch"])
             .withColumn("next", F.coalesce("next", "following"))
             .withColumn("wait", epoch_micros(F.col("next")) - epoch_micros(F.col("time"))))
    followed = F.when(F.col("next").isNotNull(), F.col("dropoffs")).otherwise(0)
    return (waits.groupBy(F.col("zone").alias("dropoff_location_id"), F.hour("time").alias("dropoff_hour"))
            .agg(F.sum("dropoffs").alias("total_dropoffs"), F.sum(followed).alias("followed_dropoffs"),
                 (F.percentile("wait", 0.5, F.col("dropoffs")) / 60_000_000).alias("median_wait_min")))
