"""Lasting changes in the level of a zone's daily demand.

Each zone's days are cut into runs so that the days of a run are as alike as
possible, at a fixed price for every further run.  The best cut of a series is
found exactly, by trying every last run behind the best cut of the days before.
Counts enter by their square root, which varies equally at every level of
demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS, RUN_PRICE = 7, 5.0


def best_runs(counts: np.ndarray, min_days: int = MIN_DAYS, price: float = RUN_PRICE) -> list[int]:
    """Where the runs of the cheapest cut start.

    Of equally cheap cuts the one with fewest runs counts, then the one whose
    first different run starts earlier.  A series too short for one run is one.
    """
    n = len(counts)
    squares, roots = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(np.sqrt(counts)))
    best: list[tuple | None] = [(0.0, 0, ())] + [None] * n
    for end in range(min_days, n + 1):
        # Rounded, so that equal costs are not told apart by how they were summed.
        best[end] = min(
            (round(best[a][0] + squares[end] - squares[a] - (roots[end] - roots[a]) ** 2 / (end - a) + price, 9),
             best[a][1] + 1, (*best[a][2], a))
            for a in range(end - min_days + 1) if best[a] is not None)
    return list(best[n][2]) if best[n] else [0]


def _cut(parts: Iterator[pd.DataFrame], min_days: int, price: float) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = []
        for zone, counts in zip(part["zone"], part["counts"]):
            counts = np.asarray(counts, np.int64)
            starts = best_runs(counts, min_days, price)
            rows += [(zone, a, b - 1, int(counts[a:b].sum())) for a, b in zip(starts, [*starts[1:], len(counts)])]
        yield pd.DataFrame(rows, columns=["zone", "first", "last", "total_trips"])


def demand_shifts(trips: DataFrame, first_day: str, last_day: str, min_days: int = MIN_DAYS,
                  price: float = RUN_PRICE) -> DataFrame:
    """Per pickup zone, the runs of days with one level of demand.

    Returns pickup_location_id, start_date, end_date (included), total_trips
    and trips_per_day.  Days without trips count as 0; trips without a zone or
    outside the two days are left out.
    """
    start = F.lit(first_day).cast("date")
    day = F.date_diff(F.to_date("pickup_datetime"), start)
    days = F.date_diff(F.lit(last_day).cast("date"), start)
    daily = (trips.where(F.col("pickup_location_id").isNotNull()).withColumn("day", day)
             .where(F.col("day").between(F.lit(0), days)).groupBy("pickup_location_id", "day").count())
    series = (daily.groupBy(F.col("pickup_location_id").alias("zone"))
              .agg(F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day"))
              .select("zone", F.transform(F.sequence(F.lit(0), days),
                                          lambda d: F.coalesce(F.element_at("by_day", d), F.lit(0))).alias("counts")))
    runs = series.mapInPandas(partial(_cut, min_days=min_days, price=price),
                              "zone int, first int, last int, total_trips long")
    return runs.select(F.col("zone").alias("pickup_location_id"), F.date_add(start, F.col("first")).alias("start_date"),
                       F.date_add(start, F.col("last")).alias("end_date"), "total_trips",
                       (F.col("total_trips") / (F.col("last") - F.col("first") + 1)).alias("trips_per_day"))
