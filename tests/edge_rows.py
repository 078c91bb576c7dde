"""Sixteen hand-written raw trips that sit on every cleaning boundary.

The values are made up for the tests.  Each row notes the stage expected to
remove it, or 'kept'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, "
    "tip_amount double, total_amount double"
)

NAN = float("nan")

# id, pickup, dropoff, distance, zone, pay, fare, tip, total, flag, outcome
EDGE_ROWS = [
    (1, "2025-01-01 00:00:00", "2025-01-01 00:10:00", 2.0, 10, 1, 10.00, 2.00, 12.00, "N", "kept"),
    (2, "2025-01-01 00:00:00", "2025-01-01 00:10:00", 2.0, 10, 1, 10.00, 2.00, 12.00, "Y", "duplicate"),
    (3, "2025-01-01 12:00:00.9", "2025-01-01 12:01:00.1", 0.1, 10, 2, 2.50, 0.00, 2.50, "N", "kept"),
    (4, "2025-01-01 23:30:00", "2025-01-02 04:30:00", 200.0, 20, 1, 1000.00, None, 1000.00, "N", "kept"),
    (5, "2025-01-02 13:00:00", "2025-01-02 13:20:00", 3.0, 20, 0, 20.00, 1.00, -5.00, "N", "kept"),
    (6, "2024-12-31 23:59:00", "2025-01-01 00:00:30", 1.0, None, None, 5.00, None, 6.00, "N", "kept"),
    (7, "2025-02-01 00:15:00", "2025-02-01 00:16:01", 1.0, 30, 5, 8.00, 0.50, 9.00, "N", "kept"),
    (8, None, "2025-01-03 10:10:00", 1.0, 10, 1, 10.00, 0.00, 10.00, "N", "nulls"),
    (9, "2025-01-03 10:00:00", "2025-01-03 10:10:00", 1.0, 10, 1, 10.00, 0.00, NAN, "N", "nulls"),
    (10, "2025-01-03 10:00:00", "2025-01-03 10:10:00", 0.09, 10, 1, 1.00, 0.00, 1.00, "N", "distance"),
    (11, "2025-01-03 10:00:00", "2025-01-03 10:10:00", 200.01, 10, 1, 10.00, 0.00, 10.00, "N", "distance"),
    (12, "2025-01-03 10:00:00", "2025-01-03 10:10:00", 1.0, 10, 1, 2.49, 0.00, 2.49, "N", "fare"),
    (13, "2025-01-03 10:00:00", "2025-01-03 10:10:00", 1.0, 10, 1, 1000.01, 0.00, 1000.01, "N", "fare"),
    (14, "2025-01-03 10:00:00", "2025-01-03 10:00:59", 1.0, 10, 1, 10.00, 0.00, 10.00, "N", "duration"),
    (15, "2025-01-03 10:00:00", "2025-01-03 15:00:01", 1.0, 10, 1, 10.00, 0.00, 10.00, "N", "duration"),
    (16, "2025-01-03 10:00:00", "2025-01-03 09:59:00", 1.0, 10, 1, 10.00, 0.00, 10.00, "N", "duration"),
]


def _raw(row):
    _id, pickup, dropoff, dist, zone, pay, fare, tip, total, flag, _ = row
    return (1, pickup, dropoff, 1, dist, 1, flag, zone, 1, pay, fare, tip, total)


def edge_text_export(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    """The rows as a text export (times stored as strings)."""
    return spark.createDataFrame([_raw(r) for r in rows], RAW_SCHEMA)


def _ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def edge_typed_export(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    """The rows as a typed export (times stored as timestamp_ntz)."""
    schema = RAW_SCHEMA.replace("tpep_pickup_datetime string", "tpep_pickup_datetime timestamp_ntz") \
                       .replace("tpep_dropoff_datetime string", "tpep_dropoff_datetime timestamp_ntz")
    data = []
    for r in rows:
        raw = list(_raw(r))
        raw[1], raw[2] = _ts(raw[1]), _ts(raw[2])
        data.append(tuple(raw))
    return spark.createDataFrame(data, schema)
