"""Jobs that keep the fact table and KPIs current from arriving trip files.

All streaming jobs over the same raw folder share one cleaning stream: the
first call processes every file present, later calls resume from the
checkpoint and only process files that arrived since, also in a later
application.  The stream's outputs and checkpoint live in a folder of their
own below ``spark.farebox.streams``, or below the shared storage the session
names for checkpoints where that is not set.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.kpi_jobs import (PAYMENT_SUMMARY_SQL, REVENUE_SUMMARY_SQL,
                                    TOP_PICKUP_ZONES_SQL, TRIPS_PER_HOUR_SQL)
from farebox.plans.cleaning_jobs import CLEAN_TRIPS_SQL, CLEANING_FUNNEL_SQL, REJECTED_TRIPS_SQL
from farebox.sources.codes import read_payment_types
from farebox.sources.raw import RAW_TABLES, table_path
from farebox.sources.scratch import scratch_root, shared_scratch
from farebox.streaming import trips as S

_LOCK = threading.Lock()


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.raw_streams(spark, {t: table_path(data_dir, t) for t in RAW_TABLES})


def stream_root(spark: SparkSession, data_dir: str) -> str:
    """Where the stream over ``data_dir`` keeps its state, the same in every application."""
    root = spark.conf.get("spark.farebox.streams", None) or f"{scratch_root(spark)}/farebox-streams"
    return f"{root.rstrip('/')}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def cleaning_stream_sink(spark: SparkSession, data_dir: str) -> S.CleaningSink:
    """Bring the folder's cleaning stream up to date and return its sink."""
    sink = S.CleaningSink(stream_root(spark, data_dir))
    with _LOCK:
        S.start_cleaning(_raw_stream(spark, data_dir), sink).awaitTermination()
    return sink


def streaming_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table kept by the cleaning stream."""
    return S.stored_facts(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_CLEAN_TRIPS_SQL = CLEAN_TRIPS_SQL


def streaming_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips-per-hour KPI maintained from streamed files."""
    return S.trips_per_hour(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_TRIPS_PER_HOUR_SQL = TRIPS_PER_HOUR_SQL


def streaming_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue KPI maintained from streamed files."""
    return S.revenue_summary(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_REVENUE_SUMMARY_SQL = REVENUE_SUMMARY_SQL


def streaming_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-50 pickup zones maintained from streamed files."""
    return S.top_pickup_zones(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_TOP_PICKUP_ZONES_SQL = TOP_PICKUP_ZONES_SQL


def streaming_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPI maintained from streamed files."""
    return S.payment_summary(spark, cleaning_stream_sink(spark, data_dir),
                             read_payment_types(spark, data_dir))


STREAMING_PAYMENT_SUMMARY_SQL = PAYMENT_SUMMARY_SQL


def streaming_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cleaning funnel over all streamed files."""
    return S.cleaning_funnel(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_CLEANING_FUNNEL_SQL = CLEANING_FUNNEL_SQL


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows routed to quarantine by the stream."""
    return S.quarantined_rows(spark, cleaning_stream_sink(spark, data_dir))


STREAMING_QUARANTINE_SQL = REJECTED_TRIPS_SQL


def streaming_hourly_window_counts(spark: SparkSession, data_dir: str,
                                   delay: str = "2 hours") -> DataFrame:
    """Event-time hourly pickups per zone, each closed hour emitted once."""
    root = shared_scratch(spark, "hourly-windows")
    q = (S.hourly_window_counts(_raw_stream(spark, data_dir), delay).writeStream.outputMode("append")
         .format("parquet").option("path", f"{root}/counts")
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/counts")
