"""Streaming cleaning: batch splits, restarts and replays give batch results."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from farebox.operators import cleaning as C
from farebox.operators import kpis as K
from farebox.plans import streaming_jobs
from farebox.plans.cleaning_jobs import clean_trips
from farebox.sources.codes import read_payment_types
from farebox.sources.raw import conform_all, read_raw_exports, read_table
from farebox.streaming import trips as S
from tests.sql_compare import normalized


def _split(spark, small_dir, root, parts):
    """Write each raw export as several Parquet files, one folder per export."""
    folders = {}
    for name, df in read_raw_exports(spark, small_dir):
        pieces = df.randomSplit([1.0] * parts[name], seed=3)
        folders[name] = [f"{root}/{name}/part{i}" for i in range(len(pieces))]
        for i, piece in enumerate(pieces):
            piece.write.parquet(folders[name][i])
    return folders


def _stream(spark, root, upto):
    """Stream of all files copied so far into the watched folders."""
    return S.raw_streams(spark, {n: f"{root}/watch/{n}" for n in upto}, max_files_per_trigger=1)


def _copy(spark, src, dst):
    spark.read.parquet(src).write.mode("append").parquet(dst)


def test_restart_and_replay_give_the_batch_result(spark, small_dir, scratch_dir):
    folders = _split(spark, small_dir, scratch_dir, {"trip_records": 4, "trip_records_text": 2})
    sink = S.CleaningSink(f"{scratch_dir}/sink")
    names = list(folders)
    # First run: only half of the files have arrived (text export first).
    for n in names:
        for path in folders[n][: len(folders[n]) // 2]:
            _copy(spark, path, f"{scratch_dir}/watch/{n}")
    S.start_cleaning(_stream(spark, scratch_dir, names), sink).awaitTermination()
    first = S.stored_facts(spark, sink).count()
    # The rest arrive; the restarted stream resumes from its checkpoint.
    for n in names:
        for path in folders[n][len(folders[n]) // 2:]:
            _copy(spark, path, f"{scratch_dir}/watch/{n}")
    S.start_cleaning(_stream(spark, scratch_dir, names), sink).awaitTermination()

    batch = C.clean_trips(conform_all(read_raw_exports(spark, small_dir), keep_presence=True))
    facts = S.stored_facts(spark, sink)
    assert 0 < first < facts.count()
    assert normalized(facts.collect()) == normalized(batch.collect())

    labels = read_payment_types(spark, small_dir)
    assert normalized(S.trips_per_hour(spark, sink).collect()) == normalized(K.trips_per_hour(batch).collect())
    assert normalized(S.revenue_summary(spark, sink).collect()) == normalized(K.revenue_summary(batch).collect())
    assert normalized(S.top_pickup_zones(spark, sink).collect()) == normalized(K.top_pickup_zones(batch).collect())
    assert normalized(S.payment_summary(spark, sink, labels).collect()) == \
        normalized(K.payment_summary(batch, labels).collect())
    conformed = conform_all(read_raw_exports(spark, small_dir), keep_presence=True)
    assert normalized(S.cleaning_funnel(spark, sink).collect()) == \
        normalized(C.cleaning_funnel(conformed).collect())

    # Replaying the last batch (as after a crash before its commit) changes nothing.
    batch_id = spark.read.parquet(sink.path("funnel")).agg(F.max("batch_id")).collect()[0][0]
    rows = spark.read.parquet(f"{scratch_dir}/watch/trip_records")
    before = normalized(S.stored_facts(spark, sink).collect())
    replay = conform_all([("trip_records", rows)], keep_presence=True, tag_source=True)
    S.process_batch(replay, batch_id + 1, sink)
    S.process_batch(replay, batch_id + 1, sink)
    assert normalized(S.stored_facts(spark, sink).collect()) == before


def test_jobs_read_folders_late_old_files_and_resume(spark, small_dir, scratch_dir):
    for t in ("trip_records", "trip_records_text", "payment_types"):
        read_table(spark, small_dir, t).repartition(3).write.parquet(f"{scratch_dir}/{t}.parquet")
    folder = Path(scratch_dir) / "trip_records.parquet"
    parts = sorted(folder.glob("*.parquet"))
    late = parts[0].rename(Path(scratch_dir) / "late")
    first = streaming_jobs.streaming_clean_trips(spark, scratch_dir).count()
    os.utime(late, (time.time() - 40 * 86_400,) * 2)
    late.rename(folder / "of any name.parquet")
    after = streaming_jobs.streaming_clean_trips(spark, scratch_dir)
    assert 0 < first < after.count()
    assert normalized(after.collect()) == normalized(clean_trips(spark, small_dir).collect())
    sink = S.CleaningSink(streaming_jobs.stream_root(spark, scratch_dir))
    batches = spark.read.parquet(sink.path("funnel")).select("batch_id").distinct().count()
    streaming_jobs.streaming_clean_trips(spark, scratch_dir)
    assert spark.read.parquet(sink.path("funnel")).select("batch_id").distinct().count() == batches


def test_hourly_windows_drop_rows_behind_the_watermark(spark, scratch_dir):
    # Made-up trips: two in hour 10, then one far later moving the watermark,
    # then a late trip for hour 10 that must be dropped.
    def row(pickup):
        p = dt.datetime.fromisoformat(pickup)
        return (1, p, p + dt.timedelta(minutes=10), 1, 2.0, 1, "N", 7, 8, 1, 10.0, 1.0, 12.0)
    schema = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
              "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, "
              "tip_amount double, total_amount double")
    watch = f"{scratch_dir}/watch"
    out = f"{scratch_dir}/hourly"
    batches = [["2025-01-01 10:05:00", "2025-01-01 10:40:00"], ["2025-01-01 15:00:00"],
               ["2025-01-01 10:50:00", "2025-01-01 16:00:00"], ["2025-01-01 20:00:00"]]
    for i, b in enumerate(batches):
        # Files arrive one at a time; each run resumes from the checkpoint.
        spark.createDataFrame([row(p) for p in b], schema).coalesce(1).write.parquet(f"{watch}/f{i}")
        stream = S.raw_streams(spark, {"trips": f"{watch}/*"})
        q = (S.hourly_window_counts(stream, "1 hour").writeStream.outputMode("append")
             .format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = {(r.window_start.isoformat(), r.total_trips) for r in spark.read.parquet(f"{out}/rows").collect()}
    assert ("2025-01-01T10:00:00", 2) in got  # the late 10:50 trip was dropped
    assert ("2025-01-01T15:00:00", 1) in got
    assert not any(s == "2025-01-01T20:00:00" for s, _ in got)  # still open, not emitted


def test_hourly_windows_count_repeated_copies_once(spark, scratch_dir):
    # Made-up trips: the same trip sent twice, then a later trip closing the hour.
    p = dt.datetime(2025, 1, 1, 10, 5)
    trip = (1, p, p + dt.timedelta(minutes=10), 1, 2.0, 1, "N", 7, 8, 1, 10.0, 1.0, 12.0)
    later = (1, p + dt.timedelta(hours=5), p + dt.timedelta(hours=5, minutes=10), 1, 2.0, 1, "N",
             7, 8, 1, 10.0, 1.0, 12.0)
    schema = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
              "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, "
              "tip_amount double, total_amount double")
    watch, out = f"{scratch_dir}/watch", f"{scratch_dir}/hourly"
    for i, rows in enumerate([[trip], [trip], [later], [later]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{watch}/f{i}")
        q = (S.hourly_window_counts(S.raw_streams(spark, {"trips": f"{watch}/*"}), "1 hour")
             .writeStream.outputMode("append").format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
        q.awaitTermination()
    got = {(r.window_start.isoformat(), r.total_trips) for r in spark.read.parquet(f"{out}/rows").collect()}
    assert got == {("2025-01-01T10:00:00", 1)}


def test_a_first_batch_without_valid_rows_is_handled(spark, scratch_dir):
    from tests.edge_rows import EDGE_ROWS, edge_typed_export
    rejected = [r for r in EDGE_ROWS if r[-1] not in ("kept", "duplicate")]
    kept = [r for r in EDGE_ROWS if r[-1] in ("kept", "duplicate")]
    watch = f"{scratch_dir}/watch"
    edge_typed_export(spark, rejected).coalesce(1).write.parquet(f"{watch}/f0")
    edge_typed_export(spark, kept).coalesce(1).write.parquet(f"{watch}/f1")
    sink = S.CleaningSink(f"{scratch_dir}/sink")
    stream = S.raw_streams(spark, {"edge": f"{watch}/*"}, max_files_per_trigger=1)
    S.start_cleaning(stream, sink).awaitTermination()
    assert S.stored_facts(spark, sink).count() == 6
    funnel = {r.stage: r.rows_removed for r in S.cleaning_funnel(spark, sink).collect()}
    assert funnel == {"nulls": 2, "distance": 2, "fare": 2, "duration": 3, "duplicates": 1}
