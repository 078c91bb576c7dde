"""Merging the files of a stream: same rows for all readers, fewer files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.sources.raw import conform_all
from farebox.streaming import trips as S
from farebox.streaming.upkeep import MergeLog
from tests.edge_rows import EDGE_ROWS, edge_typed_export
from tests.sql_compare import normalized


def state(spark, sink):
    views = (S.stored_facts, S.quarantined_rows, S.trips_per_hour, S.revenue_summary, S.top_pickup_zones, S.cleaning_funnel)
    return [normalized(view(spark, sink).collect()) for view in views]


def test_rows_stay_the_same_through_merges(spark, scratch_dir, monkeypatch):
    """Two merged batches, a stopped merge, a replay, and repeats of merged trips."""
    def batch(rows):
        return conform_all([("edge", edge_typed_export(spark, rows))], keep_presence=True, tag_source=True)

    sink, plain = S.CleaningSink(f"{scratch_dir}/merged"), S.CleaningSink(f"{scratch_dir}/plain")
    parts = [EDGE_ROWS[:5], EDGE_ROWS[5:9], EDGE_ROWS[3:], EDGE_ROWS]
    for i, rows in enumerate(parts[:2]):
        S.process_batch(batch(rows), i, sink)
        S.process_batch(batch(rows), i, plain)
    opened = S.stored_facts(spark, sink)
    want, first = state(spark, plain), normalized(opened.collect())

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as m:
        m.setattr(MergeLog, "add", stop)
        with pytest.raises(InterruptedError):
            S.merge_batches(spark, sink)
    assert state(spark, sink) == want
    S.merge_batches(spark, sink)
    assert state(spark, sink) == want
    assert normalized(opened.collect()) == first  # opened before the merge
    assert S.stored_files(spark, sink, "facts") == 1
    S.process_batch(batch(parts[1]), 1, sink)  # as after a stop before the stream's own commit
    assert state(spark, sink) == want

    for i, rows in enumerate(parts[2:], 2):
        S.process_batch(batch(rows), i, sink)
        S.process_batch(batch(rows), i, plain)
    want = state(spark, plain)
    assert state(spark, sink) == want
    S.merge_batches(spark, sink)
    S.merge_batches(spark, sink)
    assert state(spark, sink) == want
    assert all(S.stored_files(spark, sink, name) <= 2 for name in S.OUTPUTS)
    assert not os.path.exists(f"{scratch_dir}/merged/facts/batch_id=0")


def test_a_batch_leaves_one_file_for_each_month(spark, scratch_dir):
    """However many partitions its rows were shuffled into."""
    sink = S.CleaningSink(scratch_dir)
    # Trips made up for the test: one valid row with 40 different fares.
    rows = edge_typed_export(spark, EDGE_ROWS[:1]).crossJoin(spark.range(40)).withColumn("fare_amount", F.col("id") + 5.0)
    S.process_batch(conform_all([("edge", rows)], keep_presence=True, tag_source=True), 0, sink)
    assert S.stored_facts(spark, sink).count() == 40
    assert S.stored_files(spark, sink, "facts") == 1
