"""Period KPIs, zone lookups, demand shifts and refunds against plain computations."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators.periods import daily_summaries, period_kpis, whole_weeks
from farebox.operators.refunds import settle_refunds
from farebox.operators.shifts import best_runs
from farebox.plans import planning_jobs
from farebox.plans.cleaning_jobs import load_clean_trips
from tests.edge_rows import EDGE_ROWS, edge_typed_export
from farebox.sources.raw import conform


def test_period_kpis_stay_within_their_error(spark, medium_dir):
    clean = load_clean_trips(spark, medium_dir).select(
        F.to_date("pickup_datetime").alias("day"), "total_amount", "trip_duration_min", "fare_amount",
        "pickup_location_id", "dropoff_location_id").toPandas()
    got = planning_jobs.period_kpis(spark, medium_dir).collect()
    assert len(got) == 78
    for r in got:
        part = clean[(clean["day"] >= r["start_date"]) & (clean["day"] <= r["end_date"])]
        assert r["total_trips"] == len(part)
        assert r["total_revenue"] == pytest.approx(part["total_amount"].sum(), abs=0.01)
        routes = len(part[["pickup_location_id", "dropoff_location_id"]].drop_duplicates())
        assert abs(r["distinct_routes"] - routes) <= 0.05 * routes
        for column, median in (("trip_duration_min", r["median_duration_min"]), ("fare_amount", r["median_fare"])):
            values, allowed = part[column], max(1, 0.01 * len(part))
            assert (values == median).any()
            assert (values < median).sum() - allowed <= len(part) / 2 <= (values <= median).sum() + allowed


def test_periods_without_trips_are_empty(spark, small_dir):
    summaries = daily_summaries(load_clean_trips(spark, small_dir))
    [row] = period_kpis(summaries, whole_weeks(spark, "1999-01-04", "1999-01-10")).collect()
    assert tuple(row)[2:] == (0, 0.0, 0, None, None)


def test_zone_lookup_reads_few_other_trips(spark, medium_dir):
    clean = load_clean_trips(spark, medium_dir)
    monday = F.trunc(F.to_date("pickup_datetime"), "week")
    want = {r[0]: r[1] for r in clean.where("pickup_location_id = 161").groupBy(monday).count().collect()}
    got = planning_jobs.zone_week_lookup(spark, medium_dir).collect()
    assert len(got) == 12 and all(r["total_trips"] == want.get(r["week_start"], 0) for r in got)
    assert all(r["total_trips"] <= r["rows_read"] <= 0.05 * clean.count() for r in got)


def cheapest(counts, min_days, price):
    """Every cut of a short series, tried in turn."""
    n, cuts = len(counts), []
    for k in range(n // min_days):
        for inner in combinations(range(1, n), k):
            starts = [0, *inner]
            runs = [np.sqrt(counts[a:b]) for a, b in zip(starts, [*inner, n])]
            if all(len(r) >= min_days for r in runs):
                cost = sum(((r - r.mean()) ** 2).sum() + price for r in runs)
                cuts.append((round(cost, 9), len(starts), starts))
    return min(cuts)[2]


def test_runs_match_exhaustive_search():
    draw = np.random.default_rng(8)
    for _ in range(60):
        counts = np.repeat(draw.integers(0, 60, 4), 4)[:draw.integers(6, 17)] + draw.integers(0, 4)
        assert best_runs(counts, 3, 5.0) == cheapest(counts, 3, 5.0)
    assert best_runs(np.zeros(90, int)) == [0]


def test_each_refund_cancels_one_trip(spark):
    # Made-up trips: one that was sent twice with different passengers, and three refunds for it.
    trip = (1, "2025-01-01 00:00:00", "2025-01-01 00:10:00", 2.0, 10, 1, 10.0, 0.0, 12.0, "N", "kept")
    refund = lambda i: (1, *trip[1:4], 10, i, -10.0, 0.0, -12.0, "N", "")
    rows = [trip, (*trip[:5], 2, *trip[6:]), refund(1), refund(1), refund(2), refund(3), EDGE_ROWS[6]]
    conformed = conform(edge_typed_export(spark, rows), keep_presence=True)
    got = {r[0]: tuple(r)[1:] for r in settle_refunds(conformed).collect()}
    assert got == {dt.date(2025, 1, 1): (2, 2, 1, 0.0), dt.date(2025, 2, 1): (1, 0, 0, 9.0)}
