"""Cleaning, KPIs and reports on the hand-written boundary rows."""

from __future__ import annotations

import pytest

from farebox.operators import cleaning as C
from farebox.operators import kpis as K
from farebox.operators import reports as RP
from farebox.sources.codes import default_payment_types
from farebox.sources.raw import conform_all
from tests.edge_rows import edge_text_export, edge_typed_export


@pytest.fixture(params=["text", "typed"])
def conformed(request, spark):
    make = edge_text_export if request.param == "text" else edge_typed_export
    return conform_all([("edge", make(spark))], keep_presence=True)


def test_stage_counts(conformed):
    funnel = {r.stage: (r.rows_removed, r.rows_left)
              for r in C.cleaning_funnel(conformed).collect()}
    assert funnel == {"nulls": (2, 14), "distance": (2, 12), "fare": (2, 10),
                      "duration": (3, 7), "duplicates": (1, 6)}


def test_each_stage_keeps_expected_rows(conformed):
    assert C.drop_incomplete(conformed).count() == 14
    assert C.filter_distance(conformed).count() == 12
    assert C.filter_fare(conformed).count() == 10
    assert C.trip_duration(conformed).count() == 7
    assert C.clean_trips(conformed).count() == 6


def test_fraction_of_a_second_is_cut_before_subtracting(conformed):
    rows = C.trip_duration(conformed).where("trip_distance = 0.1").collect()
    assert [r.trip_duration_min for r in rows] == [1.0]


def test_revenue_summary(conformed):
    rows = {(r.trip_year, r.trip_month, r.trip_day): (r.total_revenue, r.avg_fare,
                                                      r.avg_duration_min, r.total_trips)
            for r in K.revenue_summary(C.clean_trips(conformed)).collect()}
    assert rows == {
        (2024, 12, 31): (6.00, 5.00, 1.50, 1),
        (2025, 1, 1): (1014.50, 337.50, 103.67, 3),
        (2025, 1, 2): (-5.00, 20.00, 20.00, 1),
        (2025, 2, 1): (9.00, 8.00, 1.02, 1),
    }


def test_payment_summary(spark, conformed):
    rows = {r.payment_type: (r.payment_label, r.total_trips, r.total_revenue, r.avg_tip_amount)
            for r in K.payment_summary(C.clean_trips(conformed), default_payment_types(spark)).collect()}
    assert rows == {
        1: ("Credit Card", 2, 1012.00, 2.00),
        0: ("Unknown", 1, -5.00, 1.00),
        2: ("Cash", 1, 2.50, 0.00),
        5: ("Unknown", 1, 9.00, 0.50),
        None: ("Unknown", 1, 6.00, None),
    }


def test_headline_is_a_mean_of_daily_means(conformed):
    daily = K.revenue_summary(C.clean_trips(conformed))
    row = RP.headline_totals(daily).collect()[0]
    assert (row.total_trips_text, row.total_revenue_text, row.avg_fare_text,
            row.avg_duration_text) == ("6", "$1,024.50", "$92.62", "31.5 min")
    assert row.avg_fare == pytest.approx(92.625)


def test_trip_weighted_headline(conformed):
    row = RP.headline_totals_trip_weighted(C.clean_trips(conformed)).collect()[0]
    assert row.total_trips == 6
    assert row.avg_fare == 174.25


def test_monthly_summary_january(conformed):
    daily = K.revenue_summary(C.clean_trips(conformed))
    jan = [r for r in RP.monthly_summary(daily).collect() if (r.trip_year, r.trip_month) == (2025, 1)][0]
    assert (jan.total_trips_text, jan.total_revenue_text, jan.avg_fare_text,
            jan.avg_duration_text) == ("4", "$1,009.50", "$178.75", "61.8 min")


def test_hour_profile_labels(conformed):
    hourly = K.trips_per_hour(C.clean_trips(conformed))
    rows = [(r.hour_label, r.total_trips) for r in RP.hourly_profile(hourly).collect()]
    assert rows == [("12 AM", 2), ("12 PM", 1), ("1 PM", 1), ("11 PM", 2)]


def test_zone_ranking_order_and_labels(conformed):
    zones = K.top_pickup_zones(C.clean_trips(conformed))
    rows = [(r.rank, r.zone_label, r.total_trips) for r in RP.zone_ranking(zones).collect()]
    assert rows == [(4, "Zone Unknown", 1), (3, "Zone 30", 1), (2, "Zone 20", 2), (1, "Zone 10", 2)]


def test_payment_labels_merge_unknown_codes(spark, conformed):
    summary = K.payment_summary(C.clean_trips(conformed), default_payment_types(spark))
    share = {r.payment_label: r.total_trips for r in RP.payment_share(summary).collect()}
    assert share == {"Unknown": 3, "Credit Card": 2, "Cash": 1}
    revenue = [(r.payment_label, r.total_trips, r.total_revenue)
               for r in RP.payment_revenue(summary).collect()]
    assert revenue == [("Unknown", 3, 10.00), ("Credit Card", 2, 1012.00), ("Cash", 1, 2.50)]


def test_rejected_rows_name_their_first_failing_stage(spark):
    conformed = conform_all([("edge", edge_text_export(spark))], keep_presence=True, tag_source=True)
    stages = sorted((r.stage, r.trip_distance) for r in C.rejected_rows(conformed).collect())
    assert [s for s, _ in stages].count("distance") == 2
    assert ("distance", 0.09) in stages  # fails distance and fare: counted once, at distance
    assert all(r.source_table == "edge" for r in C.rejected_rows(conformed).collect())
