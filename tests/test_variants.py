"""Input variants: malformed, empty, renamed, repeated and zoned inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import cleaning as C
from farebox.operators import kpis as K
from farebox.operators import reports as RP
from farebox.sources.raw import MissingColumnsError, conform, conform_all
from tests.edge_rows import EDGE_ROWS, edge_text_export
from tests.sql_compare import normalized


def _clean(spark, rows=EDGE_ROWS, make=edge_text_export):
    return C.clean_trips(conform_all([("t", make(spark, rows))], keep_presence=True))


def test_junk_pickup_is_removed_at_duration_without_error(spark):
    # A made-up trip whose pickup text is junk.
    junk = [(99, "junk", "2025-01-03 10:10:00", 1.0, 10, 1, 10.0, 0.0, 10.0, "N", "duration")]
    conformed = conform_all([("t", edge_text_export(spark, junk))], keep_presence=True)
    funnel = {r.stage: r.rows_removed for r in C.cleaning_funnel(conformed).collect()}
    assert funnel["duration"] == 1 and funnel["nulls"] == 0


@pytest.mark.parametrize("text", ["n/a", "", "#VALUE!", "0000-00-00 00:00:00", "NULL",
                                  "01/21/2025 12:29:48 PM", "2025-02-30 10:00:00",
                                  "2025-01-01 10:00:00.1234567", "a sentence " * 12])
def test_unparsable_text_reads_as_null(spark, text):
    # The strings are made up for the test, in the shapes broken exports use.
    from farebox.functions.times import parse_wall_clock
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_wall_clock(F.col("s")).alias("t")).collect()[0].t is None


def test_accepted_text_forms(spark):
    from farebox.functions.times import parse_wall_clock
    forms = ["2025-01-05 10:11:12", "2025-01-05T10:11:12", "  2025-01-05 10:11:12 ",
             "2025-01-05 10:11:12.500000"]
    df = spark.createDataFrame([(f,) for f in forms], "s string")
    got = [r.t.isoformat() for r in df.select(parse_wall_clock(F.col("s")).alias("t")).collect()]
    assert got == ["2025-01-05T10:11:12"] * 3 + ["2025-01-05T10:11:12.500000"]


def test_no_rows_gives_empty_kpis_and_na_headline(spark):
    clean = _clean(spark, rows=[])
    assert K.revenue_summary(clean).count() == 0
    row = RP.headline_totals(K.revenue_summary(clean)).collect()[0]
    assert row.total_trips == 0 and row.total_revenue is None
    assert {row.total_trips_text, row.total_revenue_text, row.avg_fare_text,
            row.avg_duration_text} == {"N/A"}


def test_missing_optional_column_becomes_typed_null(spark):
    raw = edge_text_export(spark).drop("passenger_count")
    conformed = conform(raw, "t", keep_presence=True)
    assert dict(conformed.dtypes)["passenger_count"] == "int"
    assert C.clean_trips(conformed).count() == 6


def test_missing_required_column_fails_before_anything_runs(spark):
    with pytest.raises(MissingColumnsError):
        conform(edge_text_export(spark).drop("total_amount"), "t")


def test_lower_case_names_give_same_result(spark):
    raw = edge_text_export(spark)
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    a = C.clean_trips(conform_all([("t", raw)], keep_presence=True))
    b = C.clean_trips(conform_all([("t", lowered)], keep_presence=True))
    assert normalized(a.collect()) == normalized(b.collect())


def test_same_export_twice_gives_same_clean_rows(spark):
    raw = edge_text_export(spark)
    once = C.clean_trips(conform_all([("a", raw)], keep_presence=True))
    twice = C.clean_trips(conform_all([("a", raw), ("b", raw)], keep_presence=True))
    assert normalized(once.collect()) == normalized(twice.collect())


def test_nan_tip_is_skipped_in_the_mean(spark):
    # Two made-up trips, one with a NaN tip.
    rows = [(1, "2025-01-01 00:00:00", "2025-01-01 00:10:00", 2.0, 10, 1, 10.0, 2.0, 12.0, "N", "kept"),
            (2, "2025-01-01 01:00:00", "2025-01-01 01:10:00", 2.0, 10, 1, 10.0, float("nan"), 12.0,
             "N", "kept")]
    from farebox.sources.codes import default_payment_types
    summary = K.payment_summary(_clean(spark, rows), default_payment_types(spark)).collect()
    assert summary[0].avg_tip_amount == 2.0 and summary[0].total_trips == 2


def test_cleaning_is_independent_of_the_session_time_zone(spark):
    # Made-up trips across the 2025-03-09 spring-forward hour in New York.
    rows = [(1, "2025-03-09 01:50:00", "2025-03-09 03:10:00", 2.0, 10, 1, 10.0, 1.0, 12.0, "N", "kept"),
            (2, "2025-03-09 02:30:00", "2025-03-09 03:10:00", 2.0, 11, 1, 10.0, 1.0, 12.0, "N", "kept")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r.trip_duration_min, r.trip_hour) for r in _clean(spark, rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(40.0, 2), (80.0, 1)]


def test_one_column_with_two_types_across_exports(spark):
    a = edge_text_export(spark)
    b = a.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    both = conform_all([("a", a), ("b", b)], keep_presence=True)
    assert dict(both.dtypes)["passenger_count"] == "int"
    assert C.clean_trips(both).count() == 6
