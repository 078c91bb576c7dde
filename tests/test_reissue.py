"""A corrected file in place of one that the warehouse was built from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators.ranks import null_safe_join
from farebox.plans import reissue
from farebox.plans.refresh import refresh_folder
from farebox.plans.reissue import reissue_source
from farebox.sources import warehouse as W
from farebox.sources.codes import default_payment_types
from tests.edge_rows import EDGE_ROWS, edge_typed_export
from tests.sql_compare import normalized


def stored(spark, database):
    return {t: normalized(spark.table(W.qualified(database, t)).collect()) for t in W.WAREHOUSE_TABLES}


def test_tables_equal_a_refresh_with_the_new_issue(spark, scratch_dir):
    """Source b loses rows, of which a holds one, and gains others; then the same issue comes again."""
    for place in ("before", "after"):
        edge_typed_export(spark, EDGE_ROWS[:3]).write.parquet(f"{scratch_dir}/{place}/a")
    edge_typed_export(spark, EDGE_ROWS[2:6]).write.parquet(f"{scratch_dir}/before/b")
    edge_typed_export(spark, EDGE_ROWS[5:]).write.parquet(f"{scratch_dir}/after/b")
    labels = default_payment_types(spark)
    refresh_folder(spark, f"{scratch_dir}/after", labels, "reissue_want")
    refresh_folder(spark, f"{scratch_dir}/before", labels, "reissue_got")
    old, want = stored(spark, "reissue_got"), stored(spark, "reissue_want")

    def issue_again():
        return reissue_source(spark, f"{scratch_dir}/before", "b", f"{scratch_dir}/after/b", labels, "reissue_got").collect()

    changes = issue_again()
    assert stored(spark, "reissue_got") == want != old
    facts = [set(t[W.FACT_TABLE]) for t in (old, want)]
    assert sum(r["withdrawn_trips"] for r in changes) == len(facts[0] - facts[1]) > 0
    assert sum(r["added_trips"] for r in changes) == len(facts[1] - facts[0]) > 0
    assert issue_again() == []
    assert stored(spark, "reissue_got") == want


def test_unknown_source_is_an_error(spark, scratch_dir):
    edge_typed_export(spark, EDGE_ROWS[:3]).write.parquet(f"{scratch_dir}/a")
    with pytest.raises(ValueError, match="no source 'b'"):
        reissue_source(spark, scratch_dir, "b", f"{scratch_dir}/a", default_payment_types(spark), "reissue_none")


def test_trips_of_unchanged_days_are_not_looked_up(spark, scratch_dir, monkeypatch):
    # Trips made up for the test: one valid row on three days; the new issue changes the first of them.
    trip = edge_typed_export(spark, EDGE_ROWS[:1])
    days = spark.range(3).selectExpr("make_dt_interval(CAST(id AS INT)) AS later", "id")
    trips = trip.crossJoin(days).withColumns({c: F.expr(f"{c} + later") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    trips = trips.drop("later")
    trips.withColumn("fare_amount", F.lit(7.0)).write.parquet(f"{scratch_dir}/in/a")
    trips.withColumn("fare_amount", F.lit(8.0)).write.parquet(f"{scratch_dir}/in/b")
    trips.withColumn("fare_amount", F.expr("if(id = 0, 9.0D, 8.0D)")).write.parquet(f"{scratch_dir}/new/b")
    labels = default_payment_types(spark)
    refresh_folder(spark, f"{scratch_dir}/in", labels, "reissue_days")

    looked_up = set()

    def recorded(left, *args):
        looked_up.update(r[0] for r in left.selectExpr("CAST(pickup_datetime AS DATE)").collect())
        return null_safe_join(left, *args)

    monkeypatch.setattr(reissue, "null_safe_join", recorded)
    [change] = reissue_source(spark, f"{scratch_dir}/in", "b", f"{scratch_dir}/new/b", labels, "reissue_days").collect()
    assert (change["withdrawn_trips"], change["added_trips"]) == (1, 1)
    assert looked_up == {change["pickup_date"]}
    assert spark.table(W.qualified("reissue_days", W.FACT_TABLE)).count() == 6
