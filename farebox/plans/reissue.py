"""Put a corrected file in place of one that the warehouse was built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import units, units_to_double
from farebox.functions.times import pickup_date
from farebox.operators.cleaning import apply_rules, enrich
from farebox.operators.joins import join_checked_small
from farebox.operators.ranks import null_safe_join
from farebox.plans.refresh import publish_kpis, replace_facts
from farebox.sources import warehouse as W
from farebox.sources.folders import find_sources
from farebox.sources.raw import TRIP_COLUMNS, check_required, conform_all, read_export_files
from farebox.sources.scratch import Scratch

TRIP = list(TRIP_COLUMNS)
DAY = "CAST(pickup_datetime AS DATE) AS pickup_date"


def reissue_source(spark: SparkSession, folder: str, source: str, new_issue: str,
                   payment_types: DataFrame, database: str) -> DataFrame:
    """Replace one source's trips in the warehouse by those of its new issue.

    ``folder`` still holds the old issue, and the other sources the warehouse
    was refreshed from; no file in it is changed.  Trips that the new issue
    lacks stay when another source holds them.  Only trips that differ between
    the issues are looked up, among those of the same pickup days in the other
    sources and in the stored table.

    Returns, for each pickup_date with changes: withdrawn_trips, added_trips
    and revenue_change.  The same issue again changes nothing and returns no rows.
    """
    sources = find_sources(spark, folder)
    if source not in sources:
        raise ValueError(f"no source {source!r} in {folder}; there are {', '.join(sources)}")
    exports = dict(read_export_files(spark, sources))
    old = (source, exports.pop(source))
    [new] = read_export_files(spark, {source: [new_issue]})
    for export in (old, new, *exports.items()):
        check_required(*export)

    scratch = Scratch(spark, "reissue")
    differing = scratch.store(_differing_trips(old, new))
    days = scratch.store(differing.selectExpr(DAY).distinct())
    gone, fresh = (differing.where(F.col("withdrawn") == side).select(*TRIP) for side in (True, False))
    if exports:
        others = apply_rules(conform_all(list(exports.items()), keep_presence=True)).select(*TRIP)
        held = null_safe_join(_by_day(others, days, "left_semi"), gone, TRIP, "left_semi").distinct()
        gone = scratch.store(null_safe_join(gone, held, TRIP, "left_anti"))

    facts = spark.table(W.qualified(database, W.FACT_TABLE))
    on_days = _by_day(facts, days, "left_semi")
    stored = scratch.store(null_safe_join(on_days, gone.unionByName(fresh), TRIP, "left_semi"))
    withdrawn = scratch.store(null_safe_join(stored, gone, TRIP, "left_semi"))
    added = scratch.store(enrich(null_safe_join(fresh, stored.select(*TRIP), TRIP, "left_anti")))
    changes = scratch.store(_daily_changes(withdrawn, added))
    if not changes.isEmpty():
        kept = null_safe_join(on_days, withdrawn.select(*TRIP), TRIP, "left_anti")
        untouched = _by_day(facts, days, "left_anti")
        # The stored table cannot be replaced while it is read.
        replace_facts(spark, scratch.store(untouched.unionByName(kept).unionByName(added)), database)
        publish_kpis(spark, database, payment_types)
    return changes


def _differing_trips(old: tuple[str, DataFrame], new: tuple[str, DataFrame]) -> DataFrame:
    """Valid trips that only one issue holds; ``withdrawn`` if that is the old one."""
    sides = [apply_rules(conform_all([issue], keep_presence=True)).select(*TRIP, F.lit(is_old).alias("is_old"))
             for issue, is_old in ((old, True), (new, False))]
    return (sides[0].unionByName(sides[1]).groupBy(*TRIP)
            .agg(F.min("is_old").alias("withdrawn"), F.max("is_old").alias("in_old"))
            .where(F.col("withdrawn") == F.col("in_old")).drop("in_old"))


def _by_day(trips: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Trips picked up on one of ``days`` (left_semi) or on any other day (left_anti).

    Only trips of the days that an issue changes need to be shuffled.
    """
    return join_checked_small(trips.selectExpr("*", DAY), days, ["pickup_date"], how).drop("pickup_date")


def _daily_changes(withdrawn: DataFrame, added: DataFrame) -> DataFrame:
    sides = withdrawn.withColumn("sign", F.lit(-1)).unionByName(added.withColumn("sign", F.lit(1)))
    return (sides.groupBy(pickup_date(F.col("pickup_datetime")).alias("pickup_date"))
            .agg(F.count_if(F.col("sign") < 0).alias("withdrawn_trips"),
                 F.count_if(F.col("sign") > 0).alias("added_trips"),
                 units_to_double(F.sum(F.col("sign") * units(F.col("total_amount")))).alias("revenue_change")))
