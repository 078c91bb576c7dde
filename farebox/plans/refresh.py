"""Warehouse refresh and merge: publish the fact table and the four KPIs.

The refresh checks every raw export for the columns cleaning needs before
anything is written, writes the clean fact table once, and computes the
KPIs from the stored facts (a read of compact Parquet) instead of running
the cleaning and its de-duplication shuffle a second time.  Each table is
replaced in a single overwrite, so a re-run, or a run after one that
stopped part way, converges to the same five tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import kpis as K
from farebox.operators import cleaning as C
from farebox.operators.cleaning import clean_trips
from farebox.sources import warehouse as W
from farebox.sources.folders import find_sources
from farebox.sources.raw import SOURCE_TABLE, TRIP_COLUMNS, check_required, conform_all, read_export_files
from farebox.sources.releases import Releases
from farebox.sources.scratch import Scratch
from farebox.sources.trip_keys import KEY, TripKeys, trip_key


def kpi_tables(facts: DataFrame, payment_types: DataFrame) -> dict[str, DataFrame]:
    """The four KPI tables computed from clean fact rows."""
    return {
        "trips_per_hour": K.trips_per_hour(facts),
        "revenue_summary": K.revenue_summary(facts),
        "top_pickup_zones": K.top_pickup_zones(facts),
        "payment_summary": K.payment_summary(facts, payment_types),
    }


def publish_kpis(spark: SparkSession, database: str, payment_types: DataFrame) -> None:
    """Recompute and replace the four KPI tables from the stored facts."""
    facts = spark.table(W.qualified(database, W.FACT_TABLE))
    for table, df in kpi_tables(facts, payment_types).items():
        W.replace_table(df, database, table)


def replace_facts(spark: SparkSession, clean: DataFrame, database: str) -> None:
    """Replace the stored trips; their keys are built anew when a merge needs them."""
    TripKeys(spark, database).forget()
    W.replace_table(clean, database, W.FACT_TABLE)


def refresh_warehouse(spark: SparkSession, exports: list[tuple[str, DataFrame]],
                      payment_types: DataFrame, database: str) -> DataFrame:
    """Full refresh from raw exports; returns (table_name, total_rows) stored."""
    for name, df in exports:
        check_required(name, df)
    W.ensure_database(spark, database)
    clean = clean_trips(conform_all(exports, keep_presence=True))
    replace_facts(spark, clean, database)
    publish_kpis(spark, database, payment_types)
    return W.table_row_counts(spark, database)


def refresh_warehouse_audited(spark: SparkSession, exports: list[tuple[str, DataFrame]],
                              payment_types: DataFrame, database: str) -> tuple[DataFrame, dict]:
    """Full refresh that also returns the cleaning funnel, from the same pass.

    The per-stage counts are observed (``DataFrame.observe``) while the fact
    table is written, so the audit costs no extra pass over the raw input.
    Observing sits below the rule filter, so the range rules are no longer
    pushed into the scan; use :func:`refresh_warehouse` when no audit is
    needed.  Returns (table row counts, {stage: rows removed}).
    """
    from pyspark.sql import Observation

    for name, df in exports:
        check_required(name, df)
    W.ensure_database(spark, database)
    conformed = conform_all(exports, keep_presence=True)
    tagged = conformed.withColumn("_stage", C.first_failed_stage(conformed))
    seen = Observation("cleaning_funnel")
    observed = tagged.observe(
        seen, F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col("_stage") == s).alias(s) for s in C.RULE_STAGES])
    valid = observed.where(F.col("_stage").isNull()).select(*C.TRIP_COLUMNS)
    replace_facts(spark, C.enrich(valid.distinct()), database)
    publish_kpis(spark, database, payment_types)
    counts = W.table_row_counts(spark, database)
    metrics = seen.get
    stored = spark.table(W.qualified(database, W.FACT_TABLE)).count()
    kept = metrics["raw_rows"] - sum(metrics[s] for s in C.RULE_STAGES)
    funnel = {s: metrics[s] for s in C.RULE_STAGES}
    funnel[C.DUPLICATES] = kept - stored
    return counts, funnel


def refresh_folder(spark: SparkSession, folder: str, payment_types: DataFrame,
                   database: str) -> DataFrame:
    """Refresh the five tables from every trip file in ``folder``, and account for all rows.

    Returns, for each source (see :func:`farebox.sources.folders.find_sources`):
    source_name, raw_rows, rejected_rows, repeated_rows and added_trips.  A trip
    that several sources hold is credited to the first of them by name.  Without
    trip files, or when one lacks a needed column, nothing is written.
    """
    exports = read_export_files(spark, find_sources(spark, folder))
    conformed = conform_all(exports, keep_presence=True, tag_source=True)
    W.ensure_database(spark, database)
    # One shuffle both collapses the copies of a trip and finds its first source.
    trips = Scratch(spark, "folder-refresh").store(
        C.apply_rules(conformed).groupBy(*TRIP_COLUMNS).agg(F.min(SOURCE_TABLE).alias(SOURCE_TABLE)))
    replace_facts(spark, C.enrich(trips), database)
    publish_kpis(spark, database, payment_types)
    rows = conformed.groupBy(SOURCE_TABLE).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(C.first_failed_stage(conformed).isNotNull()).alias("rejected_rows"))
    added = trips.groupBy(SOURCE_TABLE).agg(F.count(F.lit(1)).alias("added_trips"))
    names = spark.createDataFrame([(name,) for name, _ in exports], f"{SOURCE_TABLE} string")
    counted = names.join(rows, SOURCE_TABLE, "left").join(added, SOURCE_TABLE, "left").na.fill(0)
    return counted.select(
        F.col(SOURCE_TABLE).alias("source_name"), "raw_rows", "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("added_trips")).alias("repeated_rows"), "added_trips")


def release_warehouse(exports: list[tuple[str, DataFrame]], payment_types: DataFrame,
                      releases: Releases) -> str:
    """Clean the exports into a new release of the five tables and publish it; returns its name."""
    clean = clean_trips(conform_all(exports, keep_presence=True))
    release = releases.new()
    releases.write(release, W.FACT_TABLE, clean)
    for table, df in kpi_tables(releases.read(release, W.FACT_TABLE), payment_types).items():
        releases.write(release, table, df)
    releases.publish(release)
    return release


def new_trips_only(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate trips not already stored, where NULL equals NULL.

    The twelve trip columns decide, since the others are computed from them.
    The planner turns the null-safe keys into an ordinary equi-join, so this is
    a hash-partitioned anti-join rather than a nested loop.
    """
    stored = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in TRIP_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in TRIP_COLUMNS])
    return candidates.join(stored, same, "left_anti")


def not_stored(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Candidate trips whose key is not among ``keys``."""
    return candidates.withColumn(KEY, trip_key()).join(keys, KEY, "left_anti").drop(KEY)


def merge_export(spark: SparkSession, export: tuple[str, DataFrame], payment_types: DataFrame,
                 database: str) -> DataFrame:
    """Add a newly arrived export's clean trips that are not stored yet.

    The new rows are cleaned and de-duplicated among themselves, and compared
    with the keys of the stored trips, which stay in place; then the KPI tables
    are refreshed from the merged facts.  Re-running adds nothing.
    """
    check_required(*export)
    keys = TripKeys(spark, database)
    candidates = clean_trips(conform_all([export], keep_presence=True))
    new = Scratch(spark, "merge").store(not_stored(candidates, keys.stored()))
    W.append_table(new, database, W.FACT_TABLE)
    keys.add(new)
    publish_kpis(spark, database, payment_types)
    return W.table_row_counts(spark, database)


def kpi_consistency(clean: DataFrame, kpis: dict[str, DataFrame]) -> DataFrame:
    """Per KPI table in ``kpis``: its summed trips against the clean row count.

    The three KPI sums and the clean count are four one-row aggregates; a
    window over those four rows places the clean count beside each sum.
    """
    rows = clean.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("string").alias("table_name"), "n")
    for t in ("trips_per_hour", "revenue_summary", "payment_summary"):
        rows = rows.unionByName(
            kpis[t].agg(F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("n"))
            .select(F.lit(t).alias("table_name"), "n"))
    everything = Window.partitionBy()
    clean_n = F.max(F.when(F.col("table_name").isNull(), F.col("n"))).over(everything)
    return (rows.withColumn("clean_trips", clean_n)
            .where(F.col("table_name").isNotNull())
            .select("table_name", F.col("n").alias("kpi_trips"), "clean_trips",
                    (F.col("n") == F.col("clean_trips")).alias("consistent")))
