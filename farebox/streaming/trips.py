"""Continuous cleaning of arriving trip files, with resumable KPIs.

Each raw export is read as its own file stream (its stored schema is kept,
so exports with different column types stream side by side), conformed,
and the two are unioned.  One ``foreachBatch`` handler then processes every
micro-batch with ordinary batch operators and writes all of the batch's
outputs into ``batch_id=<n>`` folders under a sink root:

* ``facts``       clean trips new to the table (de-duplicated within the
                  batch and anti-joined against earlier batches' facts),
* ``quarantine``  rejected raw rows with their first failing stage,
* ``funnel``      per-batch stage counts,
* ``kpi_*``       per-batch partial aggregates of the four KPIs (counts and
                  exact cent sums, so they add up across batches).

Exactly-once on restart comes from idempotence rather than from a state
store: a batch that is replayed after a failure recomputes the same rows
from the same files and overwrites its own folders, and its de-duplication
ignores its own earlier attempt.  The KPI tables are read by summing the
partials over batches and only then rounding, so results do not depend on
how files were split into batches or in which order they arrived.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.money import rounded_ratio, units, units_to_double
from farebox.functions.times import epoch_seconds
from farebox.operators import cleaning as C
from farebox.operators.kpis import rank_order
from farebox.plans.refresh import new_trips_only
from farebox.sources.codes import attach_label
from farebox.sources.raw import SOURCE_TABLE, TRIP_COLUMNS, conform
from farebox.sources.scratch import is_file
from farebox.streaming.upkeep import BATCH, FILE_BYTES, ROW_GROUP_BYTES, Merged, MergeLog

T = TypeVar("T")

# Spark skips files that are this much older than the newest one it has read.
ANY_AGE_DAYS = 36_500
OUTPUTS = ("facts", "quarantine", "funnel", "kpi_trips_per_hour", "kpi_revenue_summary",
           "kpi_pickup_zones", "kpi_payment_summary")


def trip_stream(spark: SparkSession, table: str, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A conformed file stream of one raw export, stored as one file or as a folder.

    Files of any name and any age count as new until they have been read.
    """
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFileAge", f"{ANY_AGE_DAYS}d"))
    if is_file(spark, path):
        # Streams read folders; one file is its folder, narrowed to the file's name.
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), table, keep_presence=True, tag_source=True)


def raw_streams(spark: SparkSession, sources: dict[str, str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of conformed file streams, one per (table name -> file or folder)."""
    streams = [trip_stream(spark, *source, max_files_per_trigger) for source in sources.items()]
    return reduce(DataFrame.unionByName, streams)


@dataclass
class CleaningSink:
    """Where one cleaning stream keeps its outputs and its checkpoint."""
    root: str
    # Folders that this object wrote, and those of them that the last upkeep replaced.
    written: set[str] = field(default_factory=set)
    replaced: list[str] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """One output as a table; None while it holds no data files.

        Rows of merged batches have no batch_id.
        """
        log = MergeLog(spark, self.root)
        merged = log.newest()
        return self.read_folders(spark, name, merged.folders.get(name, []),
                                 list(log.batches(name, merged.last_batch).values()))

    def read_folders(self, spark: SparkSession, name: str, merged: list[str],
                     batches: list[str]) -> DataFrame | None:
        parts = [spark.read.parquet(*merged).withColumn(BATCH, F.lit(None).cast("int"))] if merged else []
        try:
            if batches:
                parts.append(spark.read.option("basePath", self.path(name)).parquet(*batches))
        except AnalysisException as e:
            if "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
        return reduce(DataFrame.unionByName, parts) if parts else None


def _write_batch(df: DataFrame, sink: CleaningSink, name: str, batch_id: int,
                 partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{sink.path(name)}/{BATCH}={batch_id}"
    writer.parquet(path)
    sink.written.add(path)


def _at_once(spark: SparkSession, jobs: list[Callable[[], T]]) -> list[T]:
    """Run independent jobs side by side; a batch's outputs are too small to fill a cluster one by one."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


MONTH = ("trip_year", "trip_month")


def kpi_partials(new_facts: DataFrame) -> dict[str, DataFrame]:
    """Additive partial aggregates of the four KPIs over newly added trips."""
    fare_u, dur_u = units(F.col("fare_amount")), units(F.col("trip_duration_min"))
    tip_u, total_u = units(F.col("tip_amount")), units(F.col("total_amount"))
    n = F.count(F.lit(1)).alias("trips")
    return {
        "kpi_trips_per_hour": new_facts.groupBy("trip_year", "trip_month", "trip_hour").agg(n),
        "kpi_revenue_summary": new_facts.groupBy("trip_year", "trip_month", "trip_day").agg(
            n, F.sum(total_u).alias("total_u"), F.sum(fare_u).alias("fare_u"),
            F.count(fare_u).alias("fare_n"), F.sum(dur_u).alias("dur_u"),
            F.count(dur_u).alias("dur_n")),
        "kpi_pickup_zones": new_facts.groupBy("pickup_location_id").agg(n),
        "kpi_payment_summary": new_facts.groupBy("payment_type").agg(
            n, F.sum(total_u).alias("total_u"), F.sum(tip_u).alias("tip_u"),
            F.count(tip_u).alias("tip_n")),
    }


def process_batch(batch: DataFrame, batch_id: int, sink: CleaningSink,
                  rules: C.TripRules = C.DEFAULT_RULES) -> None:
    """Clean one micro-batch and write all of its outputs (idempotently).

    A batch that upkeep has merged already was finished, and is left as it is.
    """
    spark = batch.sparkSession
    if batch_id <= MergeLog(spark, sink.root).newest().last_batch:
        return
    staged = batch.withColumn("stage", C.first_failed_stage(batch, rules)).persist()
    try:
        valid = staged.where(F.col("stage").isNull()).select(*TRIP_COLUMNS)
        new = C.enrich(valid.distinct())
        stored = sink.read(spark, "facts")
        if stored is not None:
            # Facts are stored per batch and pickup month; only the months of
            # this batch can hold repeats, so only those folders are read.
            in_months = F.lit(False)
            for y, m in C.with_calendar_parts(valid).select(*MONTH).distinct().collect():
                in_months = in_months | ((F.col("trip_year") == y) & (F.col("trip_month") == m))
            new = new_trips_only(new, stored.where(in_months & ~F.col(BATCH).eqNullSafe(batch_id)))
        # One month's rows meet in one task, or in several if they are many, so a
        # batch leaves a few files whatever the number of shuffle partitions.
        _write_batch(new.hint("rebalance", *MONTH), sink, "facts", batch_id, partition_by=MONTH)

        new_facts = spark.read.schema(new.schema).parquet(f"{sink.path('facts')}/{BATCH}={batch_id}")
        rejected = staged.where(F.col("stage").isNotNull()).select(SOURCE_TABLE, "stage", *TRIP_COLUMNS)
        _at_once(spark, [
            partial(_write_batch, df, sink, name, batch_id)
            for name, df in {"quarantine": rejected, **kpi_partials(new_facts)}.items()])

        counts = staged.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            *[F.count_if(F.col("stage") == s).alias(s) for s in C.RULE_STAGES],
            F.count_if(F.col("stage").isNull()).alias("valid_rows"))
        _write_batch(counts, sink, "funnel", batch_id)
    finally:
        staged.unpersist()


# What tells the rows of a KPI's partial aggregates apart; all other columns add up.
PARTIAL_KEYS = {
    "funnel": [],
    "kpi_trips_per_hour": ["trip_year", "trip_month", "trip_hour"],
    "kpi_revenue_summary": ["trip_year", "trip_month", "trip_day"],
    "kpi_pickup_zones": ["pickup_location_id"],
    "kpi_payment_summary": ["payment_type"],
}


def merge_batches(spark: SparkSession, sink: CleaningSink) -> None:
    """Merge the files of all finished batches; readers find the same rows at any time.

    To be called between batches or while the stream is stopped.  Replaced
    folders that ``sink`` wrote itself are removed by the next call, so tables
    opened before this one stay readable until then; others are left alone.
    """
    log = MergeLog(spark, sink.root)
    before = log.newest()
    # A batch writes its funnel last.
    finished = [n for n, path in log.batches("funnel", before.last_batch).items() if log.finished(path)]
    if not finished:
        return
    after, replaced = Merged(finished[-1]), []

    def merge(name: str) -> tuple[list[str], list[str]]:
        """The folders that hold one output from now on, and those that no longer do."""
        batches = [p for n, p in log.batches(name, before.last_batch).items() if n <= after.last_batch]
        kept, again = list(before.folders.get(name, [])), []
        size = sum(map(log.size, batches))
        while kept and log.size(kept[-1]) <= 2 * size:
            again.append(kept.pop())
            size += log.size(again[-1])
        rows = sink.read_folders(spark, name, again, batches)
        if rows is not None:
            kept.append(f"{sink.path('merged')}/{name}/{uuid.uuid4().hex}")
            _merged_rows(rows.drop(BATCH), name, 1 + size // FILE_BYTES).write.option(
                "parquet.block.size", ROW_GROUP_BYTES).parquet(kept[-1])
            sink.written.add(kept[-1])
        return kept, batches + again

    for name, (kept, gone) in zip(OUTPUTS, _at_once(spark, [partial(merge, name) for name in OUTPUTS])):
        after.folders[name] = kept
        replaced += gone
    log.add(after)
    for path in sink.replaced:
        log.delete(path)
    sink.replaced = [path for path in replaced if path in sink.written]
    sink.written.difference_update(replaced)


def _merged_rows(rows: DataFrame, name: str, files: int) -> DataFrame:
    if name in PARTIAL_KEYS:
        keys = PARTIAL_KEYS[name]
        rows = _sum_partials(rows, keys, [c for c in rows.columns if c not in keys])
    if name == "facts":
        # In order of time, so that file statistics lead to the months of a batch.
        return rows.repartitionByRange(files, "pickup_datetime").sortWithinPartitions("pickup_datetime")
    return rows.coalesce(files)


def stored_files(spark: SparkSession, sink: CleaningSink, name: str) -> int:
    """How many data files a reader of one output opens."""
    rows = sink.read(spark, name)
    return 0 if rows is None else len(rows.inputFiles())


def start_cleaning(stream: DataFrame, sink: CleaningSink, available_now: bool = True,
                   processing_time: str | None = None, merge_every: int | None = None) -> StreamingQuery:
    """Start the cleaning stream into ``sink``; resumes from its checkpoint.

    With ``merge_every``, small files are merged after each so many batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, sink)
        if merge_every and (batch_id + 1) % merge_every == 0:
            merge_batches(batch.sparkSession, sink)

    writer = stream.writeStream.option("checkpointLocation", sink.checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _sum_partials(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def _partials(spark: SparkSession, sink: CleaningSink, name: str, schema: str) -> DataFrame:
    df = sink.read(spark, name)
    return df.drop(BATCH) if df is not None else spark.createDataFrame([], schema)


def stored_facts(spark: SparkSession, sink: CleaningSink) -> DataFrame:
    """The clean fact rows stored so far (17 columns)."""
    df = sink.read(spark, "facts")
    if df is None:
        from farebox.sources.warehouse import declared_schema
        return spark.createDataFrame([], declared_schema("taxi_trips_clean"))
    return df.select(*C.CLEAN_COLUMNS)


def quarantined_rows(spark: SparkSession, sink: CleaningSink) -> DataFrame:
    df = sink.read(spark, "quarantine")
    if df is None:
        from farebox.sources.raw import trip_schema
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trip_schema().fields)
        return spark.createDataFrame([], f"source_table string, stage string, {fields}")
    return df.select(SOURCE_TABLE, "stage", *TRIP_COLUMNS)


def trips_per_hour(spark: SparkSession, sink: CleaningSink) -> DataFrame:
    p = _partials(spark, sink, "kpi_trips_per_hour",
                  "trip_year int, trip_month int, trip_hour int, trips bigint")
    return (_sum_partials(p, ["trip_year", "trip_month", "trip_hour"], ["trips"])
            .select("trip_year", "trip_month", "trip_hour",
                    F.col("trips").cast("bigint").alias("total_trips")))


def revenue_summary(spark: SparkSession, sink: CleaningSink) -> DataFrame:
    m = ["trips", "total_u", "fare_u", "fare_n", "dur_u", "dur_n"]
    p = _partials(spark, sink, "kpi_revenue_summary",
                  "trip_year int, trip_month int, trip_day int, " +
                  ", ".join(f"{x} bigint" for x in m))
    s = _sum_partials(p, ["trip_year", "trip_month", "trip_day"], m)
    return s.select("trip_year", "trip_month", "trip_day",
                    units_to_double(F.col("total_u")).alias("total_revenue"),
                    units_to_double(rounded_ratio(F.col("fare_u"), F.col("fare_n"))).alias("avg_fare"),
                    units_to_double(rounded_ratio(F.col("dur_u"), F.col("dur_n"))).alias("avg_duration_min"),
                    F.col("trips").cast("bigint").alias("total_trips"))


def top_pickup_zones(spark: SparkSession, sink: CleaningSink, k: int = 50) -> DataFrame:
    p = _partials(spark, sink, "kpi_pickup_zones", "pickup_location_id int, trips bigint")
    s = _sum_partials(p, ["pickup_location_id"], ["trips"]).select(
        "pickup_location_id", F.col("trips").cast("bigint").alias("total_trips"))
    return s.orderBy(*rank_order("total_trips", "pickup_location_id")).limit(k)


def payment_summary(spark: SparkSession, sink: CleaningSink, payment_types: DataFrame) -> DataFrame:
    m = ["trips", "total_u", "tip_u", "tip_n"]
    p = _partials(spark, sink, "kpi_payment_summary",
                  "payment_type int, " + ", ".join(f"{x} bigint" for x in m))
    s = _sum_partials(p, ["payment_type"], m).select(
        "payment_type", F.col("trips").cast("bigint").alias("total_trips"),
        units_to_double(F.col("total_u")).alias("total_revenue"),
        units_to_double(rounded_ratio(F.col("tip_u"), F.col("tip_n"))).alias("avg_tip_amount"))
    return attach_label(s, payment_types).select(
        "payment_type", "payment_label", "total_trips", "total_revenue", "avg_tip_amount")


def cleaning_funnel(spark: SparkSession, sink: CleaningSink) -> DataFrame:
    """The five-stage funnel over everything processed so far."""
    cols = ["raw_rows", *C.RULE_STAGES, "valid_rows"]
    p = _partials(spark, sink, "funnel", ", ".join(f"{c} bigint" for c in cols))
    sums = p.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    facts = stored_facts(spark, sink).agg(F.count(F.lit(1)).alias("stored"))
    both = sums.unionByName(facts, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in cols + ["stored"]])
    removed = [F.col(s) for s in C.RULE_STAGES] + [F.col("valid_rows") - F.coalesce(F.col("stored"), F.lit(0))]
    entries, cumulative = [], F.lit(0).cast("bigint")
    for i, (name, rem) in enumerate(zip(C.FUNNEL_STAGES, removed)):
        cumulative = cumulative + rem
        entries.append(F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                                rem.cast("bigint").alias("rows_removed"),
                                (F.col("raw_rows") - cumulative).cast("bigint").alias("rows_left")))
    return (both.select(F.explode(F.array(*entries)).alias("f"))
            .select("f.stage_order", "f.stage", "f.rows_removed", "f.rows_left"))


def wall_clock_instant(ts):
    """The zoned instant whose UTC reading equals a wall-clock time.

    Event-time watermarks need zoned timestamps; reading the wall clock as
    UTC (through epoch seconds) keeps hour windows on wall-clock hours in
    any session time zone.
    """
    return F.timestamp_seconds(epoch_seconds(ts))


def to_wall_clock(instant):
    """Inverse of :func:`wall_clock_instant`."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def hourly_window_counts(stream: DataFrame, delay: str = "2 hours",
                         rules: C.TripRules = C.DEFAULT_RULES) -> DataFrame:
    """Event-time hourly pickups per zone, final once the watermark passes.

    Rows are cleaned by the row rules; repeated copies of a trip that arrive
    within the watermark delay of each other are counted once
    (``dropDuplicatesWithinWatermark`` keeps state only for that long).  Each
    (hour, zone) count is emitted once, after the watermark (max event time
    seen minus ``delay``) passes the hour's end, and rows older than the
    watermark are dropped.
    """
    valid = C.apply_rules(stream, C.DURATION, rules).select(*TRIP_COLUMNS)
    events = (valid.withColumn("event_time", wall_clock_instant(F.col("pickup_datetime")))
              .withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(list(TRIP_COLUMNS)))
    counts = (events
              .groupBy(F.window("event_time", "1 hour"), "pickup_location_id")
              .agg(F.count(F.lit(1)).alias("total_trips")))
    return counts.select(to_wall_clock(F.col("window.start")).alias("window_start"),
                         to_wall_clock(F.col("window.end")).alias("window_end"),
                         "pickup_location_id", "total_trips")
