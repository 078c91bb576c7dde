"""Trip cleaning: ordered validity rules, enrichment and de-duplication.

Every rule is declared once as a name and a predicate.  Clean rows are the
conjunction of all rules (a NULL predicate fails, as in any WHERE clause),
and the cleaning funnel tags each row with its *first* failing rule, so the
filter and the accounting cannot drift apart.  Plain comparisons on the
conformed columns let Catalyst push the range rules into the Parquet scan.

De-duplication runs on the twelve conformed columns only, after filtering:
the five derived columns are functions of them, so the shuffle carries as
little as possible, and the partial aggregate collapses repeated copies
inside each task before anything is exchanged, however hot one group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import elapsed_seconds, minutes_from_seconds
from farebox.sources.raw import DROPOFF_SEEN, PICKUP_SEEN, SOURCE_TABLE, TRIP_COLUMNS

CALENDAR_COLUMNS = ("trip_year", "trip_month", "trip_day", "trip_hour")
CLEAN_COLUMNS = TRIP_COLUMNS + ("trip_duration_min",) + CALENDAR_COLUMNS

# Stage names of the cleaning funnel, in order.
NULLS, DISTANCE, FARE, DURATION, DUPLICATES = "nulls", "distance", "fare", "duration", "duplicates"
RULE_STAGES = (NULLS, DISTANCE, FARE, DURATION)
FUNNEL_STAGES = RULE_STAGES + (DUPLICATES,)


@dataclass(frozen=True)
class TripRules:
    """Inclusive bounds of the validity rules (miles, dollars, seconds)."""
    min_distance: float = 0.1
    max_distance: float = 200.0
    min_fare: float = 2.50
    max_fare: float = 1000.0
    min_seconds: int = 60
    max_seconds: int = 18000


DEFAULT_RULES = TripRules()


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SECONDS_SQL = (f"(CAST((dropoff_datetime - {_EPOCH}) AS BIGINT) "
                f"- CAST((pickup_datetime - {_EPOCH}) AS BIGINT))")


def _present(name: str) -> str:
    return f"({name} IS NOT NULL AND NOT isnan({name}))"


def _num(x: float) -> str:
    return f"{float(x)!r}D"


def trip_seconds() -> Column:
    """Whole-second duration of a trip (each time's fraction dropped first)."""
    return elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def rule_sql(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> list[tuple[str, str]]:
    """The four row rules in order, as (stage name, SQL keep predicate).

    Each rule is one SQL expression, so building a plan costs one call into
    the JVM per rule rather than one per operator.
    """
    seen_p = PICKUP_SEEN if PICKUP_SEEN in df.columns else "pickup_datetime IS NOT NULL"
    seen_d = DROPOFF_SEEN if DROPOFF_SEEN in df.columns else "dropoff_datetime IS NOT NULL"
    return [
        (NULLS, f"({seen_p} AND {seen_d} AND {_present('trip_distance')} "
                f"AND {_present('fare_amount')} AND {_present('total_amount')})"),
        (DISTANCE, f"(trip_distance >= {_num(rules.min_distance)} "
                   f"AND trip_distance <= {_num(rules.max_distance)})"),
        (FARE, f"(fare_amount >= {_num(rules.min_fare)} AND fare_amount <= {_num(rules.max_fare)})"),
        (DURATION, f"(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
                   f"AND {_SECONDS_SQL} >= {int(rules.min_seconds)} "
                   f"AND {_SECONDS_SQL} <= {int(rules.max_seconds)})"),
    ]


def rule_predicates(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The four row rules in order, as (stage name, keep predicate)."""
    return [(name, F.expr(sql)) for name, sql in rule_sql(df, rules)]


def apply_rules(df: DataFrame, through: str = DURATION,
                rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Keep rows passing every rule up to and including stage ``through``."""
    preds = []
    for name, sql in rule_sql(df, rules):
        preds.append(sql)
        if name == through:
            break
    return df.where(F.expr(" AND ".join(preds)))


def first_failed_stage(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, NULL when it passes all four.

    A rule whose predicate is NULL counts as failed.
    """
    whens = " ".join(f"WHEN NOT coalesce({sql}, false) THEN '{name}'"
                     for name, sql in rule_sql(df, rules))
    return F.expr(f"CASE {whens} END")


def trip_columns(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)


def duration_column() -> Column:
    """trip_duration_min: whole-second difference / 60, two places."""
    return minutes_from_seconds(trip_seconds()).alias("trip_duration_min")


def calendar_columns() -> list[Column]:
    """Year, month, day of month and hour of the pickup wall clock."""
    p = F.col("pickup_datetime")
    return [F.year(p).cast("int").alias("trip_year"), F.month(p).cast("int").alias("trip_month"),
            F.dayofmonth(p).cast("int").alias("trip_day"), F.hour(p).cast("int").alias("trip_hour")]


def with_duration(df: DataFrame) -> DataFrame:
    """Add trip_duration_min to the rows."""
    return df.select("*", duration_column())


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add the four pickup calendar parts to the rows."""
    return df.select("*", *calendar_columns())


def enrich(df: DataFrame, *extra: str) -> DataFrame:
    """Twelve trip columns -> the seventeen fact-table columns (plus ``extra``)."""
    return df.select(*TRIP_COLUMNS, duration_column(), *calendar_columns(), *extra)


def drop_incomplete(conformed: DataFrame) -> DataFrame:
    return trip_columns(apply_rules(conformed, NULLS))


def filter_distance(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return trip_columns(apply_rules(conformed, DISTANCE, rules))


def filter_fare(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return trip_columns(apply_rules(conformed, FARE, rules))


def trip_duration(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return apply_rules(conformed, DURATION, rules).select(*TRIP_COLUMNS, duration_column())


def calendar_parts(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    return apply_rules(conformed, DURATION, rules).select("pickup_datetime", *calendar_columns())


def clean_trips(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The clean fact table: valid rows, one per distinct trip, 17 columns.

    NULL equals NULL and NaN equals NaN when rows are compared.
    """
    valid = apply_rules(conformed, DURATION, rules).select(*TRIP_COLUMNS)
    return enrich(valid.distinct())


def dedup_with_copies(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Distinct valid trips with ``copies``, the number of rows that collapsed."""
    grouped = (apply_rules(conformed, DURATION, rules)
               .groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return enrich(grouped, "copies")


def repeated_trips(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Valid trips that arrived more than once, with their number of copies."""
    return (dedup_with_copies(conformed, rules).where(F.col("copies") >= 2)
            .select(*TRIP_COLUMNS, "copies"))


def rejected_rows(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row a rule removes, tagged with the first rule it fails.

    ``conformed`` should carry ``source_table`` (see ``conform_all``); extra
    copies removed by de-duplication are not rejections and do not appear.
    """
    stage = first_failed_stage(conformed, rules)
    src = F.col(SOURCE_TABLE) if SOURCE_TABLE in conformed.columns else F.lit(None).cast("string")
    return (conformed.withColumn("stage", stage).where(F.col("stage").isNotNull())
            .select(src.alias(SOURCE_TABLE), "stage", *TRIP_COLUMNS))


def cleaning_funnel(conformed: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows removed and left after each of the five cleaning stages.

    One pass over the raw rows: rejected rows are keyed by their stage only,
    kept rows by their twelve values, so a single aggregation both counts
    rejections and collapses duplicates (partially, inside each task).  A
    second aggregation over at most one row per stage and distinct trip
    yields rows and distinct groups per stage, and the five funnel rows are
    unpacked from that single summary row.
    """
    stage = first_failed_stage(conformed, rules)
    tagged = conformed.withColumn("stage", stage)
    keep = F.col("stage").isNull()
    keys = [F.when(keep, F.col(c)).alias(c) for c in TRIP_COLUMNS]
    per_group = tagged.groupBy(F.col("stage"), *keys).agg(F.count(F.lit(1)).alias("n"))
    per_stage = per_group.groupBy("stage").agg(F.sum("n").alias("rows"),
                                              F.count(F.lit(1)).alias("groups"))

    def stage_rows(name):
        cond = F.col("stage").isNull() if name is None else (F.col("stage") == name)
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint")

    summary = per_stage.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        *[stage_rows(s).alias(s) for s in RULE_STAGES],
        stage_rows(None).alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("stage").isNull(), F.col("groups"))), F.lit(0))
        .cast("bigint").alias("kept_groups"),
    )
    removed = [F.col(s) for s in RULE_STAGES] + [F.col("kept_rows") - F.col("kept_groups")]
    entries = []
    cumulative = F.lit(0).cast("bigint")
    for i, (name, rem) in enumerate(zip(FUNNEL_STAGES, removed)):
        cumulative = cumulative + rem
        entries.append(F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                                rem.cast("bigint").alias("rows_removed"),
                                (F.col("raw_rows") - cumulative).cast("bigint").alias("rows_left")))
    return (summary.select(F.explode(F.array(*entries)).alias("f"))
            .select("f.stage_order", "f.stage", "f.rows_removed", "f.rows_left"))
