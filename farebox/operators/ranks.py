"""Exact ranks of values within groups, also where one group holds most rows.

Rows are laid out in ranges of (group, value), so a large group spans many
tasks.  Totals of the ranges say how many rows lie before each of them, and
only within a range are values put in order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import join_checked_small
from farebox.sources.scratch import ensure_checkpoint_dir


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; ``right`` is broadcast if it is small."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = reduce(and_, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return join_checked_small(left, renamed, same, how).drop(*[f"_r_{k}" for k in keys])


def value_ranges(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``counts`` with ``_range``, a number that rises with the value within each group.

    The ranges hold about equally many rows.  The result is written once, so
    that everything computed from it sees the same ranges.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return (counts.repartitionByRange(*keys, value)
            .withColumn("_range", F.spark_partition_id()).checkpoint())


def range_totals(ranges: DataFrame, keys: list[str], *measures: str) -> DataFrame:
    """Per group and range, each measure's sum before the range, within it, and in the whole group.

    Named ``_before_m``, ``_within_m`` and ``_all_m`` for a measure ``m``.
    """
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*keys, "_range").agg(*[F.sum(m).alias(f"_within_{m}") for m in measures])
    return sums.select(
        "*", *[F.coalesce(F.sum(f"_within_{m}").over(earlier), F.lit(0)).alias(f"_before_{m}") for m in measures],
        *[F.sum(f"_within_{m}").over(group).alias(f"_all_{m}") for m in measures])


def running_total(keys: list[str], value: str, measure: str) -> Column:
    """Sum of a measure over all rows of the group with at most this row's value.

    For ranges joined with their totals, and with one row for each value.
    """
    within = (Window.partitionBy(*keys, "_range").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.col(f"_before_{measure}") + F.sum(measure).over(within)


def exact_group_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Equal values are counted first.  Only the ranges that hold the middle
    ranks are put in order.  NULL group keys form their own group.
    """
    ranges = value_ranges(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")), keys, value)
    lower, upper = F.floor((F.col("_all_n") + 1) / 2), F.floor(F.col("_all_n") / 2) + 1
    middle = range_totals(ranges, keys, "n").where(
        (F.col("_before_n") < upper) & (F.col("_before_n") + F.col("_within_n") >= lower))
    ranked = (null_safe_join(ranges, middle, [*keys, "_range"])
              .withColumn("last", running_total(keys, value, "n")))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("last") - F.col("n") < rank) & (rank <= F.col("last")), F.col(value)))

    return ranked.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias(out))
