"""Exact sums and means of cent amounts.

Trip amounts are whole cents stored as doubles.  Summing doubles makes a
half-cent tie depend on summation order, so amounts are first turned into
whole units of ``10**-scale`` as ``bigint`` (a NaN, infinity or NULL gives
NULL and is skipped), summed exactly as integers inside the aggregation's
partial/final stages, and only then rounded half away from zero.  Integer
sums stay inside whole-stage codegen, unlike wide decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCALE = 2


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def units_sql(name: str, scale: int = DEFAULT_SCALE) -> str:
    """SQL text of :func:`units` for a column name (built as one expression)."""
    c = _quoted(name)
    return (f"CASE WHEN isnan({c}) OR abs({c}) = double('inf') THEN NULL "
            f"ELSE try_cast(round({c} * {float(10 ** scale)!r}D) AS BIGINT) END")


def units(c: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Amount as whole ``10**-scale`` units; NULL for NULL, NaN or infinity."""
    factor = float(10 ** scale)
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.when(finite, F.round(c * F.lit(factor)).try_cast("bigint"))


def units_to_double(total_units: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Whole units back to a double amount (exactly rounded division)."""
    return total_units.cast("double") / F.lit(float(10 ** scale))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two integers, rounded half away from zero.

    Decimal division keeps the quotient exact enough for the rounding to be
    decided correctly; NULL when the denominator is zero or NULL.
    """
    q = numerator.cast("decimal(20,0)") / F.nullif(denominator, F.lit(0)).cast("decimal(20,0)")
    return F.round(q, 0).cast("bigint")


def exact_sum(c: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: exact sum of an amount column, as a double."""
    if isinstance(c, str):
        return F.expr(f"CAST(sum({units_sql(c, scale)}) AS DOUBLE) / {float(10 ** scale)!r}D")
    return units_to_double(F.sum(units(c, scale)), scale)


def exact_mean(c: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: exact mean rounded half away from zero to ``scale`` places.

    NULL, NaN and infinite values are left out of both the sum and the count.
    """
    if isinstance(c, str):
        u = units_sql(c, scale)
        ratio = (f"round(CAST(sum({u}) AS DECIMAL(20,0)) / "
                 f"CAST(nullif(count({u}), 0) AS DECIMAL(20,0)), 0)")
        return F.expr(f"CAST(CAST({ratio} AS BIGINT) AS DOUBLE) / {float(10 ** scale)!r}D")
    u = units(c, scale)
    return units_to_double(rounded_ratio(F.sum(u), F.count(u)), scale)


def mean_of_exact_sum(c: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: exact sum divided by the count of values, not rounded.

    Used for unweighted means of already rounded daily values.
    """
    if isinstance(c, str):
        u = units_sql(c, scale)
        return F.expr(f"(CAST(sum({u}) AS DOUBLE) / {float(10 ** scale)!r}D) / count({u})")
    u = units(c, scale)
    return units_to_double(F.sum(u), scale) / F.count(u)
