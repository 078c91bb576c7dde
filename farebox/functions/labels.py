"""Display text for report values.

``format_number`` rounds the exact binary value half to even, the same way
Python's ``format`` does, so report text agrees with a pandas rendering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "N/A"


def hour_label(hour: Column) -> Column:
    """0 -> '12 AM', 13 -> '1 PM'."""
    twelve = ((hour + 11) % 12 + 1).cast("string")
    return F.concat(twelve, F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def date_label(year: Column, month: Column, day: Column) -> Column:
    """Zero-padded ISO date text, as '2025-01-05'."""
    return F.format_string("%04d-%02d-%02d", year, month, day)


def zone_label(zone: Column) -> Column:
    """'Zone 161', or 'Zone Unknown' for a NULL zone."""
    return F.concat(F.lit("Zone "), F.coalesce(zone.cast("string"), F.lit("Unknown")))


def count_text(n: Column) -> Column:
    """Whole number with thousands separators: '1,234,567'."""
    return F.format_number(n, 0)


def currency_text(x: Column) -> Column:
    """Dollars with separators and two decimals: '$1,024.50', '$-5.00'."""
    return F.concat(F.lit("$"), F.format_number(x, 2))


def plain_currency_text(x: Column) -> Column:
    """Dollars with two decimals and no separators: '$1024.50'."""
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(x, 2), ",", ""))


def minutes_text(x: Column) -> Column:
    """Minutes with one decimal: '31.5 min'."""
    return F.concat(F.format_number(x, 1), F.lit(" min"))


def or_no_data(text: Column, has_data: Column) -> Column:
    """Replace text with 'N/A' when there is no data behind it."""
    return F.when(has_data, text).otherwise(F.lit(NO_DATA))
