"""Wall-clock time handling.

Trip times are wall-clock readings from the meter with no zone attached, so
everything here works on ``timestamp_ntz`` and never consults the session
time zone.  Elapsed seconds are computed from whole-second readings of each
endpoint, which keeps a trip from 12:00:00.9 to 12:01:00.1 at 60 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form: date, a space or 'T', time, and an optional fraction of
# at most six digits.  Anything else (US-style dates, 'n/a', sentences) is
# unparsable and reads as NULL.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_wall_clock(text: Column) -> Column:
    """Parse trip time text into ``timestamp_ntz``; NULL when unparsable.

    The pattern check runs first so that only the one accepted form reaches
    the cast, and ``try_cast`` turns impossible dates such as
    ``0000-00-00 00:00:00`` or February 30th into NULL instead of failing.
    """
    s = strip_blank(text)
    return F.when(s.rlike(TIME_TEXT_PATTERN), s.try_cast("timestamp_ntz"))


def to_wall_clock(c: Column, data_type: str) -> Column:
    """Bring a raw time column of any stored type to ``timestamp_ntz``."""
    if data_type == "timestamp_ntz":
        return c
    if data_type == "string":
        return parse_wall_clock(c)
    # Zoned timestamps and dates: read them as the session's wall clock.
    return c.try_cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time, fraction dropped."""
    return (ts - F.expr(_EPOCH_NTZ)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time that is not before it."""
    fraction = F.date_part(F.lit("SECOND"), ts) % 1
    return epoch_seconds(ts) * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def after_epoch_hours(hours: Column) -> Column:
    """Wall-clock time that many hours after 1970-01-01."""
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(hours=hours.cast("int"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, each cut to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_from_seconds(seconds: Column) -> Column:
    """Seconds as minutes, rounded half away from zero to two places."""
    return F.round(seconds / F.lit(60.0), 2)


def pickup_date(ts: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return ts.cast("date")


def iso_weekday(ts: Column) -> Column:
    """ISO day of week: 1 is Monday, 7 is Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
