"""Time expressions with exact, zone-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def ceil_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded toward positive infinity.

    Computed from the exact microsecond difference with integer arithmetic, so
    60 s gives 1, 60.5 s gives 2 and negative spans round up toward zero.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    step = F.lit(MICROS_PER_MINUTE)
    remainder = F.pmod(micros, step)
    # The numerator is an exact multiple of a minute, so the division is exact.
    floor_minutes = ((micros - remainder) / step).cast("long")
    return floor_minutes + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def weekday_index(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)
