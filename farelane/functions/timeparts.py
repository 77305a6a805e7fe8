"""Hour-of-day, hour bands and durations on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp as int, across all dates."""
    return F.hour(_col(ts)).cast("int")


def hour_band(ts: Column | str, start: int, end: int) -> Column:
    """True when the hour h of ``ts`` lies in the half-open band [start, end).

    When ``start > end`` the band wraps midnight: ``h >= start or h < end``,
    so the night band 23-7 is ``hour_band(ts, 23, 7)``.
    """
    h = F.hour(_col(ts))
    if start <= end:
        return (h >= start) & (h < end)
    return (h >= start) | (h < end)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) of two wall-clock timestamps in whole microseconds.

    The difference of two ``timestamp_ntz`` values is an interval that no time
    zone has a part in; ``timestamp_diff`` would convert both to instants of
    the session's zone first and be an hour off across a clock change.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes as a double; wall clock, may be zero or negative.

    Daylight-saving changes of the session time zone do not shift it.
    """
    return micros_between(start, end) / F.lit(60_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, wall clock."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


# The epoch as a wall-clock timestamp.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock timestamp_ntz as the instant with the same reading in UTC (a ``timestamp``).

    Event-time watermarks need ``timestamp`` columns; this conversion does
    not depend on the session time zone, so it never shifts across clock
    changes.
    """
    return F.timestamp_micros(micros_between(F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """The inverse of ``wall_clock_instant``: a ``timestamp`` read in UTC, as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
