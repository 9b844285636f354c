"""Time expressions on zone-less timestamps.

Durations in the billing logs count *boundaries crossed*, not elapsed time:
from 13:57:10.897 to 14:06:04.196 is 534 second boundaries although only
533.3 seconds pass. ``boundary_diff`` computes that from epoch microseconds
with floor division, which stays exact and inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)

# Microseconds per unit for boundary counting.
UNIT_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal.

    Built from its ISO text, so neither the Python process's nor the
    session's time zone shifts it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), col_(ts))


def floor_div(a: Column, size: int) -> Column:
    """Integer division by a positive constant, rounding toward minus infinity.

    ``a - pmod(a, size)`` is an exact multiple of ``size``, so the division is
    exact in double precision for any realistic epoch value.
    """
    return ((a - F.pmod(a, F.lit(size))) / F.lit(size)).cast("long")


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (negative if end < start)."""
    size = UNIT_MICROS[unit]
    return floor_div(epoch_micros(end), size) - floor_div(epoch_micros(start), size)


def trunc_minute(ts: Column | str) -> Column:
    """Cut a zone-less timestamp to the minute, independent of the session time zone."""
    micros = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(UNIT_MICROS["minute"])), col_(ts))


def end_of_day_minute(as_of: dt.datetime) -> dt.datetime:
    """23:59 on the calendar day of ``as_of``."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, 23, 59)


def format_minute(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp (seconds dropped)."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm")


def in_window(ts: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``lo <= ts < hi + 1 minute``: the load window rule on minute-precision bounds."""
    return (col_(ts) >= col_(lo)) & (col_(ts) < col_(hi) + F.expr("INTERVAL 1 MINUTE"))
