"""Time parsing and zone-free time arithmetic.

Raw time columns are text ``YYYY-MM-DD HH:MM:SS`` (or ``YYYY-MM-DD``).  They
are parsed into ``timestamp_ntz`` so that no session time zone can shift them,
and every difference is computed from exact interval arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date, or a date and a time of day.  Anything else
# (empty text, words, ``N/A``, years alone, 'T' separators) is rejected
# before the cast, which itself rejects impossible dates such as Feb 30.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

EPOCH = "1970-01-01 00:00:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; unparsable values become null, value by value."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_unparsable(col: Column | str) -> Column:
    """True for present text that does not parse as a time."""
    c = _c(col)
    return c.isNotNull() & parse_timestamp(c).isNull()


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as a decimal; null if either is null."""
    return (_c(end) - _c(start)).cast("interval second").cast("decimal(24,6)")


def floor_days(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored: one hour early is -1."""
    return F.floor(seconds_between(end, start) / F.lit(86400)).cast("long")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double (negative when reversed)."""
    return seconds_between(end, start).cast("double") / F.lit(3600.0)


def date_key(ts: Column | str) -> Column:
    """Eight-character ``YYYYMMDD`` text key of a time; null stays null."""
    return F.date_format(_c(ts).cast("date"), "yyyyMMdd")


def month_text(ts: Column | str) -> Column:
    """``YYYY-MM`` of a time."""
    return F.date_format(_c(ts).cast("date"), "yyyy-MM")


def months_since_epoch(ts: Column | str) -> Column:
    """Calendar month number (year * 12 + month), for month offsets."""
    d = _c(ts).cast("date")
    return (F.year(d) * 12 + F.month(d) - 1).cast("long")


def to_instant(ts: Column | str) -> Column:
    """Map a zone-free time to the ``timestamp`` with the same UTC wall clock.

    Structured Streaming needs ``timestamp`` event times; this mapping keeps
    window boundaries on the zone-free clock whatever the session zone.
    """
    micros = (seconds_between(ts, F.lit(EPOCH).cast("timestamp_ntz")) * 1000000).cast("long")
    return F.timestamp_micros(micros)


def from_instant(ts: Column | str) -> Column:
    """Inverse of :func:`to_instant`."""
    secs = (F.unix_micros(_c(ts)) / F.lit(1000000)).cast("decimal(24,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
