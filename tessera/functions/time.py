"""Calendar buckets computed from epoch microseconds.

Working from ``unix_micros`` keeps every bucket in UTC whatever the session time
zone is, and keeps the arithmetic in plain integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _bucket(ts: Column, micros: int) -> Column:
    """Number of the bucket of ``micros`` microseconds that holds a timestamp, counted from 1970."""
    since = F.unix_micros(ts)
    return F.call_function("div", since - F.pmod(since, F.lit(micros)), F.lit(micros))


def _unix_day(ts: Column) -> Column:
    return _bucket(ts, _MICROS_PER_DAY).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_unix_day(ts))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return F.timestamp_micros(_bucket(ts, _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR))


def iso_week_start(ts: Column) -> Column:
    """Monday (UTC date) that starts the ISO week containing a timestamp.

    Day 0 of the Unix calendar, 1970-01-01, was a Thursday, so a day number d lies
    ``pmod(d + 3, 7)`` days after its Monday.
    """
    day = _unix_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))
