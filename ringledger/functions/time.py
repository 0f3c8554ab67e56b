"""Time conversions.  Buckets follow the session time zone, which the jobs
pin to UTC (:func:`ringledger.session.prepare`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, dropping sub-millisecond digits."""
    return F.unix_millis(col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def millis_to_timestamp(ms: str | Column) -> Column:
    """Timestamp from epoch milliseconds, whatever their size; NULL stays NULL."""
    return F.timestamp_millis(col(ms))


def elapsed_millis(start: str | Column, end: str | Column) -> Column:
    """Signed milliseconds from ``start`` to ``end``, each first truncated to
    the whole millisecond; NULL if either is NULL."""
    return epoch_millis(end) - epoch_millis(start)


def utc_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def utc_hour(ts: str | Column) -> Column:
    return F.hour(col(ts))


def month_start(ts_or_date: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(ts_or_date)), "month")


def week_start(ts_or_date: str | Column) -> Column:
    """The Monday on or before the date, as a date."""
    return F.trunc(F.to_date(col(ts_or_date)), "week")


def hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the hour."""
    return F.date_trunc("hour", col(ts))


def look_back_start(as_of: str, days: int) -> Column:
    """Midnight (UTC) of ``as_of`` minus ``days`` days, as a timestamp literal.

    Used as ``initiation_timestamp >= look_back_start(...)`` with no upper
    bound, so rows after ``as_of`` stay.  Comparing the bare column keeps the
    filter pushable to the Parquet scan.
    """
    return F.to_timestamp(F.date_sub(F.lit(as_of).cast("date"), days))
