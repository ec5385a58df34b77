"""Calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(col: str | Column) -> Column:
    """The UTC calendar year of a timestamp as an int."""
    return F.year(utc_date(col)).cast("int")


def utc_year_start(year: int) -> Column:
    """The first instant of a UTC calendar year, as a timestamp literal."""
    return F.timestamp_micros(F.lit(_epoch_micros(year)))


def _epoch_micros(year: int) -> int:
    import datetime as _dt
    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc)
    return int(start.timestamp()) * 1_000_000
