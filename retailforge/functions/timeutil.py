"""Time helpers for UTC wall-clock stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def millis_floor(value: str | dt.datetime) -> dt.datetime:
    """Cut (not round) a time to whole milliseconds."""
    t = as_datetime(value)
    return t.replace(microsecond=t.microsecond - t.microsecond % 1000)


def stamp_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal of ``value`` cut to whole milliseconds."""
    t = millis_floor(value)
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def now_stamp() -> Column:
    """The query's current time as a millisecond timestamp_ntz (session zone UTC)."""
    return F.date_trunc("MILLISECOND", F.localtimestamp()).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
