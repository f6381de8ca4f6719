"""Epoch-second arithmetic that gives the same UTC day in any session time zone.

``date_format(timestamp_seconds(t))`` depends on the session time zone; plain
integer arithmetic on epoch seconds does not, so days are computed as
``floor(t / 86400)`` days after 1970-01-01.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
_EPOCH = _dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds; negative times fall before 1970.

    A time too far off to be a date, such as one in microseconds, gives null.
    """
    t = _col(epoch_seconds)
    return F.date_from_unix_date(F.floor(t / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def month_of_date(date: Column | str) -> Column:
    """'yyyy-MM' text of a date column."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_month(epoch_seconds: Column | str) -> Column:
    """'yyyy-MM' of the UTC day of epoch seconds."""
    return month_of_date(utc_day(epoch_seconds))


def day_start_epoch(day: _dt.date | str) -> int:
    """Epoch seconds of 00:00:00 UTC on a date ('yyyy-MM-dd' or date)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _EPOCH).days * SECONDS_PER_DAY


def month_range_epochs(start_month: str, end_month: str) -> tuple[int, int]:
    """Half-open epoch range [first second of start, first second after end)."""
    lo = day_start_epoch(_dt.date.fromisoformat(start_month + "-01"))
    y, m = (int(p) for p in end_month.split("-"))
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    hi = day_start_epoch(_dt.date(y, m, 1))
    return lo, hi


def date_range_epochs(start: str | _dt.date, end: str | _dt.date) -> tuple[int, int]:
    """Half-open epoch range covering inclusive dates start..end."""
    return day_start_epoch(start), day_start_epoch(end) + SECONDS_PER_DAY
