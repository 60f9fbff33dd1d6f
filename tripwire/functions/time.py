"""Time expressions over ``timestamp_ntz`` columns holding UTC wall-clock values.

All of them work on the fields of the wall clock, so they never depend on the
session time zone or its clock changes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock."""
    t = col(c)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def elapsed_micros(prev: str | Column, cur: str | Column) -> Column:
    """Microseconds from one time to another."""
    return epoch_micros(cur) - epoch_micros(prev)


def micros(delta: timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def plus(c: str | Column, delta: timedelta) -> Column:
    return col(c) + F.lit(delta)


def month_gap(prev: str | Column, cur: str | Column) -> Column:
    """Calendar months between two times: 12 * year difference + month difference."""
    p, c = col(prev), col(cur)
    return ((F.year(c) - F.year(p)) * 12 + F.month(c) - F.month(p)).cast("bigint")


def hour_boundary_gap(prev: str | Column, cur: str | Column) -> Column:
    """Hour boundaries crossed between two times (10:59 -> 10:00 next day is 24)."""
    p, c = col(prev), col(cur)
    return (F.datediff(F.to_date(c), F.to_date(p)) * 24 + F.hour(c) - F.hour(p)).cast("bigint")


def elapsed_whole_hours(prev: str | Column, cur: str | Column) -> Column:
    """Whole hours elapsed between two times (10:59 -> 10:00 next day is 23)."""
    return (elapsed_micros(prev, cur) / 3.6e9).cast("bigint")


def elapsed_seconds(prev: str | Column, cur: str | Column) -> Column:
    """Elapsed time in seconds as a double, to the microsecond."""
    return elapsed_micros(prev, cur).cast("double") / 1e6


def elapsed_minutes(prev: str | Column, cur: str | Column) -> Column:
    return elapsed_micros(prev, cur).cast("double") / 6e7


def elapsed_hours(prev: str | Column, cur: str | Column) -> Column:
    return elapsed_micros(prev, cur).cast("double") / 3.6e9


def month_start(c: str | Column) -> Column:
    """First day of the value's calendar month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")
