"""Calendar parts of zone-less timestamps.

All results come from built-in expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from 0001-01-01 (ordinal 1) to 1970-01-01 (ordinal 719163).
_ORDINAL_OF_EPOCH = 719163


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def weekday_monday0(ts: str | Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(_c(ts))


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number (2016-01-01 falls in week 53)."""
    return F.weekofyear(_c(ts))


def date_ordinal(ts: str | Column) -> Column:
    """Day number with 0001-01-01 = 1."""
    return (F.unix_date(F.to_date(_c(ts))) + F.lit(_ORDINAL_OF_EPOCH)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """Start of the hour holding ``ts``, still zone-less."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def day_start(ts: str | Column) -> Column:
    return F.date_trunc("day", _c(ts)).cast("timestamp_ntz")


def is_whole_hour(ts: str | Column) -> Column:
    """True when minute, second and fraction are all zero."""
    c = _c(ts)
    return c == hour_start(c)


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    c = _c(ts)
    return {
        "hour": F.hour(c),
        "weekday": F.weekday(c),
        "day": F.dayofmonth(c),
        "month": F.month(c),
        "iso_week": F.weekofyear(c),
        "ordinal": date_ordinal(c),
    }
