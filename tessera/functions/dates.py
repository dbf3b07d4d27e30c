"""Column builders for dates held as integers, timestamps and month buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, col


def _plausible_yyyymmdd(c: Column) -> Column:
    # Exactly eight digits and above zero.
    return c.between(10000000, 99999999)


def int_to_date(c: ColumnOrName) -> Column:
    """Convert a ``YYYYMMDD`` integer to a date.

    NULL when the value is NULL, at most 0, not exactly eight digits, or not a
    real calendar date (``20230231``); a bad value never stops a load.
    """
    c = col(c)
    return F.when(
        _plausible_yyyymmdd(c), F.try_to_date(c.cast("string"), "yyyyMMdd")
    ).cast("date")


def int_to_date_strict(c: ColumnOrName) -> Column:
    """As ``int_to_date`` but an eight-digit impossible date raises an error.

    Reproduces loads that abort on values such as ``20230231``; values that
    are not eight positive digits still give NULL.
    """
    c = col(c)
    return F.when(_plausible_yyyymmdd(c), F.to_date(c.cast("string"), "yyyyMMdd")).cast("date")


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return col(c).cast("date")


def null_after(c: ColumnOrName, limit: dt.datetime | dt.date) -> Column:
    """NULL when the date is later than ``limit``; earlier dates stay."""
    c = col(c)
    return F.when(c.cast("timestamp_ntz") <= F.lit(limit).cast("timestamp_ntz"), c)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month").cast("date")


def whole_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole years completed from ``start`` to ``end`` (an age)."""
    start, end = col(start), col(end)
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months between two month-start dates."""
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
