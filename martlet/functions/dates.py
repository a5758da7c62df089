"""Date keys, calendar-day differences and the "not reached" sentinel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stage that has not happened is keyed 1900-01-01 / 19000101 in the mart.
SENTINEL_DATE = dt.date(1900, 1, 1)
SENTINEL_KEY = 19000101


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def date_key(value: Column | str) -> Column:
    """``yyyymmdd`` integer of a date or timestamp; NULL stays NULL."""
    d = F.to_date(as_column(value))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_sentinel(value: Column | str) -> Column:
    """``yyyymmdd`` of a date or timestamp, 19000101 when it is NULL."""
    return F.coalesce(date_key(value), F.lit(SENTINEL_KEY))


def date_or_sentinel(value: Column | str) -> Column:
    """The calendar date of a timestamp, 1900-01-01 when it is NULL."""
    return F.coalesce(F.to_date(as_column(value)), F.lit(SENTINEL_DATE))


def key_to_date(key: Column | str) -> Column:
    """The date that a ``yyyymmdd`` key stands for."""
    k = as_column(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def key_year(key: Column | str) -> Column:
    return F.floor(as_column(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    return (F.floor(as_column(key) / 100) % 100).cast("int")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed number of calendar-day boundaries from ``start`` to ``end``.

    Times of day are dropped first, so 23:50 to 00:10 the next day is one day.
    """
    return F.datediff(F.to_date(as_column(end)), F.to_date(as_column(start)))


def midnight(day: Column | str) -> Column:
    """A date as a timestamp at 00:00:00."""
    return as_column(day).cast("timestamp_ntz")


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone as a literal (the run's ``as_of``)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def real_key(key: Column | str) -> Column:
    """True when a date key stands for a real day rather than the sentinel."""
    return as_column(key) != F.lit(SENTINEL_KEY)
