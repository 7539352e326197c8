"""Calendar fields of epoch-second columns, always in UTC.

Each one goes through `date_from_unix_date(floor(ts / 86400))`, which does not
depend on the session time zone, unlike `year(timestamp_seconds(ts))`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.parsing import _col

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL when the day number is out of range."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).try_cast("int"))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of epoch seconds, as int."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of epoch seconds written `YYYY-MM`."""
    d = utc_date(ts)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def utc_weekday(ts: Column | str) -> Column:
    """UTC day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day 0-23."""
    return F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_week_start(ts: Column | str) -> Column:
    """Date of the Monday that starts the UTC week of epoch seconds."""
    d = utc_date(ts)
    return F.date_sub(d, F.weekday(d))
