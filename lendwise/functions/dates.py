"""Calendar months of timestamps, in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def utc_month(instant: Column) -> Column:
    """The first day of the month."""
    return F.trunc(utc_date(instant), "month")


def month_number(instant: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    day = utc_date(instant)
    return (F.year(day) * 12 + F.month(day)).cast("long")
