"""Arithmetic on timezone-naive timestamps.

Spark's ``lit``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.schemas import DATE, TIME

DAILY_RUN_HOUR = 6
DAYS_PER_HISTORY_MONTH = 30
SECONDS_PER_DAY = 86_400


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a timezone-naive timestamp literal."""
    if timestamp is not None and timestamp.tzinfo is not None:
        raise ValueError(f"times have no zone here, but got {timestamp.isoformat()}")
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast(TIME)


def day_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return timestamp.cast(DATE).cast(TIME)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(timestamp.cast(DATE), "month")


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract a number of days, preserving the time of day."""
    return timestamp - F.make_dt_interval(F.lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def scheduled_time(delivery_date: date) -> datetime:
    """Return the scheduled start of the daily run for a delivery date."""
    return datetime.combine(delivery_date, time(DAILY_RUN_HOUR))


def scheduled_time_column(delivery_date: Column) -> Column:
    """Compute ``scheduled_time`` for a column of delivery dates."""
    return day_start(delivery_date) + F.make_dt_interval(hours=F.lit(DAILY_RUN_HOUR))


def history_timestamp(end_date: Column, months: int, fraction: Column) -> Column:
    """Map a ``fraction`` in [0, 1) to a whole-second timestamp within a history window.

    The window spans ``months`` times 30 days and ends at midnight at the start of ``end_date``.
    Both bounds are inclusive.
    """
    days = DAYS_PER_HISTORY_MONTH * months
    offset = F.floor(fraction * (days * SECONDS_PER_DAY + 1))
    return subtract_days(day_start(end_date), days) + offset.cast("interval second")


def history_fraction(end_date: Column, months: int, timestamp: Column) -> Column:
    """Return the relative position of a ``history_timestamp`` within its window, in [0, 1)."""
    days = DAYS_PER_HISTORY_MONTH * months
    elapsed = timestamp - subtract_days(day_start(end_date), days)
    return elapsed.cast("interval second").cast("long") / (days * SECONDS_PER_DAY + 1)
