"""Reporting dates for time series. The number of dates depends on the settings, never on the data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after the month of ``day``."""
    return month_start(day, month_offset + 1) - ONE_DAY


def days(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]


def list_mondays(start: date, end: date) -> list[date]:
    return [day for day in days(start, end) if day.weekday() == 0]


def list_month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` through the month of ``end``."""
    return [day for day in days(month_start(start), end) if day.day == 1]


def list_month_ends(start: date, end: date) -> list[date]:
    return [day for day in days(start, end) if (day + ONE_DAY).day == 1]


def explode_dates(dates: Sequence[date]) -> Column:
    """Return a generator expression that explodes each row into one row per date."""
    return F.explode(F.lit(list(dates)).cast("array<date>"))
