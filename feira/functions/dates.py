"""Calendar rules as Column expressions.

All of them work on dates or zone-less timestamps, so they give the same
answer in every session time zone.  Day differences count calendar-date
boundaries, not elapsed hours: 23:00 to 01:00 the next day is one day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(_col(ts))


def day_diff(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(to_day(later), to_day(earlier))


def delivery_days(purchased: ColumnOrName, delivered: ColumnOrName) -> Column:
    """Days from purchase to delivery; NULL while undelivered."""
    return day_diff(delivered, purchased)


def delay_days(estimated: ColumnOrName, delivered: ColumnOrName) -> Column:
    """Signed days of delay against the estimate; positive means late."""
    return day_diff(delivered, estimated)


def sales_week_end(day: ColumnOrName) -> Column:
    """Friday that closes the sales week of ``day``.

    The day plus 6 minus its weekday (Sunday 1 .. Saturday 7): Sunday to
    Friday map forward to that Friday, Saturday maps back one day.
    """
    d = to_day(day)
    return F.date_add(d, F.lit(6) - F.dayofweek(d))


def month_end(day: ColumnOrName) -> Column:
    """Last day of the month of ``day``."""
    return F.last_day(to_day(day))


def week_start(day: ColumnOrName) -> Column:
    """Sunday that opens the Sunday-to-Saturday calendar week."""
    d = to_day(day)
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def week_end(day: ColumnOrName) -> Column:
    """Saturday that closes the Sunday-to-Saturday calendar week."""
    return F.date_add(week_start(day), 6)


def week_of_year(day: ColumnOrName) -> Column:
    """Sunday-based week number, 0 to 53 (days before the first Sunday are week 0)."""
    d = to_day(day)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def iso_week_start(day: ColumnOrName) -> Column:
    """Monday that opens the ISO week."""
    return F.trunc(to_day(day), "week").cast("date")


def iso_week_end(day: ColumnOrName) -> Column:
    """Sunday that closes the ISO week."""
    return F.date_add(iso_week_start(day), 6)


def iso_year_week(day: ColumnOrName) -> Column:
    """ISO week label such as ``2018-W05``."""
    d = to_day(day)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), d),
                           F.weekofyear(d))


def quarter_end(day: ColumnOrName) -> Column:
    """Last day of the quarter of ``day``."""
    return F.last_day(F.add_months(F.trunc(to_day(day), "quarter"), 2))
