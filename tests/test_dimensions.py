"""The calendar dimension on leap days, year ends and its key."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from feira.plans.dimensions import date_dimension


def test_calendar_rows_and_columns(spark):
    cal = date_dimension(spark)
    assert cal.count() == 973
    assert len(cal.columns) == 38
    assert cal.agg(F.min("date_day"), F.max("date_day")).first() == (
        dt.date(2016, 1, 1), dt.date(2018, 8, 30))


def test_calendar_values(spark):
    cal = date_dimension(spark, "2016-02-28", "2017-01-03")
    rows = {r.date_day: r for r in cal.collect()}
    leap = rows[dt.date(2016, 2, 29)]
    assert leap.day_of_week == 2 and leap.day_of_week_iso == 1          # a Monday
    assert leap.day_of_week_name == "Monday" and leap.day_of_week_name_short == "Mon"
    assert leap.prior_year_date_day == dt.date(2015, 2, 28)
    assert leap.prior_year_over_year_date_day == dt.date(2015, 3, 2)
    assert leap.week_start_date == dt.date(2016, 2, 28)
    assert leap.week_end_date == dt.date(2016, 3, 5)
    assert leap.iso_week_start_date == dt.date(2016, 2, 29)
    assert leap.month_end_date == dt.date(2016, 2, 29)
    assert leap.quarter_end_date == dt.date(2016, 3, 31)
    assert leap.date_id == hashlib.md5(b"2016-02-29").hexdigest()
    new_year = rows[dt.date(2017, 1, 1)]                                   # a Sunday
    assert new_year.week_start_date == dt.date(2017, 1, 1)
    assert new_year.iso_week_of_year == 52 and new_year.iso_year_week == "2016-W52"
    assert new_year.week_of_year == 1
    eve = rows[dt.date(2016, 12, 31)]                                      # a Saturday
    assert eve.week_end_date == dt.date(2016, 12, 31)
    assert eve.year_end_date == dt.date(2016, 12, 31)
    assert rows[dt.date(2016, 2, 28)].week_of_year == 9                    # as strftime %U
