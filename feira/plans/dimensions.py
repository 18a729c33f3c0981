"""Calendar and state dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.labels import surrogate_key

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-08-31"  # exclusive


def _week_columns(d, prefix: str = "") -> list:
    return [
        dates.week_start(d).alias(f"{prefix}week_start_date"),
        dates.week_end(d).alias(f"{prefix}week_end_date"),
    ]


def date_dimension(spark: SparkSession, start: str = CALENDAR_START,
                   end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive).

    37 calendar attributes plus ``date_id``, the MD5 key of the day written
    'YYYY-MM-DD'.  Sunday-based weeks run Sunday to Saturday; ISO weeks
    Monday to Sunday.  The prior year's day is the same date a year earlier;
    the prior year-over-year day is 364 days earlier (same weekday), and the
    prior-year week fields are taken from that day.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    d = F.col("date_day")
    py = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    base = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_day"))
    return base.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        *_week_columns(d),
        *_week_columns(yoy, "prior_year_"),
        dates.week_of_year(d).alias("week_of_year"),
        dates.iso_week_start(d).alias("iso_week_start_date"),
        dates.iso_week_end(d).alias("iso_week_end_date"),
        dates.iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        dates.iso_week_end(yoy).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        dates.iso_year_week(d).alias("iso_year_week"),
        dates.week_of_year(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        dates.quarter_end(d).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
        surrogate_key(d).alias("date_id"),
    )


def state_dimension(states: DataFrame) -> DataFrame:
    """The state lookup as a dimension: state, ISO code and region, unchanged."""
    return states.select("state", "iso_code", "region")
