"""Time-series shaping: spans, week spines, gap rows, frequencies, windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.dates import month_end


def series_span(df: DataFrame, keys: Sequence[str], date: str,
                first: str = "first_week", last: str = "last_week") -> DataFrame:
    """First and last date per key."""
    return df.groupBy(*keys).agg(F.min(date).alias(first), F.max(date).alias(last))


def date_spine(spans: DataFrame, keys: Sequence[str], out: str, step_days: int = 7,
               first: str = "first_week", last: str = "last_week") -> DataFrame:
    """Every date from each key's first to last date, inclusive, ``step_days`` apart.

    ``spans`` holds one row per key (see :func:`series_span`), so the spine is
    keys x periods: tiny next to the facts it is joined with.
    """
    step = F.expr(f"INTERVAL {int(step_days)} DAYS")
    return spans.select(*keys, first, last,
                        F.explode(F.sequence(F.col(first), F.col(last), step)).alias(out))


def gap_keys(spine: DataFrame, present: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spine rows with no row in ``present`` (a left anti join on ``keys``)."""
    return spine.join(present.select(*keys).distinct(), list(keys), "left_anti")


def expand_frequencies(df: DataFrame, week: str, period: str = "period_end_date",
                       frequency: str = "frequency",
                       frequencies: Sequence[str] = ("WEEKLY", "MONTHLY")) -> DataFrame:
    """Emit each row once per frequency with the matching period end.

    WEEKLY keeps the week's own end date; MONTHLY is the last day of that
    week-end date's month.  One generator call, no self-union.
    """
    ends = {"WEEKLY": F.col(week), "MONTHLY": month_end(week)}
    pairs = F.array(*[F.struct(F.lit(f).alias(frequency), ends[f].alias(period))
                      for f in frequencies])
    rest = [c for c in df.columns if c != week]
    return df.select(*rest, F.inline(pairs))


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, value: str,
                 out: str) -> DataFrame:
    """Carry the last non-NULL, non-zero ``value`` forward within each key.

    Zeros are treated as missing and overwritten like gaps; rows before the
    first real value stay NULL.
    """
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.last(F.nullif(F.col(value), F.lit(0)), ignorenulls=True).over(w))


def rolling_mean(df: DataFrame, keys: Sequence[str], date: str, value: str, out: str,
                 days: int = 22, places: int | None = 2) -> DataFrame:
    """Mean of ``value`` over rows dated from ``days`` before up to this row, inclusive.

    A range frame on the day number, so missing dates shorten the window
    instead of shifting it.  NULLs are ignored; zeros count.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
         .rangeBetween(-int(days), 0))
    mean = F.avg(F.col(value).cast("decimal(38,2)")).over(w)
    result: Column = F.round(mean, places) if places is not None else mean
    return df.withColumn(out, result.cast("double"))
