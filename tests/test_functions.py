"""Column expressions on edge cases, and properties of the exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feira.functions import dates, labels, numbers
from feira.operators.dedupe import first_per_key


def test_score_parsing(spark):
    raw = ["5", " 5", "+4", "4.0", "0", "6", "x", "five", "N/A", "", None, "-1", "99999999999"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.s for r in df.select(labels.score_value("raw").alias("s")).collect()]
    assert got == [5, 5, 4, None, 0, 6, None, None, None, None, None, -1, None]


def test_score_labels(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 0, 6, None]], "s int")
    got = [r.l for r in df.select(labels.score_label("s").alias("l")).collect()]
    assert got == ["Very Dissatisfied", "Dissatisfied", "Neutral", "Satisfied",
                   "Very Satisfied", "no review", "no review", "no review"]


def test_delay_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 7, 8, None]], "d int")
    got = [r.b for r in df.select(labels.delay_bucket("d").alias("b")).collect()]
    assert got == ["ahead of time delivery", "ahead of time delivery", "delay 1-6 days",
                   "delay 1-6 days", "delay >= 7 days", "delay >= 7 days"]


def test_week_rules(spark):
    days = [dt.date(2018, 3, 25) + dt.timedelta(days=i) for i in range(7)]   # Sunday..Saturday
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(dates.sales_week_end("d").alias("f"), dates.week_end("d").alias("s"),
                     dates.week_start("d").alias("w")).collect()
    assert [r.f for r in rows] == [dt.date(2018, 3, 30)] * 6 + [dt.date(2018, 3, 30)]
    assert {r.s for r in rows} == {dt.date(2018, 3, 31)}
    assert {r.w for r in rows} == {dt.date(2018, 3, 25)}


def test_day_difference_counts_date_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 4, 15, 23), dt.datetime(2018, 4, 16, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(dates.day_diff("b", "a")).first()[0] == 1


def test_prefix_keeps_null_and_case(spark):
    df = spark.createDataFrame([("SP",), ("sp ",), (None,)], "s string")
    assert [r[0] for r in df.select(labels.prefix_code("s")).collect()] == ["BR-SP", "BR-sp ", None]


def _half_away(s: int, n: int) -> float:
    return float((Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**7)),
                min_size=1, max_size=20))
def test_int_mean_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r.m for r in df.select(numbers.int_mean("s", "n").alias("m")).collect()]
    want = [_half_away(s, n) if n > 0 else None for s, n in pairs]
    assert got == want


def test_first_per_key_is_order_free(spark):
    rows = [("k", 3, "a"), ("k", None, "b"), ("k", 1, "z"), ("k", 1, "c"), (None, 2, "n"),
            (None, None, "m")]
    df = spark.createDataFrame(rows, "k string, o int, p string")
    one = first_per_key(df, ["k"], ["o"]).collect()
    two = first_per_key(df.repartition(4, F.rand(3)), ["k"], ["o"]).collect()
    assert sorted(one, key=str) == sorted(two, key=str)
    assert {r.k: (r.o, r.p) for r in one} == {"k": (1, "c"), None: (2, "n")}
    desc = first_per_key(df, ["k"], ["o"], descending=True).collect()
    assert {r.k: (r.o, r.p) for r in desc} == {"k": (3, "a"), None: (2, "n")}
