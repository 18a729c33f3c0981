"""Rollup, window, top-k and median edge cases on small made-up lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feira.operators.aggregates import exact_median_by
from feira.plans import sales

LINE_SCHEMA = ("week_end_date date, product_category_name string, seller_id string, "
               "customer_id string, delivery_time_in_days int, order_id string, "
               "order_item_id int, freight_value double, total_price double")


def friday(n: int) -> dt.date:
    return dt.date(2018, 1, 5) + dt.timedelta(days=7 * n)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_empty_input_gives_empty_rollup(spark):
    assert sales.rollup_from_lines(lines(spark, [])).count() == 0
    assert sales.rollup_from_lines(lines(spark, []), zero_filled=True).count() == 0


def test_one_week_category_null_seller_and_empty_month(spark):
    rows = [
        (friday(0), "solo", "s1", "c1", 2, "o1", 1, 1.0, 11.0),
        (friday(0), "wide", None, "c2", 4, "o2", 1, 2.0, 22.0),    # a line without seller
        (friday(9), "wide", "s2", "c3", None, "o3", 2, 3.0, 33.0),  # nine weeks later
    ]
    out = sales.rollup_from_lines(lines(spark, rows)).collect()
    weekly_solo = [r for r in out if r.category == "solo" and r.frequency == "WEEKLY"]
    assert len(weekly_solo) == 2                     # category row and its seller row
    wide_weeks = sorted(r.period_end_date for r in out if r.category == "wide"
                        and r.seller == "All" and r.frequency == "WEEKLY")
    assert wide_weeks == [friday(i) for i in range(10)]
    sellers = {r.seller for r in out if r.category == "wide"}
    assert sellers == {"All", "s2"}                  # no group for the NULL seller
    feb = [r for r in out if r.category == "wide" and r.frequency == "MONTHLY"
           and r.period_end_date == dt.date(2018, 2, 28)]
    assert len(feb) == 1 and feb[0].number_of_orders == 0 and feb[0].total_value is None
    zero = sales.rollup_from_lines(lines(spark, rows), zero_filled=True).where(
        (F.col("category") == "wide") & (F.col("frequency") == "MONTHLY") &
        (F.col("period_end_date") == dt.date(2018, 2, 28))).first()
    assert zero.total_value == 0.0 and zero.average_delivery_time_in_days == 0.0


def test_forward_fill_overwrites_real_zero_and_keeps_leading_gap(spark):
    rows = [
        (friday(2), "c", "s", "x", 1, "o1", 1, 0.0, 0.0),           # a real zero sale
        (friday(6), "c", "s", "x", 1, "o2", 1, 1.0, 10.0),
        (friday(10), "c", "s", "x", 1, "o3", 1, 1.0, 0.0),          # zero again
    ]
    filled = sales.monthly_forward_filled(lines(spark, rows)).where(
        F.col("category") == "c").orderBy("period_end_date").collect()
    assert [r.total_value for r in filled] == [0.0, 10.0, 0.0]
    assert [r.total_value_filled for r in filled] == [None, 10.0, 10.0]


def test_top_twenty_breaks_ties_by_name(spark):
    rows = [(friday(0), f"cat{i:02d}", "s", "x", 1, f"o{i}", 1, 0.0, 5.0) for i in range(22)]
    kept = {r.category for r in sales.top_category_trend(lines(spark, rows)).collect()}
    assert kept == {f"cat{i:02d}" for i in range(20)}


def test_even_sized_median_takes_lower_middle(spark):
    df = spark.createDataFrame([("k", v) for v in (1, 2, 9, 10)] + [("k", None), ("z", None)],
                               "k string, v int")
    got = {r.k: (r.n, r.m) for r in exact_median_by(df, ["k"], "v", "m", "n").collect()}
    assert got == {"k": (5, 2), "z": (1, None)}
