"""A five-order example worked out by hand, covering the calendar rules,
payment fan-out, gap weeks, zero filling, windows and the review reports.

All rows are made up for the test.  Dates are in 2018.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from feira.operators.timeseries import forward_fill
from feira.plans import checks, dimensions, reviews, sales, staging
from feira.sources.schemas import RAW_SCHEMAS


def ts(month, day, hour=0):
    return dt.datetime(2018, month, day, hour)


def d(month, day):
    return dt.date(2018, month, day)


@pytest.fixture(scope="module")
def tables(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    orders = frame("shop_orders", [
        ("o1", "c1", "delivered", ts(3, 31, 10), None, None, ts(4, 3, 9), ts(4, 3)),
        ("o2", "c2", "delivered", ts(4, 15, 23), None, None, ts(4, 16, 1), ts(4, 9)),
        ("o3", "c3", "delivered", ts(4, 29, 12), None, None, None, ts(5, 10)),
        ("o4", "c4", "canceled", ts(4, 10, 12), None, None, None, ts(4, 20)),
        ("o5", "c5", "delivered", ts(4, 2, 8), None, None, ts(4, 12, 8), ts(4, 20)),
    ])
    items = frame("order_items", [
        ("o1", 1, "p1", "s1", None, 10.0, 1.0),
        ("o1", 2, "p1", "s1", None, 10.0, 1.0),
        ("o2", 1, "p1", "s2", None, 20.0, 2.0),
        ("o2", 2, "p2", "s2", None, 99.0, 9.0),
        ("o3", 1, "p1", "s1", None, 30.0, 3.0),
        ("o4", 1, "p1", "s1", None, 50.0, 5.0),
    ])
    payments = frame("order_payments", [
        ("o1", 1, "credit_card", 1, 15.0), ("o1", 2, "voucher", 1, 7.0),
        ("o2", 1, "boleto", 1, 131.0), ("o3", 1, "credit_card", 2, 33.0),
        ("o4", 1, "credit_card", 1, 55.0), ("o5", 1, "debit_card", 1, 10.0),
    ])
    products = frame("products", [("p1", "brinquedos", None, None, None, None, None, None, None),
                                  ("p2", None, None, None, None, None, None, None, None)])
    categories = frame("category_translation", [("brinquedos", "toys")])
    review_rows = frame("order_reviews", [
        ("r1", "o1", "5", None, None, ts(4, 5), ts(4, 6)),
        ("r1", "o1", "5", None, None, ts(4, 5), ts(4, 6)),
        ("r2", "o2", "2", None, None, ts(4, 20), ts(4, 21)),
        ("r3", "o2", "4", None, None, ts(4, 20), ts(4, 21)),
        ("r4", "o3", None, None, None, ts(5, 12), ts(5, 13)),
        ("r5", "o9", "1", None, None, ts(5, 12), ts(5, 13)),
    ])
    customers = frame("shop_customers", [
        ("c1", "u1", "01001", "city", "SP"), ("c2", "u2", "01002", "city", "SP"),
        ("c3", "u3", "20000", "city", "RJ"), ("c4", "u4", "01004", "city", "SP"),
        ("c5", "u5", "01005", "city", "SP"),
    ])
    states = frame("states", [("São Paulo", "BR-SP", "Southeast"),
                              ("Rio de Janeiro", "BR-RJ", "Southeast")])
    return dict(orders=orders, items=items, payments=payments, products=products,
                categories=categories, reviews=review_rows, customers=customers, states=states)


@pytest.fixture(scope="module")
def fact(tables):
    t = tables
    return sales.sales_fact(t["orders"], t["items"], t["payments"], t["products"],
                            t["categories"])


def test_fact_rows_and_calendar_rules(fact):
    rows = fact.collect()
    assert len(rows) == 6
    by_order = {r.order_id: r for r in rows}
    assert by_order["o1"].week_end_date == d(3, 30)        # Saturday maps back to Friday
    assert by_order["o2"].week_end_date == d(4, 20)
    assert by_order["o3"].week_end_date == d(5, 4)
    assert by_order["o2"].delivery_time_in_days == 1       # 23:00 to 01:00 is one day
    assert by_order["o3"].delivery_time_in_days is None


# (frequency, period end) -> (orders, mean days, inventory, freight, value, zero-filled mean)
EXPECTED = {
    ("WEEKLY", d(3, 30)): (2, 3.0, 3, 2.0, 22.0, 3.0),
    ("WEEKLY", d(4, 6)): (0, None, None, None, None, 0.0),
    ("WEEKLY", d(4, 13)): (0, None, None, None, None, 0.0),
    ("WEEKLY", d(4, 20)): (1, 1.0, 1, 2.0, 22.0, 1.0),
    ("WEEKLY", d(4, 27)): (0, None, None, None, None, 0.0),
    ("WEEKLY", d(5, 4)): (1, None, 1, 3.0, 33.0, 0.0),
    ("MONTHLY", d(3, 31)): (2, 3.0, 3, 2.0, 22.0, 3.0),
    ("MONTHLY", d(4, 30)): (1, 1.0, 1, 2.0, 22.0, 0.25),
    ("MONTHLY", d(5, 31)): (1, None, 1, 3.0, 33.0, 0.0),
}


def test_rollup_levels_gaps_and_measures(fact):
    rows = sales.sales_rollup(fact).collect()
    assert len(rows) == 24
    for category in ("toys", "All"):
        got = {(r.frequency, r.period_end_date): r for r in rows
               if r.category == category and r.seller == "All"}
        assert set(got) == set(EXPECTED)
        for key, (orders, mean, inv, freight, value, _) in EXPECTED.items():
            r = got[key]
            assert (r.number_of_orders, r.number_of_customers) == (orders, orders)
            assert (r.average_delivery_time_in_days, r.item_inventory) == (mean, inv)
            assert (r.total_transport_price, r.total_value) == (freight, value)
    sellers = sorted((r.frequency, r.period_end_date, r.seller) for r in rows
                     if r.seller != "All")
    assert sellers == [("MONTHLY", d(3, 31), "s1"), ("MONTHLY", d(4, 30), "s2"),
                       ("MONTHLY", d(5, 31), "s1"), ("WEEKLY", d(3, 30), "s1"),
                       ("WEEKLY", d(4, 20), "s2"), ("WEEKLY", d(5, 4), "s1")]


def test_zero_filled_rollup(fact):
    rows = sales.sales_rollup(fact, zero_filled=True).collect()
    assert len(rows) == 24
    got = {(r.frequency, r.period_end_date): r for r in rows
           if r.category == "toys" and r.seller == "All"}
    for key, (orders, _, inv, freight, value, zmean) in EXPECTED.items():
        r = got[key]
        assert r.number_of_orders == orders
        assert r.average_delivery_time_in_days == zmean
        assert (r.item_inventory, r.total_transport_price, r.total_value) == (
            inv or 0, freight or 0.0, value or 0.0)


def test_rolling_and_forward_fill(fact):
    rolled = {r.period_end_date: r.total_value_rolled for r in
              sales.weekly_rolling_value(sales.rollup_lines(fact)).where(F.col("category") == "toys").collect()}
    assert [rolled[k] for k in sorted(rolled)] == [22.0, 11.0, 7.33, 11.0, 5.5, 13.75]
    weekly = sales.sales_rollup(fact, zero_filled=True, levels=("category",),
                                frequencies=("WEEKLY",))
    filled = {r.period_end_date: r.f for r in forward_fill(
        weekly, ["category"], "period_end_date", "total_value", "f").collect()}
    assert [filled[k] for k in sorted(filled)] == [22.0, 22.0, 22.0, 22.0, 22.0, 33.0]


def test_category_spine(fact):
    spine = sales.category_week_spine(sales.rollup_lines(fact)).orderBy("week_end_date").collect()
    assert [r.is_interpolated for r in spine] == [False, True, True, False, True, False]
    assert {r.first_week for r in spine} == {d(3, 30)}


@pytest.fixture(scope="module")
def review_models(spark, tables):
    staged = checks.StagedModels(orders=staging.staged_orders(tables["orders"]),
                                 reviews=staging.staged_reviews(tables["reviews"]),
                                 customers=staging.staged_customers(tables["customers"]))
    fact = reviews.order_review_fact(staged.orders, staged.reviews,
                                     dimensions.date_dimension(spark))
    return staged, fact


def test_order_review_fact(review_models):
    _, fact = review_models
    rows = fact.collect()
    assert len(rows) == 5
    o1 = [r for r in rows if r.order_id == "o1"][0]
    assert o1.week_end_date == d(3, 31)                    # calendar weeks end on Saturday
    assert o1.purchase_date_id == hashlib.md5(b"2018-03-31").hexdigest()


def test_satisfaction_by_delay(review_models):
    staged, fact = review_models
    got = {(r.month_end_date, r.review_score_desc, r.delivery_status):
           (r.number_of_orders, r.avg_review_score)
           for r in reviews.satisfaction_by_delay(fact, staged.customers).collect()}
    assert got == {
        (d(3, 31), "All", "All"): (1, 5.0),
        (d(3, 31), "Very Satisfied", "All"): (1, 5.0),
        (d(3, 31), "All", "ahead of time delivery"): (1, 5.0),
        (d(4, 30), "All", "All"): (3, 3.0),
        (d(4, 30), "Dissatisfied", "All"): (1, 2.0),
        (d(4, 30), "Satisfied", "All"): (1, 4.0),
        (d(4, 30), "no review", "All"): (1, None),
        (d(4, 30), "All", "delay 1-6 days"): (2, 3.0),
        (d(4, 30), "All", "delay >= 7 days"): (1, None),
    }


def test_delivery_by_state(review_models, tables):
    staged, fact = review_models
    got = {(r.month_end_date, r.iso_code): (r.number_of_orders, r.median_delivery_days)
           for r in reviews.delivery_by_state(fact, staged.customers, tables["states"]).collect()}
    assert got == {(d(3, 31), "BR-SP"): (1, 3), (d(4, 30), "BR-SP"): (3, 1),
                   (d(4, 30), "BR-RJ"): (1, None)}


def test_data_tests_find_planted_problems(review_models):
    staged, _ = review_models
    assert [r.review_id for r in checks.check_orphan_reviews(staged).collect()] == ["r5"]
    rel = checks.check_relationships(staged).collect()
    assert [(r.relationship, r.key_value, r.rows) for r in rel] == [("reviews_to_orders", "o9", 1)]
    nulls = {(r.model, r.column_name): r.failures for r in checks.check_not_null(staged).collect()}
    assert nulls[("staged_reviews", "review_score")] == 1
    unique = {(r.model, r.column_name): r.failures for r in checks.check_unique(staged).collect()}
    assert unique[("staged_customers", "customer_state")] == 1
