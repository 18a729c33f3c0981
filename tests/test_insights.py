"""Profiles and operational analyses against their restated SQL."""

from __future__ import annotations

import pytest
from table_comparison import assert_same_rows, duck

from feira.jobs import insights as jobs
from feira.plans import insights as plans
from feira.plans import insights_sql as sql

CASES = [
    ("table_shapes", sql.TABLE_SHAPES),
    ("null_counts", sql.NULL_COUNTS),
    ("describe_columns", sql.DESCRIBE_COLUMNS),
    ("distinct_values", sql.DISTINCT_VALUES),
    ("seller_delivery_performance", sql.SELLER_DELIVERY_PERFORMANCE),
    ("order_status_by_month", sql.ORDER_STATUS_BY_MONTH),
    ("geolocation_zip_centroids", sql.GEOLOCATION_ZIP_CENTROIDS),
    ("review_coverage_by_month", sql.REVIEW_COVERAGE_BY_MONTH),
    ("freight_share_by_state", sql.FREIGHT_SHARE_BY_STATE),
    ("order_delivery_timeline", sql.ORDER_DELIVERY_TIMELINE),
    ("order_payment_reconciliation", sql.ORDER_PAYMENT_RECONCILIATION),
    ("delivered_orders_dropped", sql.DELIVERED_ORDERS_DROPPED),
    ("untranslated_categories", sql.UNTRANSLATED_CATEGORIES),
    ("customers_unknown_state", sql.CUSTOMERS_UNKNOWN_STATE),
    ("late_delivery_by_state", sql.LATE_DELIVERY_BY_STATE),
    ("review_score_by_category", sql.REVIEW_SCORE_BY_CATEGORY),
    ("review_response_time", sql.REVIEW_RESPONSE_TIME),
    ("payment_mix_by_month", sql.PAYMENT_MIX_BY_MONTH),
    ("repeat_buyers", sql.REPEAT_BUYERS),
    ("delivery_stage_days_by_month", sql.DELIVERY_STAGE_DAYS_BY_MONTH),
    ("customer_retention_cohorts", sql.CUSTOMER_RETENTION_COHORTS),
    ("delay_score_correlation", sql.DELAY_SCORE_CORRELATION),
    ("order_history", sql.ORDER_HISTORY),
    ("products_bought_together", sql.PRODUCTS_BOUGHT_TOGETHER),
    ("delivery_by_distance", sql.DELIVERY_BY_DISTANCE),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql(spark, sf001, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql_on_odd_rows(spark, odd, name, query):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd), query)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_buyers_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(duck(base).execute(sql.MONTHLY_BUYERS_EXACT).fetchall())
    approx = {r.month_end_date: r.buyers for r in jobs.monthly_buyers_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    for month, want in exact.items():
        got = approx[month]
        assert abs(got - want) <= (2 if want < 40 else 0.05 * want), (month, got, want)


def test_pairs_of_a_large_order_are_built_in_parts(spark):
    orders = spark.createDataFrame([("o1", "delivered"), ("o2", "delivered"), ("o3", "shipped")],
                                   "order_id string, order_status string")
    lines = [("o1", f"p{k:02d}") for k in range(50)] * 2 + [("o2", "p00"), ("o2", "p49"), ("o3", "p01"), ("o2", None)]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): r for r in plans.products_bought_together(orders, items, part=7).collect()}
    assert len(got) == 50 * 49 // 2 and all(a < b for a, b in got)
    both = got["p00", "p49"]
    assert (both.orders, both.orders_a, both.orders_b, both.lift) == (2, 2, 2, 1.0)
    assert got["p01", "p02"].lift == 2.0
