"""Staging, review models and data tests against their restated SQL."""

from __future__ import annotations

import tempfile

import pytest
from table_comparison import assert_same_rows, duck, rows_of_spark

from feira.jobs import reviews as jobs
from feira.plans import reviews_sql as sql
from feira.plans.checks import DataTestFailure

CASES = [
    ("staged_orders", sql.STAGED_ORDERS),
    ("staged_reviews", sql.STAGED_REVIEWS),
    ("staged_customers", sql.STAGED_CUSTOMERS),
    ("state_dimension", sql.STATE_DIMENSION),
    ("order_review_fact", sql.ORDER_REVIEW_FACT),
    ("satisfaction_by_delay", sql.SATISFACTION_BY_DELAY),
    ("delivery_by_state", sql.DELIVERY_BY_STATE),
    ("check_not_null", sql.CHECK_NOT_NULL),
    ("check_unique", sql.CHECK_UNIQUE),
    ("check_accepted_scores", sql.CHECK_ACCEPTED_SCORES),
    ("check_relationships", sql.CHECK_RELATIONSHIPS),
    ("check_delivery_after_purchase", sql.CHECK_DELIVERY_AFTER_PURCHASE),
    ("check_fact_not_empty", sql.CHECK_FACT_NOT_EMPTY),
    ("check_orphan_reviews", sql.CHECK_ORPHAN_REVIEWS),
    ("customer_id_conflicts", sql.CUSTOMER_ID_CONFLICTS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql(spark, sf001, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql_on_odd_rows(spark, odd, name, query):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd), query)


def test_approximate_median_within_rank_error(spark, sf001):
    exact = {(r.month_end_date, r.iso_code): r for r in
             jobs.delivery_by_state(spark, sf001).collect()}
    approx = jobs.delivery_by_state_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    con = duck(sf001)
    for r in approx:
        e = exact[(r.month_end_date, r.iso_code)]
        assert r.number_of_orders == e.number_of_orders
        if e.median_delivery_days is None:
            assert r.median_delivery_days is None
    # Rank check over all groups: the value's positions must cover ceil(n/2) +- max(1, n/100).
    groups = con.execute(f"""
        WITH f AS ({sql.ORDER_REVIEW_FACT}), c AS ({sql.STAGED_CUSTOMERS})
        SELECT f.month_end_date, s.iso_code,
               list(CAST(f.order_delivered_customer_date AS DATE)
                    - CAST(f.order_purchase_timestamp AS DATE)) AS days
        FROM f JOIN c ON c.customer_id = f.customer_id
        JOIN states s ON s.iso_code = c.customer_state GROUP BY ALL""").fetchall()
    values = {(m, i): sorted(d for d in days if d is not None) for m, i, days in groups}
    for r in approx:
        vals = values[(r.month_end_date, r.iso_code)]
        if not vals:
            continue
        n = len(vals)
        target = -(-n // 2)
        tol = max(1, n // 100)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.median_delivery_days]
        assert positions and min(positions) - tol <= target <= max(positions) + tol


def test_review_models_run(spark, sf001):
    counts = {r.model: r.row_count for r in jobs.review_models_run(spark, sf001).collect()}
    con = duck(sf001)
    assert counts["calendar_periods"] == 973
    assert counts["state_dimension"] == 27
    for name, query in [("staged_orders", sql.STAGED_ORDERS),
                        ("order_review_fact", sql.ORDER_REVIEW_FACT),
                        ("satisfaction_by_delay", sql.SATISFACTION_BY_DELAY),
                        ("delivery_by_state", sql.DELIVERY_BY_STATE)]:
        assert counts[name] == con.execute(f"SELECT count(*) FROM ({query}) q").fetchone()[0]


def test_review_tests_report(spark, sf001):
    report = jobs.review_tests_report(spark, sf001)
    rows = rows_of_spark(report)
    assert len(rows) == 16
    by_test = {(r[0], r[1], r[2]): r for r in rows}
    orphans = jobs.check_orphan_reviews(spark, sf001).count()
    assert by_test[("no_orphan_reviews", "staged_reviews", "order_id")][3] == orphans
    # A test passes without failures; failures of a test of severity "warn" only warn.
    for row in report.collect():
        failing = "warn" if row.severity == "warn" else "error"
        assert row.status == ("pass" if row.failures == 0 else failing)


def test_strict_build_stops_on_error_tests(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-")
    try:
        jobs.run_review_models(spark, sf0001, target, strict=True)
    except DataTestFailure as failure:
        assert "no_orphan_reviews" in str(failure)
    else:
        raise AssertionError("orphan reviews in the sample must stop a strict build")
    report = spark.read.parquet(f"{target}/review_tests_report")
    assert report.count() == 16                       # the report is stored before stopping
