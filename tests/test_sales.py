"""Sales fact and rollups against their restated SQL, on sample and odd tables."""

from __future__ import annotations

import pytest
from table_comparison import assert_same_rows, duck

from feira.jobs import sales as jobs
from feira.plans import sales_sql

CASES = [
    ("sales_fact", sales_sql.SALES_FACT),
    ("sales_rollup", sales_sql.SALES_ROLLUP),
    ("sales_rollup_zero_filled", sales_sql.SALES_ROLLUP_ZERO_FILLED),
    ("weekly_category_sales", sales_sql.WEEKLY_CATEGORY_SALES),
    ("category_week_spine", sales_sql.CATEGORY_WEEK_SPINE),
    ("category_monthly_sales_seller_level", sales_sql.CATEGORY_MONTHLY_SALES_SELLER_LEVEL),
    ("category_share_of_month", sales_sql.CATEGORY_SHARE_OF_MONTH),
    ("top_category_trend", sales_sql.TOP_CATEGORY_TREND),
    ("monthly_forward_filled", sales_sql.MONTHLY_FORWARD_FILLED),
    ("weekly_rolling_value", sales_sql.WEEKLY_ROLLING_VALUE),
    ("top_sellers_by_month", sales_sql.TOP_SELLERS_BY_MONTH),
    ("sales_by_seller_state", sales_sql.SALES_BY_SELLER_STATE),
    ("delivery_days_exact_quantiles_by_category",
     sales_sql.DELIVERY_DAYS_EXACT_QUANTILES_BY_CATEGORY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_restated_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd), sql)


def test_sorted_head(spark, sf001):
    assert_same_rows(jobs.sorted_head(spark, sf001), duck(sf001), sales_sql.SORTED_HEAD,
                     ordered=True)


def test_delivery_quantiles_within_rank_error(spark, sf001):
    got = {r.category: r for r in jobs.delivery_days_quantiles_by_category(spark, sf001).collect()}
    con = duck(sf001)
    groups = dict(con.execute(f"""
        WITH {sales_sql._LINES}
        SELECT category, list(delivery_time_in_days ORDER BY delivery_time_in_days)
        FROM lines WHERE delivery_time_in_days IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(groups)
    for category, values in groups.items():
        r = got[category]
        n = len(values)
        assert r.lines == n
        tol = max(1, n // 100)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(positions) - tol <= target <= max(positions) + tol
