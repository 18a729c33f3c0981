"""Predictions are better than plain guesses, and nothing after the cut-off changes them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feira.plans import dimensions, predictions, reviews, sales, staging
from feira.session import materialize_once
from feira.sources.tables import Sources


@pytest.fixture(scope="module")
def source(spark, sf001):
    return Sources(spark, sf001)


@pytest.fixture(scope="module")
def fact(spark, source):
    return materialize_once(reviews.order_review_fact(
        staging.staged_orders(source.orders), staging.staged_reviews(source.reviews), dimensions.date_dimension(spark)))


def test_risk_beats_the_share_of_bad_reviews(fact, source):
    cases = fact.where("review_score between 1 and 5").select(
        "order_id", (F.col("review_score") <= 2).alias("bad"), (F.col("order_purchase_date") < "2018-05-01").alias("past"))
    share = cases.where("past").agg(F.avg(F.col("bad").cast("int"))).first()[0]
    risk = {r.order_id: r.probability for r in predictions.dissatisfied_order_risk(fact, source.items).collect()}
    later = fact.where("order_purchase_date >= '2018-05-01'").select("order_id").distinct().count()
    assert len(risk) == later and all(0 < p < 1 for p in risk.values())
    rows = cases.where("not past").collect()
    loss = sum(-math.log(risk[r.order_id] if r.bad else 1 - risk[r.order_id]) for r in rows)
    assert loss <= 0.95 * sum(-math.log(share if r.bad else 1 - share) for r in rows)


def test_risk_ignores_reviews_of_the_scored_orders(fact, source):
    later = F.col("order_purchase_date") >= "2018-05-01"
    blind = fact.withColumn("review_score", F.when(~later, F.col("review_score")))
    a, b = ({r.order_id: r.probability for r in predictions.dissatisfied_order_risk(x, source.items).collect()}
            for x in (fact, blind))
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_risk_without_bad_reviews(fact, source):
    good = fact.withColumn("review_score", F.lit(5))
    assert 0 < predictions.dissatisfied_order_risk(good, source.items).first().probability < 0.01


def test_forecast_beats_repeating_the_last_week(source):
    weekly = materialize_once(sales.weekly_category_sales(sales.lines_of_orders(
        sales.paid_delivered_orders(source.orders, source.payments),
        sales.translated_lines(source.items, source.products, source.categories))))
    values = {(r.category, str(r.week_end_date)): r.total_value or 0 for r in weekly.collect()}
    for cut in ("2018-03-30", "2018-06-29", "2018-08-31"):
        rows = predictions.category_sales_forecast(weekly, cut).collect()
        assert {c for c, w in values if w <= cut} == {r.category for r in rows}
        assert len({(r.category, r.week_end_date) for r in rows}) == len(rows) and len(rows) % 4 == 0
        made, repeated = (sum((guess(r) - values.get((r.category, str(r.week_end_date)), 0)) ** 2 for r in rows)
                          for guess in (lambda r: r.forecast_value, lambda r, cut=cut: values.get((r.category, cut), 0)))
        assert made < repeated
        known = predictions.category_sales_forecast(weekly.where(F.col("week_end_date") <= cut), cut).collect()
        assert {(r.category, r.week_end_date, round(r.forecast_value, 6)) for r in rows} == {
            (r.category, r.week_end_date, round(r.forecast_value, 6)) for r in known}
