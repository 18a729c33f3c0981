"""Review branch: the order-review fact, satisfaction by delay and delivery by state.

Scale plan.  Customer ids can map to more than one person, so joining
customers multiplies fact rows.  Instead of materialising those copies the
customer side is first reduced to (customer_id, state, multiplicity) and the
multiplicity is carried as a weight through the aggregations, which keeps the
join one-to-one.  Medians of delivery days come from a per-group histogram of
day values (partially aggregated before the shuffle) rather than from sorting
whole groups, so one state holding most customers is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import dates
from feira.functions.labels import delay_bucket, surrogate_key
from feira.functions.numbers import int_mean
from feira.operators.aggregates import exact_median_by, grouping_sets_agg
from feira.operators.joins import lookup_join

DELIVERED = "delivered"
FIRST_MONTH_END = "2017-01-31"
LAST_MONTH_END = "2018-08-31"

ORDER_REVIEW_FACT_COLUMNS = [
    "order_id", "customer_id", "order_status", "purchase_date_id", "order_purchase_date",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "review_id",
    "review_score", "review_score_desc", "review_creation_date", "review_answer_timestamp",
    "week_end_date", "month_end_date",
]


def order_review_fact(staged_orders: DataFrame, staged_reviews: DataFrame,
                      calendar: DataFrame, first_month_end: str = FIRST_MONTH_END,
                      last_month_end: str = LAST_MONTH_END,
                      status: str = DELIVERED) -> DataFrame:
    """Delivered orders with their reviews and calendar periods.

    Orders are matched to the calendar on their purchase date (so dates
    outside the calendar drop out) and kept for month ends between the two
    bounds, inclusive.  Each order gets one row per review, or one row with
    NULL review columns.  The calendar has one row per day of its range, a
    size fixed by the range and not by the data, so it is always broadcast:
    orders are never shuffled by purchase date, whose peak days would skew.
    """
    periods = (calendar.select(F.col("date_day").alias("order_purchase_date"),
                               "week_end_date", "month_end_date")
               .where(F.col("month_end_date").between(F.lit(first_month_end).cast("date"),
                                                      F.lit(last_month_end).cast("date"))))
    orders = (staged_orders.where(F.col("order_status") == status)
              .withColumn("purchase_date_id", surrogate_key("order_purchase_date")))
    dated = orders.join(F.broadcast(periods), "order_purchase_date")
    return dated.join(staged_reviews, "order_id", "left").select(*ORDER_REVIEW_FACT_COLUMNS)


def customer_multiplicity(staged_customers: DataFrame) -> DataFrame:
    """Staged rows per customer id: how many times a customer join repeats a fact row."""
    return staged_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))


def satisfaction_by_delay(fact: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Monthly review count and mean score: overall, per score label, per delay bucket.

    Fact rows are left-joined to staged customers (one copy per matching
    customer row, one if none) and kept when they carry a review.
    """
    copies = customer_multiplicity(staged_customers)
    rows = (fact.where(F.col("review_score_desc").isNotNull())
            .join(copies, "customer_id", "left")
            .select("month_end_date", "review_score_desc",
                    delay_bucket(dates.delay_days("order_estimated_delivery_date",
                                                  "order_delivered_customer_date"))
                    .alias("delivery_status"),
                    F.coalesce(F.col("_copies"), F.lit(1)).alias("_w"),
                    "review_score"))
    weighted = rows.select(
        "month_end_date", "review_score_desc", "delivery_status", "_w",
        (F.col("review_score").cast("long") * F.col("_w")).alias("_score_sum"),
        F.when(F.col("review_score").isNotNull(), F.col("_w")).alias("_score_n"))
    agg = grouping_sets_agg(
        weighted, ["month_end_date"], [[], ["review_score_desc"], ["delivery_status"]],
        [F.sum("_w").alias("number_of_orders"), F.sum("_score_sum").alias("_s"),
         F.sum("_score_n").alias("_n")])
    return agg.select("month_end_date", "review_score_desc", "delivery_status",
                      F.col("number_of_orders").cast("long").alias("number_of_orders"),
                      int_mean("_s", "_n").alias("avg_review_score"))


def _state_rows(fact: DataFrame, staged_customers: DataFrame, states: DataFrame) -> DataFrame:
    """Fact rows with the customer's state, weighted by matching customer rows."""
    located = (staged_customers.groupBy("customer_id", F.col("customer_state").alias("iso_code"))
               .agg(F.count(F.lit(1)).alias("_w")))
    located = lookup_join(located, states.select("state", "iso_code"), "iso_code")
    return (fact.select("customer_id", "month_end_date",
                        dates.delivery_days("order_purchase_timestamp",
                                            "order_delivered_customer_date").alias("_days"))
            .join(located, "customer_id"))


def delivery_by_state(fact: DataFrame, staged_customers: DataFrame,
                      states: DataFrame) -> DataFrame:
    """Monthly order count and exact lower median of delivery days per state."""
    rows = _state_rows(fact, staged_customers, states)
    keys = ["month_end_date", "state", "iso_code"]
    out = exact_median_by(rows, keys, "_days", "median_delivery_days", "number_of_orders",
                          weight="_w")
    return out.select(*keys, "number_of_orders",
                      F.col("median_delivery_days").cast("long").alias("median_delivery_days"))


def delivery_by_state_approx(fact: DataFrame, staged_customers: DataFrame,
                             states: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`delivery_by_state` with an approximate median from a mergeable sketch.

    The weight (customer multiplicity) only repeats values, which a
    percentile sketch takes as repeated rows; rows are expanded by it, which
    is bounded by the few person ids a customer id can carry.
    """
    rows = _state_rows(fact, staged_customers, states)
    repeated = rows.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_w").cast("int"))))
    keys = ["month_end_date", "state", "iso_code"]
    return repeated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.percentile_approx("_days", 0.5, accuracy).cast("long").alias("median_delivery_days"))

