"""Staging of raw orders, reviews and customers for the review models.

Raw exports repeat rows, carry scores as free text and state codes without
their country prefix.  Staging removes repeats, types the values and keeps
exactly one row per declared key, choosing the row by an explicit order so
that the result never depends on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.dates import to_day
from feira.functions.labels import prefix_code, score_label, score_value
from feira.operators.dedupe import first_per_key

STAGED_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_date",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

STAGED_REVIEW_COLUMNS = [
    "review_id", "order_id", "review_score", "review_score_desc", "review_creation_date",
    "review_answer_timestamp",
]

STAGED_CUSTOMER_COLUMNS = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state",
]


def safe_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns, giving NULL where a value does not convert.

    ``try_cast`` never throws, whatever the session's ANSI setting.
    """
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def with_purchase_date(orders: DataFrame) -> DataFrame:
    """Orders with ``order_purchase_date`` added, in staged column order."""
    return orders.withColumn("order_purchase_date",
                             to_day("order_purchase_timestamp")).select(*STAGED_ORDER_COLUMNS)


def staged_orders(orders: DataFrame) -> DataFrame:
    """Distinct raw order rows (all eight columns equal, NULLs equal) with the purchase date.

    Rows that differ anywhere all stay, so an order id may still repeat.
    Text is neither trimmed nor re-cased.
    """
    return with_purchase_date(orders.distinct())


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with the score cast to an integer (NULL when not a whole number)."""
    return reviews.select("review_id", "order_id",
                          score_value("review_score").alias("review_score"),
                          "review_creation_date", "review_answer_timestamp")


def label_reviews(typed: DataFrame) -> DataFrame:
    return typed.withColumn("review_score_desc", score_label("review_score")).select(
        *STAGED_REVIEW_COLUMNS)


def staged_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id): the lowest score, then earliest dates, NULLs last."""
    picked = first_per_key(typed_reviews(reviews), ["review_id", "order_id"],
                           ["review_score", "review_creation_date", "review_answer_timestamp"])
    return label_reviews(picked)


def staged_customers(customers: DataFrame, prefix: str = "BR-") -> DataFrame:
    """One row per (customer_id, customer_unique_id) with an ISO-style state code.

    The row kept is the smallest by zip prefix, city and raw state, compared
    as text, NULLs last.  The state is prefixed exactly as stored.
    """
    picked = first_per_key(customers.select(*STAGED_CUSTOMER_COLUMNS),
                           ["customer_id", "customer_unique_id"],
                           ["customer_zip_code_prefix", "customer_city", "customer_state"])
    return picked.withColumn("customer_state", prefix_code("customer_state", prefix)).select(
        *STAGED_CUSTOMER_COLUMNS)
