"""Declared schemas of the raw marketplace tables.

Timestamps are wall-clock times without a zone (``timestamp_ntz``), so
results never depend on the session time zone.  Zip prefixes and review
scores are text: zips keep their leading zeros, and scores are validated and
cast during staging.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", T), ("order_approved_at", T),
    ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T))

# Versions of orders as they arrive from the shop: what changed when, and the order after the change.
ORDER_CHANGES = StructType([
    StructField("change_seq", LongType()), StructField("arrived_at", T), StructField("changed_at", T), *ORDERS.fields])

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", T), ("price", D), ("freight_value", D))

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", D))

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", S),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", T), ("review_answer_timestamp", T))

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))

# Column names are spelled as in the marketplace export.
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", S),
    ("product_description_lenght", I), ("product_photos_qty", I),
    ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
    ("product_width_cm", D))

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
    ("seller_state", S))

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
    ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S))

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S))

STATES = _schema(("state", S), ("iso_code", S), ("region", S))

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "shop_customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
    "states": STATES,
}
