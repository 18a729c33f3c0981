"""Profiles and operational analyses over the raw tables of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import profiling
from feira.plans import dimensions, insights, predictions, reviews, staging
from feira.session import job_folder
from feira.sources.schemas import RAW_SCHEMAS
from feira.sources.sinks import overwrite_table
from feira.sources.tables import Sources, read_table

# Coded columns used as filters and labels, profiled by distinct_values.
CODED_COLUMNS = {
    "shop_orders": ["order_status"],
    "order_payments": ["payment_type"],
    "shop_customers": ["customer_state"],
    "products": ["product_category_name"],
}

# Tables whose numeric columns describe_columns summarises.
DESCRIBED_TABLES = ["order_items", "order_payments", "products"]


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every raw table."""
    src = Sources(spark, source_dir)
    return profiling.table_shapes({name: src[name] for name in RAW_SCHEMAS})


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of every raw table."""
    src = Sources(spark, source_dir)
    return profiling.union_all([profiling.null_counts(src[n], n) for n in RAW_SCHEMAS])


def describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the numeric columns."""
    src = Sources(spark, source_dir)
    return profiling.union_all([profiling.describe_numeric(src[n], n) for n in DESCRIBED_TABLES])


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of the coded filter and label columns."""
    src = Sources(spark, source_dir)
    return profiling.union_all([profiling.value_counts(src[n], n, cols)
                                for n, cols in CODED_COLUMNS.items()])


def _staged_orders(src: Sources) -> DataFrame:
    return staging.staged_orders(src.orders)


def _staged_customers(src: Sources) -> DataFrame:
    return staging.staged_customers(src.customers)


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and late share per seller."""
    src = Sources(spark, source_dir)
    return insights.seller_delivery_performance(src.items, _staged_orders(src))


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and raw status."""
    return insights.order_status_by_month(_staged_orders(Sources(spark, source_dir)))


def geolocation_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct points and mean coordinates per zip prefix."""
    return insights.geolocation_zip_centroids(Sources(spark, source_dir).geolocation)


def monthly_buyers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers of delivered orders per month."""
    src = Sources(spark, source_dir)
    return insights.monthly_buyers_approx(_staged_orders(src), _staged_customers(src))


def review_coverage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders with a review per purchase month."""
    src = Sources(spark, source_dir)
    return insights.review_coverage_by_month(_staged_orders(src),
                                             staging.staged_reviews(src.reviews))


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of item price per customer state."""
    src = Sources(spark, source_dir)
    return insights.freight_share_by_state(src.items, src.orders, _staged_customers(src),
                                           src.states)


def order_delivery_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered order: calendar periods, delivery and delay days, bucket."""
    return insights.order_delivery_timeline(_staged_orders(Sources(spark, source_dir)))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their lines."""
    src = Sources(spark, source_dir)
    return insights.order_payment_reconciliation(src.items, src.payments)


def delivered_orders_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders the sales fact loses, with the reason."""
    src = Sources(spark, source_dir)
    return insights.delivered_orders_dropped(src.orders, src.items, src.payments, src.products,
                                             src.categories)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories without an English name, with their products and lines."""
    src = Sources(spark, source_dir)
    return insights.untranslated_categories(src.products, src.categories, src.items)


def customers_unknown_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged state codes that match no state."""
    src = Sources(spark, source_dir)
    return insights.customers_unknown_state(_staged_customers(src), src.states)


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share per purchase month and state."""
    src = Sources(spark, source_dir)
    return insights.late_delivery_by_state(_staged_orders(src), _staged_customers(src),
                                           src.states)


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per English category."""
    src = Sources(spark, source_dir)
    return insights.review_score_by_category(staging.staged_reviews(src.reviews), src.items,
                                             src.products, src.categories)


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, answers and days to answer per creation month."""
    return insights.review_response_time(
        staging.staged_reviews(Sources(spark, source_dir).reviews))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, paid value and mean installments per month and type."""
    src = Sources(spark, source_dir)
    return insights.payment_mix_by_month(src.payments, _staged_orders(src))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with two or more delivered orders."""
    src = Sources(spark, source_dir)
    return insights.repeat_buyers(_staged_orders(src), _staged_customers(src))


def delivery_stage_days_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days per delivery stage and estimate slack per purchase month."""
    return insights.delivery_stage_days_by_month(_staged_orders(Sources(spark, source_dir)))


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers who buy again, per month of first purchase and months since."""
    src = Sources(spark, source_dir)
    return insights.customer_retention_cohorts(_staged_orders(src), _staged_customers(src))


def delay_score_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of delivery delay and review score, per month and overall."""
    src = Sources(spark, source_dir)
    fact = reviews.order_review_fact(_staged_orders(src), staging.staged_reviews(src.reviews),
                                     dimensions.date_dimension(spark))
    return insights.delay_score_correlation(fact)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state of every order with the time it held, written as a table."""
    folder = job_folder(spark, "order_history", source_dir)
    changes = read_table(spark, source_dir, "order_changes")
    return overwrite_table(insights.order_history(changes), f"{folder}/order_history")


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days, late share and freight by distance between seller and customer."""
    src = Sources(spark, source_dir)
    return insights.delivery_by_distance(_staged_orders(src), src.items, _staged_customers(src), src.sellers,
                                         src.geolocation)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with how much more often than by chance."""
    src = Sources(spark, source_dir)
    return insights.products_bought_together(src.orders, src.items)


def dissatisfied_order_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a bad review for each order since May 2018, learnt from earlier reviews."""
    src = Sources(spark, source_dir)
    fact = reviews.order_review_fact(_staged_orders(src), staging.staged_reviews(src.reviews),
                                     dimensions.date_dimension(spark))
    return predictions.dissatisfied_order_risk(fact, src.items)
