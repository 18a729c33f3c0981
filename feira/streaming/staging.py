"""Staging and order counts maintained from streams of raw rows.

Every job here is exactly-once across restarts: progress lives in the
checkpoint, the sinks either commit files through the file-sink log or
rewrite one folder per batch id.  No watermark is set anywhere, so late rows,
however old, still count; the state store keeps what that requires (every
distinct row, or one row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.functions.dates import to_day
from feira.operators.dedupe import first_per_key
from feira.plans.staging import label_reviews, typed_reviews, with_purchase_date
from feira.sources.schemas import ORDERS
from feira.streaming import upsert
from feira.streaming.sources import run_to_end, start_stateful

REVIEW_KEYS = ["review_id", "order_id"]
REVIEW_ORDER = ["review_score", "review_creation_date", "review_answer_timestamp"]


def start_orders_staging(orders: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each newly seen distinct order row, with its purchase date, to ``target``.

    Repeats arriving in any later micro-batch are dropped by the streaming
    deduplication state; the file sink's commit log makes appends exactly-once.
    """
    staged = with_purchase_date(orders.dropDuplicates())
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stateful(orders.sparkSession, writer)


def stage_orders_stream(orders: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Consume the available order rows and return the stored staged orders."""
    run_to_end(start_orders_staging(orders, target, checkpoint))
    return orders.sparkSession.read.parquet(target)


def start_reviews_staging(reviews: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert staged reviews by (review_id, order_id) into ``target``.

    The kept row per pair is the same as in batch staging (lowest score,
    then earliest dates, NULLs last), so a later row that sorts first
    replaces the stored one.
    """
    chosen = upsert.chosen_per_key(typed_reviews(reviews), REVIEW_KEYS, REVIEW_ORDER)
    return upsert.start_upsert(label_reviews(chosen), target, checkpoint, available_now)


def stage_reviews_stream(spark: SparkSession, reviews: DataFrame, target: str,
                         checkpoint: str) -> DataFrame:
    """Consume the available review rows and return the current staged reviews."""
    run_to_end(start_reviews_staging(reviews, target, checkpoint))
    return upsert.read_current(spark, target, REVIEW_KEYS)


def start_daily_delivered(orders: DataFrame, target: str, checkpoint: str,
                          status: str = "delivered",
                          available_now: bool = True) -> StreamingQuery:
    """Maintain distinct delivered orders per purchase day in ``target``.

    (day, order) pairs are deduplicated in state, then counted per day; each
    batch upserts the days it changed.
    """
    pairs = (orders.where((F.col("order_status") == status) &
                          F.col("order_purchase_timestamp").isNotNull())
             .select(to_day("order_purchase_timestamp").alias("purchase_date"), "order_id")
             .where(F.col("order_id").isNotNull())
             .dropDuplicates())
    counts = pairs.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("delivered_orders"))
    return upsert.start_upsert(counts, target, checkpoint, available_now)


def daily_delivered_orders_stream(spark: SparkSession, orders: DataFrame, target: str,
                                  checkpoint: str) -> DataFrame:
    run_to_end(start_daily_delivered(orders, target, checkpoint))
    return upsert.read_current(spark, target, ["purchase_date"])


# The newest change to an order is its current state; of changes at the same moment the last to arrive.
CHANGE_ORDER = ["changed_at", "change_seq"]


def current_orders(changes: DataFrame) -> DataFrame:
    """The newest version of every order, taken whole, from changes in any order."""
    columns = [f.name for f in ORDERS]
    return first_per_key(changes.select(*columns, *CHANGE_ORDER), ["order_id"], CHANGE_ORDER, descending=True)


def start_orders_upsert(changes: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge arriving order changes into a table that holds the current state of each order."""
    return upsert.start_upsert(current_orders(changes), target, checkpoint, available_now)


def orders_upsert_stream(spark: SparkSession, changes: DataFrame, target: str,
                         checkpoint: str) -> DataFrame:
    """Consume the available changes and return the current orders with the time of their last change."""
    run_to_end(start_orders_upsert(changes, target, checkpoint))
    return upsert.read_current(spark, target, ["order_id"]).drop("change_seq")
