"""Data tests of the review models and their status report.

The tests run on the staged outputs.  ``review_tests_report`` gathers all
sixteen into one status table; ``raise_on_errors`` turns failing
error-severity tests into a stopped run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators import quality

NOT_NULL_CHECKS = [
    ("staged_reviews", "review_id"),
    ("staged_reviews", "review_score"),
    ("staged_orders", "order_id"),
    ("staged_orders", "customer_id"),
    ("staged_customers", "customer_unique_id"),
    ("staged_customers", "customer_state"),
]

UNIQUE_CHECKS = [
    ("staged_reviews", "review_id"),
    ("staged_orders", "order_id"),
    ("staged_customers", "customer_unique_id"),
    ("staged_customers", "customer_state"),
]

ACCEPTED_SCORES = [1, 2, 3, 4, 5]

WARN, ERROR = "warn", "error"


@dataclass
class StagedModels:
    """The three staged review inputs."""

    orders: DataFrame
    reviews: DataFrame
    customers: DataFrame

    def by_name(self, model: str) -> DataFrame:
        return {"staged_orders": self.orders, "staged_reviews": self.reviews,
                "staged_customers": self.customers}[model]


def check_not_null(staged: StagedModels) -> DataFrame:
    """NULL counts of the six required columns; one aggregation pass per model."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL_CHECKS):
        cols = [c for m, c in NOT_NULL_CHECKS if m == model]
        parts.append(quality.null_failures(staged.by_name(model), cols, model))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("failures").cast("long"))


def check_unique(staged: StagedModels) -> DataFrame:
    """Number of repeated non-NULL values in each declared-unique column."""
    parts = [quality.unique_failures(staged.by_name(m), c, m) for m, c in UNIQUE_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("failures").cast("long"))


def check_accepted_scores(staged: StagedModels) -> DataFrame:
    """Non-NULL staged scores outside 1 to 5, with their row counts."""
    return quality.check_accepted_values(staged.reviews, "review_score", ACCEPTED_SCORES)


def check_relationships(staged: StagedModels) -> DataFrame:
    """Child keys without a parent: review -> order and order -> customer."""
    to_orders = quality.check_relationship(staged.reviews, "order_id", staged.orders, "order_id")
    to_customers = quality.check_relationship(staged.orders, "customer_id", staged.customers,
                                              "customer_id")
    return (to_orders.select(F.lit("reviews_to_orders").alias("relationship"), "key_value", "rows")
            .unionByName(to_customers.select(F.lit("orders_to_customers").alias("relationship"),
                                             "key_value", "rows")))


def check_delivery_after_purchase(staged: StagedModels) -> DataFrame:
    """Staged orders delivered strictly before they were purchased."""
    return quality.check_time_order(staged.orders, "order_purchase_timestamp",
                                    "order_delivered_customer_date").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date")


def check_fact_not_empty(table: DataFrame) -> DataFrame:
    """One row (0) when the table is empty, else nothing."""
    return quality.check_not_empty(table).select(F.col("total_rows").cast("long"))


def check_orphan_reviews(staged: StagedModels) -> DataFrame:
    """Staged reviews whose order does not exist, NULL order ids included."""
    return quality.check_orphans(staged.reviews, staged.orders, "order_id").select(
        "review_id", "order_id")


def customer_id_conflicts(staged_customers: DataFrame) -> DataFrame:
    """Customer ids carrying two or more distinct person ids.

    Those ids multiply rows in every customer join of the review models.
    """
    return (staged_customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("customer_unique_id").alias("persons"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("persons") >= 2))


def _count(df: DataFrame, test: str, model: str, column: str,
           value: str | None = None) -> DataFrame:
    total = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0))
    return df.agg(total.cast("long").alias("failures")).select(
        F.lit(test).alias("test"), F.lit(model).alias("model"),
        F.lit(column).alias("column_name"), "failures")


def review_tests_report(staged: StagedModels, satisfaction: DataFrame) -> DataFrame:
    """One status line per data test: failures, severity and pass, warn or error."""
    rel = check_relationships(staged)
    parts = [
        check_not_null(staged).select(F.lit("not_null").alias("test"), "model", "column_name",
                                      "failures"),
        check_unique(staged).select(F.lit("unique").alias("test"), "model", "column_name",
                                    "failures"),
        _count(check_accepted_scores(staged), "accepted_values", "staged_reviews",
               "review_score"),
        _count(rel.where(F.col("relationship") == "reviews_to_orders"), "relationships",
               "staged_reviews", "order_id", "rows"),
        _count(rel.where(F.col("relationship") == "orders_to_customers"), "relationships",
               "staged_orders", "customer_id", "rows"),
        _count(check_delivery_after_purchase(staged), "delivery_after_purchase",
               "staged_orders", "order_delivered_customer_date"),
        _count(check_fact_not_empty(satisfaction), "not_empty", "satisfaction_by_delay", "*"),
        _count(check_orphan_reviews(staged), "no_orphan_reviews", "staged_reviews", "order_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    severity = F.when(F.col("test").isin("not_null", "unique", "accepted_values"),
                      F.lit(WARN)).otherwise(F.lit(ERROR))
    return (out.withColumn("severity", severity)
            .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                        .otherwise(F.col("severity"))))


class DataTestFailure(RuntimeError):
    """Raised when an error-severity data test fails."""


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Stop the run when any error-severity test failed; otherwise return the report."""
    failed = report.where(F.col("status") == ERROR).select("test", "model", "column_name",
                                                           "failures").collect()
    if failed:
        lines = ", ".join(f"{r.test}({r.model}.{r.column_name})={r.failures}" for r in failed)
        raise DataTestFailure(f"error-severity data tests failed: {lines}")
    return report
