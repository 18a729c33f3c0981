"""Batch entry points of the review branch.

``run_review_models`` builds the whole branch in dependency order: the state
lookup first, staging as views, then the calendar, the order-review fact and
the two reports as stored tables, and finally the data tests.  The other
functions build one dataset each from the raw tables in ``source_dir``.

Command line::

    python -m feira.jobs.reviews SOURCE_DIR TARGET_DIR [--no-stop]

The run stops with an error when an error-severity data test fails, after
the models and the test report are stored; ``--no-stop`` only reports.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans import checks, dimensions, reviews, staging
from feira.plans.checks import StagedModels
from feira.session import job_folder
from feira.sources.sinks import materialize, overwrite_table
from feira.sources.tables import Sources


def _staged(src: Sources) -> StagedModels:
    return StagedModels(orders=staging.staged_orders(src.orders),
                        reviews=staging.staged_reviews(src.reviews),
                        customers=staging.staged_customers(src.customers))


def _staged_once(src: Sources) -> StagedModels:
    """Staged models stored once each, for jobs that read some of their columns many times."""
    staged = _staged(src)
    folder = job_folder(src.spark, "staged_models", src.base_dir)
    return StagedModels(orders=overwrite_table(staged.orders, f"{folder}/orders"),
                        reviews=overwrite_table(staged.reviews, f"{folder}/reviews"),
                        customers=overwrite_table(staged.customers, f"{folder}/customers"))


def _fact(spark: SparkSession, staged: StagedModels) -> DataFrame:
    return reviews.order_review_fact(staged.orders, staged.reviews,
                                     dimensions.date_dimension(spark))


def run_review_models(spark: SparkSession, source_dir: str, target_dir: str,
                      strict: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build every review model; return the models by name and the data-test report.

    Staging is published as temp views, everything else is written under
    ``target_dir`` as whole-table replacements, so a rerun leaves identical
    tables.  The satisfaction table must not be empty.  With ``strict`` a
    failing error-severity data test stops the run after the build.
    """
    src = Sources(spark, source_dir)
    target = target_dir.rstrip("/")
    models: dict[str, DataFrame] = {}
    models["state_dimension"] = overwrite_table(dimensions.state_dimension(src.states),
                                                f"{target}/state_dimension")
    staged = _staged_once(src)
    staged = StagedModels(orders=materialize(staged.orders, "staged_orders"),
                          reviews=materialize(staged.reviews, "staged_reviews"),
                          customers=materialize(staged.customers, "staged_customers"))
    models["staged_orders"] = staged.orders
    models["staged_reviews"] = staged.reviews
    models["staged_customers"] = staged.customers
    calendar = overwrite_table(dimensions.date_dimension(spark), f"{target}/calendar_periods")
    models["calendar_periods"] = calendar
    fact = overwrite_table(reviews.order_review_fact(staged.orders, staged.reviews, calendar),
                           f"{target}/order_review_fact")
    models["order_review_fact"] = fact
    satisfaction = overwrite_table(reviews.satisfaction_by_delay(fact, staged.customers),
                                   f"{target}/satisfaction_by_delay")
    if not checks.check_fact_not_empty(satisfaction).isEmpty():
        raise checks.DataTestFailure("satisfaction_by_delay is empty")
    models["satisfaction_by_delay"] = satisfaction
    models["delivery_by_state"] = overwrite_table(
        reviews.delivery_by_state(fact, staged.customers, models["state_dimension"]),
        f"{target}/delivery_by_state")
    report = overwrite_table(checks.review_tests_report(staged, satisfaction),
                             f"{target}/review_tests_report")
    if strict:
        checks.raise_on_errors(report)
    return models, report


MODEL_ORDER = ["staged_orders", "staged_reviews", "staged_customers", "calendar_periods",
               "state_dimension", "order_review_fact", "satisfaction_by_delay",
               "delivery_by_state"]


def review_models_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the review branch and report each model's row count.

    The data tests run after the build and are stored with the models; this
    report does not stop on failing tests (see ``run_review_models``).
    """
    folder = job_folder(spark, "review_models", source_dir)
    models, _ = run_review_models(spark, source_dir, folder, strict=False)
    counts = [models[m].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("model"), "row_count") for m in MODEL_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw orders with their purchase date, published as a view."""
    return materialize(staging.staged_orders(Sources(spark, source_dir).orders), "staged_orders")


def staged_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed and labelled review per review and order, published as a view."""
    return materialize(staging.staged_reviews(Sources(spark, source_dir).reviews),
                       "staged_reviews")


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer row per customer and person id with an ISO state code, as a view."""
    return materialize(staging.staged_customers(Sources(spark, source_dir).customers),
                       "staged_customers")


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily calendar, written as a table (it reads no source table)."""
    folder = job_folder(spark, "date_dimension", source_dir)
    return overwrite_table(dimensions.date_dimension(spark), f"{folder}/calendar_periods")


def state_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state lookup written as a dimension table."""
    folder = job_folder(spark, "state_dimension", source_dir)
    return overwrite_table(dimensions.state_dimension(Sources(spark, source_dir).states),
                           f"{folder}/state_dimension")


def order_review_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders with reviews and calendar periods, written as a table."""
    folder = job_folder(spark, "order_review_fact", source_dir)
    staged = _staged(Sources(spark, source_dir))
    return overwrite_table(_fact(spark, staged), f"{folder}/order_review_fact")


def satisfaction_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satisfaction by delay, written as a table; an empty result stops the run."""
    folder = job_folder(spark, "satisfaction_by_delay", source_dir)
    staged = _staged(Sources(spark, source_dir))
    out = overwrite_table(reviews.satisfaction_by_delay(_fact(spark, staged), staged.customers),
                          f"{folder}/satisfaction_by_delay")
    if not checks.check_fact_not_empty(out).isEmpty():
        raise checks.DataTestFailure("satisfaction_by_delay is empty")
    return out


def delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order count and exact median delivery days per state, written as a table."""
    folder = job_folder(spark, "delivery_by_state", source_dir)
    src = Sources(spark, source_dir)
    staged = _staged(src)
    return overwrite_table(
        reviews.delivery_by_state(_fact(spark, staged), staged.customers, src.states),
        f"{folder}/delivery_by_state")


def delivery_by_state_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state delivery report with a sketch-based median for very large months."""
    src = Sources(spark, source_dir)
    staged = _staged(src)
    return reviews.delivery_by_state_approx(_fact(spark, staged), staged.customers, src.states)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the six required staged columns."""
    return checks.check_not_null(_staged(Sources(spark, source_dir)))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in the four declared-unique staged columns."""
    return checks.check_unique(_staged(Sources(spark, source_dir)))


def check_accepted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged review scores outside 1 to 5."""
    return checks.check_accepted_scores(_staged(Sources(spark, source_dir)))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review-to-order and order-to-customer keys without a parent."""
    return checks.check_relationships(_staged(Sources(spark, source_dir)))


def check_delivery_after_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders delivered before they were purchased."""
    return checks.check_delivery_after_purchase(_staged(Sources(spark, source_dir)))


def check_fact_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row when the satisfaction report is empty."""
    staged = _staged(Sources(spark, source_dir))
    return checks.check_fact_not_empty(
        reviews.satisfaction_by_delay(_fact(spark, staged), staged.customers))


def check_orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews whose order does not exist."""
    return checks.check_orphan_reviews(_staged(Sources(spark, source_dir)))


def review_tests_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen data tests with their status, written as a table (reported, not raised)."""
    staged = _staged_once(Sources(spark, source_dir))
    satisfaction = reviews.satisfaction_by_delay(_fact(spark, staged), staged.customers)
    folder = job_folder(spark, "review_tests_report", source_dir)
    return overwrite_table(checks.review_tests_report(staged, satisfaction), f"{folder}/report")


def customer_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that carry more than one person id."""
    return checks.customer_id_conflicts(
        staging.staged_customers(Sources(spark, source_dir).customers))


def main(argv: list[str]) -> None:
    """Command-line entry: build the review branch and stop on failing error tests."""
    from feira.session import build_session
    strict = "--no-stop" not in argv
    source, target = [a for a in argv if a != "--no-stop"]
    run_review_models(build_session("feira-reviews"), source, target, strict=strict)


if __name__ == "__main__":
    main(sys.argv[1:])
