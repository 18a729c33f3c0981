"""Batch entry points of the sales branch.

``run_sales_fact`` and ``run_sales_rollup`` are the two stored-table jobs:
each reads its sources, replaces its whole target table and returns the
stored result.  The ``(spark, source_dir)`` functions below them build one
dataset each from the raw tables in ``source_dir``; the two stored-table
datasets write under the session's shared storage folder.

Command line::

    python -m feira.jobs.sales fact   SOURCE_DIR TARGET_PATH [TABLE_NAME]
    python -m feira.jobs.sales rollup FACT_TABLE_OR_PATH TARGET_PATH [TABLE_NAME]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from feira.plans import predictions
from feira.plans import sales as plan
from feira.session import job_folder
from feira.sources.sinks import overwrite_table
from feira.sources.tables import Sources, scan_table


def _fact(src: Sources) -> DataFrame:
    return plan.sales_fact(src.orders, src.items, src.payments, src.products, src.categories)


def _lines(src: Sources) -> DataFrame:
    """Repeat-free sales lines straight from the raw tables (no payment fan-out)."""
    return plan.lines_of_orders(plan.paid_delivered_orders(src.orders, src.payments),
                                plan.translated_lines(src.items, src.products, src.categories))


def run_sales_fact(spark: SparkSession, source_dir: str, target: str,
                   name: str | None = None) -> DataFrame:
    """Build the delivered-sales fact from the raw tables and replace ``target``.

    With ``name`` the table is also registered in the catalog under that name.
    """
    return overwrite_table(_fact(Sources(spark, source_dir)), target, name=name)


def run_sales_rollup(spark: SparkSession, fact: str, target: str, zero_filled: bool = False,
                     name: str | None = None) -> DataFrame:
    """Build the sales rollup from the stored fact and replace ``target``.

    ``fact`` is a catalog table name or the path of the stored fact.
    """
    stored = scan_table(spark, fact)
    return overwrite_table(plan.sales_rollup(stored, zero_filled=zero_filled), target, name=name)


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered-sales fact, written as a table and read back."""
    folder = job_folder(spark, "sales_fact", source_dir)
    return run_sales_fact(spark, source_dir, f"{folder}/sales_fact")


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gap-filled weekly and monthly rollup, built from the stored fact."""
    folder = job_folder(spark, "sales_rollup", source_dir)
    run_sales_fact(spark, source_dir, f"{folder}/sales_fact")
    return run_sales_rollup(spark, f"{folder}/sales_fact", f"{folder}/sales_rollup")


def sales_rollup_zero_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis variant of the rollup: missing measures count as zero."""
    return plan.rollup_from_lines(_lines(Sources(spark, source_dir)), zero_filled=True)


def weekly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly value and order count per category, empty weeks of its span included."""
    return plan.weekly_category_sales(_lines(Sources(spark, source_dir)))


def category_week_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales weeks from first to last, flagging weeks without a sale."""
    return plan.category_week_spine(_lines(Sources(spark, source_dir)))


def category_monthly_sales_seller_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly value, line count and line-number sum per category and seller."""
    return plan.category_monthly_sales_seller_level(_lines(Sources(spark, source_dir)))


def sorted_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty rollup rows in key order, for inspection."""
    return plan.sorted_head(plan.rollup_from_lines(_lines(Sources(spark, source_dir))))


def category_share_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of the month's total delivered value."""
    return plan.category_share_of_month(_lines(Sources(spark, source_dir)))


def top_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly value series of the twenty categories with the largest total."""
    return plan.top_category_trend(_lines(Sources(spark, source_dir)))


def monthly_forward_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly value per category with empty months carried forward."""
    return plan.monthly_forward_filled(_lines(Sources(spark, source_dir)))


def weekly_rolling_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing four-week mean of weekly value per category."""
    return plan.weekly_rolling_value(_lines(Sources(spark, source_dir)))


def top_sellers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the largest delivered value in each month."""
    return plan.top_sellers_by_month(_lines(Sources(spark, source_dir)))


def sales_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered value and line count per seller state."""
    src = Sources(spark, source_dir)
    return plan.sales_by_seller_state(_lines(src), src.sellers)


def delivery_days_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of delivery days per category."""
    return plan.delivery_days_quantiles_by_category(_lines(Sources(spark, source_dir)))


def delivery_days_exact_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of delivery days per category."""
    return plan.delivery_days_exact_quantiles_by_category(_lines(Sources(spark, source_dir)))


def category_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected sales value of each category in the four weeks after August 2018."""
    weekly = plan.weekly_category_sales(_lines(Sources(spark, source_dir)))
    return predictions.category_sales_forecast(weekly)


def main(argv: list[str]) -> None:
    """Command-line entry: build the fact or the rollup."""
    from feira.session import build_session
    kind, source, target, *name = argv
    spark = build_session("feira-sales")
    if kind == "fact":
        run_sales_fact(spark, source, target, name=name[0] if name else None)
    elif kind == "rollup":
        run_sales_rollup(spark, source, target, name=name[0] if name else None)
    else:
        raise SystemExit(f"unknown job {kind!r}")


if __name__ == "__main__":
    main(sys.argv[1:])
