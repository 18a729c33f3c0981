"""Data-quality checks as queries: each returns its violations; no rows means a pass.

Checks on one table are combined into a single aggregation pass where the
question is a count (see :func:`null_failures`), so checking many columns
costs one scan rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_failures(df: DataFrame, columns: Sequence[str], model: str) -> DataFrame:
    """(model, column_name, failures) with the NULL count of each column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"'{model}' AS model",
                             f"stack({len(columns)}, {stacked}) AS (column_name, failures)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen in more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def unique_failures(df: DataFrame, column: str, model: str) -> DataFrame:
    """(model, column_name, failures): how many distinct values repeat."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures")


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Non-NULL values outside ``values``, with the number of rows holding each."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame,
                       field: str) -> DataFrame:
    """Non-NULL child keys with no equal parent key, with the child rows holding each."""
    keys = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(field).alias("key_value")).where(
        F.col("key_value").isNotNull()).distinct()
    return keys.join(parents, "key_value", "left_anti")


def check_time_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; equal or NULL passes."""
    return df.where(F.col(later) < F.col(earlier))


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row with ``total_rows`` 0 when ``df`` is empty, else no rows.

    Only the first row is needed to decide, so the scan stops early.
    """
    return (df.limit(1).agg(F.count(F.lit(1)).alias("total_rows"))
            .where(F.col("total_rows") == 0))


def check_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key equals no parent key; a NULL key always counts as orphaned."""
    parents = parent.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return child.join(parents, child[key] == parents["_k"], "left_anti")
