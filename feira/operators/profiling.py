"""Table profiles: shapes, NULL counts, numeric summaries and value frequencies.

Each profile of a table is one aggregation pass over it, whatever the number
of columns; the per-column results are unpivoted afterwards from that single
row (``stack``), never computed by one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(pairs: Sequence[tuple[str, str]], names: str) -> str:
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {body}) AS ({names})"


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """(table_name, row_count, column_count) of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([table_shape(df, name) for name, df in tables.items()])


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, nulls) for every column; empty strings are not NULL."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    return counts.selectExpr(f"'{name}' AS table_name",
                             _stack([(c, f"_c{i}") for i, c in enumerate(cols)],
                                    "column_name, nulls"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe_numeric(df: DataFrame, name: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column.

    Typed doubles (not the strings of ``DataFrame.describe``); the standard
    deviation is NULL below two values, everything but the count is NULL
    when the column has no value.
    """
    cols = numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    summary = df.agg(*aggs)
    packed = [(c, f"n{i}, m{i}, s{i}, lo{i}, hi{i}") for i, c in enumerate(cols)]
    body = ", ".join(f"'{label}', {expr}" for label, expr in packed)
    out = summary.selectExpr(
        f"'{name}' AS table_name",
        f"stack({len(cols)}, {body}) AS (column_name, count, mean, stddev, min, max)")
    return out.withColumn("stddev", F.when(F.col("count") >= 2, F.col("stddev")))


def value_counts(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, rows) for the given columns, NULL as a value.

    The columns are unpivoted (as text) and counted in one aggregation with
    partial aggregation before the shuffle, so a dominant value is cheap.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "column_name", "value", "rows")
