"""Aggregations: grouping-set totals, medians and quantiles, top-k."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.labels import ALL


def grouping_sets_agg(df: DataFrame, fixed: Sequence[str], sets: Sequence[Sequence[str]],
                      measures: Sequence[Column], label: str = ALL,
                      labelled: Sequence[str] | None = None,
                      drop_null_groups: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``measures`` for several grouping sets in one pass.

    Every set is ``fixed`` plus one entry of ``sets`` (``[]`` is the total).
    A column rolled up in a set is labelled ``label``; a real NULL stays
    NULL, told apart through ``grouping()``.  Groups whose real value of a
    column in ``drop_null_groups`` is NULL are dropped at the levels that
    group by that column.  The planner expands rows once per set and
    aggregates partially before the shuffle.
    """
    dims = list(dict.fromkeys(c for s in sets for c in s))
    labelled = dims if labelled is None else list(labelled)
    all_cols = [*fixed, *dims]
    grouped = df.groupingSets([[*fixed, *s] for s in sets], *all_cols)
    flags = [F.grouping(c).alias(f"_g_{c}") for c in dims]
    out = grouped.agg(*measures, *flags)
    for c in drop_null_groups:
        out = out.where((F.col(f"_g_{c}") == 1) | F.col(c).isNotNull())
    for c in dims:
        if c in labelled:
            out = out.withColumn(c, F.when(F.col(f"_g_{c}") == 1, F.lit(label))
                                 .otherwise(F.col(c)))
    return out.drop(*[f"_g_{c}" for c in dims])


def value_histogram(df: DataFrame, keys: Sequence[str], value: str,
                    weight: str | None = None) -> DataFrame:
    """Rows per key and value (a weighted count when ``weight`` is given).

    For values with few distinct levels (day counts, scores) this is the
    mergeable summary behind exact medians: it is partially aggregated before
    the shuffle, so a key holding most rows still sends one row per value per
    task.
    """
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys, value).agg(w.cast("long").alias("_rows"))


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    count_out: str, weight: str | None = None) -> DataFrame:
    """Row count and exact lower median (position ceil(n/2)) of ``value`` per key."""
    return exact_quantiles_by(df, keys, value, [0.5], [out], count_out, weight)


def exact_quantiles_by(df: DataFrame, keys: Sequence[str], value: str,
                       quantiles: Sequence[float], outs: Sequence[str], count_out: str,
                       weight: str | None = None) -> DataFrame:
    """Row count and exact quantiles per key: the value at position ceil(q n), ascending.

    Suited to integral values with a bounded number of levels, such as day
    counts: the rows are reduced to a histogram (partial aggregation before
    the shuffle), one window over each key's histogram gives running counts,
    and one more aggregation picks every quantile.  Positions are computed in
    decimal arithmetic, so ceil(0.1 x 30) is 3.  NULL values count as rows
    but not towards the quantiles; a key without values gets NULLs.
    """
    hist = value_histogram(df, keys, value, weight)
    present = F.when(F.col(value).isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    upto = F.sum(present).over(Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum(present).over(Window.partitionBy(*keys))
    ranked = hist.withColumn("_upto", upto).withColumn("_n", n)
    picks = []
    for q, name in zip(quantiles, outs):
        pos = F.greatest(F.ceil(F.col("_n").cast("decimal(20,0)")
                                * F.lit(Decimal(str(q))).cast("decimal(10,8)")), F.lit(1))
        hit = (F.col(value).isNotNull() & (F.col("_upto") >= pos) &
               (F.col("_upto") - F.col("_rows") < pos))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.sum("_rows").cast("long").alias(count_out), *picks)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with a 1-based rank.

    A ``row_number`` filter: the planner applies a per-task group limit
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_keys(df: DataFrame, key: str, value: str, k: int, total: str = "_total") -> DataFrame:
    """The ``k`` keys with the largest sum of ``value`` (ties by key ascending)."""
    totals = df.groupBy(key).agg(F.sum(value).alias(total))
    return totals.orderBy(F.col(total).desc_nulls_last(), F.col(key).asc()).limit(k)
