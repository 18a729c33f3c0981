"""Join helpers.

Lookups (category names, states, calendars) are broadcast only when the
optimizer's size estimate for them is below a bound; beyond it the join is
left to the planner (sort-merge, with adaptive skew splitting).  Nothing
that grows with the orders is ever forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast on request.  For a
# Parquet scan the estimate is the compressed file size, so the in-memory
# relation can be several times larger; the bound leaves room for that.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer's size estimate for ``df`` (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``limit``.

    The check is independent of the session's automatic threshold: small
    lookups joined on a skewed key (a state holding most customers, a peak
    sales day) must not be shuffled on that key, even where automatic
    broadcasts are switched off.  ``bound`` is a table that ``df`` cannot be
    larger than, such as the one it adds names to: the optimizer's estimate of
    a join is the product of both sides.
    """
    try:
        size = min(map(estimated_bytes, [df] if bound is None else [df, bound]))
    except Exception:
        return df
    return F.broadcast(df) if size <= limit else df


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column,
                how: str = "inner", limit: int = BROADCAST_LIMIT_BYTES,
                bound: DataFrame | None = None) -> DataFrame:
    """Join a (usually small) lookup, broadcasting it behind a size check."""
    return df.join(broadcast_if_small(lookup, limit, bound), on, how)


def anti_join(child: DataFrame, parent: DataFrame, key: str,
              parent_key: str | None = None) -> DataFrame:
    """Child rows whose key has no equal parent key (NULL keys never match)."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return child.join(parents, child[key] == parents["_parent_key"], "left_anti")


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``."""
    return df.join(broadcast_if_small(keys), on, "left_semi")
