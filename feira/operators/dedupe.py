"""Duplicate removal.

``first_per_key`` keeps one row per key by an explicit ordering.  It is an
aggregation (min over a struct that starts with the ordering), not a
``row_number`` window: each map task already reduces its share of a key to
one row before the shuffle, so a key holding a third of all rows still costs
one row per task, and the choice is the same however the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  nulls_last: bool = True, descending: bool = False) -> DataFrame:
    """One row per ``keys`` value: the first by ``order_by``, ascending.

    Every column not in ``keys`` is kept.  NULL keys group together (NULL
    equal to NULL).  With ``nulls_last`` a NULL sorts after every value of
    its column.  Remaining ties (rows equal in all ordering columns) are
    broken by the other columns, so the result does not depend on row order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields: list[Column] = []
    for i, name in enumerate([*order_by, *rest]):
        c = F.col(name)
        if nulls_last:
            flag = c.isNotNull() if descending else c.isNull()
            fields.append(flag.alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    pick = F.max if descending else F.min
    packed = F.struct(*fields)
    out_names = [*order_by, *rest]
    picked = df.groupBy(*keys).agg(pick(packed).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._v{i}").alias(n)
                                  for i, n in enumerate(out_names)]).select(*df.columns)
