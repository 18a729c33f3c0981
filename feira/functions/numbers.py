"""Exact sums and half-away-from-zero rounding.

Doubles are summed as decimals, so totals do not depend on the order in
which partitions are combined, and rounded on the decimal value, which is
exact.  Means of integers are rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(18,2)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """A two-decimal amount as an exact decimal."""
    return _col(c).cast(MONEY)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of an amount column; NULL when no value is present."""
    return F.sum(money(c))


def round_money(total: ColumnOrName, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and report it as a double."""
    return F.round(_col(total), places).cast("double")


def int_mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Mean of integers as ``total / count`` rounded half away from zero.

    Uses integer arithmetic, so 2.345 becomes 2.35 and -2.345 becomes -2.35
    exactly; NULL when ``count`` is 0 or NULL.
    """
    s, n = _col(total).cast("long"), _col(count).cast("long")
    scale = 10 ** places
    num = F.abs(s) * (2 * scale) + n
    den = n * 2
    scaled = (num - F.pmod(num, den)) / den
    return F.when(n > 0, F.signum(s) * scaled / F.lit(float(scale))).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Plain share as a double; NULL when the denominator is 0 or NULL."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d.cast("double"))


def item_total(price: ColumnOrName, freight: ColumnOrName) -> Column:
    """Price plus freight of a line; NULL when either is NULL."""
    return _col(price) + _col(freight)
