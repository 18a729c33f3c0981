"""Labels, codes and defaults as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Review score -> label, for the accepted scores 1 to 5.
SCORE_LABELS = {
    1: "Very Dissatisfied",
    2: "Dissatisfied",
    3: "Neutral",
    4: "Satisfied",
    5: "Very Satisfied",
}
NO_REVIEW = "no review"

# Delivery delay buckets by days late against the estimate.
AHEAD = "ahead of time delivery"
DELAY_SHORT = "delay 1-6 days"
DELAY_LONG = "delay >= 7 days"

ALL = "All"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_value(raw: ColumnOrName) -> Column:
    """Integer review score from raw text, NULL unless it is a whole number.

    Surrounding white space is ignored; an optional sign and decimal digits
    are accepted ('5', ' 5', '+5'); '4.0', '', 'x', 'five' and out-of-range
    integers give NULL.
    """
    digits = F.regexp_extract(_col(raw), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def score_label(score: ColumnOrName) -> Column:
    """Label of an integer score; any other value or NULL is 'no review'."""
    s = _col(score)
    expr = F.when(s.isNull(), F.lit(NO_REVIEW))
    for value, label in SCORE_LABELS.items():
        expr = expr.when(s == value, F.lit(label))
    return expr.otherwise(F.lit(NO_REVIEW))


def delay_bucket(days: ColumnOrName) -> Column:
    """On time or early, 1 to 7 days late, otherwise (NULL included) 7+ days."""
    d = _col(days)
    return (F.when(d <= 0, F.lit(AHEAD))
            .when(d.between(1, 7), F.lit(DELAY_SHORT))
            .otherwise(F.lit(DELAY_LONG)))


def prefix_code(code: ColumnOrName, prefix: str = "BR-") -> Column:
    """ISO-style code from a raw state code; NULL stays NULL, nothing is trimmed."""
    return F.concat(F.lit(prefix), _col(code))


def surrogate_key(*cols: ColumnOrName, null_token: str = "<null>") -> Column:
    """Stable MD5 key over the text of one or more columns joined by '-'.

    Dates are written 'YYYY-MM-DD'; a NULL is written as ``null_token`` so
    that it still contributes to the key.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
