"""Groups of texts that are copies of one another but for a few words, in DataFrame code.

The hash of a word throws it into one of several places, and each place keeps
its least hash.  Two texts agree in about as many of these values as the share
of words they have in common.  Texts that agree in a whole band of values are compared with one
of them, and those alike in most values are linked.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.components import connected_components
from feira.session import materialize_once

VALUES = 32  # least hashes of a text
ALIKE = 28  # equal values that make two texts copies
_BANDS = [random.Random(k).sample(range(VALUES), 6) for k in range(8)]


def text_identity(text: str) -> Column:
    """Number that equal texts share."""
    return F.xxhash64(F.col(text))


def _place(value: Column) -> Column:
    """The place of a 32-bit hash, from -VALUES / 2 on: its leading bits."""
    return F.shiftright(value, 32 - VALUES.bit_length() + 1)


def copied_texts(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Texts that have copies with other words here and there.

    Returns their ``identity`` and ``original``, the identity that stands for
    the whole group.  Texts without such copies have no row.
    """
    words = F.array_remove(F.split(F.col(text), r"\s+"), "")
    hashed = documents.select(text_identity(text).alias("identity"), F.sort_array(
        F.transform(words, lambda x: F.hash(x))).alias("hashes"))
    # In ascending order, a place begins where the leading bits change.
    least = hashed.select("identity", F.concat(F.slice("hashes", 1, 1), F.filter("hashes", lambda x, k: _place(
        x.bitwiseXOR(F.get("hashes", k - 1))) != 0)).alias("least"))
    # A text of few words leaves places empty; those take the value of the next place that has one.
    filled = F.transform(F.sequence(F.lit(-VALUES // 2), F.lit(VALUES // 2 - 1)), lambda k: F.coalesce(
        F.get(F.filter("least", lambda x: _place(x) >= k), F.lit(0)), F.get("least", F.lit(0))))
    signed = materialize_once(least.select("identity", F.when(
        F.size("least") == VALUES, F.col("least")).otherwise(filled).alias("values")).groupBy("identity").agg(
        F.first("values").alias("values")).where(F.get("values", F.lit(0)).isNotNull()))  # texts with words
    bands = signed.select("identity", "values", F.explode(F.array(*(
        F.xxhash64(F.lit(k), *(F.col("values")[i] for i in band)) for k, band in enumerate(_BANDS)))).alias("band"))
    # Each band has a centre of its own, so a stranger in one band does not part a group.
    centres = bands.groupBy("band").agg(F.count("*").alias("n"), F.min_by(
        F.struct("identity", "values"), F.xxhash64("identity", "band")).alias("centre")).where("n > 1")
    equal = F.filter(F.zip_with("values", "centre.values", lambda a, b: a == b), lambda x: x)
    links = bands.join(centres, "band").where(
        (F.col("identity") != F.col("centre.identity")) & (F.size(equal) >= ALIKE)).select(
        F.col("identity").alias("a"), F.col("centre.identity").alias("b"))
    return connected_components(links).select(F.col("node").alias("identity"), F.col("component").alias("original"))
