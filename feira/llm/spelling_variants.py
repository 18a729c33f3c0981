"""Spelling variants: words that differ from a far more common word by one letter.

Two words that differ by one inserted, deleted or replaced letter have nearly the
same letters.  Seen as a binary vector with a place for the first ``e``, the second
``e`` and so on, the letters of the two differ in at most two places.  The letters
are dealt into four parts, so at least two parts agree whole, and every choice of
two parts makes one signature of a word (PartEnum).  Near words share a signature,
and an equi-join finds all of them.

Letters alone tell little in a large vocabulary, so a signature also holds the half
of the word, by its order of letters, that the difference does not touch.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.session import materialize_once

# Common letters first, so that each part gets some of them.
_LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = [_LETTERS[k::4] for k in range(4)]


def word_counts(documents: DataFrame, *, text: str = "text", least_letters: int = 7) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs in all texts (``word``, ``n``).

    Words are stretches of Latin letters; only A-Z are turned into lower case.
    """
    given = documents.select(F.explode(F.split(F.col(text), "[^A-Za-zÀ-ÿ]+")).alias("word")).where(
        F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    capitals = "".join(map(chr, range(65, 91)))
    return given.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _signatures(words: DataFrame) -> DataFrame:
    """The signatures of every word, as the shorter and as the longer one of two."""
    size = F.length("word")
    word = F.col("word")
    letters = words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), "")).select(
        "word", "n", *(F.translate("letters", "".join(drop), "").alias(f"kept{k}")
                       for k, drop in enumerate(combinations(PARTS, 2))))

    def key(k: int, shorter: Column, begin: bool) -> Column:
        """``shorter`` is the length of the shorter of two words."""
        half = F.floor(shorter / 2).cast("int")
        part = F.substr(word, F.lit(1), half) if begin else F.substr(word, size - (shorter - half) + 1)
        return F.xxhash64(F.lit(k), F.lit(begin), shorter, part, F.col(f"kept{k}"))

    made = [F.struct(key(k, size - longer, begin).alias("signature"), F.lit(bool(longer)).alias("longer"))
            for k in range(6) for begin in (True, False) for longer in (0, 1)]
    return letters.select("word", "n", F.inline(F.array(*made)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has the columns ``word`` and ``n``, each word once.  Returns each
    pair in both orders: ``word``, ``n``, ``near`` and ``near_n``.
    """
    signed = _signatures(words)
    one = signed.where("not longer").select("signature", "word", "n")
    other = signed.select("signature", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = one.join(other, "signature").where(F.col("longer") | (F.col("word") < F.col("near"))).where(
        F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
        F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(documents: DataFrame, *, text: str = "text", least_letters: int = 7,
                      least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the common word that it is a variant of.

    Takes words of at least ``least_letters`` letters that occur at least
    ``least_count`` times.  A word's ``form`` is the most frequent word near it
    (one letter inserted, deleted or replaced; of equally frequent ones the
    first in order) if that occurs at least ``ratio`` times as often.  The form
    may have a form in turn; ``root`` is the last one, or the word itself.

    Returns ``word``, ``form`` (null: none), ``root``, ``n``, ``n_near`` (number
    of near words) and ``form_n``.  Null and empty texts have no words; repeated
    rows count each time.
    """
    words = materialize_once(word_counts(documents, text=text, least_letters=least_letters).where(
        F.col("n") >= least_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    formed = materialize_once(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")))
    # A form is at least ``ratio`` times as frequent as its word, which bounds the steps to the root.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log2(max(1.0, math.log(most, ratio)))) if ratio > 1 else 64
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize_once(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
