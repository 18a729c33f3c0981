"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs.  For every
sample each word draws a value that depends on the word and its weight alone;
the word with the least value is the sample.  Two texts then agree in a sample
with a probability equal to their generalised Jaccard similarity: the sum over
words of the lesser weight, divided by the sum of the greater one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.words import ALPHANUMERIC, mix, split_words, with_columns

SAMPLES = 64
_DIGITS = 4  # hexadecimal digits a sample takes in a fingerprint
_SLICE = 1 << 20  # bytes of text that are fingerprinted at a time
_ROWS = 8192  # words of texts whose samples are compared at a time


def _uniform(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers above 0 and below 1 from the halves of each 64-bit value."""
    halves = [(bits >> np.uint64(40)), (bits >> np.uint64(8)) & np.uint64(0xFFFFFF)]
    low, high = ((x.astype(np.float32) + np.float32(0.5)) * np.float32(2**-24) for x in halves)
    return low, high


def _draws(terms: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Value of each term in each sample, above a short name of the term and its step."""
    seeds = mix(np.arange(1, 2 * samples + 1, dtype=np.uint64)).reshape(2, 1, samples)
    first, second = (mix(terms[:, None] ^ seed) for seed in seeds)
    (u1, u2), (v1, v2) = _uniform(first), _uniform(second)
    # The bits that are left over, 8 of each value, make the third number.
    left = (first & np.uint64(0xFF)) << np.uint64(8) | second & np.uint64(0xFF)
    beta = (left.astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
    r, log_c = -np.log(u1 * u2), np.log(-np.log(v1 * v2))
    step = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
    value = log_c - r * (step - beta) - r
    # Float order as unsigned integers: flip all bits of negatives, the sign of others.
    bits = value.astype(np.float32).view(np.uint32)
    order = np.where(bits >> 31 == 1, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
    name = mix(terms[:, None] + step.astype(np.int64).view(np.uint64)) >> np.uint64(32)
    return order << np.uint64(32) | name


def _fingerprints(texts: pa.Array, samples: int) -> list[str]:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    # How often each word occurs in each text, from one sort.
    order = np.lexsort((words.hashes, words.text_of))
    doc, word = words.text_of[order], words.hashes[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(doc)))
    doc, word = doc[at], word[at]
    # Equal words of equal weight draw the same values in every text: draw them once.
    kinds, kind_of = np.unique(mix(word) + weight.astype(np.uint64), return_inverse=True)
    some = np.zeros(len(kinds), dtype=np.int64)
    some[kind_of] = np.arange(len(word))
    values = np.empty((len(kinds), samples), dtype=np.uint64)
    for k in range(0, len(kinds), _ROWS):
        part = some[k:k + _ROWS]
        values[k:k + _ROWS] = _draws(word[part], weight[part], samples)
    names = np.zeros((len(texts), samples), dtype=np.uint16)
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    full = np.flatnonzero(np.diff(first))
    k = 0
    while k < len(full):
        to = max(k + 1, int(np.searchsorted(first[full], first[full[k]] + _ROWS)))
        a, b = first[full[k]], first[full[to - 1] + 1]
        least = np.minimum.reduceat(values[kind_of[a:b]], first[full[k:to]] - a, axis=0)
        names[full[k:to]] = (least & np.uint64(0xFFFFFFFF)) % np.uint64(0xFFFF) + np.uint64(1)
        k = to
    digits = names.astype(">u2").tobytes().hex()
    size = samples * _DIGITS
    return [digits[i:i + size] for i in range(0, len(digits), size)]


def fingerprint_texts(documents: DataFrame, columns: dict[str, str] | None = None,
                      samples: int = SAMPLES) -> DataFrame:
    """Documents with a fingerprint of each whole text.

    ``columns`` names the new column for each column of texts; by default
    ``text`` gets ``fingerprint``.  Texts of a row that have words in common
    are cheaper together.

    Equal texts have equal fingerprints.  A text without words, or a null one,
    has a fingerprint of zeros, which is like no other text's but like itself.
    A column that already bears the name is replaced.
    """
    columns = columns or {"text": "fingerprint"}

    def compute(batch: pa.RecordBatch) -> list:
        texts = pa.chunked_array([batch.column(x).cast(pa.string()) for x in columns]).combine_chunks()
        made, n = _fingerprints(texts, samples), batch.num_rows
        return [made[k:k + n] for k in range(0, len(made), n)]

    return with_columns(documents, next(iter(columns)), [
        T.StructField(x, T.StringType()) for x in columns.values()], compute, _SLICE)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree: the texts' estimated similarity."""
    def sample(x: Column, i: Column) -> Column:
        return F.substring(x, i * _DIGITS + 1, F.lit(_DIGITS))

    places = F.sequence(F.lit(0), F.lit(samples - 1))
    return F.size(F.filter(places, lambda i: sample(a, i) == sample(b, i))) / F.lit(samples)
