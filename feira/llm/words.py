"""Words of many texts at once: boundaries, hashes and word n-grams as numpy arrays.

The operators that read whole texts in Arrow batches share these helpers.  A
batch of texts is one UTF-8 byte array; words are runs of bytes that a class
of separators does not contain.  Every separator is an ASCII byte, so working
on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handled in slices of about this many bytes (one text at least).
SLICE_BYTES = 4 << 20
# and of at most this many texts, so that 16 bits can number them.
SLICE_ROWS = 1 << 15
# Words are hashed over stretches of about this many bytes.
_STRETCH = 1 << 18

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**64, 256, dtype=np.uint64, endpoint=False)


def word_bytes(*separators: tuple[int, int]) -> np.ndarray:
    """Table of the byte values that belong to words, given the ranges that do not."""
    table = np.ones(256, dtype=bool)
    for low, high in separators:
        table[low:high + 1] = False
    return table


# Words end at blanks, tabs and line breaks only.
SPACED = word_bytes((0x20, 0x20), (0x09, 0x0D))
# Words hold digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = word_bytes((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    up, down = np.full(size, _PRIME), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """Words of a slice of texts.

    ``data`` holds the bytes, ``starts`` and ``ends`` the byte span of each
    word, ``hashes`` a 64-bit hash of each, and ``first`` the number of the
    first word of every text, with the number of all words at the end.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether they lie in one text."""
        return roll(self.hashes, n), span_fits(self.first, n)


def roll(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of every n consecutive values (the last n - 1 are 0)."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    size = len(hashes) - n + 1
    if size > 0:
        total = hashes[:size].copy()
        for k in range(1, n):
            total *= _PRIME
            total += hashes[k:k + size]
        out[:size] = mix(total)
    return out


def span_fits(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the n words from each word on belong to the text of that word."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return left >= n


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow text column and the offset of each text (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    size = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64,
                            count=size + 1 + texts.offset)[texts.offset:] if size else np.zeros(
                                1, dtype=np.int64)
    whole = texts.buffers()[2] if size else None
    data = np.frombuffer(whole, dtype=np.uint8) if whole else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of every text; ``lower`` turns A-Z into a-z first (other letters stay)."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = table[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, _hash_spans(data, starts, ends),
                 np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span, from prefix sums over stretches of text."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _STRETCH, side="right")))
        high = ends[to - 1]
        up, down = _powers(max(_STRETCH, int(high - low)) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data[low:high]] * up[:high - low], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mix(out)


def joined_words(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words parted by single spaces, and the byte span of each."""
    length = words.ends - words.starts + 1
    ends = np.cumsum(length)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - (ends - length), length)
    out = np.append(words.data, np.uint8(32))[places]
    out[ends - 1] = 32
    return out.tobytes(), ends - length, ends - 1


def span_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text (0 for a text without words)."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def with_columns(df: DataFrame, text: str, fields: list[T.StructField],
                 compute: Callable[[pa.RecordBatch], list], limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from slices of rows in Python workers.

    ``compute`` gets a record batch holding about ``limit`` bytes of the
    column ``text`` and returns one list or array for each of ``fields``.
    Columns of ``df`` that bear those names are replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in {x.name for x in fields}]
    schema = T.StructType([*kept, *fields])
    types = to_arrow_schema(T.StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, limit):
            made = [x if isinstance(x, pa.Array) and x.type == kind else pa.array(x, kind)
                    for x, kind in zip(compute(batch), types.types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *made], names=schema.names)

    return df.mapInArrow(run, schema)
